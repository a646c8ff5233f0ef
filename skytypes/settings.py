"""Load TOML settings and resolve them into a job's source and keyword arguments.

Keys are the job's keyword arguments. A section overrides fields of a dataclass argument::

    details = true

    [selection]
    station = 7

    [settings]
    clusters = 12

``[feed]`` builds a :class:`FolderFeed`. One of ``[files]``, ``[catalog]`` or ``[database]`` may
configure the source, using the fields of the corresponding class.
"""

import inspect
import os
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from functools import partial
from pathlib import Path
from typing import Any

from skytypes.jobs import Job
from skytypes.sources.database import Database
from skytypes.sources.tables import Catalog, Files, SourceLike
from skytypes.streaming.feeds import FolderFeed

# Supplies the database password, keeping it out of config files and process listings.
PASSWORD_ENV_VAR = "SKYTYPES_DATABASE_PASSWORD"

_SOURCES = {"files": Files, "catalog": Catalog, "database": Database}


def load_settings(path: str | None, overrides: Sequence[str] = ()) -> dict[str, Any]:
    """Load settings from an optional file and apply overrides such as ``settings.clusters=12``.

    Override values are parsed as TOML, falling back to plain strings.
    """
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
    for override in overrides:
        key, separator, raw_value = override.partition("=")
        if not separator:
            raise ValueError(f"{override!r} is not of the form NAME=VALUE")
        try:
            value = tomllib.loads(f"value = {raw_value}")["value"]
        except tomllib.TOMLDecodeError:
            value = raw_value
        section, _, name = key.strip().rpartition(".")
        (settings.setdefault(section, {}) if section else settings)[name] = value
    return settings


def resolve_source(
    settings: Mapping[str, Any], folder: str | None = None
) -> SourceLike:
    """Resolve the source from the settings or ``folder``. Exactly one source must be specified."""
    source_types = [source_type for source_type in _SOURCES if source_type in settings]
    if len(source_types) + bool(folder) != 1:
        raise ValueError(
            f"name one source: a folder, or one of the sections {list(_SOURCES)}"
        )
    if folder:
        return folder
    (source_type,) = source_types
    source = _build_from_section(
        source_type, _SOURCES[source_type], settings[source_type]
    )
    if isinstance(source, Database) and PASSWORD_ENV_VAR in os.environ:
        return replace(source, password=os.environ[PASSWORD_ENV_VAR])
    return source


def get_job_defaults(job: Job) -> dict[str, Any]:
    """Return the job's keyword-only parameters and their default values."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def build_job_kwargs(job: Job, settings: Mapping[str, Any]) -> dict[str, Any]:
    """Build a job's keyword arguments, raising ``ValueError`` for unknown settings."""
    defaults = get_job_defaults(job)
    kwargs = {name: value for name, value in settings.items() if name not in _SOURCES}
    if unknown := [name for name in kwargs if name not in defaults]:
        raise ValueError(
            f"{job.__name__} has no settings {unknown}; it has {list(defaults)}"
        )
    for name, value in kwargs.items():
        if name == "feed":
            kwargs[name] = _build_from_section(name, FolderFeed, value)
        elif is_dataclass(defaults[name]):
            kwargs[name] = _build_from_section(
                name, partial(replace, defaults[name]), value
            )
    return kwargs


def _build_from_section(section: str, factory: Callable, fields: Any) -> Any:
    try:
        return factory(**fields)
    except TypeError as error:
        raise ValueError(f"bad section [{section}]: {error}") from error
