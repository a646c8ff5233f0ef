"""Logging and collection of job metrics, such as counts, costs and row previews."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

logger = logging.getLogger("skytypes")

_metric_collectors: dict[int, dict[str, Any]] = {}


def report(**figures: object) -> None:
    """Log named metrics at INFO level. Handlers can read the raw values from ``record.figures``."""
    message = ", ".join(f"{name}={value}" for name, value in figures.items())
    logger.info("%s", message, extra={"figures": figures})
    for collector in list(_metric_collectors.values()):
        collector.update(figures)


@contextmanager
def collect_figures() -> Iterator[dict[str, Any]]:
    """Yield a dict that collects the latest value of each metric reported in the ``with`` block."""
    metrics: dict[str, Any] = {}
    _metric_collectors[id(metrics)] = metrics
    try:
        yield metrics
    finally:
        del _metric_collectors[id(metrics)]
