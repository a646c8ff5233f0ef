"""Locate and read tokenizer vocabulary files."""

import base64
import os
from pathlib import Path


def vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(directory, filename)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file. Each line has a base64-encoded token and its rank, which is also its id."""
    entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in entries}
