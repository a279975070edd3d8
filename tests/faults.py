"""Helpers for injecting failures into a job and checking which files it modified."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest

STOP_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Inject a failure just before the given call of a method and assert that the block raises."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        raise RuntimeError(STOP_MESSAGE)

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        yield


def data_files(directory: str | Path) -> dict[Path, int]:
    """Map each Parquet file under a local directory to its modification time in nanoseconds."""
    files = local_path(directory).rglob("*.parquet")
    return {path: path.stat().st_mtime_ns for path in files if path.is_file()}


def local_path(location: str | Path) -> Path:
    """Convert a ``file:`` URI to a local path."""
    return Path(str(location).removeprefix("file:"))
