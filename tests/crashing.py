"""Fault injection: simulate a crash when rows are written but not committed, or committed but not acknowledged."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from claimstrata.sources.files import HadoopFileSystem


class Crash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crash_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Raise `Crash` just before (or `after`) the `number`-th commit or progress record in the block (1-based)."""
    original_publish = HadoopFileSystem.publish_text
    call_counter = count(1)

    def publish_or_crash(fs: HadoopFileSystem, path: str, text: str) -> None:
        should_crash = next(call_counter) == number
        if after or not should_crash:
            original_publish(fs, path, text)
        if should_crash:
            raise Crash(path)

    with patch.object(HadoopFileSystem, "publish_text", publish_or_crash):
        yield
