"""Fault injection helpers that crash a job around a commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tieout.sources.filesystem import FileSystem


class SimulatedCrash(Exception):
    """Raised to simulate an abrupt job failure."""


@contextmanager
def stop_at_commit(
    monkeypatch: pytest.MonkeyPatch, table_suffix: str, after: bool = False
) -> Iterator[None]:
    """Simulate a crash once a table's rows are written: just before the commit, or just after if ``after`` is set."""
    original_move = FileSystem.move

    def move_or_crash(fs: FileSystem, path: str, destination: str) -> None:
        is_commit = f"{table_suffix}/_commits/" in destination
        if after or not is_commit:
            original_move(fs, path, destination)
        if is_commit:
            raise SimulatedCrash

    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "move", move_or_crash)
        yield
