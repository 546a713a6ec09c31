"""Fault injection that simulates a node failure at a chosen point in a job."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from tillroll.storage.files import Storage


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopped_before(path_pattern: str) -> Iterator[None]:
    """Crash the enclosed block just before it moves a file or directory to a path matching `path_pattern`."""
    original_move = Storage.move

    def move_or_crash(storage: Storage, source: str, destination: str) -> None:
        if re.search(path_pattern, destination):
            raise SimulatedCrash(f"stopped before {destination}")
        original_move(storage, source, destination)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Storage, "move", move_or_crash)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped before"
        ):
            yield
