"""The one large object that a worker process keeps from task to task.

Spark reuses its Python processes, so an encoder and the words that it knows
serve many tasks.  When another operator runs in the process, it gets that
memory back.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

import pyarrow as pa

_REUSED: dict[Hashable, object] = {}


def reused(name: Hashable, make: Callable[[], object]):
    """The object called ``name``, made if the process doesn't have it.  Any
    other one is dropped first."""
    if name not in _REUSED:
        release()
        _REUSED[name] = make()
    return _REUSED[name]


def release() -> None:
    """Drop the object, and give back what Arrow holds for later batches."""
    _REUSED.clear()
    pa.default_memory_pool().release_unused()
