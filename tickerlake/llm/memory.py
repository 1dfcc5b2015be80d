"""Memory of the Python processes that Spark keeps from one task to the next."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def giving_back(function: BatchFunction) -> BatchFunction:
    """The same function for ``mapInArrow``, returning what it freed to the system when a partition ends.

    The C library otherwise keeps it for the idle process, next to the heap of an executor that is at work on something else.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        system = ctypes.CDLL(None)
        if hasattr(system, "malloc_trim"):  # glibc only
            system.malloc_trim(0)

    return run
