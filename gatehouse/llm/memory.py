"""Gives memory that a Python worker no longer uses back to the machine."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release_memory() -> None:
    """Return freed memory at once.

    Spark keeps workers for later tasks and takes them in turn, so what each
    one holds after its busiest batch adds up on an executor.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library only
    if trim:
        trim(0)
