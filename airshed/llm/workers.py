"""Memory of the Python workers, which Spark keeps and reuses from task to task."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

BatchFunction = Callable[..., Iterator[pa.RecordBatch]]


def frees_memory(function: BatchFunction) -> BatchFunction:
    """Make a function for ``mapInArrow`` hand freed memory back to the system when its task ends.

    Allocators keep freed memory for later.  A worker that has read one large batch or loaded a
    tokenizer would hold it through all later stages, beside the memory of the executor.
    """
    @wraps(function)
    def run(*args, **kwargs) -> Iterator[pa.RecordBatch]:
        yield from function(*args, **kwargs)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
        if trim:
            trim(0)

    return run
