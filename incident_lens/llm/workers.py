"""What operators keep in Python workers between tasks.

Spark reuses Python workers, so vocabularies and remembered words outlive a task and speed up the next one of the same operator.
When a worker turns to another operator they would only take memory.
"""

from __future__ import annotations

import ctypes
import gc
import sys

import pyarrow as pa

_kept: dict[str, list[dict]] = {}
_current: list[str] = []


def keeps(operator: str, *tables: dict) -> None:
    """Name the tables that ``operator`` keeps."""
    _kept.setdefault(operator, []).extend(tables)


def enter(operator: str) -> None:
    """Called first in a task: empty what other operators keep in this worker."""
    if _current == [operator]:
        return
    _current[:] = [operator]
    for name, tables in _kept.items():
        if name != operator:
            for table in tables:
                table.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    # The C library keeps freed memory of small objects until it is asked to give it back; only glibc has this call.
    give_back = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if give_back is not None:
        give_back(0)
