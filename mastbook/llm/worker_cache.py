"""Per-worker cache for objects that are reused across tasks.

Spark reuses Python workers across operators. Lookup tables left behind by one operator would count
against executor memory for the rest of the session, so each worker caches only one entry.
"""

import gc
from collections.abc import Callable
from functools import wraps
from typing import Any, TypeVar

import pyarrow as pa

Tables = TypeVar("Tables")

_cache: dict[tuple[Callable, str], Any] = {}


def kept_by_worker(build: Callable[[str], Tables]) -> Callable[[str], Tables]:
    """Cache the result of ``build`` until a different builder or definition evicts it."""

    @wraps(build)
    def wrapper(definition: str) -> Tables:
        if (build, definition) not in _cache:
            clear_worker_cache()
            _cache[build, definition] = build(definition)
        return _cache[build, definition]

    return wrapper


def clear_worker_cache() -> None:
    """Clear this worker's cache and release its memory. Entries are rebuilt on next use."""
    if _cache:
        _cache.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()


def use_system_allocator() -> None:
    """Switch Arrow to the system allocator so it and NumPy can reuse each other's freed memory."""
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
