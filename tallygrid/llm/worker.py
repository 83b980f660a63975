"""Per-process cache and memory cleanup for Python workers.

Spark reuses its workers, so without cleanup each would retain the peak memory of its largest task and
every model it ever loaded, while the executor needs that memory for other jobs.
"""

import ctypes
import sys
from collections.abc import Callable, Hashable
from time import monotonic
from typing import TypeVar

import pyarrow as pa

Value = TypeVar("Value")

# Roughly the time it takes to rebuild a value, so that interleaved jobs do not pay that cost on every switch.
IDLE_TIMEOUT_SECONDS = 30

_cache: dict[Hashable, object] = {}
_last_used: dict[Hashable, float] = {}


def get_or_create_cached(key: Hashable, factory: Callable[[], Value]) -> Value:
    """Return the per-process value for ``key``, creating it on a miss. Idle entries are evicted when a task ends."""
    if key not in _cache:
        _cache[key] = factory()
    _last_used[key] = monotonic()
    return _cache[key]


def cleanup_after_task() -> None:
    """Evict idle cache entries and release freed memory."""
    for key in [
        key
        for key, last_access in _last_used.items()
        if monotonic() - last_access > IDLE_TIMEOUT_SECONDS
    ]:
        del _cache[key], _last_used[key]
    release_freed_memory()


def release_freed_memory() -> None:
    """Make the allocators release freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
