"""Cache a single resource per Python worker across tasks, and release unused memory."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")

_cache: dict[Hashable, object] = {}
_accessed_keys: set[Hashable] = set()


def get_or_load(key: Hashable, loader: Callable[[], T]) -> T:
    """Return `loader()`, cached until another key is loaded or a task finishes without using it."""
    if key not in _cache:
        _cache.clear()
        _cache[key] = loader()
    _accessed_keys.add(key)
    return _cache[key]


def iter_with_cleanup(results: Iterable[T]) -> Iterator[T]:
    """Yield `results`, then release unused memory so peak usage doesn't add up across stages."""
    yield from results
    if not _accessed_keys:
        _cache.clear()
    _accessed_keys.clear()
    pa.default_memory_pool().release_unused()
    # The system pool is the C heap, which numpy and the tokenizers also use.
    pa.system_memory_pool().release_unused()
