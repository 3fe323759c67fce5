"""Buffers and a priority queue that spill to disk when a task exceeds its memory budget."""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import count
from uuid import uuid4
from weakref import WeakSet

import numpy as np
from pyarrow.fs import FileSystem, LocalFileSystem

_PAGES = 512


class SpillArea:
    """Manages a memory budget and a lazily created spill directory under `parent_uri`."""

    def __init__(self, parent_uri: str, memory_bytes: int):
        self.memory_bytes = memory_bytes
        self.block_items = max(memory_bytes >> 11, 16)
        self.spilled_bytes = 0
        self._parent_uri = parent_uri
        self._system: FileSystem | None = None
        self._names = count()
        self._spools: WeakSet[Spool] = WeakSet()
        self._unchecked_bytes = 0

    def __enter__(self) -> "SpillArea":
        return self

    def __exit__(self, *_) -> None:
        if self._system:
            self._system.delete_dir(self._folder)

    def spool(self, blocks: Iterable[np.ndarray] = ()) -> "Spool":
        spool = Spool(self)
        self._spools.add(spool)
        for block in blocks:
            spool.append(block)
        return spool

    def zeros(self, shape: int | tuple[int, ...], dtype) -> np.ndarray:
        """Allocate a zeroed array, memory-mapped if it is large and the filesystem is local."""
        if np.prod(shape) * np.dtype(dtype).itemsize > self.memory_bytes // 2:
            path = self._new_path()
            if isinstance(self._system, LocalFileSystem):
                return np.asarray(np.memmap(path, dtype, "w+", shape=shape))
        return np.zeros(shape, dtype)

    def account(self, added_bytes: int) -> None:
        """Record a spool's growth and spill the largest spools if the budget is exceeded."""
        self._unchecked_bytes += added_bytes
        if self._unchecked_bytes > self.memory_bytes // 8:
            self._unchecked_bytes = 0
            spools = sorted(self._spools, key=lambda spool: spool.held_bytes)
            used_bytes = sum(spool.held_bytes for spool in spools)
            while used_bytes > self.memory_bytes:
                used_bytes -= spools[-1].held_bytes
                spools.pop().spill()

    def save(self, block: np.ndarray) -> str:
        path = self._new_path()
        with self._system.open_output_stream(path) as file:
            np.save(file, block)
        self.spilled_bytes += block.nbytes
        return path

    def load(self, path: str) -> np.ndarray:
        with self._system.open_input_file(path) as file:
            block = np.load(file)
        self._system.delete_file(path)
        return block

    def _new_path(self) -> str:
        if not self._system:
            self._system, parent = FileSystem.from_uri(self._parent_uri)
            self._folder = f"{parent}/spill-{uuid4().hex}"
            self._system.create_dir(self._folder)
        return f"{self._folder}/{next(self._names)}"


class Spool:
    """A spillable, append-only, read-once buffer. Items lie along the last axis of its arrays."""

    def __init__(self, spill_area: SpillArea):
        self._area = spill_area
        self._saved: deque[str] = deque()
        self._held: deque[np.ndarray] = deque()
        self.held_bytes = self.size = 0

    def append(self, items: np.ndarray) -> None:
        if items.size:
            self._held.append(items)
            self.size += items.shape[-1]
            self.held_bytes += items.nbytes
            self._area.account(items.nbytes)

    def spill(self) -> None:
        while self._held:
            self._saved.append(self._area.save(self._take_held()))

    def take(self, last: bool = False) -> np.ndarray:
        """Remove and return the first or last block of items."""
        if self._held and (last or not self._saved):
            block = self._take_held(last)
        else:
            block = self._area.load(
                self._saved.pop() if last else self._saved.popleft()
            )
        self.size -= block.shape[-1]
        return block

    def drain(self, backwards: bool = False) -> Iterator[np.ndarray]:
        while self.size:
            yield self.take(last=True)[..., ::-1] if backwards else self.take()

    def gather(self, dtype, *leading_dims: int, padding: int = 0) -> np.ndarray:
        """Drain into one array with the given leading dimensions, followed by `padding` zeros."""
        result = self._area.zeros((*leading_dims, self.size + padding), dtype)
        offset = 0
        for block in self.drain():
            result[..., offset : offset + block.shape[-1]] = block
            offset += block.shape[-1]
        return result

    def _take_held(self, last: bool = False) -> np.ndarray:
        parts, size = [], 0
        while self._held and size < self._area.block_items:
            parts.append(self._held.pop() if last else self._held.popleft())
            size += parts[-1].shape[-1]
            self.held_bytes -= parts[-1].nbytes
        return np.concatenate(parts[::-1] if last else parts, axis=-1)


class RadixQueue:
    """An external priority queue of integer tuples, stored as array columns with the key in row 0.

    The queue is stable and monotone: equal keys are dequeued in FIFO order, and a pushed key must
    not be smaller than any key already dequeued. Each key range has its own spool. The lowest range
    is sorted in memory, or partitioned further if it is too large.
    """

    def __init__(self, spill_area: SpillArea, key_count: int):
        self._area = spill_area
        self._key_count = key_count
        self._bounds = np.array([key_count])
        self._pages: list[Spool] = []
        self._add_pages(0)
        self._front, self._front_end = np.empty((1, 0)), 0
        self._unfiled = spill_area.spool()

    def push(self, tuples: np.ndarray) -> None:
        if tuples.size and tuples[0].min() < self._front_end:
            in_front_range = tuples[0] < self._front_end
            self._front = self._by_key(
                np.hstack([self._front, tuples[:, in_front_range]])
            )
            tuples = tuples[:, ~in_front_range]
        self._unfiled.append(tuples)
        if self._unfiled.size >= self._area.block_items:
            self._file(self._unfiled)

    def peek(self) -> np.ndarray:
        """Return a sorted block of the lowest-keyed tuples, empty only if the queue is empty."""
        while not self._front.size and self._pages:
            self._file(self._unfiled)
            page, (low, high) = self._pages[0], self._bounds[:2]
            if page.size and high - low == 1:
                self._front = page.take()
                continue
            del self._pages[0]
            self._bounds = self._bounds[1:]
            if page.size > self._area.block_items:
                self._add_pages(low)
                self._file(page)
            elif page.size:
                self._front, self._front_end = (
                    self._by_key(np.hstack(list(page.drain()))),
                    high,
                )
        return self._front

    def drop(self, count: int) -> None:
        """Remove the first `count` tuples returned by `peek`."""
        self._front = self._front[:, count:]

    def _add_pages(self, low: int) -> None:
        lower_bounds = np.arange(
            low, self._bounds[0], -(-(self._bounds[0] - low) // _PAGES)
        )
        self._bounds = np.concatenate([lower_bounds, self._bounds])
        self._pages[:0] = [self._area.spool() for _ in lower_bounds]

    def _file(self, spool: Spool) -> None:
        for tuples in map(self._by_key, spool.drain()):
            offsets = np.searchsorted(tuples[0], self._bounds.astype(tuples.dtype))
            for page in np.flatnonzero(np.diff(offsets)).tolist():
                self._pages[page].append(
                    tuples[:, offsets[page] : offsets[page + 1]].copy()
                )

    def _by_key(self, tuples: np.ndarray) -> np.ndarray:
        # NumPy uses a linear-time radix sort for 16-bit keys.
        keys = tuples[0].astype(np.uint16) if self._key_count <= 1 << 16 else tuples[0]
        return tuples.take(keys.argsort(kind="stable"), axis=1)
