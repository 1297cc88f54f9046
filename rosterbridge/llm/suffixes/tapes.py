"""Integer sequences that spill to files when a task exceeds its memory budget."""

from __future__ import annotations

import uuid
from collections import Counter, OrderedDict, deque
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np

from rosterbridge.llm.workers import resolve_file_system


class PageStore:
    """LRU cache of arrays, keyed by page ID, that spills to ``folder`` beyond ``memory_bytes``.

    Spill files have unique names. Each is deleted once its last page is dropped or the store is
    closed.
    """

    def __init__(self, folder: str, memory_bytes: int) -> None:
        self.memory_bytes = memory_bytes
        self.spilled_bytes = 0
        # Items processed per block. Each needs on the order of a hundred bytes of working memory.
        self.block_items = max(16, memory_bytes >> 11)
        self._files, self._path = resolve_file_system(folder)
        self._numbers = count()
        self._held: OrderedDict[int, np.ndarray] = OrderedDict()
        self._held_bytes = 0
        self._spilled: dict[int, tuple[str, int, int, np.dtype, tuple[int, ...]]] = {}
        self._pages_in: Counter[str] = Counter()

    def _hold(self, page_id: int, values: np.ndarray) -> None:
        if self._held_bytes + values.nbytes > self.memory_bytes:
            self._spill_half()
        self._held[page_id] = values
        self._held_bytes += values.nbytes

    def _spill_half(self) -> None:
        dirty_pages = {}
        while self._held_bytes > self.memory_bytes // 2:
            page_id, values = self._held.popitem(last=False)
            self._held_bytes -= values.nbytes
            if page_id not in self._spilled:
                dirty_pages[page_id] = values
        if dirty_pages:
            path = f"{self._path}/spill-{uuid.uuid4().hex}"
            with self._files.open_output_stream(path) as file:
                self._pages_in[path] = len(dirty_pages)
                for page_id, page in dirty_pages.items():
                    self._spilled[page_id] = (
                        path,
                        file.tell(),
                        page.nbytes,
                        page.dtype,
                        page.shape,
                    )
                    self.spilled_bytes += file.write(page.tobytes())

    def put(self, values: np.ndarray) -> int:
        self._hold(page_id := next(self._numbers), values)
        return page_id

    def get(self, page_id: int) -> np.ndarray:
        if page_id in self._held:
            self._held.move_to_end(page_id)
        else:
            path, offset, size, dtype, shape = self._spilled[page_id]
            with self._files.open_input_file(path) as file:
                self._hold(
                    page_id,
                    np.frombuffer(file.read_at(size, offset), dtype).reshape(shape),
                )
        return self._held[page_id]

    def drop(self, page_id: int) -> None:
        if page_id in self._held:
            self._held_bytes -= self._held.pop(page_id).nbytes
        if page_id in self._spilled:
            path = self._spilled.pop(page_id)[0]
            self._pages_in[path] -= 1
            if not self._pages_in[path]:
                del self._pages_in[path]
                self._files.delete_file(path)

    def pop(self, page_id: int) -> np.ndarray:
        values = self.get(page_id)
        self.drop(page_id)
        return values

    def close(self) -> None:
        while self._pages_in:
            self._files.delete_file(self._pages_in.popitem()[0])


class Tape:
    """A sequence backed by a ``PageStore``. Each item is a scalar or a column of a 2-D array."""

    def __init__(self, store: PageStore, page_items: int | None = None) -> None:
        self._store = store
        self._page_items = page_items or store.block_items
        self._pages: deque[tuple[int, int]] = deque()
        self._tail: list[np.ndarray] = []
        self._tail_items = self._items = 0

    def __len__(self) -> int:
        return self._items

    def append(self, items: np.ndarray) -> None:
        if size := items.shape[-1]:
            self._tail.append(items.copy())
            self._tail_items += size
            self._items += size
            if self._tail_items >= self._page_items:
                self._close_page()

    def extend(self, blocks: Iterable[np.ndarray]) -> Tape:
        for block in blocks:
            self.append(block)
        return self

    def _close_page(self) -> None:
        if self._tail:
            page_id = self._store.put(np.concatenate(self._tail, axis=-1))
            self._pages.append((page_id, self._tail_items))
            self._tail, self._tail_items = [], 0

    def _in_blocks(
        self, items: np.ndarray, size: int | None = None
    ) -> Iterator[np.ndarray]:
        size = size or self._store.block_items
        return (
            items[..., start : start + size]
            for start in range(0, items.shape[-1], size)
        )

    def blocks(self, size: int) -> Iterator[np.ndarray]:
        """Yield the items in order, in blocks of at most ``size``."""
        self._close_page()
        for page_id, _ in self._pages:
            yield from self._in_blocks(self._store.get(page_id), size)

    def drain(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """Remove and yield the items block by block.

        Draining forwards also consumes items appended during iteration.
        """
        while self._items:
            if backwards or not self._pages:
                self._close_page()
            page_id, size = self._pages.pop() if backwards else self._pages.popleft()
            self._items -= size
            yield from self._in_blocks(
                self._store.pop(page_id)[..., :: -1 if backwards else 1]
            )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` (clipped to bounds), reading each page at most once."""
        self._close_page()
        if len(self._pages) == 1 or not indices.size:
            return self._store.get(self._pages[0][0]).take(indices, mode="clip")
        indices = indices.clip(0, self._items - 1)
        result, start = None, 0
        for page_id, size in self._pages:
            if (in_page := (start <= indices) & (indices < start + size)).any():
                values = self._store.get(page_id)
                result = (
                    np.empty(indices.shape, values.dtype) if result is None else result
                )
                result[in_page] = values[indices[in_page] - start]
            start += size
        return result

    def clear(self) -> None:
        self._close_page()
        while self._pages:
            self._store.drop(self._pages.pop()[0])
        self._items = 0
