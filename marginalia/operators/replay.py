"""Arrival-order replay of book resolution for link components.

Used only for components where resolution is not a plain grouping (several
names, several ISBNs or several stored books) and that have few enough mentions
for one task; see ``rounds`` for the others. A mention's row carries the ISBN and
name under which its file's cache has the book from then on, if it wrote there. Spark hash-partitions the rows by
component and sorts each partition (component, stored books first, then mentions
in load order); :func:`replay_partitions` streams through the sorted batches, so
memory holds the books of one component and one file's cache, never the
component's mentions.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import types as T

# Provisional ids for books a load creates: above any stored id, in creation order.
_NEW_BASE = 1 << 62

REPLAY_SCHEMA = T.StructType(
    [
        T.StructField("component", T.StringType()),
        T.StructField("kind", T.StringType()),  # mention, book or change
        T.StructField("book_ref", T.LongType()),  # stored id, or _NEW_BASE + n for new books
        T.StructField("file_id", T.LongType()),
        T.StructField("rec_seq", T.LongType()),
        T.StructField("isbn", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("authors", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("old_value", T.StringType()),
        T.StructField("new_value", T.StringType()),
    ]
)
# Stands for a missing id, file or record: with NULLs pandas would turn 64-bit ids into floats.
NOT_SET = -1
_COLUMNS = [f.name for f in REPLAY_SCHEMA.fields]


class ComponentReplay:
    """Book resolution state of one component, fed rows in arrival order.

    Each file has its own cache from the (isbn, name) a resolution leaves on the
    book to that book. Without a cache hit, a mention takes the lowest-id book
    with its ISBN (if it has one and such a book exists), else the lowest-id book
    with its name; a hit takes every non-empty incoming value, a miss creates a
    book.
    """

    def __init__(self, component: str):
        self.component = component
        self.books: dict[int, list[str]] = {}
        # Books by ISBN and by name, as heaps of ids with lazy deletion: an entry is
        # live while the book still carries that key, so the lowest live id is
        # found in logarithmic time even when very many books share a key.
        self.by_isbn: dict[str, list[int]] = {}
        self.by_name: dict[str, list[int]] = {}
        self.created: dict[int, tuple[int, int]] = {}
        self.next_new = _NEW_BASE
        self.cache: dict[tuple[str, str], int] = {}
        self.cache_file = None

    def _index(self, ref: int, isbn: str, name: str) -> None:
        if isbn:
            heapq.heappush(self.by_isbn.setdefault(isbn, []), ref)
        heapq.heappush(self.by_name.setdefault(name, []), ref)

    def _lowest(self, heap: list[int] | None, slot: int, key: str) -> int | None:
        while heap:
            ref = heap[0]
            if self.books[ref][slot] == key:
                return ref
            heapq.heappop(heap)
        return None

    def stored(self, ref: int, isbn: str, name: str, authors: str) -> None:
        self.books[ref] = [isbn, name, authors]
        self._index(ref, isbn, name)

    def mention(self, file_id: int, rec_seq: int, isbn: str, name: str, authors: str, out: list) -> None:
        if file_id != self.cache_file:
            self.cache = {}
            self.cache_file = file_id
        ref = self.cache.get((isbn, name))
        if ref is None:
            hit = self._lowest(self.by_isbn.get(isbn), 0, isbn) if isbn else None
            if hit is None:
                hit = self._lowest(self.by_name.get(name), 1, name)
            if hit is not None:
                ref = hit
                old = self.books[ref]
                new = [isbn or old[0], name or old[1], authors or old[2]]
                for field, before, after in zip(("isbn", "name", "authors"), old, new):
                    if before != after:
                        out.append((self.component, "change", ref, file_id, rec_seq, None, None, None,
                                    field, before, after))
                self.books[ref] = new
                if new[0] != old[0] or new[1] != old[1]:
                    self._index(ref, new[0], new[1])
            else:
                ref = self.next_new
                self.next_new += 1
                self.books[ref] = [isbn, name, authors]
                self.created[ref] = (file_id, rec_seq)
                self._index(ref, isbn, name)
            key = self.books[ref][0], self.books[ref][1]
            self.cache[key] = ref
        else:
            key = None, None
        out.append((self.component, "mention", ref, file_id, rec_seq, *key, None, None, None, None))

    def finish(self, out: list) -> None:
        for ref, (isbn, name, authors) in self.books.items():
            made = self.created.get(ref, (NOT_SET, NOT_SET))
            out.append((self.component, "book", ref, made[0], made[1], isbn, name, authors, None, None, None))


def replay_partitions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay sorted rows (component, is_stored, id, file_id, rec_seq, isbn, name, authors).

    Rows must arrive grouped by component with its stored books first and its
    mentions in (file_id, rec_seq) order.
    """
    state: ComponentReplay | None = None
    for batch in batches:
        out: list[tuple] = []
        for comp, is_stored, ref, file_id, rec_seq, isbn, name, authors in zip(
            batch["component"], batch["is_stored"], batch["id"], batch["file_id"], batch["rec_seq"],
            batch["isbn"], batch["name"], batch["authors"],
        ):
            if state is None or comp != state.component:
                if state is not None:
                    state.finish(out)
                state = ComponentReplay(comp)
            if is_stored:
                state.stored(int(ref), isbn, name, authors)
            else:
                state.mention(int(file_id), int(rec_seq), isbn, name, authors, out)
        if out:
            yield pd.DataFrame(out, columns=_COLUMNS)
    if state is not None:
        out = []
        state.finish(out)
        yield pd.DataFrame(out, columns=_COLUMNS)
