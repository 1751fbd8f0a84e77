"""Find and remove passages of benchmark items in training documents.

All items go into one generalised suffix automaton over their words. Each document's
words are streamed through it; the automaton keeps the longest run of words that ends
at the current word and occurs in an item. Wherever that run reaches the window length
(or covers a whole item that is shorter), the words of the window are hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginalia.llm.columns import add_column
from marginalia.llm.words import WORD_BYTES, words_of
from marginalia.session import materialize

WINDOW = 13
#: Words of benchmark items in one automaton. A larger benchmark takes several passes over the documents.
AUTOMATON_WORDS = 2_000_000

MATCHES = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"


class ItemAutomaton:
    """Suffix automaton of the word sequences of items; no run of words crosses from one item to the next."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, [self.ids.setdefault(w, len(self.ids)) for w in words]) for name, words in items if words]
        for _, codes in items:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        self._find_windows(items)

    def _state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(edges)
        return len(self.next) - 1

    def _split(self, p: int, code: int) -> int:
        """The state of the run that extends p's by ``code``, made a state of its own if longer runs shared it."""
        q = self.next[p][code]
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = clone
        while p >= 0 and self.next[p].get(code) == q:
            self.next[p][code] = clone
            p = self.link[p]
        return clone

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:
            return self._split(last, code)
        new, p = self._state(self.length[last] + 1, 0, {}), last
        while p >= 0 and code not in self.next[p]:
            self.next[p][code] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, code)
        return new

    def _find_windows(self, items: list[tuple[str | None, list[int]]]) -> None:
        n = len(self.next)
        #: For runs of a window or more: the state that stands for their last ``window`` words.
        self.window_state = [-1] * n
        #: Length of the longest whole short item that ends a state's runs, and the states of all of them.
        self.short: dict[int, list[int]] = {}
        self.items: dict[int, set[str]] = {}
        order = sorted(range(1, n), key=self.length.__getitem__)
        for v in order:
            if self.length[v] >= self.window:
                up = self.link[v]
                self.window_state[v] = v if self.length[up] < self.window else self.window_state[up]
        whole = set()
        for name, codes in items:
            v = 0
            for i, code in enumerate(codes):
                v = self.next[v][code]
                if i + 1 >= self.window:
                    self.items.setdefault(self.window_state[v], set()).add(name)
            if len(codes) < self.window:
                whole.add(v)
                self.items.setdefault(v, set()).add(name)
        for v in order:
            if found := ([v] if v in whole else []) + self.short.get(self.link[v], []):
                self.short[v] = found

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans (start, end) of hit words, and the items whose windows occur."""
        next_, link, length, short, window = self.next, self.link, self.length, self.short, self.window
        spans, states = [], set()
        v = run = 0
        for i, code in enumerate(map(self.ids.get, words)):
            if code is None:
                v = run = 0
                continue
            while v and code not in next_[v]:
                v = link[v]
                run = length[v]
            v = next_[v].get(code, 0)
            run = run + 1 if v else 0
            if run >= window:
                spans.append((i + 1 - window, i + 1))
                states.add(self.window_state[v])
            if v in short:
                whole = short[v] if length[short[v][0]] <= run else short[v][1:]  # a state also stands for shorter runs
                if whole:
                    spans.append((i + 1 - length[whole[0]], i + 1))
                    states.update(whole)
        merged: list[tuple[int, int]] = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return merged, {name for s in states for name in self.items[s] if name is not None}


def item_blocks(benchmark: DataFrame, most: int = AUTOMATON_WORDS) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The benchmark's items with their words, in blocks of about ``most`` words."""
    block, size = [], 0
    for name, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((name, words_of(text)))
        size += len(block[-1][1])
        if size >= most:
            yield block
            block, size = [], 0
    yield block


def find_passages(documents: DataFrame, benchmark: DataFrame, into: str = "passages") -> DataFrame:
    """``documents`` with a struct column: word count, spans of hit words, and ids of the items they come from.

    Needs ``text`` in ``documents`` and ``item_id, text`` in ``benchmark``. Null and empty
    texts have no words and no spans, items without words never occur, and an item
    without an id hits words but is not listed. A benchmark over the size of one
    automaton is matched block by block.
    """
    spark = documents.sparkSession
    for k, block in enumerate(item_blocks(benchmark)):
        automaton = spark.sparkContext.broadcast(ItemAutomaton(block))
        if not k:
            documents = _match(documents, automaton, into)
        else:
            more = _match(materialize(documents), automaton, f"{into}_more")
            documents = more.withColumn(into, F.struct(
                F.col(f"{into}.n_words").alias("n_words"),
                F.concat(f"{into}.spans", f"{into}_more.spans").alias("spans"),
                F.array_union(f"{into}.items", f"{into}_more.items").alias("items"),
            )).drop(f"{into}_more")
    return documents


def _match(documents: DataFrame, automaton, into: str) -> DataFrame:
    def start():
        match = automaton.value.match

        def values(batch):
            out = []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                spans, items = match(words)
                out.append({"n_words": len(words), "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(items)})
            return out

        return values

    return add_column(documents, into, MATCHES, start)


def hit_words(passages: str = "passages") -> Column:
    """How many words the spans cover; spans from several automata may overlap."""
    return F.aggregate(
        F.array_sort(f"{passages}.spans"),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end")),
        lambda at, s: F.struct(
            (at["n"] + F.greatest(s["end"] - F.greatest(s["start"], at["end"]), F.lit(0))).alias("n"),
            F.greatest(at["end"], s["end"]).alias("end"),
        ),
        lambda at: at["n"],
    )


def is_contaminated(passages: str = "passages", share: int = 20) -> Column:
    """True where at least one word in ``share`` is hit."""
    hit = hit_words(passages)
    return (hit > 0) & (hit * share >= F.col(f"{passages}.n_words"))


def without_passages(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """``text`` without the characters from the first to the last word of each span."""
    if not text or not spans:
        return text
    raw = text.encode("utf-8", "surrogatepass")
    at = [m.span() for m in re.finditer(rb"\S+", raw.translate(WORD_BYTES))]
    out, end = [], 0
    for a, b in sorted(spans):
        out.append(raw[end : max(end, at[a][0])])
        end = max(end, at[b - 1][1])
    return b"".join([*out, raw[end:]]).decode("utf-8", "surrogatepass")


def remove_passages(documents: DataFrame, benchmark: DataFrame, share: int = 20, longest: int | None = None) -> DataFrame:
    """Drop contaminated documents; cut passages of over ``longest`` words from the others.

    A document goes if at least one word in ``share`` is hit. Without ``longest`` the
    documents below that share stay as they are.
    """
    found = find_passages(documents, benchmark, "_passages").where(~is_contaminated("_passages", share))
    if longest is None:
        return found.drop("_passages")

    def start():
        def values(batch):
            return [
                without_passages(text.as_py(), [(s["start"], s["end"]) for s in seen["spans"] if s["end"] - s["start"] > longest])
                for text, seen in zip(batch.column("text"), batch.column("_passages").to_pylist(), strict=True)
            ]

        return values

    cut = add_column(found, "_cut", "string", start)
    return cut.withColumn("text", F.col("_cut")).drop("_cut", "_passages")
