"""Encode texts with a merge-type SentencePiece vocabulary, and decode them.

The symbols of a text are merged pair by pair. An agenda holds all adjacent pairs that
make a piece, the best score first and of equal scores the leftmost; a merge adds the
pairs on both of its sides. No piece goes on after a word's end, so texts are encoded
word by word and words are remembered. For each Arrow batch the new words are merged side
by side, one merge of each word at a time, and checked against the sentencepiece library.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain, compress
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginalia.llm.columns import add_column

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]*")
#: Words of which a Python worker remembers the ids.
REMEMBERED = 600_000
#: Words merged side by side, and the longest of them; longer ones are merged one by one.
TOGETHER, LONGEST = 4096, 64


class PieceEncoder:
    """Encodes as the sentencepiece library does with the same model, and stops with an error if it ever differs."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        pieces = [(i, self.library.id_to_piece(i)) for i in range(size)]
        self.bytes = {int(piece[3:5], 16): i for i, piece in pieces if self.library.is_byte(i)}
        plain = [(i, p) for i, p in pieces if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        self.ids = {piece: i for i, piece in plain}
        self.cost = {piece: -self.library.get_score(i) for i, piece in plain}
        if joined := next((p for _, p in plain if re.search(f"[^{SPACE}]{SPACE}", p)), None):
            raise ValueError(f"the piece {joined!r} goes on after a word's end")
        self.numerals = [str(i) for i in range(size)]
        # Side by side, a symbol is the id of its piece, and ``none`` stands for no symbol or no pair.
        self.none = size
        self.costs = np.full(size + 1, np.inf)
        self.costs[[i for i, _ in plain]] = [self.cost[piece] for _, piece in plain]
        self.letters = np.full(0x110000, size, np.int32)
        for letter in range(128) if self.bytes else ():  # one byte each, should they be no pieces
            self.letters[letter] = self.bytes[letter]
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        cuts = ((self.ids.get(p[:k]), self.ids.get(p[k:]), i) for i, p in plain for k in range(1, len(p)))
        pairs = np.array(sorted((a * (size + 1) + b, i) for a, b, i in cuts if a is not None and b is not None) or [(-1, size)])
        self.pairs, self.merged = pairs[:, 0].copy(), pairs[:, 1].astype(np.int32)
        self._forget()

    def _forget(self) -> None:
        """Start anew with the single space, the one word that is no text of its own to the library."""
        self.known: dict[str, bytes] = {SPACE: np.array(self.merge(SPACE), "<u4").tobytes()}

    def merge(self, word: str) -> list[int]:
        """Ids of one word, by the agenda of its adjacent pairs."""
        cost, parts = self.cost, list(word)
        if len(parts) > 1:
            after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
            agenda = [(cost[pair], i, pair) for i, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in cost]
            heapify(agenda)
            while agenda:
                _, i, pair = heappop(agenda)
                j = after[i]
                if j == len(parts) or not parts[i] or parts[i] + parts[j] != pair:
                    continue  # one of the two has been merged meanwhile
                parts[i], parts[j] = pair, ""
                after[i] = k = after[j]
                if k < len(parts):
                    before[k] = i
                    if (new := pair + parts[k]) in cost:
                        heappush(agenda, (cost[new], i, new))
                if (h := before[i]) >= 0 and (new := parts[h] + pair) in cost:
                    heappush(agenda, (cost[new], h, new))
        ids: list[int] = []
        for part in filter(None, parts):
            if part in self.ids:
                ids.append(self.ids[part])
            else:
                ids += [self.bytes[b] for b in part.encode()] if self.bytes else [self.library.unk_id()]
        return ids

    def _letters(self, words: list[str]) -> np.ndarray:
        """The symbols of all letters of some words."""
        return self.letters[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")]

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbols that adjacent symbols merge to."""
        key = left.astype(np.int64) * (self.none + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], self.none).astype(np.int32)

    def merge_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some words, and how many each word has; every letter must be a piece or one byte.

        The agenda is a row for each word with the costs of its pairs. Each step takes the best of
        every row, so all rows that go on lose one symbol and stay equally long.
        """
        sizes = np.array([len(word) for word in words])
        symbols = np.full((len(words), sizes.max() + 1), self.none, np.int32)
        symbols[np.arange(symbols.shape[1]) < sizes[:, None]] = self._letters(words)
        done, row = symbols.copy(), np.arange(len(words))
        joined = self._join(symbols[:, :-1], symbols[:, 1:])
        agenda = self.costs[joined]
        while len(row):
            best = agenda.argmin(1)
            goes_on = agenda[np.arange(len(row)), best] < np.inf
            if not goes_on.all():
                ended = row[~goes_on]
                done[ended] = self.none
                done[ended, : symbols.shape[1]] = symbols[~goes_on]
                row, best, symbols, joined, agenda = (x[goes_on] for x in (row, best, symbols, joined, agenda))
            each = np.arange(len(row))
            symbols[each, best] = joined[each, best]
            left = np.arange(symbols.shape[1] - 1)
            source = left + (left > best[:, None])
            symbols = np.take_along_axis(symbols, source, 1)
            joined, agenda = (np.take_along_axis(x, source[:, :-1], 1) for x in (joined, agenda))
            for at in (best - 1, best):  # the pairs on both sides of the merge
                some = each[(at >= 0) & (at < joined.shape[1])]
                place = at[some]
                joined[some, place] = self._join(symbols[some, place], symbols[some, place + 1])
                agenda[some, place] = self.costs[joined[some, place]]
        kept = done != self.none
        return done[kept].astype("<u4"), kept.sum(1)

    def _learn(self, new: list[str]) -> None:
        """Merge new words and remember their ids."""
        if not new:
            return
        new.sort(key=len)
        sizes = np.fromiter(map(len, new), np.int64, len(new))
        apart = np.logical_or.reduceat(self._letters(new) == self.none, np.cumsum(sizes) - sizes) | (sizes > LONGEST)
        alike, others = list(compress(new, ~apart)), list(compress(new, apart))
        for i in range(0, len(alike), TOGETHER):
            words = alike[i : i + TOGETHER]
            self._remember(words, *self.merge_together(words))
        if others:
            merged = [self.merge(word) for word in others]
            self._remember(others, np.fromiter(chain.from_iterable(merged), "<u4"), np.array([len(ids) for ids in merged]))

    def _remember(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Check the ids of some words against the library, and keep them."""
        expected = self.library.encode([word[1:].replace(SPACE, " ") for word in words], num_threads=1)
        ends, data = [4 * end for end in accumulate(sizes.tolist())], ids.tobytes()
        found = list(map(data.__getitem__, map(slice, [0, *ends], ends)))
        if data != np.fromiter(chain.from_iterable(expected), "<u4").tobytes() or sizes.tolist() != [len(x) for x in expected]:
            word, here, there = next(x for x in zip(words, found, expected, strict=True) if x[1] != np.array(x[2], "<u4").tobytes())
            raise ValueError(f"{word!r} is {np.frombuffer(here, '<u4').tolist()} here and {there} in the sentencepiece library")
        self.known.update(zip(words, found, strict=True))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; none for null and empty ones."""
        split = [self._words(text) if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self._forget()
        known = self.known
        self._learn(list({word for words in split for word in words if word not in known}))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4") for words in split]

    @staticmethod
    def _words(text: str) -> list[str]:
        """The words of a text, each with the spaces before it; a text begins with a space of its own."""
        marked = SPACE + text.replace(" ", SPACE)
        if SPACE * 2 in marked or marked[-1] == SPACE:
            return WORD.findall(marked)[:-1]
        return [SPACE + word for word in marked[1:].split(SPACE)]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids, num_threads=1)


@lru_cache(1)
def encoder_of(model: bytes) -> PieceEncoder:
    """The encoder of a model; a Python worker keeps it, with the words it knows, from task to task."""
    return PieceEncoder(model)


def encode_pieces(documents: DataFrame, model_file: str | Path, describe=None, into: str = "ids", kind: str = "array<int>") -> DataFrame:
    """``documents`` with the ids of each text and the end id; a column of that name is replaced.

    The model file is read here and sent to the tasks. ``describe`` may map the encoder and a batch's id
    arrays to other values than their lists, of the SQL type ``kind``. Null and empty texts have the end id only.
    """
    model = documents.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def start():
        encoder = encoder_of(model.value)
        end = np.array([encoder.library.eos_id()], "<u4")

        def values(batch):
            ids = [np.concatenate([x, end]) for x in encoder.encode(batch.column("text").to_pylist())]
            return describe(encoder, ids) if describe else ids

        return values

    return add_column(documents, into, kind, start)


def decode_pieces(rows: DataFrame, model_file: str | Path, ids: str = "ids", into: str = "text") -> DataFrame:
    """``rows`` with the text of each list of ids; a null list has a null text."""
    model = rows.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def start():
        encoder = encoder_of(model.value)
        return lambda batch: [None if x is None else encoder.decode([x])[0] for x in batch.column("_ids").to_pylist()]

    return add_column(rows.withColumn("_ids", F.col(ids)), into, "string", start).drop("_ids")
