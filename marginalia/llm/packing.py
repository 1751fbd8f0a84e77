"""Pack token sequences of unequal length into as few sequences of a fixed size as possible.

The plan is made from the histogram of lengths alone, so it takes the same time and space for
any number of documents. Patterns of a few lengths that fill a sequence are enumerated;
non-negative least squares tells how often each should repeat to use up the histogram.
The rounded patterns are filled with actual lengths, and what is left over is packed by best fit.
Tasks then look up the place of each piece in the plan by its number in the order of lengths.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from marginalia.llm.token_files import word_ids
from marginalia.operators.numbering import number_sorted
from marginalia.session import materialize

#: Lengths are rounded up to so many steps for the patterns, which have at most so many lengths.
STEPS, IN_PATTERN = 128, 3


def fill_patterns(steps: int, most: int) -> list[tuple[int, ...]]:
    """All ways to make ``steps`` of at most ``most`` whole numbers, each in descending order."""

    def ways(rest, limit, left):
        if not rest:
            yield ()
        elif left:
            for first in range(min(rest, limit), (rest - 1) // left, -1):
                yield from ((first, *more) for more in ways(rest - first, first, left - 1))

    return list(ways(steps, steps, most))


def least_squares(columns: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The non-negative x for which ``columns @ x`` is closest to ``wanted``, by the method of active sets.

    At most as many elements as there are rows are positive.
    """
    x, active = np.zeros(columns.shape[1]), np.zeros(columns.shape[1], bool)
    for _ in range(3 * len(wanted)):
        slope = columns.T @ (wanted - columns @ x)
        slope[active] = -np.inf
        best = int(slope.argmax())
        if slope[best] <= 1e-7 * max(1.0, wanted.max()):
            break
        active[best] = True
        while True:
            chosen = np.flatnonzero(active)
            fit = np.linalg.lstsq(columns[:, chosen], wanted, rcond=None)[0]
            if (fit > 0).all():
                break
            # Go towards the fit until the first element is zero, and leave that one out.
            low = fit <= 0
            now = x[chosen]
            share = (now[low] / np.maximum(now[low] - fit[low], 1e-300)).min()
            x[chosen] = now + share * (fit - now)
            gone = chosen[low & (x[chosen] <= 1e-9)]
            if not len(gone):
                gone = chosen[low][:1]
            x[gone], active[gone] = 0, False
            if not active.any():
                return x
        x[:] = 0
        x[chosen] = fit
    return x


class Plan:
    """Where the pieces of each length go: runs of pieces of one length that fill a run of sequences alike."""

    def __init__(self, histogram: dict[int, int], size: int):
        self.size, self.sequences = size, 0
        self.left = Counter({length: n for length, n in histogram.items() if n})
        self.lengths = sorted(self.left)  # those of which pieces are left
        self.next_piece = dict(zip(sorted(histogram), np.cumsum([0, *(histogram[x] for x in sorted(histogram))]).tolist()))
        self.runs: list[tuple[int, int, int, int, int]] = []  # first piece, first sequence, pieces in each, offset, length
        self.open: list[tuple[int, int, int]] = []  # space left, first sequence, number of sequences; ascending
        self._fill_patterns()
        self._fit_rest()
        self.runs.sort()

    def _put(self, length: int, each: int, sequences: int, first: int, space: int) -> int:
        """Put ``each`` pieces into each of the sequences from ``first`` on, which have ``space`` left; returns the space after it."""
        self.runs.append((self.next_piece[length], first, each, self.size - space, length))
        self.next_piece[length] += each * sequences
        self.left[length] -= each * sequences
        if not self.left[length]:
            del self.lengths[bisect_left(self.lengths, length)]
        return space - each * length

    def _longest(self, limit: int) -> int:
        """The greatest length up to ``limit`` of which pieces are left, or 0."""
        at = bisect_left(self.lengths, limit + 1)
        return self.lengths[at - 1] if at else 0

    def _fill_patterns(self) -> None:
        step = -(-self.size // STEPS)
        steps = self.size // step
        patterns = fill_patterns(steps, IN_PATTERN)
        columns = np.zeros((steps + 1, len(patterns)))
        for place in range(IN_PATTERN):
            rows = [pattern[place] if place < len(pattern) else 0 for pattern in patterns]
            np.add.at(columns, (rows, np.arange(len(patterns))), 1)
        wanted = np.zeros(steps + 1)
        for length, n in self.left.items():
            wanted[min(-(-length // step), steps)] += n
        repeats = np.rint(least_squares(columns[1:], wanted[1:])).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable"):
            while repeats[i] > 0:
                lengths, space = [], self.size
                for place, part in enumerate(patterns[i]):
                    # The last one may use what rounding has left.
                    length = self._longest(min(part * step, space) if place < len(patterns[i]) - 1 else space)
                    if length <= (part - 1) * step:
                        break
                    lengths.append(length)
                    space -= length
                times = Counter(lengths)
                n = min([int(repeats[i]), *(self.left[length] // k for length, k in times.items())])
                if len(lengths) < len(patterns[i]) or not n:
                    break
                space = self.size
                for length, each in times.items():
                    space = self._put(length, each, n, self.sequences, space)
                self._keep_open(space, self.sequences, n)
                self.sequences += n
                repeats[i] -= n

    def _keep_open(self, space: int, first: int, n: int) -> None:
        if space and n:
            insort(self.open, (space, first, n))

    def _fit_rest(self) -> None:
        """Longest first, put each piece where the least space is left after it."""
        while self.lengths:
            length = self.lengths[-1]
            at = bisect_left(self.open, (length,))
            if at < len(self.open):
                space, first, n = self.open.pop(at)
            else:
                space, first, n = self.size, self.sequences, -(-self.left[length] // (self.size // length))
                self.sequences += n
            each = min(space // length, self.left[length])
            used = min(n, self.left[length] // each)
            self._keep_open(self._put(length, each, used, first, space), first, used)
            self._keep_open(space, first + used, n - used)


def cut_pieces(documents: DataFrame, tokenizer_file: str | Path, end_id: int, size: int, describe=None, kind: str = "ids array<bigint>") -> DataFrame:
    """doc_id, piece, start, length and the ids of each piece of at most ``size`` ids.

    Every document ends with ``end_id``; a null text has no other id. Only documents that are longer
    than ``size`` are cut. ``describe`` may map a piece's ids (a numpy array) to another value than
    their list; ``kind`` is then that column's name and type. Repeated rows are packed each.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    end = np.array([end_id], "<u4").tobytes()
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = StructType.fromDDL(f"doc_id bigint, piece int, start bigint, length bigint, {kind}")
    arrow = to_arrow_schema(schema)

    def run(batches):
        words = word_ids(tokenizer.value)
        for batch in batches:
            found = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), words.encode(batch.column("text").to_pylist()), strict=True):
                ids = np.frombuffer(ids + end, "<u4")
                for piece, start in enumerate(range(0, len(ids), size)):
                    part = ids[start : start + size]
                    found.append((doc, piece, start, len(part), describe(part) if describe else part))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*found, strict=True), arrow, strict=True)], schema=arrow)

    return rows.mapInArrow(run, schema)


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` with the sequence of at most ``size`` ids that each goes to, and its offset there.

    ``pieces`` needs doc_id, piece and length (1 to ``size``); columns sequence_id and offset are replaced.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")  # a sort reads its rows twice
    pieces = number_sorted(pieces, out="_number", order_by=["length", "doc_id", "piece"], start=0)
    histogram = dict(pieces.groupBy("length").count().collect())  # one row for each length up to size
    runs = Plan(histogram, size).runs
    plan = pieces.sparkSession.sparkContext.broadcast(np.array(runs, np.int64).reshape(-1, 5).T)  # a few runs for each length
    kept = [name for name in pieces.columns if name != "_number"]

    def run(batches):
        starts, sequence, each, offset, length = plan.value
        for batch in batches:
            number = batch.column("_number").to_numpy()
            at = np.searchsorted(starts, number, side="right") - 1
            row, place = np.divmod(number - starts[at], each[at])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(sequence[at] + row), pa.array(offset[at] + place * length[at])], names=[*kept, "sequence_id", "offset"]
            )

    added = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return pieces.mapInArrow(run, StructType([*(pieces.schema[name] for name in kept), *added]))


def join_pieces(packed: DataFrame) -> DataFrame:
    """sequence_id and ids of each whole sequence, from packed pieces with their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda part: part["ids"])).alias("ids"))
