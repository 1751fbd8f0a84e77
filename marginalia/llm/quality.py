"""Score the quality of documents with kernel ridge regression on statistics of their texts.

Random Fourier features approximate a Gaussian kernel, so the regression is linear in
them: each task sums the normal equations of its labelled rows, and the sums are small.
Isotonic regression then turns the raw scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginalia.llm.columns import add_column
from marginalia.session import materialize

#: Labelled documents to learn from, at most; of more, a sample by hash is taken.
MOST_LABELLED = 200_000
FEATURES = 256
RIDGE = 1e-3
#: Points of the calibration curve.
BINS = 200

_BYTES = np.arange(256)
# Classes of bytes whose shares describe a text: letters, capitals, digits, white space, line feeds, sentence marks, other ASCII marks, non-ASCII.
CLASSES = np.stack([
    np.isin(_BYTES, np.frombuffer(chars, np.uint8))
    for chars in (
        bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b" \t\r", b"\n", b".,;:?!'\"-()", b"#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256)),
    )
]).astype(np.float64)


def text_statistics(text: str | None) -> np.ndarray:
    """Length, shares of byte classes, and shape of words, lines and their repetition; zeros for an empty text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    if not raw:
        return np.zeros(len(CLASSES) + 8)
    words, lines = raw.split(), raw.split(b"\n")
    lengths = np.fromiter(map(len, words), np.float64, len(words)) if words else np.zeros(1)
    n = max(1, len(words))
    return np.concatenate([
        CLASSES @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / len(raw),
        [
            np.log1p(len(raw)), np.log1p(lengths.mean()), np.log1p(lengths.std()), len(set(words)) / n,
            sum(w[-1:] in b".?!" for w in words) / n, sum(w in (b"|", b"-", b"*") for w in words) / n,
            len(set(lines)) / len(lines), np.log1p(n / len(lines)),
        ],
    ])


def with_statistics(documents: DataFrame, into: str = "statistics") -> DataFrame:
    return add_column(documents, into, "array<double>", lambda: lambda batch: [text_statistics(t.as_py()) for t in batch.column("text")])


@dataclass
class QualityModel:
    """Maps statistics of texts to scores from 0 to 1."""

    mean: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    points: np.ndarray
    chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -8, 8)
        return np.hstack([np.cos(scaled @ self.waves + self.shift) * np.sqrt(2 / len(self.shift)), np.ones((len(scaled), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), self.points, self.chances), 0, 1)


def _statistics_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values``: neighbours out of order are pooled."""
    pools: list[list[float]] = []  # mean, weight, length
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            b, a = pools.pop(), pools[-1]
            a[0] = (a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1])
            a[1] += b[1]
            a[2] += b[2]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit_quality(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """Learn from ``labelled``: statistics and label (0 or 1). Rows with a null label are left out.

    Without any rows, or with one class only, the scores are that class's share (0.5 for none).
    """
    rows = labelled.where(F.col("label").isNotNull()).select("statistics", F.col("label").cast("double").alias("label"))
    count = rows.count()
    if count > MOST_LABELLED:
        part = int(1_000_000 * MOST_LABELLED / count)
        rows = rows.where(F.pmod(F.xxhash64("statistics"), F.lit(1_000_000)) < part)
    rows = rows.coalesce(16).transform(materialize)
    n = len(CLASSES) + 8
    sizes = rows.select(*(F.struct(F.avg(x).alias("m"), F.stddev_pop(x).alias("s")) for x in (F.col("statistics")[i] for i in range(n)))).first()
    random = np.random.default_rng(seed)
    model = QualityModel(
        np.array([x["m"] or 0.0 for x in sizes]), np.maximum([x["s"] or 0.0 for x in sizes], 1e-3),
        random.normal(size=(n, FEATURES)) / np.sqrt(n), random.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]),
    )

    def equations(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x, y = model.features(_statistics_of(batch)), batch.column("label").to_numpy()
            total += np.hstack([x.T @ x, (x.T @ y)[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

    total = sum(np.frombuffer(r[0]).reshape(FEATURES + 1, -1) for r in rows.mapInArrow(equations, "sums binary").toLocalIterator())
    if not np.any(total):
        return model
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * total[-1, -2] * np.eye(FEATURES + 1) / FEATURES, total[:, -1])

    raw = add_column(rows, "raw", "double", lambda: lambda batch: model.raw(_statistics_of(batch))).select("raw", "label").transform(materialize)
    edges = np.unique(raw.approxQuantile("raw", [i / BINS for i in range(1, BINS)], 1 / (4 * BINS)))
    bin_ = F.size(F.filter(F.lit(edges.tolist()), lambda e: e <= F.col("raw")))
    curve = sorted(raw.groupBy(bin_.alias("bin")).agg(F.avg("raw"), F.avg("label"), F.count("*")).collect())
    _, points, shares, weights = map(np.array, zip(*curve, strict=True))
    model.points, model.chances = points, isotonic(shares, weights.astype(float))
    # A slight slope keeps documents apart within a pool and beyond the ends.
    model.points = np.concatenate([[points[0] - 1], model.points, [points[-1] + 1]])
    model.chances = np.concatenate([model.chances[:1], model.chances, model.chances[-1:]]) * 0.998 + 0.002 * np.linspace(0, 1, len(model.points))
    return model


def score_quality(documents: DataFrame, labels: DataFrame, learn: Column | None = None) -> DataFrame:
    """``documents`` with ``score``: how likely a document's label is 1, from its text alone.

    ``labels`` has doc_id and label; ``learn`` says by doc_id which of them to learn from.
    Null and empty texts are scored as texts without any characters.
    """
    usable = labels if learn is None else labels.where(learn)
    described = with_statistics(documents.select("doc_id", "text")).select("doc_id", "statistics")
    model = documents.sparkSession.sparkContext.broadcast(fit_quality(described.join(usable, "doc_id")))

    def start():
        def values(batch):
            return model.value.score(np.stack([text_statistics(t.as_py()) for t in batch.column("text")])) if batch.num_rows else []

        return values

    return add_column(documents, "score", "double", start)
