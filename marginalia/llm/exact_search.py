"""Exact nearest vectors by inner product, from an index read in the order of impact.

Components become whole numbers. Each block of vectors is indexed as posting segments:
for each component its vectors with their weights, grouped by the size of the weight, the
largest first. A search adds up the scores segment by segment. What is still unread of a
vector can add at most the product of its length and the query's, so vectors that can't
reach the best scores drop out for good; those that might are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bounds of the segments, as shares of the largest weight of a block.
IMPACTS = (0.5, 0.3, 0.15, 0.0)
#: Queries searched at once; more queries take more passes over the vectors.
QUERIES_IN_PASS = 8192
BLOCK = 4096


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """id and whole-number components; without vectors that are null or hold nulls or non-finite numbers."""
    x = F.col(vector_column)
    usable = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.where(usable).select(
        F.col(id_column).cast("bigint").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector")
    )


class ImpactIndex:
    """Posting segments of a block of vectors, in descending order of quantised impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)
        size, most = np.abs(self.vectors), np.abs(self.vectors).max(initial=0)
        self.segments, above = [], np.inf
        rest = (self.vectors**2).sum(axis=1)
        for share in IMPACTS:
            postings = np.where((size < above) & (size >= share * most), self.vectors, 0)
            rest = np.maximum(rest - (postings**2).sum(axis=1), 0)
            self.segments.append((postings, np.sqrt(rest)))
            above = share * most

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, ...]:
        """Rows (query's position, vector's id, score) that may be among the k best; ``least``: scores that k others already have."""
        queries = queries.astype(np.float64)
        norm = np.sqrt((queries**2).sum(axis=1))
        scores = np.zeros((len(queries), len(self.ids)))
        for postings, rest in self.segments:
            scores += queries @ postings.T
            if len(self.ids) > k + 1:  # the k + 1 best lower bounds, as a query may find itself
                sure = scores - norm[:, None] * rest
                least = np.maximum(least, np.partition(sure, -k - 1, axis=1)[:, -k - 1])
            possible = scores + norm[:, None] * rest + 1e-6 * (1 + np.abs(scores)) >= least[:, None]
            if possible.sum() <= 4 * k * len(queries):  # proof that all others are out
                break
        q, v = np.nonzero(possible & (query_ids[:, None] != self.ids[None, :]))
        exact = np.einsum("ij,ij->i", queries[q], self.vectors[v])
        return q, self.ids[v], exact.astype(np.int64)


def best(q: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Of each query the k rows with the highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, q))
    q, ids, scores = q[order], ids[order], scores[order]
    first = np.searchsorted(q, q)
    keep = np.arange(len(q)) - first < k
    return q[keep], ids[keep], scores[keep]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            sizes = part.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            flat = part.column("vector").flatten().to_numpy(zero_copy_only=False)
            ids, starts = part.column("id").to_numpy(), np.cumsum(sizes) - sizes
            for size in np.unique(sizes):  # vectors of another length have no product
                rows = np.flatnonzero(sizes == size)
                yield ids[rows], flat[starts[rows, None] + np.arange(size)]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id, score: of each query the k other vectors with the highest inner products.

    Both tables have id and vector (whole numbers, from ``whole_vectors``). Ties go to the smaller
    id, a query never finds its own id, and one with fewer than k others gets all of them. Scores
    are exact below 2**53. Queries are sent out in blocks of a fixed size, so memory stays bounded.
    """
    context, found, block = vectors.sparkSession.sparkContext, None, []
    for row in queries.select("id", "vector").toLocalIterator():
        block.append((row[0], np.array(row[1], np.int64)))
        if len(block) == QUERIES_IN_PASS:
            part, block = _search(vectors, context.broadcast(block), k), []
            found = part if found is None else found.unionByName(part)
    if block or found is None:
        part = _search(vectors, context.broadcast(block), k)
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(vectors: DataFrame, queries, k: int) -> DataFrame:
    def run(batches):
        by_size: dict[int, list] = {}
        for id_, vector in queries.value:
            by_size.setdefault(len(vector), []).append((id_, vector))
        groups = {n: (np.array([i for i, _ in rows]), np.stack([v for _, v in rows])) for n, rows in by_size.items()}
        top = {n: (np.empty(0, np.int64),) * 3 for n in groups}
        for ids, block in _blocks(batches):
            n = block.shape[1]
            if n not in groups:
                continue
            query_ids, wanted = groups[n]
            q, _, scores = top[n]
            least, count = np.full(len(query_ids), -np.inf), np.bincount(q, minlength=len(query_ids))
            if len(q):
                np.minimum.at(lowest := np.full(len(query_ids), np.inf), q, scores)
                least = np.where(count >= k, lowest, -np.inf)
            index = ImpactIndex(ids, block)
            for at in range(0, len(query_ids), 256):
                new = index.search(query_ids[at : at + 256], wanted[at : at + 256], k, least[at : at + 256])
                top[n] = tuple(np.concatenate(x) for x in zip(top[n], (new[0] + at, *new[1:]), strict=True))
            top[n] = best(*top[n], k)
        for n, (q, ids, scores) in top.items():
            if len(q):
                yield pa.RecordBatch.from_arrays([pa.array(groups[n][0][q]), pa.array(ids), pa.array(scores)], names=["query_id", "vec_id", "score"])

    return vectors.select("id", "vector").mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
