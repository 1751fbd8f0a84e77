"""Group near-duplicate documents: order MinHash finds candidates, a banded alignment verifies them.

A document is its sequence of five-word shingles, each labelled with its occurrence. A
sketch keeps a few shingles with the least hash values in the order of the text, so two
documents share sketches if they share shingles in the same order. Documents with a
sketch in common are compared to leaders of that bucket first; those that are still in
different groups then are compared wherever their rarest shingles allow a link.
"""

from __future__ import annotations

import math
import zlib
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginalia.llm.columns import MOST_SENT, join_texts
from marginalia.llm.words import words_of
from marginalia.operators.components import star_components
from marginalia.session import LEAST_FILES, materialize

SHINGLE = 5
SIMILARITY = 0.8
#: Sketches of a document, and shingles in each. At a similarity of 0.8 about one pair in 100,000 has none in common.
SKETCHES = 16
IN_SKETCH = 3
#: Pairs that one task compares, about.
PAIRS_IN_TASK = 20_000
#: Sizes of documents up to this factor apart meet in one class.
SIZE_STEP = 1.04

_SEEDS = np.random.default_rng(11).integers(1, 2**63, SKETCHES, dtype=np.uint64)[:, None]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(words: list[bytes]) -> np.ndarray:
    """Hashes of each five words in a row; of all words, if there are fewer."""
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    n = min(SHINGLE, len(codes))
    out = np.full(max(0, len(codes) - n + 1) if n else 0, n, np.uint64)
    for i in range(n):
        out = _mix(out + codes[i : i + len(out)])
    return out


def sketch(of: np.ndarray) -> np.ndarray:
    """The order-MinHash sketches of a sequence of shingles; none for an empty one."""
    if not len(of):
        return np.empty(0, np.int64)
    order = np.argsort(of, kind="stable")
    sorted_ = of[order]
    occurrence = np.empty(len(of), np.uint64)
    occurrence[order] = np.arange(len(of)) - np.searchsorted(sorted_, sorted_)
    labelled = _mix(of + occurrence * np.uint64(0x9E3779B97F4A7C15))
    keys = (labelled ^ _SEEDS) * np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(32)
    n = min(IN_SKETCH, len(of))
    least = np.sort(np.argpartition(keys, n - 1, axis=1)[:, :n], axis=1)
    out = _SEEDS[:, 0].copy()
    for i in range(n):
        out = _mix(out + labelled[least[:, i]])
    return out.view(np.int64)


def aligned(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Shingles that the best alignment of ``a`` and ``b`` matches, no pair further apart than ``band`` places.

    Bit i of ``row`` is 0 where matching one more element of ``a`` raises the count; the
    window of bits moves along the diagonal.
    """
    places: dict[int, list[int]] = {}
    for i, x in enumerate(a.tolist()):
        places.setdefault(x, []).append(i)
    width = 2 * band + 1
    full = row = (1 << width) - 1
    done = 0
    for j, x in enumerate(b.tolist()):
        if j:
            done += not row & 1
            row = row >> 1 | 1 << (width - 1)
        if found := places.get(x):
            low = j - band
            hits = 0
            for i in found:
                if 0 <= i - low < width:
                    hits |= 1 << (i - low)
            hits &= row
            row = (row + hits | row - hits) & full
    return done + width - row.bit_count()


def similar(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> bool:
    """Whether aligned shingles make up at least ``least`` of all shingles of both."""
    need = int(np.ceil(least / (1 + least) * (len(a) + len(b)) - 1e-9))
    short = min(len(a), len(b))
    if short < need or not need:
        return False
    band = max(len(a), len(b)) - need
    differ = np.flatnonzero(a[:short] != b[:short])
    front = differ[0] if len(differ) else short
    a, b = a[front:], b[front:]
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[len(a) - short :][::-1] != b[len(b) - short :][::-1])
    back = differ[0] if len(differ) else short
    a, b, need = a[: len(a) - back], b[: len(b) - back], need - front - back
    if need <= 0:
        return True
    return bool(np.isin(a, b).sum() >= need) and aligned(a, b, band) >= need


def _describe(documents: DataFrame) -> DataFrame:
    """doc_id, content (a hash of the words, or of the text if it has none), sketches."""

    def run(batches):
        for batch in batches:
            content, sketches = [], []
            for text in batch.column("text"):
                text = text.as_py()
                words = words_of(text)
                content.append(xxhash.xxh3_128_digest(b" ".join(words) if words else b"\0" + text.encode("utf-8", "surrogatepass")))
                sketches.append(sketch(shingles(words)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(content, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))], names=["doc_id", "content", "sketches"])

    return documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, content binary, sketches array<bigint>"
    )


def _with_shingles(documents: DataFrame, wanted: DataFrame, rows: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            found = [shingles(words_of(t.as_py())).astype(np.uint32).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(found, pa.binary())], names=["doc", "shingles"])

    return join_texts(documents.select(F.col("doc_id").cast("bigint").alias("doc"), "text"), wanted, "doc", rows=rows).select("doc", "text").mapInArrow(run, "doc bigint, shingles binary")


def _compared(pairs: DataFrame, shingled: DataFrame) -> DataFrame:
    """The pairs (doc, leader) and whether they are similar. ``pairs`` is a written table."""
    n = pairs.count()

    def run(batches):
        for batch in batches:
            same = [similar(*(np.frombuffer(x.as_py(), np.uint32) for x in row)) for row in zip(batch.column("of_doc"), batch.column("of_leader"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("leader"), pa.array(same, pa.bool_())], names=["doc", "leader", "same"])

    return (
        shingled.withColumnRenamed("shingles", "of_doc").join(F.broadcast(pairs) if n <= MOST_SENT else pairs, "doc")
        .join(shingled.select(F.col("doc").alias("leader"), F.col("shingles").alias("of_leader")), "leader")
        .select("doc", "leader", "of_doc", "of_leader")
        .coalesce(LEAST_FILES + n // PAIRS_IN_TASK)
        .mapInArrow(run, "doc bigint, leader bigint, same boolean")
        .transform(materialize)
    )


def _labelled(shingled: DataFrame) -> DataFrame:
    """doc, group, size and every shingle with its occurrence in the document, one in each row."""

    def run(batches):
        for batch in batches:
            out = []
            for x in batch.column("shingles"):
                of = np.frombuffer(x.as_py(), np.uint32)
                order = np.argsort(of, kind="stable")
                sorted_ = of[order].astype(np.int64)
                out.append(sorted_ << 31 | np.arange(len(of)) - np.searchsorted(sorted_, sorted_))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("group"), pa.array(map(len, out), pa.int32()), pa.array(out, pa.list_(pa.int64()))], names=["doc", "group", "size", "shingles"]
            )

    return shingled.select("doc", "group", "shingles").mapInArrow(run, "doc bigint, group bigint, size int, shingles array<bigint>").select(
        "doc", "group", "size", F.explode("shingles").alias("shingle")
    )


def _possible_links(members: DataFrame, shingled: DataFrame) -> DataFrame:
    """doc, leader: all pairs from different groups that can be similar, among documents in buckets of several groups.

    Shingles are put in one order for all documents: those of a single group, then from rare to
    common. Where the first shingle that two documents share comes too late in either, too few are
    left for a link. How many a link needs grows with both sizes, so documents meet by shingle and by the
    size of the shorter one: it needs nearly nine tenths of its own shingles, and the longer one enters each
    size only with shingles early enough for it. What many texts quote then joins none that differ elsewhere.
    """
    mixed = members.groupBy("key").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b").select("key")
    left = members.join(mixed, "key").select("doc", "group").distinct()
    labelled = _labelled(shingled.join(left, "doc")).transform(materialize)
    shared = labelled.groupBy("shingle").agg(F.count("*").alias("n"), F.min("group").alias("a"), F.max("group").alias("b")).where("a != b").select("shingle", "n")
    ordered = labelled.join(shared, "shingle").groupBy("doc", "group", "size").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    # ``rest``: the shingles from this one on.
    first = (
        ordered.where(F.size("shared") >= SIMILARITY * F.col("size") - 1e-9)
        .select("doc", "group", "size", F.size("shared").alias("n_shared"), F.posexplode("shared").alias("at", "x"))
        .select("doc", "group", "size", "x.shingle", (F.col("n_shared") - F.col("at")).alias("rest"))
        .where(F.col("rest") >= SIMILARITY * F.col("size") - 1e-9)
        .transform(materialize)
    )

    def needed(size, other):
        return SIMILARITY / (1 + SIMILARITY) * (size + other) * (1 - 1e-9)

    def size_class(size):
        return F.floor(F.log(size) / math.log(SIZE_STEP)).cast("int")

    size = F.col("size")
    shorter = first.where(F.col("rest") >= needed(size, size)).withColumn("class", size_class(size))
    classes = F.sequence(size_class(F.ceil(SIMILARITY * size * (1 - 1e-9))), size_class(size))
    longer = first.withColumn("class", F.explode(classes)).where(F.col("rest") >= needed(size, F.pow(F.lit(SIZE_STEP), "class")))
    longer = longer.select("shingle", "class", F.col("group").alias("other"), F.col("doc").alias("leader"), F.col("size").alias("other_size"), F.col("rest").alias("other_rest"))
    # Groups are paired before their documents, so a large group costs nothing within itself.
    groups = shorter.groupBy("shingle", "class", "group").agg(F.min("size").alias("least_size"), F.max("rest").alias("most_rest"))
    others = longer.groupBy("shingle", "class", "other").agg(
        F.min("other_size").alias("least_other"), F.max("other_size").alias("most_other"), F.max("other_rest").alias("most_other_rest")
    )
    paired = groups.join(others, ["shingle", "class"]).where(
        (F.col("group") != F.col("other")) & (F.col("least_size") <= F.col("most_other"))
        & (F.least("most_rest", "most_other_rest") >= needed(F.col("least_size"), F.greatest("least_size", "least_other")))
    )
    met = paired.join(shorter, ["shingle", "class", "group"]).where(
        (size <= F.col("most_other")) & (F.least("rest", "most_other_rest") >= needed(size, F.greatest("size", "least_other")))
    )
    met = met.join(longer, ["shingle", "class", "other"]).where(
        (size <= F.col("other_size")) & (F.least("rest", "other_rest") >= needed(size, F.col("other_size")))
    )
    return met.select(F.least("doc", "leader").alias("doc"), F.greatest("doc", "leader").alias("leader")).distinct()


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """doc_id, group_id, n_documents: of each document the group it is in, named by its smallest doc_id.

    Documents are linked if their words are equal, or if an alignment matches at least 0.8
    of their shingles; groups are what such links connect. Texts without words only equal
    the same text; a null text stands alone. Rows without a doc_id are left out.

    In every round each bucket has two leaders, the document with most company in its buckets
    and another one each time, and only documents outside a leader's group are compared to it.
    A bucket is done when all of it is one group. When a round finds no link, the documents of
    all other buckets are compared wherever a link is still possible.
    """
    described = _describe(documents).transform(materialize)
    n = described.count()
    texts = described.groupBy("content").agg(F.min("doc_id").alias("doc"), F.first("sketches").alias("sketches")).transform(materialize, rows=SKETCHES * n)
    entries = texts.select("doc", F.explode("sketches").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    entries = entries.join(shared, "key").transform(materialize, rows=SKETCHES * n)
    # An original is in more buckets with its copies than they are with one another.
    company = entries.groupBy("doc").agg(F.sum("n").alias("company"))
    entries = entries.select("doc", "key").join(company, "doc").transform(materialize, rows=SKETCHES * n)
    shingled = _with_shingles(documents, company.select("doc"), n).transform(materialize)

    groups = tried = None
    members = entries.withColumn("group", F.col("doc"))
    for turn in count():
        first, other = F.struct(F.col("doc").alias("leader"), F.col("group").alias("of")), F.xxhash64("doc", "key", F.lit(turn))
        leaders = members.groupBy("key").agg(
            F.array(F.min_by(first, F.struct(-F.col("company"), "doc")), F.min_by(first, other)).alias("leaders"), F.min("group").alias("a"), F.max("group").alias("b")
        ).where("a != b").select("key", "leaders")
        pairs = members.join(leaders, "key").select("doc", "group", F.explode("leaders").alias("l")).where("group != l.of").select("doc", "l.leader").distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["doc", "leader"], "left_anti")
        compared = _compared(materialize(pairs, rows=SKETCHES * n), shingled)
        links = compared.where("same").select(F.col("doc").alias("src"), F.col("leader").alias("dst"))
        n_links = links.count()
        if last := not n_links:
            links = _compared(materialize(_possible_links(members, shingled)), shingled).where("same").select(F.col("doc").alias("src"), F.col("leader").alias("dst"))
            if not (n_links := links.count()):
                break
        tried = compared.drop("same") if tried is None else tried.unionByName(compared.drop("same"))
        # What earlier links connect is known by one link from each document to its group.
        known = links if groups is None else links.unionByName(groups.select(F.col("doc").alias("src"), F.col("group").alias("dst")))
        groups = star_components(known, n_links + n).select(F.col("node").alias("doc"), F.col("component").alias("group"))
        if last:
            break
        members = entries.join(groups, "doc", "left").withColumn("group", F.coalesce("group", "doc")).transform(materialize, rows=SKETCHES * n)

    named = texts.select("content", "doc")
    if groups is not None:
        named = named.join(groups, "doc", "left").select("content", F.coalesce("group", "doc").alias("doc"))
    named = described.select("doc_id", "content").join(named, "content").select("doc_id", F.col("doc").alias("group_id")).transform(materialize, rows=n)
    sizes = named.groupBy("group_id").agg(F.count("*").alias("n_documents"))
    alone = documents.where("text is null and doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"))
    return named.join(sizes, "group_id").select("doc_id", "group_id", "n_documents").unionByName(
        alone.select("doc_id", F.col("doc_id").alias("group_id"), F.lit(1).cast("bigint").alias("n_documents"))
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` without those that a document with a smaller doc_id stands for. Rows without a doc_id stay."""
    gone = near_duplicate_groups(documents).where("doc_id != group_id").select("doc_id")
    return join_texts(documents, gone, "doc_id", "left_anti").select(*documents.columns)
