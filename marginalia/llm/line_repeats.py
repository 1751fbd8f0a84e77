"""Remove lines that repeat an earlier line of the corpus, exactly or but for one word.

Lines are compared by their words. For lines that differ in one word, every line is
known under its deletion variants: the line without its first word, without its second,
and so on. Two lines are one replaced word apart if they share a variant with the word
missing at the same place, and one inserted word apart if a variant of one is the other.
One edit touches only one quarter of a line, so a line emits variants only where another
line has the same words but for that quarter.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginalia.llm.columns import add_column, join_texts
from marginalia.llm.words import words_of
from marginalia.session import materialize

#: Lines with fewer words that are also shorter always stay: single words recur by chance. Length is in bytes
#: of UTF-8, as a line without spaces says more in each character if it is Chinese than if it is English.
LEAST_WORDS, LEAST_BYTES = 3, 20
#: Lines from this length on also count as repeats if they differ in one word.
LEAST_WORDS_NEAR = 10
#: Parts of a line, one of which holds the edit.
PARTS = 4

ORDER = "struct<doc_id:bigint,line_no:int>"


def _hash(words: list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(words)) - (1 << 63)


def counted_words(line: str) -> list[bytes]:
    """The words of a line that counts, or its text if it has none; nothing for a short line."""
    words = words_of(line) or [line.strip().encode("utf-8", "surrogatepass")]
    return words if len(words) >= LEAST_WORDS or len(b" ".join(words)) >= LEAST_BYTES else []


def frames(words: list[bytes]) -> list[tuple[int, int, int]]:
    """For each part of a line: the hash of all words but that part's, and where the part begins and ends; none for short lines.

    All parts but the open one have the same length, so two lines one edit apart have a
    frame in common. A line that just reaches the next length also has the frames of the
    shorter one, which a line with one word less has.
    """
    n = len(words)
    if n < LEAST_WORDS_NEAR:
        return []
    out = []
    for size in {n // PARTS, (n - 1) // PARTS}:
        for i in range(PARTS):
            start, stop = i * size, n - (PARTS - 1 - i) * size
            out.append((_hash([b"%d %d" % (size, i), *words[:start], *words[stop:]]), start, stop))
    return out


def line_table(documents: DataFrame) -> DataFrame:
    """doc_id, line_no, hash and frames (see ``frames``) of all lines that count."""

    def run(batches):
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                for i, line in enumerate((text.as_py() or "").split("\n")):
                    if words := counted_words(line):
                        rows.append((doc, i, _hash(words), [x[0] for x in frames(words)]))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "line_no", "hash", "frames"])

    return documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text").mapInArrow(run, "doc_id bigint, line_no int, hash bigint, frames array<bigint>")


def _with_possible_partner(first: DataFrame) -> DataFrame:
    """at and frame of the distinct lines that share a frame with a different line."""
    framed = first.select("at", F.explode("frames").alias("frame"))
    shared = framed.groupBy("frame").count().where("count > 1").select("frame")  # a line has a frame once only
    return framed.join(materialize(shared), "frame").select("at", "frame")


def _variants(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The lines of ``wanted`` with their words and the deletion variants in their shared frames: hash, at, words, cuts (place, key)."""
    lines = wanted.groupBy(F.col("at.doc_id").alias("doc_id")).agg(F.collect_list(F.struct("at.line_no", "frame")).alias("shared"))
    at, cuts = pa.struct([("doc_id", pa.int64()), ("line_no", pa.int32())]), pa.list_(pa.struct([("place", pa.int32()), ("key", pa.int64())]))
    schema = pa.schema([("hash", pa.int64()), ("at", at), ("words", pa.string()), ("cuts", cuts)])

    def run(batches):
        for batch in batches:
            for doc, text, shared in zip(*(batch.column(c) for c in ("doc_id", "text", "shared")), strict=True):
                all_lines, rows, of_line = text.as_py().split("\n"), [], {}
                for x in shared.as_py():
                    of_line.setdefault(x["line_no"], set()).add(x["frame"])
                for i, keys in of_line.items():
                    words = words_of(all_lines[i]) if i < len(all_lines) else []
                    places = sorted({j for key, start, stop in frames(words) if key in keys for j in range(start, stop)})
                    if not places:  # the line is in another text with this doc_id
                        continue
                    rows.append({
                        "hash": _hash(words), "at": {"doc_id": doc.as_py(), "line_no": i}, "words": b" ".join(words).decode("utf-8", "replace"),
                        "cuts": [{"place": j, "key": _hash(words[:j] + words[j + 1 :])} for j in places],
                    })
                yield pa.RecordBatch.from_pylist(rows, schema)

    return join_texts(documents.select("doc_id", "text"), lines, "doc_id", lists="shared").select("doc_id", "text", "shared").mapInArrow(
        run, f"hash bigint, at {ORDER}, words string, cuts array<struct<place:int,key:bigint>>"
    )


def one_edit_apart(a, b):
    """Whether two lines of words differ by one replaced, missing or added word."""
    a, b = F.split(a, " "), F.split(b, " ")
    shorter = F.least(F.size(a), F.size(b))
    places = F.sequence(F.lit(1), shorter)
    # Equal words at the front, then at the back; one edit leaves room for at most one word between them.
    front = F.coalesce(F.array_min(F.filter(places, lambda i: F.element_at(a, i) != F.element_at(b, i))) - 1, shorter)
    back = F.coalesce(F.array_min(F.filter(places, lambda i: F.element_at(a, -i) != F.element_at(b, -i))) - 1, shorter)
    return (F.greatest(F.size(a), F.size(b)) - front - back <= 1) & (F.abs(F.size(a) - F.size(b)) <= 1)


def _near_repeats(documents: DataFrame, first: DataFrame) -> DataFrame:
    """hash of each distinct line that has an earlier line one word apart."""
    lines = _variants(documents, _with_possible_partner(first)).transform(materialize)
    cut = lines.select("hash", "at", F.inline("cuts"))
    # Lines with one word replaced: the earliest that lacks a word at the same place.
    earliest = cut.groupBy("key", "place").agg(F.min(F.struct("at", "hash")).alias("other"), F.count("*").alias("n")).where("n > 1").drop("n")
    replaced = cut.join(materialize(earliest), ["key", "place"]).select("hash", "at", "other")
    # Lines with one word more than another one; the later of both goes.
    other = F.struct(F.col("at"), F.col("hash"))
    longer = cut.select("key", other.alias("long")).join(lines.select(F.col("hash").alias("key"), other.alias("short")), "key")
    added = longer.select(F.greatest("long", "short").alias("late"), F.least("long", "short").alias("other")).select("late.hash", "late.at", "other")
    found = replaced.unionByName(added).where("other.at < at").select("hash", F.col("other.hash").alias("other")).distinct()
    words = lines.select("hash", "words")
    return (
        found.join(words, "hash")
        .join(words.select(F.col("hash").alias("other"), F.col("words").alias("other_words")), "other")
        .where(one_edit_apart("words", "other_words"))
        .select("hash")
        .distinct()
    )


def repeated_lines(documents: DataFrame) -> DataFrame:
    """doc_id, line_nos: the lines (from 0) that repeat an earlier one.

    A line goes if an earlier line, by doc_id and then by place, has the same words, or
    from LEAST_WORDS_NEAR words on all but one; it goes even if the earlier one goes too.
    Lines of under LEAST_WORDS words and LEAST_BYTES bytes are no repeats. Null texts have no lines, and rows
    without a doc_id take no part. Texts that share a doc_id count as one document: a place in
    them stays if the line there is the first of its kind in any of them, so repeated rows stay alike.
    """
    lines = line_table(documents).transform(materialize)
    at = F.struct("doc_id", "line_no")
    first = lines.groupBy("hash").agg(F.min(at).alias("at"), F.first("frames").alias("frames")).transform(materialize)
    near = _near_repeats(documents, first).withColumn("near", F.lit(True)).transform(materialize)
    kept = first.select("hash", "at").join(near, "hash", "left").where("near is null").select("at", F.lit(True).alias("kept"))
    of_document = lines.groupBy("doc_id").agg(F.collect_list("line_no").alias("counted"))
    kept = kept.groupBy("at.doc_id").agg(F.collect_list("at.line_no").alias("kept"))
    repeats = F.array_sort(F.array_except("counted", F.coalesce("kept", F.array().cast("array<int>"))))
    return of_document.join(kept, "doc_id", "left").select("doc_id", repeats.alias("line_nos")).where(F.size("line_nos") > 0)


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with ``text`` without repeated lines, and ``n_removed``; all other lines, columns and rows stay."""
    repeats = repeated_lines(documents).withColumnRenamed("line_nos", "_lines")

    def start():
        def values(batch):
            out = []
            for text, lines in zip(batch.column("text"), batch.column("_lines"), strict=True):
                text, gone = text.as_py(), set(lines.as_py() or ())
                if gone:
                    text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone or not counted_words(x))
                out.append(text)
            return out

        return values

    joined = join_texts(documents.drop("n_removed"), repeats, "doc_id", "left", lists="_lines")
    columns = [c if c != "text" else F.col("_cut").alias("text") for c in documents.drop("n_removed").columns]
    return add_column(joined, "_cut", "string", start).select(*columns, F.coalesce(F.size("_lines"), F.lit(0)).alias("n_removed"))
