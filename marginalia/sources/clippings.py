"""Framing of e-reader clippings files into records, from their line tables.

A file's text is its lines in ``line_no`` order joined by LF. Ten '=' end a
record wherever they occur, also inside a line, scanning left to right without
overlap. Each line is cut at its separators into fragments; a running total of
separators over the file tells which record each fragment belongs to, and the
fragments of a record are put back together with LF. The running total is a
two-level scan (see :mod:`marginalia.operators.numbering`), so a very large file
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginalia.operators import numbering
from marginalia.operators.numbering import dense_number, running_aggregate
from marginalia.session import materialize
from marginalia.sources.tables import Exports

# Ten '=' characters end a clippings record.
SEPARATOR = "=========="
_SEPARATOR_RE = "={10}"
# Records longer than this many UTF-8 bytes are rejected.
MAX_RECORD_BYTES = 1024 * 1024

_EDGE_START = r"\A[\r\n\x{FEFF}]+"
_EDGE_END = r"[\r\n]+\z"


def clipping_file_lines(exports: Exports) -> DataFrame:
    """Lines of the export files of kind 'clippings'."""
    ids = exports.files.where(F.col("kind") == "clippings").select("file_id")
    return exports.clipping_lines.join(ids, "file_id", "left_semi")


def cut_pieces(lines: DataFrame) -> DataFrame:
    """Cut line tables (file_id, line_no, line) at the separators, without trimming.

    Returns file_id, piece_no (from 0), piece, first_line_no and last_line_no.
    """
    cut = lines.select(
        "file_id", "line_no", F.split(F.coalesce("line", F.lit("")), _SEPARATOR_RE, -1).alias("frags")
    ).withColumn("n_sep", F.size("frags") - 1)
    cut = running_aggregate(
        cut, "n_sep", out="piece_start", order_by=["line_no"], partition_by=["file_id"], inclusive=False
    )
    fragments = cut.select(
        "file_id",
        "line_no",
        "piece_start",
        F.posexplode("frags").alias("k", "frag"),
    ).select(
        "file_id",
        "line_no",
        (F.col("piece_start") + F.col("k")).alias("piece_no"),
        "frag",
    )
    return fragments.groupBy("file_id", "piece_no").agg(*_joined("line_no", "frag"))


def _parts_of_chunks(lines: DataFrame) -> DataFrame:
    """Cut each chunk of a file's lines at the separators: the text is dealt out once, and written once.

    Returns file_id, chunk, k (from 0 in the chunk), piece, first_line_no, last_line_no, border
    (the first and last part of a chunk may continue in other chunks) and rank (of the other parts that are not empty).
    """
    chunk = ["file_id", "chunk"]
    rows = lines.where(F.col("line_no").isNotNull()).withColumn("chunk", F.floor(F.col("line_no") / F.lit(numbering.DEFAULT_CHUNK_ROWS)))
    cut = rows.repartition(*chunk).withColumn("frags", F.split(F.coalesce("line", F.lit("")), _SEPARATOR_RE, -1))
    n_sep = F.size("frags") - 1
    in_order = Window.partitionBy(*chunk).orderBy("line_no")
    cut = cut.select(
        *chunk, "line_no", "frags",
        F.coalesce(F.sum(n_sep).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"),
        F.sum(n_sep).over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("last"),
    )
    fragments = cut.select(*chunk, "line_no", "start", "last", F.posexplode("frags").alias("at", "frag")).withColumn("k", F.col("start") + F.col("at"))
    parts = fragments.groupBy(*chunk, "k", ((F.col("k") == 0) | (F.col("k") == F.col("last"))).alias("border")).agg(*_joined("line_no", "frag"))
    inner = ~F.col("border") & F.col("first_line_no").isNotNull()
    by_place = Window.partitionBy(*chunk).orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    return materialize(parts.withColumn("rank", F.count_if(inner).over(by_place)).where(inner | F.col("border")), "pieces")


def _joined(order: str, text: str) -> tuple[Column, ...]:
    """A piece from its fragments, and the lines that hold its first and last character."""
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, text))), lambda x: x[text]), "\n").alias("piece")
    if order != "line_no":
        return whole, F.min("first_line_no").alias("first_line_no"), F.max("last_line_no").alias("last_line_no")
    return (
        whole,
        F.min(F.when(F.col(text).rlike(r"[^\r\n\x{FEFF}]"), F.col("line_no"))).alias("first_line_no"),
        F.max(F.when(F.col(text).rlike(r"[^\r\n]"), F.col("line_no"))).alias("last_line_no"),
    )


def frame_pieces(lines: DataFrame) -> DataFrame:
    """Cut line tables (file_id, line_no, line) into records.

    Returns file_id, rec_seq (from 1 in file order), raw, first_line_no and
    last_line_no (the lines holding the record's first and last character).
    Leading CR, LF and U+FEFF and trailing CR and LF are removed from each piece,
    CRLF becomes LF, and empty pieces are dropped.

    Only pieces at the border of two chunks are put together from several parts. Records are
    numbered from small tables of chunks and borders, so no other text moves again.
    """
    parts = _parts_of_chunks(lines)
    before = Window.partitionBy("file_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = parts.groupBy("file_id", "chunk").agg(F.max("k").alias("n_sep"), F.max("rank").alias("n"))
    chunks = materialize(chunks.withColumn("piece_no", F.coalesce(F.sum("n_sep").over(before), F.lit(0))), "chunks", rows=0)
    borders = (
        parts.where("border")
        .join(chunks.select("file_id", "chunk", F.col("piece_no").alias("start")), ["file_id", "chunk"])
        .groupBy("file_id", (F.col("start") + F.col("k")).alias("piece_no"))
        .agg(*_joined("chunk", "piece"))
        .where(F.col("first_line_no").isNotNull())
    )
    # In file order, a chunk's inner pieces follow the border piece that it starts with.
    steps = borders.select("file_id", "piece_no", F.lit(None).cast("long").alias("chunk"), F.lit(1).cast("long").alias("n")).unionByName(
        chunks.select("file_id", "piece_no", "chunk", "n")
    )
    so_far = Window.partitionBy("file_id").orderBy("piece_no", F.col("chunk").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    steps = materialize(steps.withColumn("upto", F.sum("n").over(so_far)), "numbers", rows=0)
    inner = parts.where("not border").join(steps.select("file_id", "chunk", (F.col("upto") - F.col("n")).alias("before")), ["file_id", "chunk"])
    numbered = inner.withColumn("rec_seq", F.col("before") + F.col("rank")).select("file_id", "rec_seq", "piece", "first_line_no", "last_line_no").unionByName(
        borders.join(steps.where("chunk is null").select("file_id", "piece_no", F.col("upto").alias("rec_seq")), ["file_id", "piece_no"])
        .select("file_id", "rec_seq", "piece", "first_line_no", "last_line_no")
    )
    stripped = F.regexp_replace(F.regexp_replace("piece", _EDGE_START, ""), _EDGE_END, "")
    return numbered.select("file_id", "rec_seq", F.replace(stripped, F.lit("\r\n"), F.lit("\n")).alias("raw"), "first_line_no", "last_line_no")


def frame_pieces_as_scanned(lines: DataFrame) -> DataFrame:
    """Records cut the way a line-by-line byte scanner cuts them (byte-compatible loads).

    After a separator one character is skipped blindly, then at most one CR, LF
    or U+FEFF, then at most one more where the record starts; trailing CR and LF
    are removed only before a separator; a final piece left empty by the skips is
    no record; CR stays everywhere else. Empty records are kept (they fail later).
    """
    # The skipped character may be a `=`: then it can't be part of the next separator.
    pieces = cut_pieces(lines.withColumn("line", F.regexp_replace("line", "={11}", "=" * 10 + "-")))
    last = pieces.groupBy("file_id").agg(F.max("piece_no").alias("_last"))
    pieces = pieces.join(last, "file_id")
    one = r"\A[\r\n\x{FEFF}]"
    after_sep = F.regexp_replace(F.regexp_replace("piece", r"(?s)\A.", ""), one, "")
    start = F.when(F.col("piece_no") > 0, after_sep).otherwise(F.col("piece"))
    is_last = F.col("piece_no") == F.col("_last")
    pieces = pieces.select(
        "file_id", "piece_no", "first_line_no", "last_line_no", is_last.alias("_is_last"),
        start.alias("_start"),
    ).where(~(F.col("_is_last") & (F.col("_start") == "")))
    raw = F.regexp_replace("_start", one, "")
    raw = F.when(F.col("_is_last"), raw).otherwise(F.regexp_replace(raw, _EDGE_END, ""))
    pieces = pieces.select("file_id", "piece_no", "first_line_no", "last_line_no", raw.alias("raw"))
    pieces = materialize(pieces, "pieces")
    numbered = dense_number(pieces, out="rec_seq", order_by=["piece_no"], partition_by=["file_id"])
    return numbered.select("file_id", "rec_seq", "raw", "first_line_no", "last_line_no")


def frame_clipping_records(exports: Exports) -> DataFrame:
    """One row per clippings record: file_id, rec_seq, raw, first_line_no, last_line_no."""
    return frame_pieces(clipping_file_lines(exports))


def concatenated_stream_lines(exports: Exports) -> DataFrame:
    """The lines of all clippings files as one stream, files joined with nothing between.

    The last line of a file and the first line of the next non-empty file form one
    line of the stream. Returns file_id 0 and line_no, which rises along the stream and has the gaps of the files' numbers.

    A file's lines are numbered on from the last line of the file before it. So only the first
    and last lines of files are put together, and no other text moves.
    """
    lines = clipping_file_lines(exports)
    ends = lines.groupBy("file_id").agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    before = Window.orderBy("file_id").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each file
    ends = ends.withColumn("start", F.coalesce(F.sum(F.col("last") - F.col("first")).over(before), F.lit(0)))
    placed = lines.join(materialize(ends, "ends", rows=0), "file_id")
    at = (F.col("start") + F.col("line_no") - F.col("first")).alias("at")
    is_end = F.col("line_no").isin(F.col("first"), F.col("last"))
    parts = F.array_sort(F.collect_list(F.struct("file_id", "line_no", "line")))
    joined = placed.where(is_end).groupBy(at).agg(F.array_join(F.transform(parts, lambda x: x["line"]), "").alias("line"))
    stream = placed.where(~is_end).select(at, "line").unionByName(joined)
    return stream.select(F.lit(0).cast("long").alias("file_id"), F.col("at").alias("line_no"), "line")
