"""Reading web highlight CSV exports from their line tables.

Records follow RFC 4180: a quoted field can hold commas, doubled quotes and
line breaks, so a record can span lines. Each line's quote state at its start is
found with a parallel prefix scan over two-state transitions (see
:mod:`marginalia.functions.csv`), records are numbered with a running count of
record starts, and the fields of each record are cut with a regular expression.
No file is ever read whole by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginalia.functions import csv as csvf
from marginalia.operators.numbering import running_aggregate
from marginalia.session import materialize
from marginalia.sources.tables import Exports

# The two header layouts of web highlight exports, in field order.
HEADER_V1 = (
    "Book Title",
    "Authors",
    "Chapter Title",
    "Date of Highlight",
    "Book URL",
    "Chapter URL",
    "Highlight URL",
    "Highlight",
    "Personal Note",
)
HEADER_V2 = (
    "Book Title",
    "Chapter Title",
    "Date of Highlight",
    "Book URL",
    "Chapter URL",
    "Annotation URL",
    "Highlight",
    "Personal Note",
)
FIELD_COUNT = {"csv_v1": len(HEADER_V1), "csv_v2": len(HEADER_V2)}


def csv_file_lines(exports: Exports, *, strip_bom: bool = True) -> DataFrame:
    """Lines of the export files of kind 'csv', one leading U+FEFF removed per file."""
    ids = exports.files.where(F.col("kind") == "csv").select("file_id")
    lines = exports.csv_lines.join(ids, "file_id", "left_semi")
    if not strip_bom:
        return lines.select("file_id", "line_no", F.coalesce("line", F.lit("")).alias("line"))
    # Stored, so that Spark knows how small it is and leaves the text where it is.
    firsts = materialize(lines.groupBy("file_id").agg(F.min("line_no").alias("_first_no")), "firsts", rows=0)
    return lines.join(firsts, "file_id").select(
        "file_id",
        "line_no",
        F.when(
            F.col("line_no") == F.col("_first_no"), F.regexp_replace(F.coalesce("line", F.lit("")), r"\A\x{FEFF}", "")
        )
        .otherwise(F.coalesce("line", F.lit("")))
        .alias("line"),
    )


def _line_states(lines: DataFrame) -> DataFrame:
    """file_id, line_no, blank, in_quote (whether the line starts inside a quoted field).

    The scans run over these narrow columns only; the line text is not shuffled.
    """
    flags = lines.select(
        "file_id",
        "line_no",
        ((F.col("line") == "") | (F.col("line") == "\r")).alias("blank"),
        csvf.ends_in_quote_from_field_start(F.col("line")).cast("int").alias("_from_start"),
        csvf.ends_in_quote_from_inside_quotes(F.col("line")).cast("int").alias("_from_quote"),
    )
    # The line maps a start state s (0 field start, 1 inside quotes) to the next
    # line's start state: constant when both flags agree, else keep or flip s.
    flags = flags.withColumn("_const", F.col("_from_start") == F.col("_from_quote")).withColumn(
        "_flip", ((F.col("_from_start") == 1) & (F.col("_from_quote") == 0)).cast("long")
    )
    flags = running_aggregate(
        flags, "_flip", out="_parity", order_by=["line_no"], partition_by=["file_id"], how="bit_xor", inclusive=False,
        keep_chunk=True,
    )
    # Latest constant line before this one, encoded with the state it implies
    # relative to the flip parity.
    flags = flags.withColumn(
        "_mark",
        F.when(
            F.col("_const"),
            F.col("line_no") * 2 + F.col("_from_start").cast("long").bitwiseXOR(F.col("_parity")),
        ),
    )
    flags = running_aggregate(
        flags, "_mark", out="_last_mark", order_by=["line_no"], partition_by=["file_id"], how="max", inclusive=False,
        keep_chunk=True,
    )
    state = F.when(F.col("_last_mark").isNull(), F.col("_parity")).otherwise(
        F.pmod(F.col("_last_mark"), F.lit(2)).bitwiseXOR(F.col("_parity"))
    )
    return flags.withColumn("in_quote", state == 1).drop(
        "_from_start", "_from_quote", "_const", "_flip", "_parity", "_mark", "_last_mark"
    )


def csv_records(exports: Exports, *, strip_bom: bool = True) -> DataFrame:
    """Every CSV record, header included: file_id, record_no (from 1), text, fields,
    n_fields, raw, first_line_no, last_line_no."""
    text = csv_file_lines(exports, strip_bom=strip_bom)
    states = _line_states(text)
    states = states.where(F.col("in_quote") | ~F.col("blank")).withColumn(
        "_starts", F.when(~F.col("in_quote"), 1).otherwise(0)
    )
    # The chunk column kept by the line-state scans is reused here, so all three
    # scans share one shuffle of the narrow columns.
    states = running_aggregate(states, "_starts", out="record_no", order_by=["line_no"], partition_by=["file_id"])
    lines = text.join(states.select("file_id", "line_no", "record_no"), ["file_id", "line_no"])
    records = lines.groupBy("file_id", "record_no").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n"
        ).alias("raw"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
    # Written once without the fields, which hold the same text again and are cut on reading.
    records = materialize(records, "csv_records")
    text = F.regexp_replace(F.replace(F.col("raw"), F.lit("\r\n"), F.lit("\n")), r"\r\z", "")
    return records.withColumn("fields", csvf.record_fields(text)).withColumn(
        "n_fields", F.size("fields").cast("int")
    )


def detect_csv_formats(exports: Exports, records: DataFrame | None = None) -> DataFrame:
    """One row per CSV export file: file_id, path, format (csv_v1, csv_v2, unknown, empty)."""
    records = csv_records(exports) if records is None else records
    headers = records.where(F.col("record_no") == 1).select("file_id", F.col("fields").alias("header"), "raw")
    v1 = F.array(*[F.lit(h) for h in HEADER_V1])
    v2 = F.array(*[F.lit(h) for h in HEADER_V2])
    files = exports.files.where(F.col("kind") == "csv").select("file_id", "path")
    return files.join(headers, "file_id", "left").select(
        "file_id",
        "path",
        F.when(F.col("header").isNull(), "empty")
        .when(F.col("header") == v1, "csv_v1")
        .when(F.col("header") == v2, "csv_v2")
        .otherwise("unknown")
        .alias("format"),
        F.col("raw").alias("header_raw"),
    )


def read_highlight_csv_records(exports: Exports, records: DataFrame | None = None,
                               formats: DataFrame | None = None) -> DataFrame:
    """Data records of v1 and v2 files: file_id, rec_seq, format, n_fields, fields, raw, lines."""
    records = csv_records(exports) if records is None else records
    formats = detect_csv_formats(exports, records) if formats is None else formats
    known = formats.where(F.col("format").isin("csv_v1", "csv_v2")).select("file_id", "format")
    return records.where(F.col("record_no") > 1).join(known, "file_id").select(
        "file_id",
        (F.col("record_no") - 1).alias("rec_seq"),
        "format",
        "n_fields",
        "fields",
        "raw",
        "first_line_no",
        "last_line_no",
    )
