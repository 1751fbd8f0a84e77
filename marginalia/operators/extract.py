"""Typed mentions from framed records, and the quarantine of bad records.

Clippings records become blocks (title, metadata, body), then mentions; CSV
records are conformed from either layout. Every record that cannot make a
mention gets exactly one reject row with the first reason that applies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginalia.functions import clippings as clip
from marginalia.functions.isbn import isbn_from_url
from marginalia.functions.location import empty_location, make_location
from marginalia.functions.text import is_blank
from marginalia.schemas import MENTION_COLUMNS
from marginalia.session import materialize, checkpoint_dir
from marginalia.sources import highlight_csv
from marginalia.sources.clippings import MAX_RECORD_BYTES, frame_pieces
from marginalia.sources.tables import Exports


def structure_blocks(records: DataFrame) -> DataFrame:
    """Split each record into lines and name its parts; no rows are dropped.

    Adds n_lines, title, metadata, blank_ok, body and too_large.
    """
    lines = F.split(F.col("raw"), "\n", -1)
    n = F.size(lines)
    return records.select(
        "*",
        F.size(lines).cast("int").alias("n_lines"),
        F.get(lines, 0).alias("title"),
        F.get(lines, 1).alias("metadata"),
        F.when(n >= 3, is_blank(F.get(lines, 2))).alias("blank_ok"),
        F.when(n > 3, F.array_join(F.slice(lines, F.lit(4), n - 3), "\n")).otherwise(F.lit("")).alias("body"),
        (F.octet_length("raw") > MAX_RECORD_BYTES).alias("too_large"),
    )


def structure_clipping_blocks(records: DataFrame) -> DataFrame:
    """Blocks that can carry an annotation: not too large and with three or more lines."""
    blocks = structure_blocks(records)
    return blocks.where(~F.col("too_large") & (F.col("n_lines") > 2)).select(
        "file_id", "rec_seq", "title", "metadata", "blank_ok", "body", "n_lines"
    )


def _parsed_blocks(records: DataFrame, *, legacy: bool = False) -> DataFrame:
    blocks = clip.with_metadata_parts(structure_blocks(records), F.col("metadata"))
    meta = clip.metadata_fields(F.col("metadata"))
    title = F.col("title")
    name = clip.title_name_as_cut(title) if legacy else clip.title_name(title)
    parsed = blocks.select(
        "*",
        name.alias("name"),
        clip.title_authors(title).alias("authors"),
        clip.title_is_bad(title).alias("bad_title"),
        meta["matched"].alias("meta_ok"),
        meta["type"].alias("type"),
        make_location(meta["page_start"], meta["page_end"], meta["location_start"], meta["location_end"]).alias(
            "location"
        ),
        meta["time_text"].alias("time_text"),
    )
    time_text = F.col("time_text")
    if legacy:
        # Byte-compatible loads accept upper-case AM and PM only.
        time_text = F.when(~time_text.rlike(r" (am|pm)\z"), time_text)
    parsed = parsed.withColumn("_time_parts", clip.time_parts(time_text))
    return parsed.withColumn("ts", clip.time_from_parts(F.col("_time_parts"))).drop("_time_parts", "_meta_parts")


def _clipping_reason() -> Column:
    n = F.col("n_lines")
    return (
        F.when(F.col("too_large"), "record_too_large")
        .when(n == 2, "skipped")
        .when(n == 1, "too_few_lines")
        .when(~F.col("blank_ok"), "missing_blank_line")
        .when(F.col("bad_title") | is_blank(F.col("title")), "bad_title")
        .when(~F.col("meta_ok"), "bad_metadata")
        .when(F.col("ts").isNull(), "bad_timestamp")
    )


@dataclass(frozen=True)
class Staged:
    """One load's records split into mentions, rejects and skipped records."""

    mentions: DataFrame  # MENTION_COLUMNS
    rejects: DataFrame  # file_id, rec_seq, path, reason, raw
    skipped: DataFrame  # file_id, rec_seq: two-line records
    reject_books: DataFrame | None = None  # file_id, rec_seq, reason, isbn, name, authors


def _raw_of_rejects() -> Column:
    """The record as read where it was rejected: a valid one is kept in its fields only."""
    return F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw")


def clipping_outcomes(records: DataFrame, files: DataFrame, *, legacy: bool = False) -> DataFrame:
    """Every clippings record with its parse and its reason (NULL when valid)."""
    paths = files.select("file_id", "path")
    outcomes = _parsed_blocks(records, legacy=legacy).withColumn("reason", _clipping_reason()).join(paths, "file_id", "left")
    return outcomes.select(
        "file_id", "rec_seq", "path", "reason", "name", "authors", "body", "location", "ts", "type", _raw_of_rejects()
    )


def clipping_mentions_from(outcomes: DataFrame, *, origin: Column | None = None) -> DataFrame:
    return outcomes.where(F.col("reason").isNull()).select(
        "file_id",
        "rec_seq",
        F.lit("clippings").alias("format"),
        F.lit("").alias("isbn"),
        "name",
        "authors",
        F.col("body").alias("text"),
        "location",
        "ts",
        (F.col("path") if origin is None else origin).alias("origin"),
        "type",
    )


def _csv_outcomes(exports: Exports, *, legacy: bool = False) -> tuple[DataFrame, DataFrame]:
    records = highlight_csv.csv_records(exports, strip_bom=not legacy)
    # Stored, so that Spark knows how small it is and leaves the text of the records where it is.
    formats = highlight_csv.detect_csv_formats(exports, records).transform(materialize, "formats")
    data = highlight_csv.read_highlight_csv_records(exports, records, formats)
    v1 = F.col("format") == "csv_v1"

    def field(v1_idx: int, v2_idx: int) -> Column:
        return F.when(v1, F.get("fields", v1_idx)).otherwise(F.get("fields", v2_idx))

    url = field(4, 3)
    date = field(3, 2)
    day = F.when(
        date.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        F.try_make_timestamp(
            F.substring(date, 1, 4).try_cast("int"),
            F.substring(date, 6, 2).try_cast("int"),
            F.substring(date, 9, 2).try_cast("int"),
            F.lit(0),
            F.lit(0),
            F.lit(0).cast("decimal(8,6)"),
        ),
    )
    expected = F.when(v1, F.lit(len(highlight_csv.HEADER_V1))).otherwise(F.lit(len(highlight_csv.HEADER_V2)))
    data = data.select(
        "file_id",
        "rec_seq",
        "format",
        "raw",
        (F.col("n_fields") == expected).alias("count_ok"),
        F.coalesce(field(0, 0), F.lit("")).alias("name"),
        F.when(v1, F.coalesce(F.get("fields", 1), F.lit(""))).otherwise(F.lit("")).alias("authors"),
        F.coalesce(field(7, 6), F.lit("")).alias("text"),
        F.coalesce(url, F.lit("")).alias("origin"),
        isbn_from_url(F.coalesce(url, F.lit(""))).alias("isbn"),
        day.alias("ts"),
    )
    data = data.withColumn(
        "reason",
        F.when(~F.col("count_ok"), "bad_csv_row")
        .when(F.col("isbn") == "", "missing_isbn")
        .when(F.col("ts").isNull(), "bad_date"),
    )
    return data.drop("count_ok").withColumn("raw", _raw_of_rejects()), formats


def stage(exports: Exports, *, clippings_records: DataFrame | None = None,
          clippings_origin: Column | None = None, include_csv: bool = True, legacy: bool = False) -> Staged:
    """Parse every export of a load into mentions, rejects and skipped records."""
    checkpoint_dir(exports.files.sparkSession)
    files = exports.files
    if clippings_records is None:
        from marginalia.sources.clippings import clipping_file_lines

        clippings_records = frame_pieces(clipping_file_lines(exports))
    # Materialised once: several branches read it, and filters on the parsed
    # columns would otherwise repeat the whole parse.
    outcomes = clipping_outcomes(clippings_records, files, legacy=legacy).transform(materialize)
    clip_mentions = clipping_mentions_from(outcomes, origin=clippings_origin)
    clip_rejects = outcomes.where(F.col("reason").isNotNull() & (F.col("reason") != "skipped")).select(
        "file_id", "rec_seq", "path", "reason", "raw"
    )
    skipped = outcomes.where(F.col("reason") == "skipped").select("file_id", "rec_seq")
    clip_books = outcomes.where(F.col("reason").isNotNull() & (F.col("reason") != "skipped")).select(
        "file_id", "rec_seq", "reason", F.lit("").alias("isbn"), "name", "authors"
    )
    if not include_csv:
        return Staged(mentions=clip_mentions, rejects=clip_rejects, skipped=skipped, reject_books=clip_books)

    csv_data, formats = _csv_outcomes(exports, legacy=legacy)
    csv_data = csv_data.transform(materialize)
    csv_mentions = csv_data.where(F.col("reason").isNull()).select(
        "file_id",
        "rec_seq",
        "format",
        "isbn",
        "name",
        "authors",
        "text",
        empty_location().alias("location"),
        "ts",
        "origin",
        F.lit("highlight").alias("type"),
    )
    paths = files.select("file_id", "path")
    csv_rejects = csv_data.where(F.col("reason").isNotNull()).join(paths, "file_id", "left").select(
        "file_id", "rec_seq", "path", "reason", "raw"
    )
    header_rejects = formats.where(F.col("format") == "unknown").select(
        "file_id",
        F.lit(0).cast("long").alias("rec_seq"),
        "path",
        F.lit("unknown_header").alias("reason"),
        F.col("header_raw").alias("raw"),
    )
    mentions = clip_mentions.unionByName(csv_mentions).select(*MENTION_COLUMNS)
    rejects = clip_rejects.unionByName(csv_rejects).unionByName(header_rejects)
    csv_books = csv_data.where(F.col("reason").isNotNull()).select(
        "file_id", "rec_seq", "reason", "isbn", "name", "authors"
    )
    return Staged(mentions=mentions, rejects=rejects, skipped=skipped,
                  reject_books=clip_books.unionByName(csv_books))
