"""Schemas shared by the jobs: the mention table, the library tables and their parts."""

from __future__ import annotations

from pyspark.sql import types as T

# A location: page and location ranges of an annotation; all NULL when empty.
LOCATION_FIELDS = ("pageStart", "pageEnd", "locationStart", "locationEnd")
LOCATION = T.StructType([T.StructField(name, T.LongType()) for name in LOCATION_FIELDS])
LOCATION_DDL = "struct<pageStart:bigint,pageEnd:bigint,locationStart:bigint,locationEnd:bigint>"

# One parsed input record: a book description plus an annotation, in load order.
MENTION_COLUMNS = (
    "file_id",
    "rec_seq",
    "format",
    "isbn",
    "name",
    "authors",
    "text",
    "location",
    "ts",
    "origin",
    "type",
)

BOOKS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("isbn", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("authors", T.StringType()),
    ]
)

# Annotations as stored: location is canonical JSON text.
ANNOTATIONS_STORED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("origin", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

EXPORT_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

LINES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Rejected records with the first reason that applies.
REJECTS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("rec_seq", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)

REPORT = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("skipped", T.LongType()),
        T.StructField("rejected", T.LongType()),
    ]
)
