"""Readers for the export tables and the stored library tables of a data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginalia import schemas


@dataclass(frozen=True)
class Exports:
    """The export files of a load and the lines of each kind."""

    files: DataFrame  # file_id, path, kind, device, modified_at
    clipping_lines: DataFrame  # file_id, line_no, line
    csv_lines: DataFrame  # file_id, line_no, line


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _lines(df: DataFrame) -> DataFrame:
    return df.select(F.col("file_id").cast("long"), F.col("line_no").cast("long"), F.col("line").cast("string"))


def read_exports(spark: SparkSession, folder: str) -> Exports:
    """Read export_files, clipping_lines and csv_lines from a folder of Parquet tables."""
    files = _table(spark, folder, "export_files").select(
        F.col("file_id").cast("long"),
        F.col("path").cast("string"),
        F.col("kind").cast("string"),
        F.col("device").cast("string"),
        F.col("modified_at").cast("timestamp"),
    )
    return Exports(
        files=files,
        clipping_lines=_lines(_table(spark, folder, "clipping_lines")),
        csv_lines=_lines(_table(spark, folder, "csv_lines")),
    )


def read_lines(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """clipping_lines and csv_lines of a folder; each has one row for a line."""
    return _lines(_table(spark, folder, "clipping_lines")), _lines(_table(spark, folder, "csv_lines"))


def read_stored_books(spark: SparkSession, folder: str, library: str = "library") -> DataFrame:
    """The books of a stored library with NULL text read as ''."""
    books = _table(spark, folder, f"{library}_books")
    return books.select(
        F.col("id").cast("long"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("isbn", "name", "authors")],
    )


def read_stored_annotations_raw(spark: SparkSession, folder: str, library: str = "library") -> DataFrame:
    """The annotations of a stored library as stored, location still JSON text."""
    ann = _table(spark, folder, f"{library}_annotations")
    return ann.select(*[F.col(f.name).cast(f.dataType) for f in schemas.ANNOTATIONS_STORED.fields])
