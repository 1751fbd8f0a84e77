"""Read export files from their paths into line tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginalia import schemas
from marginalia.session import materialize
from marginalia.sources.tables import Exports


def _without_scheme(path: Column) -> Column:
    return F.regexp_replace(path, "^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?", "")


def _lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """path, line_no, line. Line numbers start at 1 and rise with the place in the file, with gaps where it was split.

    Only a line feed ends a line. A split's lines are numbered on from its first byte, and
    it has no more lines than bytes, so numbers never meet those of the next split.
    """
    if not paths:
        return spark.createDataFrame([], "path string, line_no bigint, line string")
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        _without_scheme(decoded).alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
    ).transform(materialize)
    first = lines.groupBy("path", "split").agg(F.min("place").alias("first"))
    return lines.join(first, ["path", "split"]).select("path", (F.col("split") + F.col("place") - F.col("first") + 1).alias("line_no"), "line")


def read_export_paths(spark: SparkSession, exports: list[tuple[str, str]]) -> Exports:
    """Exports from (absolute path, kind), kind being ``clippings`` or ``csv``; their order is the load order.

    A path that is listed twice is loaded twice. Clippings get the file's name, without its
    folder, as their origin. A missing path fails before anything is loaded.
    """
    paths = sorted({path for path, _ in exports})
    if paths:
        spark.read.format("binaryFile").load(paths).select("path").isEmpty()
    listed = spark.createDataFrame([(i, path, kind) for i, (path, kind) in enumerate(exports, 1)], "file_id bigint, path string, kind string")
    listed = listed.withColumn("full", _without_scheme(F.col("path")))

    def of_kind(kind: str) -> DataFrame:
        lines = _lines(spark, sorted({path for path, k in exports if k == kind}))
        ids = listed.where(F.col("kind") == kind).select("file_id", F.col("full").alias("path"))
        return lines.join(ids, "path").select(*schemas.LINES.fieldNames())

    files = listed.select(
        "file_id", F.element_at(F.split("path", "/"), -1).alias("path"), "kind", F.lit(None).cast("string").alias("device"), F.lit(None).cast("timestamp").alias("modified_at")
    )
    return Exports(files=files, clipping_lines=of_kind("clippings"), csv_lines=of_kind("csv"))
