"""Streaming ingest: the export file list arrives as a stream of Parquet files.

Each micro-batch of newly listed export files is loaded, in file order, onto the
newest committed snapshot and commits a new snapshot labelled with its batch id.
``foreachBatch`` is at least once: after a restart Spark may replay the last
batch, so a batch whose label is already committed is skipped. Progress lives in
the streaming checkpoint; results live in the snapshot store. There is no
watermark: a late file with old annotation times still overwrites them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginalia.plans.ingest import run_load
from marginalia.schemas import REPORT
from marginalia.sources import tables
from marginalia.sources.library import Library, LibraryStore

_FILES_SCHEMA = "file_id long, path string, kind string, device string, modified_at timestamp"


def _batch_label(checkpoint_location: str, batch_id: int) -> str:
    """Names a batch of one stream: each stream counts its batches in its own checkpoint."""
    return f"{checkpoint_location.rstrip('/')}#batch-{batch_id}"


def start_ingest_stream(
    spark: SparkSession,
    file_list_path: str,
    lines_folder: str,
    store: LibraryStore,
    checkpoint_location: str,
    *,
    initial: Library | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that loads newly listed export files onto the library.

    ``file_list_path`` is a folder of Parquet files of export_files rows, or
    ``<folder>/<pattern>`` to take only the matching files of a folder;
    ``lines_folder`` holds the clipping_lines and csv_lines tables.
    """
    folder, _, pattern = file_list_path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(_FILES_SCHEMA)
    listed = [] if "*" in pattern else spark.read.parquet(file_list_path).inputFiles()
    one_file = len(listed) == 1 and listed[0].endswith(f"/{pattern}")  # Spark itself writes a table as a folder
    if one_file or ("*" in pattern and pattern.endswith(".parquet")):
        reader = reader.option("pathGlobFilter", pattern)
        file_list_path = folder
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.parquet(file_list_path)
    clipping_lines, csv_lines = tables.read_lines(spark, lines_folder)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        label = _batch_label(checkpoint_location, batch_id)
        if store.has_label(label):
            return
        arrived = batch.select(
            F.col("file_id").cast("long"), "path", "kind", "device", F.col("modified_at").cast("timestamp")
        ).dropDuplicates(["file_id"])
        if arrived.limit(1).count() == 0:
            return
        first, last = arrived.agg(F.min("file_id"), F.max("file_id")).first()
        # Lines are read where they are: the range reaches the scan, which skips row groups of other files,
        # and staging takes those of the listed files only.
        of_batch = F.col("file_id").between(first, last)
        exports = tables.Exports(files=arrived, clipping_lines=clipping_lines.where(of_batch), csv_lines=csv_lines.where(of_batch))
        run_load(spark, exports, store, initial=initial, label=label)

    writer = files.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_stream_to_completion(
    spark: SparkSession, folder: str, root: str, *, initial: Library | None = None
) -> LibraryStore:
    """Stream the folder's export_files through the ingest until all have been loaded."""
    store = LibraryStore(spark, f"{root}/library")
    query = start_ingest_stream(
        spark,
        f"{folder.rstrip('/')}/export_files.parquet",
        folder,
        store,
        f"{root}/checkpoint",
        initial=initial,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store


def stream_report(store: LibraryStore) -> DataFrame:
    """The per-file report of every committed batch, one row per processed file."""
    commits = store.commits().select("snapshot")
    if commits.isEmpty():
        return store.spark.createDataFrame([], REPORT)
    reports = store.spark.read.option("basePath", store.root).parquet(f"{store.root}/snapshot=*/report")
    return reports.join(commits, "snapshot", "left_semi").select(*REPORT.fieldNames())
