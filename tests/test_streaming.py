from pathlib import Path

from pyspark.sql import functions as F

from marginalia.plans.ingest import annotation_rows, run_load
from marginalia.session import scratch_path
from marginalia.sources import tables
from marginalia.sources.library import LibraryStore
from marginalia.streaming.stream import start_ingest_stream, stream_report

from .conftest import make_exports
from .samples import DEVICE_TXT, V1_CSV, V2_CSV


def test_stream_in_several_batches_equals_batch_and_survives_restart(spark):
    ex = make_exports(
        spark,
        [(1, "device.txt", "clippings", DEVICE_TXT), (2, "v1.csv", "csv", V1_CSV), (3, "v2.csv", "csv", V2_CSV)],
    )
    root = scratch_path(spark, "test-stream")
    # The line tables and the export list as files that arrive one by one.
    ex.clipping_lines.write.parquet(f"{root}/tables/clipping_lines.parquet")
    ex.csv_lines.write.parquet(f"{root}/tables/csv_lines.parquet")
    for file_id in (1, 2, 3):
        ex.files.where(F.col("file_id") == file_id).coalesce(1).write.parquet(f"{root}/inbox/{file_id}")

    store = LibraryStore(spark, f"{root}/library")

    def run():
        query = start_ingest_stream(
            spark, f"{root}/inbox/*", f"{root}/tables", store, f"{root}/checkpoint", files_per_batch=1
        )
        query.awaitTermination()
        assert query.exception() is None

    run()
    assert store.commits().count() == 3
    assert not list(Path(root).parent.glob("lines-*"))  # batches read the lines where they are
    batch = LibraryStore(spark, f"{root}/batch")
    run_load(spark, ex, batch)
    assert sorted(annotation_rows(store.read()).collect()) == sorted(annotation_rows(batch.read()).collect())
    report = sorted(tuple(r) for r in stream_report(store).collect())
    assert report == [(1, "device.txt", 2, 1, 1, 0), (2, "v1.csv", 0, 1, 0, 0), (3, "v2.csv", 1, 0, 0, 0)]

    # A restart from the same checkpoint applies nothing twice.
    run()
    assert store.commits().count() == 3
    assert sorted(annotation_rows(store.read()).collect()) == sorted(annotation_rows(batch.read()).collect())


def test_table_in_a_folder_and_a_second_stream_lose_no_file(spark):
    ex = make_exports(spark, [(1, "device.txt", "clippings", DEVICE_TXT), (2, "v1.csv", "csv", V1_CSV)])
    root = scratch_path(spark, "test-folders")
    store = LibraryStore(spark, f"{root}/library")
    for file_id in (1, 2):
        folder = f"{root}/{file_id}"
        ex.files.where(F.col("file_id") == file_id).write.parquet(f"{folder}/export_files.parquet")
        ex.clipping_lines.write.parquet(f"{folder}/clipping_lines.parquet")
        ex.csv_lines.write.parquet(f"{folder}/csv_lines.parquet")
        start_ingest_stream(spark, f"{folder}/export_files.parquet", folder, store, f"{root}/checkpoint-{file_id}").awaitTermination()
    assert store.commits().count() == 2
    assert sorted(r.file_id for r in stream_report(store).collect()) == [1, 2]
