import pytest
from pyspark.errors import AnalysisException

from marginalia.plans.ingest import annotation_rows, run_load
from marginalia.session import scratch_path
from marginalia.sources.export_paths import read_export_paths
from marginalia.sources.library import LibraryStore

from .conftest import make_exports
from .samples import DEVICE_TXT, V1_CSV


def _rows(spark, exports):
    result, _ = run_load(spark, exports, LibraryStore(spark, scratch_path(spark, "library")))
    return sorted(map(tuple, annotation_rows(result.library).drop("origin").collect()), key=str)


def test_files_load_like_their_lines_however_they_are_split(spark, tmp_path):
    names = [("My Clippings é+1.txt", "clippings", DEVICE_TXT), ("highlights %20.csv", "csv", V1_CSV), ("empty.csv", "csv", "")]
    for name, _, text in names:
        (tmp_path / name).write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        exports = read_export_paths(spark, [(str(tmp_path / name), kind) for name, kind, _ in names])
        got = _rows(spark, exports)
        assert [r.path for r in exports.files.orderBy("file_id").collect()] == [name for name, _, _ in names]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == _rows(spark, make_exports(spark, [(i, name, kind, text) for i, (name, kind, text) in enumerate(names, 1)]))
    assert got


def test_missing_file_fails_first(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_export_paths(spark, [(str(tmp_path / "none.txt"), "clippings")])
