"""Plan and invariance checks of the core load."""

import contextlib
import io

import pytest

from marginalia.plans import queries as q
from marginalia.plans.ingest import annotation_rows, load
from marginalia.sources.library import empty_library

from .conftest import make_exports
from .samples import DEVICE_TXT, V1_CSV, V2_CSV


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name", ["frame_clipping_records", "stage_mentions", "attach_book_ids", "upsert_annotations", "ingest_report"]
)
def test_core_plans_have_no_cartesian_products_or_python_rows(spark, data_dir, name):
    folder = f"{data_dir.rstrip('/')}/sf0.001"
    plan = _plan(getattr(q, name)(spark, folder))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, (name, node)


def test_load_does_not_depend_on_partition_count(spark):
    ex = make_exports(
        spark,
        [
            (1, "device.txt", "clippings", DEVICE_TXT * 3),
            (2, "v1.csv", "csv", V1_CSV),
            (3, "v2.csv", "csv", V2_CSV),
            (4, "device copy.txt", "clippings", DEVICE_TXT.replace("\n", "\r\n")),
        ],
    )
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            res = load(ex, empty_library(spark))
            results.append(sorted(tuple(r) for r in annotation_rows(res.library).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
    # The copy loads after a CSV renamed the book, so its old name makes a new book.
    assert len(results[0]) == 4
