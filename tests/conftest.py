import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from marginalia import schemas
from marginalia.session import configure
from marginalia.sources.tables import Exports


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("marginalia-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marginalia-test-"))
    configure(session)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return folder


def make_exports(spark, files):
    """Exports from [(file_id, path, kind, text)]; a file's lines are its text split on LF."""
    rows, clip, csv = [], [], []
    for file_id, path, kind, text in files:
        rows.append((file_id, path, kind, None, None))
        if text is None:
            continue
        target = clip if kind == "clippings" else csv
        for i, line in enumerate(text.split("\n"), start=1):
            target.append((file_id, i, line))
    return Exports(
        files=spark.createDataFrame(rows, schemas.EXPORT_FILES),
        clipping_lines=spark.createDataFrame(clip, schemas.LINES),
        csv_lines=spark.createDataFrame(csv, schemas.LINES),
    )
