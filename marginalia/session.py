"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings that make results independent of the machine the job runs on.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job expects and give this package to the executors."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package's modules to all executors, once for each Spark context.

    Python functions in a plan name their module; executors need not have it installed.
    """
    context = spark.sparkContext
    if getattr(context, "_has_marginalia", None):
        return
    package = Path(__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="marginalia-package-")) / "marginalia.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for module in sorted(package.rglob("*.py")):
            out.write(module, module.relative_to(package.parent))
    context.addPyFile(str(archive))
    context._has_marginalia = True


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage is cut by checkpoints and written tables in this folder, never in a
    machine-local temporary folder, so that a lost executor cannot lose them.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
            "spark.checkpoint.dir", None
        )
        if not path:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
                )
            # A single-machine session without a named folder: use a fresh one.
            path = tempfile.mkdtemp(prefix="marginalia-checkpoints-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    return path.removeprefix("file:")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint folder, unique to this call."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


#: Tables known to be small are written as this many files, and one more for so many rows.
LEAST_FILES, ROWS_IN_FILE = 12, 250_000

#: How written tables are compressed. Most of their bytes are texts, which zstd makes a good deal smaller than Spark's default does.
COMPRESSION = "zstd"


def materialize(df, label: str = "stage", rows: int | None = None):
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint but computes the plan only
    once, and the stored copy survives the loss of any executor. ``rows`` is a bound on
    the number of rows, where one is known: few rows then go to few tasks and files.
    """
    spark = df.sparkSession
    if rows is not None:
        df = df.coalesce(LEAST_FILES + rows // ROWS_IN_FILE)
    path = scratch_path(spark, label)
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.parquet(path)
