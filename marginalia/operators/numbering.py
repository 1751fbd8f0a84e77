"""Running totals and dense numbering that stay parallel on hot partitions.

A plain ``Window.partitionBy(file).orderBy(line)`` sends a whole file to one task,
and a window with no partition sends everything to one task. Exports are skewed
(one device file can hold a large share of all lines), so every running total
here is computed in two levels: rows are cut into chunks of at most
``chunk_rows`` consecutive order values, each chunk is totalled (a partial
aggregate), the small table of chunk totals gets its running total, and rows
then add their chunk's offset to a running total inside their chunk. Every
window touches at most one chunk of rows or the table of chunk totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginalia.session import materialize

DEFAULT_CHUNK_ROWS = 1 << 16

_COMBINE = {
    "sum": (F.sum, lambda off, loc: F.coalesce(off, F.lit(0)) + F.coalesce(loc, F.lit(0))),
    "max": (F.max, lambda off, loc: F.greatest(off, loc)),
    "bit_xor": (
        F.bit_xor,
        lambda off, loc: F.coalesce(off, F.lit(0)).bitwiseXOR(F.coalesce(loc, F.lit(0))),
    ),
}


def running_aggregate(
    df: DataFrame,
    value: str | Column,
    *,
    out: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    how: str = "sum",
    inclusive: bool = True,
    chunk_rows: int | None = None,
    keep_chunk: bool = False,
    dedupe: bool = False,
) -> DataFrame:
    """Add ``out``: the running ``how`` of ``value`` in ``order_by`` order per partition.

    ``order_by[-1]`` must be a non-negative integral column; earlier order columns
    are compared first. ``inclusive=False`` leaves the current row out, giving
    NULL (``max``) or 0 (``sum``, ``bit_xor``) on a partition's first row.

    With ``keep_chunk`` the helper column ``_chunk`` stays on the result, and a
    following call over the same partition and order reuses it, so Spark keeps
    the rows where they are instead of shuffling them again. With ``dedupe``,
    rows equal in the partition and order columns are kept once (they must be
    copies), in the same shuffle.
    """
    agg, combine = _COMBINE[how]
    part = list(partition_by)
    coarse = list(order_by[:-1])
    fine = order_by[-1]
    chunk_keys = part + coarse + ["_chunk"]
    value_col = value if isinstance(value, Column) else F.col(value)
    chunk_rows = chunk_rows or DEFAULT_CHUNK_ROWS

    rows = df
    if "_chunk" not in rows.columns:
        rows = rows.withColumn("_chunk", F.floor(F.col(fine) / F.lit(chunk_rows)))
        if dedupe:
            rows = rows.repartition(*chunk_keys).dropDuplicates([*chunk_keys, fine])
    rows = rows.withColumn("_value", value_col)
    totals = rows.groupBy(*chunk_keys).agg(agg("_value").alias("_total"))
    before = Window.partitionBy(*part).orderBy(*coarse, "_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(*chunk_keys, agg("_total").over(before).alias("_offset"))
    within = Window.partitionBy(*chunk_keys).orderBy(fine).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    result = (
        rows.join(offsets, chunk_keys)
        .withColumn(out, combine(F.col("_offset"), agg("_value").over(within)))
        .drop("_value", "_offset")
    )
    return result if keep_chunk else result.drop("_chunk")


def running_last(df: DataFrame, values: dict[str, Column], *, order_by: str, partition_by: Sequence[str], chunk_rows: int | None = None) -> DataFrame:
    """Add each of ``values`` as it last was: its latest non-null value up to a row, and before it as ``<name>_before``.

    ``order_by`` is a non-negative integral column and unique within a partition, whose columns
    hold no nulls. Like ``running_aggregate``, no window touches more than one chunk of rows.
    """
    keys = [*partition_by, "_chunk"]
    rows = df.withColumn("_chunk", F.floor(F.col(order_by) / F.lit(chunk_rows or DEFAULT_CHUNK_ROWS)))
    rows = rows.withColumns({f"_{name}": value for name, value in values.items()})
    last = [F.max_by(f"_{name}", F.when(F.col(f"_{name}").isNotNull(), F.col(order_by))).alias(f"_{name}") for name in values]
    before = Window.partitionBy(*partition_by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*keys).agg(*last).select(*keys, *(F.last(f"_{name}", True).over(before).alias(f"_{name}_offset") for name in values))
    within = Window.partitionBy(*keys).orderBy(order_by)
    found = {}
    for name in values:
        for column, until in ((name, 0), (f"{name}_before", -1)):
            here = F.last(f"_{name}", True).over(within.rowsBetween(Window.unboundedPreceding, until))
            found[column] = F.coalesce(here, F.col(f"_{name}_offset"))
    return rows.join(offsets, keys).withColumns(found).drop("_chunk", *(f"_{name}{end}" for name in values for end in ("", "_offset")))


def number_sorted(df: DataFrame, *, out: str, order_by: Sequence[str | Column], start: int = 1) -> DataFrame:
    """Number all rows ``start``, ``start + 1``, ... in ``order_by`` order, whatever the types of its columns.

    Rows are sorted over all tasks and written with their place in their partition; the
    numbers then need the size of each partition only. The order must be unique.
    """
    placed = df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id())
    placed = materialize(placed, "numbered").withColumn("_part", F.shiftright("_place", 33))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_place").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        placed.join(offsets, "_part")
        .withColumn(out, F.col("_offset") + F.col("_place") - F.col("_first") + F.lit(start).cast("long"))
        .drop("_part", "_place", "_first", "_offset")
    )


def dense_number(
    df: DataFrame,
    *,
    out: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    start: int | Column = 1,
    chunk_rows: int | None = None,
) -> DataFrame:
    """Number rows 1, 2, ... (plus ``start - 1``) in ``order_by`` order per partition.

    The order must be unique within a partition for the numbers to be
    deterministic.
    """
    numbered = running_aggregate(
        df,
        F.lit(1).cast("long"),
        out=out,
        order_by=order_by,
        partition_by=partition_by,
        how="sum",
        chunk_rows=chunk_rows,
    )
    base = start if isinstance(start, Column) else F.lit(start)
    return numbered.withColumn(out, (F.col(out) + base - 1).cast("long"))
