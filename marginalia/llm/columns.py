"""Add a column computed in Python to a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from marginalia.session import configure, materialize

#: Rows in an Arrow batch: texts can be long, so batches are kept short.
BATCH_ROWS = 1000


#: Values that a table may have to be sent to all executors whole; some tens of MB.
MOST_SENT = 2_000_000


def join_texts(documents: DataFrame, notes: DataFrame, on: str, how: str = "inner", lists: str | None = None, rows: int | None = None) -> DataFrame:
    """Join ``notes`` to documents without shuffling the texts, if the notes are few; else as Spark sees fit.

    ``lists`` names a column of ``notes`` whose elements count as values too; ``rows`` is a bound on its rows, if known.
    """
    notes = materialize(notes, rows=rows)
    values = notes.agg(F.count("*") + (F.coalesce(F.sum(F.size(lists)), F.lit(0)) if lists else 0)).first()[0]
    return documents.join(F.broadcast(notes) if values <= MOST_SENT else notes, on, how)


def prepare(spark):
    """Apply the session settings the text operators rely on."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark


def add_column(rows: DataFrame, name: str, kind: str, start: Callable) -> DataFrame:
    """``rows`` with a column ``name`` of SQL type ``kind``; a column of that name is replaced.

    ``start()`` runs once in every task and returns the function from an Arrow batch
    to the list of the column's values. Other columns pass through unchanged.
    """
    rows = rows.drop(name)
    type_ = _parse_datatype_string(kind)
    names = [*rows.columns, name]

    def run(batches):
        values = start()
        arrow = to_arrow_type(type_)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values(batch), arrow)], names=names)

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField(name, type_)]))
