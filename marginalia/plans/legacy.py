"""A byte-compatible load for libraries built by line-by-line, stop-on-error loading.

Differences from the standard load, all on purpose: records are cut the way the
line-by-line scanner cuts them and CR stays in titles and texts; a title loses the
character before its last '(' whatever it is; dates with lower-case am/pm fail;
a BOM before a CSV header makes the header unknown; and the first bad record in
load order stops the load. Records before it stay loaded, and when a line-by-line
load stores the failing record's book before failing (a bad metadata line or
date text in clippings, a bad date in CSV), that book is stored as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginalia.operators.extract import Staged, stage
from marginalia.plans.ingest import annotation_rows, files_where, first_reject, load
from marginalia.sources.clippings import clipping_file_lines, frame_pieces_as_scanned
from marginalia.sources.library import Library, LibraryStore
from marginalia.sources.tables import Exports

# Failures found only after a line-by-line load has stored the record's book.
BOOK_STORED_BEFORE_FAILURE = ("bad_metadata", "bad_timestamp", "bad_date")


def legacy_stage(exports: Exports) -> Staged:
    records = frame_pieces_as_scanned(clipping_file_lines(exports))
    return stage(exports, clippings_records=records, legacy=True)


def legacy_ingest(spark: SparkSession, exports: Exports, stored: Library, store: LibraryStore) -> DataFrame:
    """Load onto ``stored`` up to the first bad record; write one snapshot; return its rows."""
    staged = legacy_stage(exports)
    first = first_reject(staged.rejects)
    book_only = None
    if first is not None:
        f, r = F.lit(first["file_id"]).cast("long"), F.lit(first["rec_seq"]).cast("long")
        before = (F.col("file_id") < f) | ((F.col("file_id") == f) & (F.col("rec_seq") < r))
        staged = Staged(
            mentions=staged.mentions.where(before),
            rejects=staged.rejects.where(
                (F.col("file_id") == first["file_id"]) & (F.col("rec_seq") == first["rec_seq"])
            ),
            skipped=staged.skipped.where(before),
            reject_books=staged.reject_books,
        )
        if first["reason"] in BOOK_STORED_BEFORE_FAILURE:
            book_only = staged.reject_books.where(
                (F.col("file_id") == first["file_id"]) & (F.col("rec_seq") == first["rec_seq"])
            )
        exports = files_where(exports, F.col("file_id") <= first["file_id"])
    result = load(exports, stored, staged=staged, book_only=book_only)
    last = exports.files.agg(F.max("file_id").alias("m")).first()["m"]
    n = store.write(result.library, label="legacy", last_file_id=last, rejects=staged.rejects, report=result.report)
    return annotation_rows(store.read())
