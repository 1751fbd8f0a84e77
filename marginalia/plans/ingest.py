"""Loading an ordered list of exports into a library.

The load is a composition of DataFrame jobs::

    line tables -> framing -> parsing -> mentions (+ rejects, skipped)
    mentions + stored books -> book resolution -> book ids per mention
    mentions + stored annotations -> merge per (book_id, text) -> annotations
    -> per-file report; books, annotations, rejects and report as a new snapshot

Loading files in consecutive runs gives the same library as one run: books are
cached per file only, and every merge rule is a fold that continues from the
stored row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginalia import schemas
from marginalia.functions.location import location_json
from marginalia.operators import annotations as ann
from marginalia.operators.books import BookResolution, resolve_books
from marginalia.operators.extract import Staged, stage
from marginalia.sources import tables
from marginalia.sources.clippings import concatenated_stream_lines, frame_pieces
from marginalia.sources.library import Library, LibraryStore, bucket_of, empty_library, parse_annotations
from marginalia.sources.tables import Exports
from marginalia.session import materialize


class RejectedRecord(RuntimeError):
    """Raised by a strict load: names the first rejected record in load order."""


@dataclass(frozen=True)
class LoadResult:
    library: Library  # the library after the load
    staged: Staged
    resolution: BookResolution
    keys: DataFrame  # one row per touched key, with ids (see operators.annotations) but without its text
    merged: DataFrame  # the same with texts
    existed: DataFrame  # file_id, rec_seq, book_id, existed
    report: DataFrame  # file_id, path, inserted, updated, skipped, rejected
    stored: Library  # the library before the load
    buckets: list[int] | None  # the stored buckets that the load touches; None if the library is in no store
    touched: Library  # the library after the load, with the annotations of these buckets only


def stored_library_from_tables(spark: SparkSession, folder: str, name: str = "library") -> Library:
    """A stored library, as the tables <name>_books and <name>_annotations; empty if neither exists."""
    try:
        books = tables.read_stored_books(spark, folder, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_library(spark)
    raw = tables.read_stored_annotations_raw(spark, folder, name)
    return Library(books=books, annotations=parse_annotations(raw))


def ingest_report(files: DataFrame, staged: Staged, merged: DataFrame) -> DataFrame:
    """Per export file: inserted, updated, skipped and rejected counts (zeros included).

    A mention inserts exactly when it is the first mention of a key that was not
    stored, so inserts are counted from the merged keys; every other valid
    mention of the file is an update.
    """
    inserted = (
        merged.where(F.col("stored_id").isNull())
        .groupBy(F.col("first_file_id").alias("file_id"))
        .agg(F.count(F.lit(1)).alias("n_inserted"))
    )
    counts = (
        staged.mentions.groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("n_valid"))
        .join(inserted, "file_id", "left")
        .select(
            "file_id",
            F.coalesce("n_inserted", F.lit(0)).alias("inserted"),
            (F.col("n_valid") - F.coalesce("n_inserted", F.lit(0))).alias("updated"),
        )
    )
    skipped = staged.skipped.groupBy("file_id").agg(F.count(F.lit(1)).alias("skipped"))
    rejected = staged.rejects.groupBy("file_id").agg(F.count(F.lit(1)).alias("rejected"))
    out = files.select("file_id", "path")
    for part in (counts, skipped, rejected):
        out = out.join(part, "file_id", "left")
    return out.select(
        "file_id",
        "path",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("inserted", "updated", "skipped", "rejected")],
    )


def load(
    exports: Exports,
    stored: Library,
    *,
    staged: Staged | None = None,
    report_files: DataFrame | None = None,
    book_only: DataFrame | None = None,
) -> LoadResult:
    """Load the exports onto a stored library; nothing is written.

    ``book_only`` rows (file_id, rec_seq, isbn, name, authors) take part in book
    resolution but carry no annotation.
    """
    staged = stage(exports) if staged is None else staged
    mentions = staged.mentions
    book_mentions = mentions.select("file_id", "rec_seq", "isbn", "name", "authors")
    if book_only is not None:
        book_mentions = book_mentions.unionByName(book_only.select("file_id", "rec_seq", "isbn", "name", "authors"))
    resolution = resolve_books(book_mentions, stored.books)
    book_map = resolution.book_map.transform(materialize)
    # Texts stay where they are: mentions are matched by the id of their text.
    short = mentions.select("file_id", "rec_seq", ann.text_id("text"), "location", "ts", "origin", "type")
    with_books = short.join(book_map, ["file_id", "rec_seq"])
    buckets, part, rest = None, stored.annotations, None
    if stored.snapshot is not None:
        buckets = [row["bucket"] for row in book_map.select(bucket_of("book_id")).distinct().collect()]  # BUCKET_COUNT at most
        part, rest = stored.snapshot.split_annotations(buckets)
    keys = ann.merge_keys(with_books, part, stored.annotations)
    merged, annotations = ann.upsert(with_books, part, texts=mentions.select("file_id", "rec_seq", "text"), merged=keys)
    touched = Library(books=resolution.books, annotations=annotations)
    existed = ann.mention_existed(with_books, keys)
    files = exports.files if report_files is None else report_files
    report = ingest_report(files, staged, keys)
    library = touched if rest is None else Library(books=resolution.books, annotations=annotations.unionByName(rest))
    return LoadResult(
        library=library,
        staged=staged,
        resolution=resolution,
        keys=keys,
        merged=merged,
        existed=existed,
        report=report,
        stored=stored,
        buckets=buckets,
        touched=touched,
    )


def annotation_rows(library: Library) -> DataFrame:
    """One row per annotation with its book's final fields and canonical JSON location."""
    books = library.books.select(
        F.col("id").alias("book_id"), "isbn", "name", "authors"
    )
    return library.annotations.join(books, "book_id", "left").select(
        F.col("id").alias("annotation_id"),
        "book_id",
        "isbn",
        "name",
        "authors",
        "text",
        location_json(F.col("location")).alias("location"),
        "ts",
        "origin",
        "type",
    )


def run_load(
    spark: SparkSession,
    exports: Exports,
    store: LibraryStore,
    *,
    initial: Library | None = None,
    label: str = "load",
    strict: bool = False,
    staged: Staged | None = None,
) -> tuple[LoadResult, int]:
    """Load exports onto the newest snapshot of ``store`` (or ``initial`` when it has
    none) and commit a new snapshot with rejects and the per-file report."""
    stored = store.read() if store.latest() is not None else (initial or empty_library(spark))
    staged = stage(exports) if staged is None else staged
    if strict:
        first = first_reject(staged.rejects)
        if first is not None:
            raise RejectedRecord(
                f"file {first['file_id']} record {first['rec_seq']} ({first['path']}): {first['reason']}"
            )
    result = load(exports, stored, staged=staged)
    last = exports.files.agg(F.max("file_id").alias("m")).first()["m"]
    snapshot = store.write(
        result.touched,
        buckets=result.buckets,
        label=label,
        last_file_id=last,
        rejects=staged.rejects,
        report=result.report,
    )
    return result, snapshot


def first_reject(rejects: DataFrame):
    """The reject earliest in load order, or None."""
    rows = rejects.orderBy("file_id", "rec_seq").limit(1).collect()
    return rows[0].asDict() if rows else None


def concatenated_clippings(exports: Exports) -> Staged:
    """Stage all clippings files as one stream: origin 'stdin', one book cache."""
    lines = concatenated_stream_lines(exports)
    records = frame_pieces(lines)
    files = exports.files.sparkSession.createDataFrame(
        [(0, "stdin", "clippings", None, None)], schemas.EXPORT_FILES
    )
    stream = Exports(files=files, clipping_lines=exports.clipping_lines.where(F.lit(False)),
                     csv_lines=exports.csv_lines.where(F.lit(False)))
    return stage(stream, clippings_records=records, clippings_origin=F.lit("stdin"), include_csv=False)


def files_of_kind(exports: Exports, kind: str) -> Exports:
    return Exports(
        files=exports.files.where(F.col("kind") == kind),
        clipping_lines=exports.clipping_lines,
        csv_lines=exports.csv_lines,
    )


def files_where(exports: Exports, condition: Column) -> Exports:
    return Exports(files=exports.files.where(condition), clipping_lines=exports.clipping_lines,
                   csv_lines=exports.csv_lines)


def resume_load(
    spark: SparkSession,
    exports: Exports,
    store: LibraryStore,
    *,
    initial: Library | None = None,
    label: str = "resume",
) -> tuple[LoadResult, int] | None:
    """Continue a stopped load: load only the files after the newest committed snapshot.

    Returns None when every file is already covered.
    """
    last = store.latest()
    rest = exports if last is None or last["last_file_id"] is None else files_where(
        exports, F.col("file_id") > F.lit(last["last_file_id"])
    )
    if rest.files.limit(1).count() == 0:
        return None
    return run_load(spark, rest, store, initial=initial, label=label)


def leave_partial_snapshot(store: LibraryStore) -> None:
    """Write the books of the next snapshot without committing it, as a crash would."""
    last = store.latest()
    n = (last["snapshot"] if last else 0) + 1
    store.read().books.write.mode("overwrite").parquet(f"{store.root}/snapshot={n}/books")
