"""Jobs over a folder of export and library tables, one function per job.

Every function takes a Spark session and the folder holding the Parquet tables
(export_files, clipping_lines, csv_lines, library_books, library_annotations)
and returns a DataFrame. Jobs that load a library write it as snapshots under a
fresh folder inside ``spark.checkpoint.dir`` and return what was written.

Within one session, the staged load of a folder is computed once and shared by
the jobs that read it, until a file of the folder changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginalia.functions import clippings as clip
from marginalia.functions.isbn import isbn_from_url
from marginalia.functions.location import location_json
from marginalia.operators import analysis, devices, library_merge
from marginalia.operators import annotations as ann
from marginalia.operators import books as bk
from marginalia.operators.extract import Staged, stage
from marginalia.operators.extract import structure_clipping_blocks as _blocks
from marginalia.operators.numbering import dense_number
from marginalia.plans import ingest as ing
from marginalia.session import materialize, checkpoint_dir, configure, scratch_path
from marginalia.sources import highlight_csv, tables
from marginalia.sources.clippings import frame_clipping_records as _frame
from marginalia.sources.library import Library, LibraryStore, empty_library

_memo: dict = {}


def _files_of(spark: SparkSession, folder: str) -> int:
    """A hash of the paths, sizes and times of the files that hold the folder's tables."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return hash(tuple(sorted(files.select("path", "length", "modificationTime").collect())))


def _cached(spark: SparkSession, folder: str, key: str, build):
    configure(spark)
    checkpoint_dir(spark)
    k = (spark.sparkContext.applicationId, folder, _files_of(spark, folder), key)
    if k not in _memo:
        _memo[k] = build()
    return _memo[k]


def _exports(spark: SparkSession, folder: str) -> tables.Exports:
    configure(spark)
    checkpoint_dir(spark)
    return _cached(spark, folder, "exports", lambda: tables.read_exports(spark, folder))


def _staged(spark: SparkSession, folder: str) -> Staged:
    return _cached(spark, folder, "staged", lambda: stage(_exports(spark, folder)))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return _cached(spark, folder, "records", lambda: _frame(_exports(spark, folder)))


def _csv_records(spark: SparkSession, folder: str) -> DataFrame:
    return _cached(spark, folder, "csv_records", lambda: highlight_csv.csv_records(_exports(spark, folder)))


def _stored(spark: SparkSession, folder: str) -> Library:
    return _cached(spark, folder, "stored", lambda: ing.stored_library_from_tables(spark, folder))


def _load_empty(spark: SparkSession, folder: str) -> ing.LoadResult:
    return _cached(
        spark, folder, "load_empty",
        lambda: ing.load(_exports(spark, folder), empty_library(spark), staged=_staged(spark, folder)),
    )


def _load_stored(spark: SparkSession, folder: str) -> ing.LoadResult:
    return _cached(
        spark, folder, "load_stored",
        lambda: ing.load(_exports(spark, folder), _stored(spark, folder), staged=_staged(spark, folder)),
    )


def _resolution_stored(spark: SparkSession, folder: str) -> bk.BookResolution:
    return _cached(
        spark, folder, "resolution_stored",
        lambda: bk.resolve_books(_staged(spark, folder).mentions, _stored(spark, folder).books, with_changes=True),
    )


# ---- framing and parsing -----------------------------------------------------------


def frame_clipping_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every clippings record in file order: file_id, rec_seq, raw."""
    return _records(spark, folder).select("file_id", "rec_seq", "raw")


def sequence_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every export file with the line numbers they span."""
    clips = _records(spark, folder).select(
        "file_id", F.lit("clippings").alias("kind"), "rec_seq", "first_line_no", "last_line_no"
    )
    csv = read_highlight_csv_records_full(spark, folder).select(
        "file_id", F.lit("csv").alias("kind"), "rec_seq", "first_line_no", "last_line_no"
    )
    return clips.unionByName(csv)


def detect_csv_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Layout of each CSV export by its exact header: csv_v1, csv_v2, unknown or empty."""
    ex = _exports(spark, folder)
    return highlight_csv.detect_csv_formats(ex, _csv_records(spark, folder)).select("file_id", "path", "format")


def read_highlight_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Data records of v1 and v2 CSV exports with their fields as read."""
    return read_highlight_csv_records_full(spark, folder).select("file_id", "rec_seq", "n_fields", "fields")


def structure_clipping_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Title, metadata and body of each clippings record that can carry an annotation."""
    return _blocks(_records(spark, folder))


def parse_clipping_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Book name and authors of each distinct clippings title line."""
    titles = _blocks(_records(spark, folder)).select("title").distinct()
    t = F.col("title")
    return titles.select(
        "title",
        clip.title_name(t).alias("name"),
        F.when(~clip.title_is_bad(t), clip.title_authors(t)).alias("authors"),
        clip.title_is_bad(t).alias("bad_title"),
    )


def parse_clipping_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Type, page and location ranges and date text of each distinct metadata line."""
    metas = _blocks(_records(spark, folder)).select("metadata").distinct()
    metas = clip.with_metadata_parts(metas, F.col("metadata"))
    f = clip.metadata_fields(F.col("metadata"))
    return metas.select(
        "metadata",
        f["matched"].alias("matched"),
        f["type"].alias("type"),
        f["page_start"].alias("page_start"),
        f["page_end"].alias("page_end"),
        f["location_start"].alias("location_start"),
        f["location_end"].alias("location_end"),
        f["time_text"].alias("time_text"),
    )


def parse_clipping_times(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamp of each distinct date text, trying the four device layouts in order."""
    texts = (
        parse_clipping_metadata(spark, folder).where(F.col("time_text").isNotNull()).select("time_text").distinct()
    )
    texts = texts.withColumn("_parts", clip.time_parts(F.col("time_text")))
    return texts.select("time_text", clip.time_from_parts(F.col("_parts")).alias("ts"))


def extract_clipping_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed mentions of the valid clippings records."""
    return _staged(spark, folder).mentions.where(F.col("format") == "clippings")


def extract_isbns(spark: SparkSession, folder: str) -> DataFrame:
    """ISBN of each distinct Book URL in the CSV exports."""
    recs = read_highlight_csv_records_full(spark, folder)
    url = F.when(F.col("format") == "csv_v1", F.get("fields", 4)).otherwise(F.get("fields", 3))
    urls = recs.select(url.alias("url")).where(F.col("url").isNotNull()).distinct()
    return urls.select("url", isbn_from_url(F.col("url")).alias("isbn"))


def read_highlight_csv_records_full(spark: SparkSession, folder: str) -> DataFrame:
    """Data records of v1 and v2 CSV exports with all that is known of them."""
    ex, records = _exports(spark, folder), _csv_records(spark, folder)
    # Stored, so that Spark knows how small it is and leaves the text of the records where it is.
    formats = _cached(spark, folder, "formats", lambda: highlight_csv.detect_csv_formats(ex, records).transform(materialize, "formats"))
    return highlight_csv.read_highlight_csv_records(ex, records, formats)


def extract_csv_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions of the valid CSV records of both layouts."""
    return _staged(spark, folder).mentions.where(F.col("format") != "clippings")


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected record with the first reason that applies."""
    return _staged(spark, folder).rejects


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects counted per file and reason."""
    return _staged(spark, folder).rejects.groupBy("file_id", "reason").agg(
        F.first("path").alias("path"),
        F.count(F.lit(1)).alias("n_rejects"),
        F.min("rec_seq").alias("first_rec_seq"),
    )


def stage_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """All valid mentions of both kinds in load order."""
    return _staged(spark, folder).mentions


def late_arriving_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export files modified before some file listed ahead of them."""
    configure(spark)
    return analysis.late_arriving_files(tables.read_exports(spark, folder).files)


def repeated_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export files identical to, or extending, an earlier export."""
    ex = _exports(spark, folder)
    lines = ex.clipping_lines.join(ex.files.where(F.col("kind") == "clippings").select("file_id"), "file_id", "left_semi")
    lines = lines.unionByName(
        ex.csv_lines.join(ex.files.where(F.col("kind") == "csv").select("file_id"), "file_id", "left_semi")
    )
    # Lines are put in order without their text, which only has to be told apart.
    lines = lines.select("file_id", "line_no", analysis.fingerprint("line"))
    lines = dense_number(lines, out="line_rank", order_by=["line_no"], partition_by=["file_id"])
    clip_recs = _records(spark, folder).select("file_id", "rec_seq", "raw")
    # CSV records are equal if their fields are, however their lines end or are quoted.
    csv_recs = read_highlight_csv_records_full(spark, folder).select("file_id", "rec_seq", F.to_json("fields").alias("raw"))
    return analysis.repeated_export_files(ex.files, lines, clip_recs.unionByName(csv_recs))


# ---- books -------------------------------------------------------------------------


def distinct_book_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file and book description of the staged mentions."""
    return bk.distinct_book_mentions(_staged(spark, folder).mentions)


def match_books(spark: SparkSession, folder: str) -> DataFrame:
    """Each mention matched against the fixed stored catalogue."""
    return bk.match_books(_staged(spark, folder).mentions, _stored(spark, folder).books)


def resolve_books(spark: SparkSession, folder: str) -> DataFrame:
    """The book table after resolving the load onto the stored catalogue."""
    return _resolution_stored(spark, folder).books


def attach_book_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The book each mention resolved to when it arrived."""
    return _resolution_stored(spark, folder).book_map


def book_identity_log(spark: SparkSession, folder: str) -> DataFrame:
    """Field changes each mention's hit made to an existing book."""
    return _resolution_stored(spark, folder).changes


def _link_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _cached(
        spark, folder, "link_nodes",
        lambda: bk.link_components(_staged(spark, folder).mentions, _stored(spark, folder).books).transform(materialize),
    )


def book_link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Book-key nodes labelled with their link component."""
    return _link_nodes(spark, folder)


def ambiguous_book_components(spark: SparkSession, folder: str) -> DataFrame:
    """Link components with several names, ISBNs or stored books."""
    summary = bk.component_summary(_staged(spark, folder).mentions, _stored(spark, folder).books,
                                   _link_nodes(spark, folder))
    return summary.where((F.col("n_names") > 1) | (F.col("n_isbns") > 1) | (F.col("n_stored_books") > 1))


def duplicate_book_names(spark: SparkSession, folder: str) -> DataFrame:
    """Stored books sharing one exact name."""
    configure(spark)
    return analysis.duplicate_book_names(tables.read_stored_books(spark, folder))


def isbn_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """ISBNs that arrive with more than one title."""
    return analysis.isbn_name_conflicts(_staged(spark, folder).mentions, _stored(spark, folder).books)


def book_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Book names that differ only in case, white space or Unicode form."""
    return analysis.book_name_variants(_staged(spark, folder).mentions, _stored(spark, folder).books)


def books_without_isbn(spark: SparkSession, folder: str) -> DataFrame:
    """Books of the loaded library without an ISBN, with their annotation counts."""
    lib = _load_stored(spark, folder).library
    return analysis.books_without_isbn(lib.books, lib.annotations)


# ---- annotations -------------------------------------------------------------------


def collapse_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """One annotation per (book_id, text) of a load into an empty library."""
    merged = _load_empty(spark, folder).merged
    return merged.select(
        "book_id", "text", "location", "ts", "origin", "type", "first_file_id", "first_rec_seq", "n_mentions"
    )


def match_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Each mention marked new or already seen, against the stored library."""
    return _load_stored(spark, folder).existed


def upsert_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """The annotation table after merging the load onto the stored one."""
    return analysis.canonical_annotations(_load_stored(spark, folder).library.annotations)


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the books and annotations a load onto the stored library creates."""
    res = _load_stored(spark, folder)
    books = res.resolution.created.select(F.lit("book").alias("entity"), "id", "file_id", "rec_seq")
    notes = res.keys.where(F.col("stored_id").isNull()).select(
        F.lit("annotation").alias("entity"), "id",
        F.col("first_file_id").alias("file_id"), F.col("first_rec_seq").alias("rec_seq"),
    )
    return books.unionByName(notes)


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file counts of a load onto the stored library, written next to its snapshot."""
    store = LibraryStore(spark, scratch_path(spark, "library"))
    _, n = ing.run_load(spark, _exports(spark, folder), store, initial=_stored(spark, folder),
                        staged=_staged(spark, folder))
    return store.read_table(n, "report")


def annotation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each touched annotation with the mentions merged into it, in arrival order."""
    res = _load_stored(spark, folder)
    mentions = res.staged.mentions.select("file_id", "rec_seq", ann.text_id("text")).join(
        res.resolution.book_map, ["file_id", "rec_seq"]
    )
    keyed = mentions.join(res.keys.select(*ann.KEY, "id", "stored_id"), ann.KEY)
    return keyed.groupBy("id").agg(
        F.max(F.col("stored_id").isNotNull()).alias("stored"),
        F.count(F.lit(1)).alias("n_mentions"),
        F.array_sort(F.collect_list(F.struct("file_id", "rec_seq"))).alias("mentions"),
    )


def erased_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored annotations whose location the load erased."""
    from marginalia.functions.location import location_is_empty

    m = _load_stored(spark, folder).keys
    return m.where(
        F.col("stored_id").isNotNull()
        & ~location_is_empty(F.col("stored_location"))
        & location_is_empty(F.col("location"))
    ).select(
        "id",
        "book_id",
        location_json(F.col("stored_location")).alias("stored_location"),
        F.col("last_empty_file_id").alias("erased_by_file_id"),
        F.col("last_empty_rec_seq").alias("erased_by_rec_seq"),
    )


def ts_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Touched annotations whose final time is earlier than the latest time they saw."""
    m = _load_stored(spark, folder).keys
    return m.where(F.col("ts") < F.col("latest_ts")).select(
        "id", F.col("ts").alias("final_ts"), F.col("latest_ts")
    )


def load_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted, updated and unchanged annotations between the stored table and the load."""
    before = analysis.canonical_annotations(_stored(spark, folder).annotations)
    after = upsert_annotations(spark, folder)
    return analysis.load_changes(before, after)


def validate_library(spark: SparkSession, folder: str) -> DataFrame:
    """Integrity violations of the stored library tables."""
    configure(spark)
    books = spark.read.parquet(f"{folder.rstrip('/')}/library_books.parquet")
    notes = tables.read_stored_annotations_raw(spark, folder)
    return analysis.validate_library(books, notes)


def read_library(spark: SparkSession, folder: str) -> DataFrame:
    """The stored annotations with typed locations; unreadable locations stop the job."""
    return _stored(spark, folder).annotations


def write_library_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored library as a new snapshot and return its annotations as written."""
    store = LibraryStore(spark, scratch_path(spark, "library"))
    n = store.write(_stored(spark, folder), label="copy", last_file_id=None)
    return store.read_table(n, "annotations")


# ---- end-to-end loads ------------------------------------------------------------------


def _written_rows(store: LibraryStore) -> DataFrame:
    return ing.annotation_rows(store.read())


def _ingest(spark: SparkSession, folder: str, exports: tables.Exports, *, initial: Library | None = None,
            staged: Staged | None = None) -> DataFrame:
    store = LibraryStore(spark, scratch_path(spark, "library"))
    ing.run_load(spark, exports, store, initial=initial, staged=staged)
    return _written_rows(store)


def library_by_book(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct annotations of the clippings files by book name and exact text."""
    ex = ing.files_of_kind(_exports(spark, folder), "clippings")
    mentions = stage(ex, include_csv=False).mentions
    rows = ann.merge_rows(mentions.withColumn("book_id", F.col("name")), None)
    merged = ann.collapse(rows)
    return merged.select(
        F.col("book_id").alias("name"), "text", "type", location_json(F.col("location")).alias("location"), "ts",
        "origin",
    )


def ingest_clippings(spark: SparkSession, folder: str) -> DataFrame:
    """Load every clippings export into an empty library."""
    ex = ing.files_of_kind(_exports(spark, folder), "clippings")
    return _ingest(spark, folder, ex, staged=stage(ex, include_csv=False))


def ingest_highlight_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load every web highlight CSV export into an empty library."""
    ex = ing.files_of_kind(_exports(spark, folder), "csv")
    return _ingest(spark, folder, ex)


def ingest_all_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load all exports of both kinds, in file order, into an empty library."""
    return _ingest(spark, folder, _exports(spark, folder), staged=_staged(spark, folder))


def ingest_into_stored_library(spark: SparkSession, folder: str) -> DataFrame:
    """Load all exports onto the library stored by earlier loads."""
    return _ingest(spark, folder, _exports(spark, folder), initial=_stored(spark, folder),
                   staged=_staged(spark, folder))


def ingest_concatenated_clippings(spark: SparkSession, folder: str) -> DataFrame:
    """Load all clippings files as one concatenated stream with origin 'stdin'."""
    ex = ing.files_of_kind(_exports(spark, folder), "clippings")
    staged = ing.concatenated_clippings(ex)
    store = LibraryStore(spark, scratch_path(spark, "library"))
    stream = tables.Exports(
        files=spark.createDataFrame([(0, "stdin", "clippings", None, None)], "file_id long, path string, kind string, device string, modified_at timestamp"),
        clipping_lines=ex.clipping_lines,
        csv_lines=ex.csv_lines,
    )
    ing.run_load(spark, stream, store, staged=staged)
    return _written_rows(store)


def reload_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load all exports into an empty library, then load the same list again."""
    ex = _exports(spark, folder)
    store = LibraryStore(spark, scratch_path(spark, "library"))
    staged = _staged(spark, folder)
    ing.run_load(spark, ex, store, label="first", staged=staged)
    ing.run_load(spark, ex, store, label="second", staged=staged)
    return _written_rows(store)


def resume_interrupted_ingest(spark: SparkSession, folder: str, stop_after_file_id: int | None = None) -> DataFrame:
    """Finish a load stopped after a committed snapshot, from that snapshot.

    The first run loads the files up to ``stop_after_file_id`` (default: the file
    at the middle position) and commits; a later snapshot is left half written, as
    a crash would leave it. The restart reads the newest committed snapshot and
    loads only the files after the last one it covers.
    """
    ex = _exports(spark, folder)
    if stop_after_file_id is None:
        ids = ex.files.select("file_id").orderBy("file_id")
        n = ids.count()
        stop_after_file_id = dense_number(ids, out="pos", order_by=["file_id"]).where(
            F.col("pos") == (n + 1) // 2
        ).first()["file_id"]
    store = LibraryStore(spark, scratch_path(spark, "library"))
    first = ing.files_where(ex, F.col("file_id") <= stop_after_file_id)
    ing.run_load(spark, first, store, initial=_stored(spark, folder), label="run-1")
    ing.leave_partial_snapshot(store)
    ing.resume_load(spark, ex, store, initial=_stored(spark, folder), label="run-2")
    return _written_rows(store)


def strict_ingest_check(spark: SparkSession, folder: str) -> DataFrame:
    """The first rejected record in load order, or no rows after a clean strict load."""
    store = LibraryStore(spark, scratch_path(spark, "library"))
    staged = _staged(spark, folder)
    try:
        ing.run_load(spark, _exports(spark, folder), store, strict=True, staged=staged)
    except ing.RejectedRecord:
        return staged.rejects.orderBy("file_id", "rec_seq").limit(1)
    return staged.rejects.where(F.lit(False))


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a library current while the export list arrives as a stream."""
    from marginalia.streaming.stream import run_stream_to_completion

    root = scratch_path(spark, "stream")
    store = run_stream_to_completion(spark, folder, root, initial=_stored(spark, folder))
    return _written_rows(store)


def stream_ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file report maintained while the export list streams in."""
    from marginalia.streaming.stream import run_stream_to_completion, stream_report

    root = scratch_path(spark, "stream")
    store = run_stream_to_completion(spark, folder, root, initial=_stored(spark, folder))
    return stream_report(store)


# ---- reports over mentions and libraries ---------------------------------------------


def _mentions_with_books_empty(spark: SparkSession, folder: str, *columns: str | Column) -> DataFrame:
    """The mentions (or these ``columns`` of them) of a load into an empty library with their books; annotations are not merged for it."""
    mentions = _staged(spark, folder).mentions
    books = _cached(
        spark, folder, "book_map_empty",
        lambda: bk.resolve_books(mentions, empty_library(spark).books).book_map.transform(materialize),
    )
    return (mentions.select("file_id", "rec_seq", *columns) if columns else mentions).join(books, ["file_id", "rec_seq"])


def cross_device_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Annotations occurring in more than one export file."""
    return analysis.cross_file_duplicates(_mentions_with_books_empty(spark, folder))


def export_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """How many annotation keys each pair of export files shares."""
    return analysis.export_overlap_pairs(_mentions_with_books_empty(spark, folder))


def _written(library: Library) -> Library:
    """The library with its annotations written, for jobs that read their texts several times."""
    return Library(books=library.books, annotations=materialize(library.annotations, "annotations"))


def _library_all(spark: SparkSession, folder: str) -> Library:
    return _cached(spark, folder, "library_all", lambda: _written(_load_empty(spark, folder).library))


def library_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """What each device contributed to the library that all exports make."""
    return devices.library_by_device(_exports(spark, folder).files, _mentions_with_books_empty(spark, folder, ann.text_id("text")))


def popular_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of each book that several devices highlighted."""
    mentions = _mentions_with_books_empty(spark, folder).where("format = 'clippings' and type = 'highlight'")
    return devices.popular_passages(_exports(spark, folder).files, mentions)


def recover_personal_notes(spark: SparkSession, folder: str) -> DataFrame:
    """The personal notes of web exports, each with the annotation it belongs to."""
    res = _load_empty(spark, folder)
    mentions = res.staged.mentions.where("format != 'clippings'").join(res.resolution.book_map, ["file_id", "rec_seq"])
    return devices.personal_notes(read_highlight_csv_records_full(spark, folder), mentions, res.merged)


def book_merge_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of books of the loaded library that are probably one."""
    return library_merge.book_merge_candidates(_written(_load_stored(spark, folder).library))


def _write_merged(spark: SparkSession, merged: library_merge.MergedLibrary) -> LibraryStore:
    store = LibraryStore(spark, scratch_path(spark, "library"))
    store.write(merged.library, label="merge", last_file_id=None, rejects=merged.set_aside, book_map=merged.book_map)
    return store


def merge_duplicate_books(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded library with books under differently written names merged, as written."""
    return _written_rows(_write_merged(spark, library_merge.merge_duplicate_books(_written(_load_stored(spark, folder).library))))


def _both_libraries(spark: SparkSession, folder: str) -> LibraryStore:
    other = ing.stored_library_from_tables(configure(spark), folder, "other_library")
    return _write_merged(spark, library_merge.merge_libraries(_stored(spark, folder), other))


def merge_libraries(spark: SparkSession, folder: str) -> DataFrame:
    """The stored library after a second one, built apart, was merged into it."""
    return _written_rows(_both_libraries(spark, folder))


def highlights_with_notes(spark: SparkSession, folder: str) -> DataFrame:
    """The notes of both libraries, each next to the highlights it was written on."""
    return library_merge.highlights_with_notes(_both_libraries(spark, folder).read().annotations)


def superseded_highlights(spark: SparkSession, folder: str) -> DataFrame:
    """Highlights contained in a longer highlight of the same book."""
    return analysis.superseded_highlights(_library_all(spark, folder).annotations)


def near_duplicate_highlights(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of highlights in one book with nearly the same words."""
    return analysis.near_duplicate_highlights(_library_all(spark, folder).annotations)


def text_variant_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Annotations of one book whose texts differ only in line endings, space or Unicode form."""
    return analysis.text_variant_collisions(_library_all(spark, folder).annotations)


def book_annotation_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, time range and sources per book of the loaded library."""
    lib = _load_stored(spark, folder).library
    return analysis.book_annotation_stats(lib.books, lib.annotations)


def reading_activity_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Annotations per calendar month and type."""
    return analysis.reading_activity_by_month(_load_stored(spark, folder).library.annotations)


def top_books_by_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty books with the most annotations."""
    lib = _load_stored(spark, folder).library
    return analysis.top_books(lib.books, lib.annotations)


def annotations_per_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Annotations and books per origin last supplying them."""
    return analysis.annotations_per_origin(_load_stored(spark, folder).library.annotations)


def approx_distinct_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct (name, text) pairs per file and for the whole load."""
    return analysis.approx_distinct_annotations(_staged(spark, folder).mentions)


def approx_hot_books(spark: SparkSession, folder: str) -> DataFrame:
    """Book names with at least one per cent of all mentions."""
    return analysis.hot_book_names(_staged(spark, folder).mentions)


def ingest_legacy_compatible(spark: SparkSession, folder: str) -> DataFrame:
    """Load all exports byte-compatibly with line-by-line loading, stopping at the first bad record."""
    from marginalia.plans.legacy import legacy_ingest

    return legacy_ingest(spark, _exports(spark, folder), _stored(spark, folder),
                         LibraryStore(spark, scratch_path(spark, "library")))


# ---- SQL statements of some jobs -------------------------------------------------------------------

SQL_STATED = ("frame_clipping_records", "late_arriving_files", "duplicate_book_names", "parse_clipping_titles")


def stated_sql(name: str) -> str:
    """Plain SQL (DuckDB dialect, tables as views) stating what the named job returns."""
    from importlib import resources

    return resources.files("marginalia.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
