import datetime as dt

from pyspark.sql import functions as F

from marginalia import schemas
from marginalia.plans.ingest import annotation_rows, concatenated_clippings, load, resume_load, run_load
from marginalia.session import scratch_path
from marginalia.sources.library import Library, LibraryStore, empty_library, parse_annotations

from .conftest import make_exports
from .samples import DEVICE_TXT, V1_CSV, V2_CSV

URL = "https://books.example/9781234567897/"


def _exports(spark):
    return make_exports(
        spark, [(1, "device.txt", "clippings", DEVICE_TXT), (2, "v1.csv", "csv", V1_CSV), (3, "v2.csv", "csv", V2_CSV)]
    )


def test_end_to_end_load(spark):
    store = LibraryStore(spark, scratch_path(spark, "test-library"))
    result, n = run_load(spark, _exports(spark), store)
    lib = store.read()
    books = [tuple(r) for r in lib.books.orderBy("id").collect()]
    assert books == [(1, "9781234567897", "Salt Roads, revised", "M. Okafor"), (2, "", "Field Notes", "")]
    rows = annotation_rows(lib).orderBy("annotation_id").collect()
    got = [(r.annotation_id, r.book_id, r.text, r.location, r.ts, r.origin, r.type) for r in rows]
    assert got == [
        (1, 1, "The tide keeps no ledger.", "{}", dt.datetime(2021, 3, 4), URL, "highlight"),
        (2, 2, "first line\nsecond line", '{"locationStart":44}', dt.datetime(2019, 3, 5, 8), "device.txt", "note"),
        (3, 1, 'Say "when",\nthen stop.', "{}", dt.datetime(2022, 1, 2), URL, "highlight"),
    ]
    report = [tuple(r) for r in store.read_table(n, "report").orderBy("file_id").collect()]
    assert report == [(1, "device.txt", 2, 1, 1, 0), (2, "v1.csv", 0, 1, 0, 0), (3, "v2.csv", 1, 0, 0, 0)]


def test_two_runs_equal_one_and_partial_snapshots_are_ignored(spark):
    ex = _exports(spark)
    one = LibraryStore(spark, scratch_path(spark, "test-one"))
    run_load(spark, ex, one)
    two = LibraryStore(spark, scratch_path(spark, "test-two"))
    first = ex.files.where(F.col("file_id") <= 1)
    from marginalia.sources.tables import Exports

    run_load(spark, Exports(first, ex.clipping_lines, ex.csv_lines), two)
    # a crashed later run left books without a commit
    two.read().books.limit(1).write.parquet(f"{two.root}/snapshot=2/books")
    resume_load(spark, ex, two)
    a = annotation_rows(one.read()).orderBy("annotation_id").collect()
    b = annotation_rows(two.read()).orderBy("annotation_id").collect()
    assert a == b
    assert resume_load(spark, ex, two) is None


def test_concatenated_stream_has_one_origin_and_cache(spark):
    ex = make_exports(
        spark,
        [
            (1, "a.txt", "clippings", "T (x)\n- Note at location 1 | Added on Monday, 4 March 2019 1:00:00\n\none\n====="),
            (2, "b.txt", "clippings", "=====\nT (y)\n- Note at location 2 | Added on Monday, 4 March 2019 1:00:00\n\ntwo\n"),
        ],
    )
    staged = concatenated_clippings(ex)
    rows = staged.mentions.orderBy("rec_seq").collect()
    assert [(r.text, r.origin, r.authors) for r in rows] == [("one", "stdin", "x"), ("two", "stdin", "y")]
    res = load(ex, empty_library(spark), staged=staged)
    assert [tuple(r) for r in res.library.books.collect()] == [(1, "", "T", "x")]


def test_a_load_writes_the_buckets_of_its_books_only(spark):
    store = LibraryStore(spark, scratch_path(spark, "test-buckets"))
    books = [(i, "", f"Book {i}", "") for i in range(1, 301)]
    notes = [(i, i % 300 + 1, f"Text {i}", "", None, "old", "note") for i in range(1, 901)] + [(901, None, "No book", "", None, "", "note")]
    stored = Library(spark.createDataFrame(books, schemas.BOOKS), parse_annotations(spark.createDataFrame(notes, schemas.ANNOTATIONS_STORED)))
    first = store.write(stored, label="first", last_file_id=None)
    clippings = "".join(f"{title}\n- Your Note on page 1 | Added on Monday, March 4, 2019 9:05:07 PM\n\n{text}\n==========\n" for title, text in [("Book 7", "Text 6"), ("Book 7", "New"), ("Other", "New")])
    result, second = run_load(spark, make_exports(spark, [(1, "a.txt", "clippings", clippings)]), store)

    before, after = store.bucket_places(first), store.bucket_places(second)
    moved = {key for key, place in after.items() if place == second}
    assert {table for table, _ in moved} == {"books", "annotations"} and len(moved) <= 4
    assert all(after[key] == before[key] for key in before.keys() - moved)
    library = store.read()
    for table in ("books", "annotations"):
        assert sorted(map(str, getattr(library, table).collect())) == sorted(map(str, getattr(result.library, table).collect()))
    assert library.books.count() == 301 and library.annotations.count() == 903
    assert [(r.id, r.book_id, r.origin) for r in library.annotations.where("origin = 'a.txt'").orderBy("id").collect()] == [(6, 7, "a.txt"), (902, 7, "a.txt"), (903, 301, "a.txt")]
