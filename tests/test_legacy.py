from marginalia.plans.legacy import legacy_ingest
from marginalia.session import scratch_path
from marginalia.sources.clippings import clipping_file_lines, frame_pieces_as_scanned
from marginalia.sources.library import LibraryStore, empty_library

from .conftest import make_exports


def test_legacy_load_keeps_crs_cuts_titles_and_stops_at_first_bad_record(spark):
    # Invented clippings in a CRLF file: two good records, a bad metadata line, then a good one.
    text = (
        "Tide(A)\n- Your Highlight on page 1 | Added on Monday, 4 March 2019 1:00:00\n\nline one\nline two\n==========\n"
        "Salt Roads (B)\n- Your Note at location 4 | Added on Monday, 4 March 2019 2:00:00\n\nnote\n==========\n"
        "Broken (C)\n- Your Highlight on page xii | Added on Monday, 4 March 2019 3:00:00\n\nbad\n==========\n"
        "After (D)\n- Your Highlight on page 2 | Added on Monday, 4 March 2019 4:00:00\n\nlate\n==========\n"
    ).replace("\n", "\r\n")
    ex = make_exports(spark, [(1, "crlf.txt", "clippings", text)])
    store = LibraryStore(spark, scratch_path(spark, "test-legacy"))
    rows = legacy_ingest(spark, ex, empty_library(spark), store).orderBy("annotation_id").collect()
    assert [(r.name, r.authors, r.text) for r in rows] == [
        ("Tid", "A", "line one\r\nline two"),
        ("Salt Roads", "B", "note"),
    ]
    books = [(r.id, r.name) for r in store.read().books.orderBy("id").collect()]
    # The failing record's book was stored before its metadata line failed.
    assert books == [(1, "Tid"), (2, "Salt Roads"), (3, "Broken")]


def test_a_skipped_equals_sign_is_no_part_of_the_next_separator(spark):
    # Made-up records after runs of 20, 21 and 22 equals signs.
    text = "one\n" + "=" * 20 + "\ntwo\n" + "=" * 21 + "\nthree" + "=" * 22 + "\nfour"
    records = frame_pieces_as_scanned(clipping_file_lines(make_exports(spark, [(1, "a.txt", "clippings", text)])))
    assert [r.raw for r in records.orderBy("rec_seq").collect()] == ["one", "=" * 9 + "\ntwo", "", "three", "", "four"]
