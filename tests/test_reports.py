import datetime as dt
import itertools
import random

import pandas as pd
from pyspark.sql import functions as F

from marginalia import schemas
from marginalia.operators import analysis
from marginalia.plans.ingest import load
from marginalia.sources.clippings import frame_clipping_records
from marginalia.sources.library import Library, parse_annotations

from .conftest import make_exports

MENTIONS = "file_id long, rec_seq long, name string, text string"


def test_approx_counts_are_within_bounds(spark):
    rows = [(f, i, f"b{i % 7}", f"t{i % 301}") for f in range(1, 4) for i in range(1, 2001)]
    rows += [(9, i, "hot", "same") for i in range(1, 801)]
    m = spark.createDataFrame(rows, MENTIONS)
    est = {r.file_id: r.est_distinct for r in analysis.approx_distinct_annotations(m).collect()}
    exact = {f: len({(n, t) for ff, _, n, t in rows if ff == f}) for f in (1, 2, 3, 9)}
    exact[None] = len({(n, t) for _, _, n, t in rows})
    for f, n in exact.items():
        assert abs(est[f] - n) <= 0.02 * n, f
    hot = {r.name: r.est_mentions for r in analysis.hot_book_names(m).collect()}
    total = len(rows)
    for name in {n for _, _, n, _ in rows}:
        count = sum(1 for r in rows if r[2] == name)
        if count >= 0.01 * total:
            assert abs(hot[name] - count) <= 0.01 * count
        if count < 0.005 * total:
            assert name not in hot


def test_repeated_export_files(spark):
    a = "T\nm\n\none\n==========\nT\nm\n\ntwo\n=========="
    b = a + "\nT\nm\n\nthree\n=========="
    files = [
        (1, "dev/My Clippings.txt", "clippings", a),
        (2, "dev/My Clippings.txt", "clippings", b),  # later export of the same path
        (3, "other.txt", "clippings", a),  # same text, other path
        (4, "dev/My Clippings.txt", "clippings", a),  # listed again: identical, not longer
        (5, "dev/My Clippings.txt", "clippings", None),  # no lines
    ]
    ex = make_exports(spark, files)
    lines = ex.clipping_lines.withColumn("line_rank", F.col("line_no"))
    recs = frame_clipping_records(ex).select("file_id", "rec_seq", "raw")
    got = {(r.file_id, r.relation, r.earlier_file_id) for r in analysis.repeated_export_files(ex.files, lines, recs).collect()}
    assert got == {(2, "extends", 1), (3, "identical", 1), (4, "identical", 3)}
    # Fingerprints do as well as the texts, which then need not move.
    short = lines.select("file_id", "line_rank", analysis.fingerprint("line"))
    assert got == {(r.file_id, r.relation, r.earlier_file_id) for r in analysis.repeated_export_files(ex.files, short, recs).collect()}


def test_validate_library_flags_each_rule(spark):
    books = spark.createDataFrame([(1, "i", "A", "x"), (2, None, "B", "y")], "id long, isbn string, name string, authors string")
    ann = spark.createDataFrame(
        [
            (10, 1, "t", "{}", dt.datetime(2020, 1, 1), "o", "highlight"),
            (11, 1, "t", '{"pageStart":1}', dt.datetime(2020, 1, 1), "o", "note"),  # repeated key
            (12, 7, "u", "[1]", dt.datetime(2020, 1, 1), "o", "bookmark"),  # orphan, bad location, bad type
            (13, None, None, "", None, "o", None),  # orphan and NULLs
            (14, 2, "v", '{"pageStart":"3"}', dt.datetime(2020, 1, 1), "o", "note"),  # bad location
        ],
        schemas.ANNOTATIONS_STORED,
    )
    got = {(r.table_name, r.id, r.rule) for r in analysis.validate_library(books, ann).collect()}
    a = "library_annotations"
    assert got == {
        (a, 11, "repeated_key"),
        (a, 12, "orphan_book"),
        (a, 12, "bad_location"),
        (a, 12, "bad_type"),
        (a, 13, "orphan_book"),
        (a, 13, "null_value"),
        (a, 14, "bad_location"),
        ("library_books", 2, "null_value"),
    }


def test_merge_audits_on_a_stored_library(spark):
    # Invented library and exports for the test.
    books = spark.createDataFrame([(1, "", "T", "x")], schemas.BOOKS)
    stored = parse_annotations(
        spark.createDataFrame(
            [
                (5, 1, "kept", '{"pageStart":4}', dt.datetime(2022, 1, 1), "old.txt", "highlight"),
                (6, 1, "erased", '{"pageStart":9}', dt.datetime(2022, 1, 1), "old.txt", "highlight"),
                (7, 1, "untouched", "", dt.datetime(2022, 1, 1), "old.txt", "highlight"),
            ],
            schemas.ANNOTATIONS_STORED,
        )
    )
    text = (
        "T (x)\n- Your Highlight on page 1 | Added on Monday, 4 March 2019 1:00:00\n\nkept\n==========\n"
        "T (x)\n- Highlight Added on Monday, 4 March 2019 1:00:00\n\nerased\n==========\n"
        "T (x)\n- Highlight Added on Monday, 4 March 2019 1:00:00\n\nnew\n==========\n"
    )
    ex = make_exports(spark, [(3, "dev.txt", "clippings", text)])
    res = load(ex, Library(books=books, annotations=stored))
    m = {r.text: r for r in res.merged.collect()}
    assert m["kept"].id == 5 and tuple(m["kept"].location) == (4, None, None, None)
    assert m["erased"].id == 6 and m["erased"].last_empty_rec_seq == 2
    assert m["new"].id == 8 and m["new"].stored_id is None
    assert "untouched" not in m
    assert m["kept"].ts == dt.datetime(2019, 3, 4, 1) and m["kept"].latest_ts == dt.datetime(2022, 1, 1)
    after = analysis.canonical_annotations(res.library.annotations)
    before = analysis.canonical_annotations(stored)
    changes = {r.id: (r.change, tuple(r.changed_columns)) for r in analysis.load_changes(before, after).collect()}
    assert changes == {
        5: ("updated", ("ts", "origin")),
        6: ("updated", ("location", "ts", "origin")),
        7: ("unchanged", ()),
        8: ("inserted", ()),
    }
    report = {r.file_id: (r.inserted, r.updated) for r in res.report.collect()}
    assert report == {3: (1, 2)}


def test_near_duplicate_highlights_of_changed_texts(spark):
    rnd, rows = random.Random(5), []
    for book in (1, 2):
        for _ in range(25):
            words = ["in", "the", "end", *(f"w{rnd.randrange(40)}" for _ in range(rnd.randrange(0, 40)))]
            for _ in range(3):
                rows.append((len(rows), book, " ".join(words), rnd.choice(["highlight"] * 9 + ["note"])))
                words = list(words)
                words[rnd.randrange(len(words))] = "New"
    rows += [(900, 1, None, "highlight"), (901, 1, "", "highlight"), (902, 1, "two words", "highlight")]
    texts = {i: (book, text.lower().split()) for i, book, text, kind in rows if kind == "highlight" and text}
    sets = {i: (book, {tuple(w[k : k + 3]) for k in range(len(w) - 2)}) for i, (book, w) in texts.items()}
    expected = {}
    for (i, (book, a)), (j, (other, b)) in itertools.combinations(sets.items(), 2):
        if book == other and a and b and len(a & b) / len(a | b) >= 0.7:
            expected[book, i, j] = len(a & b) / len(a | b)
    found = analysis.near_duplicate_highlights(spark.createDataFrame(rows, "id long, book_id long, text string, type string"))
    assert {(r.book_id, r.id_a, r.id_b): r.similarity for r in found.collect()} == expected and expected


def test_export_overlap_counts_shared_keys_of_each_pair(spark):
    rows = [(1, 7, "a"), (2, 7, "a"), (3, 7, "a"), (1, 7, "a"), (1, 7, "b"), (3, 7, "b"), (1, 8, "b"), (2, 9, "c"), (4, 9, "d")]
    found = analysis.export_overlap_pairs(spark.createDataFrame(rows, "file_id long, book_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(1, 2, 1), (1, 3, 2), (2, 3, 1)}


def test_superseded_highlights_of_all_lengths(spark):
    rng = random.Random(5)
    whole = "".join(rng.choice("ab \u00e9\u6f22\U0001f600") for _ in range(700))
    texts = [whole, whole[::-1], "ab" * 90]
    for length in (1, 2, 3, 7, 8, 15, 16, 31, 33, 64, 127, 128, 300, 699):
        texts += [whole[at : at + length] for at in (0, (700 - length) // 2, 700 - length)]
    texts = list(dict.fromkeys(texts))
    rows = [(i, i % 2, text, "highlight") for i, text in enumerate(texts + texts[::-1])]
    rows.append((999, 0, whole[5:50], "note"))
    annotations = spark.createDataFrame(rows, "id long, book_id long, text string, type string")
    expected = {(b, i, j) for i, b, s, k in rows for j, c, t, m in rows if b == c and s != t and s in t and k == m == "highlight"}
    found = [tuple(r) for r in analysis.superseded_highlights(annotations).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_superseded_highlights_keep_few_marks_of_long_texts(spark):
    rng = random.Random(6)
    text = "".join(rng.choice("abcdefgh ") for _ in range(20_000))
    texts = pd.DataFrame({"id": [1], "book_id": [1], "text": [text], "len": [len(text)], "span": [128], "spans": [[128]]})
    marks = pd.concat(analysis._text_marks([texts]))
    assert 0 < len(marks) < len(text) / 20
