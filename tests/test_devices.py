"""Reports by device, against plain loops over made-up mentions."""

import random

from marginalia import schemas
from marginalia.operators import devices
from marginalia.operators.annotations import text_id

MENTION = f"file_id long, rec_seq long, book_id long, text string, location {schemas.LOCATION_DDL}"
DEVICES = {1: "a", 2: "b", 3: None, 4: "a", 5: None, 6: "never read", 7: "c"}


def _files(spark):
    return spark.createDataFrame(list(DEVICES.items()), "file_id long, device string")


def _mentions(seed):
    pick = random.Random(seed)
    rows = []
    for i in range(1, 300):
        start = pick.choice([None, pick.randrange(60)])
        end = pick.choice([None, (start or 0) + pick.choice([-2, 0, 1, 4, 9])])
        rows.append((pick.choice([1, 2, 3, 4, 5, 7]), i, pick.choice([1, 2]), f"t{pick.randrange(90)}", (None, None, start, end)))
    return rows


def test_library_by_device(spark):
    rows = _mentions(1)
    held = {}
    for file_id, _, book, text, _ in sorted(rows):
        held.setdefault((book, text), []).append(DEVICES[file_id])
    expected = {
        d: (sum(x == d for x in DEVICES.values()), sum(d in h for h in held.values()), sum(set(h) == {d} for h in held.values()), sum(h[0] == d for h in held.values()))
        for d in set(DEVICES.values())
    }
    got = devices.library_by_device(_files(spark), spark.createDataFrame(rows, MENTION)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)
    assert sum(r.n_first for r in got) == len(held)


def test_library_by_device_needs_no_texts(spark):
    mentions = spark.createDataFrame(_mentions(1), MENTION)
    short = mentions.select("file_id", "rec_seq", "book_id", text_id("text"))
    whole, without = (devices.library_by_device(_files(spark), m).collect() for m in (mentions, short))
    assert set(whole) == set(without)


def test_popular_passages(spark):
    rows = _mentions(2)[:60]
    at = {}
    for file_id, _, book, _, (_, _, start, end) in rows:
        if start is not None:
            for place in range(start, max(start, end if end is not None else start) + 1):
                at.setdefault((book, place), set()).add(DEVICES[file_id])
    expected = []
    for book, place in sorted(at):
        n = len(at[book, place])
        if expected and expected[-1][0] == book and expected[-1][2] == place - 1 and expected[-1][3] == n:
            expected[-1][2] = place
        else:
            expected.append([book, place, place, n])
    got = devices.popular_passages(_files(spark), spark.createDataFrame(rows, MENTION)).collect()
    assert sorted(map(list, got)) == [r for r in expected if r[3] >= 2]
    assert got


def test_personal_notes(spark):
    records = spark.createDataFrame(
        [(1, 1, ["x", "good"]), (1, 2, ["x", "Good"]), (1, 3, ["x", ""]), (2, 1, ["y", "good"]), (2, 2, ["y", "lost"]), (2, 3, [])],
        "file_id long, rec_seq long, fields array<string>",
    )
    mentions = spark.createDataFrame([(1, 1, 7, "t"), (1, 2, 7, "t"), (1, 3, 7, "t"), (2, 1, 7, "t")], "file_id long, rec_seq long, book_id long, text string")
    merged = spark.createDataFrame([(50, 7, "t")], "id long, book_id long, text string")
    got = devices.personal_notes(records, mentions, merged).collect()
    assert sorted(map(tuple, got)) == [(50, 7, "Good", 1), (50, 7, "good", 2)]


def test_mentions_get_their_books_without_a_merge_of_annotations(spark, monkeypatch):
    from marginalia.operators.extract import stage
    from marginalia.plans import queries

    from .conftest import make_exports
    from .samples import DEVICE_TXT

    staged = stage(make_exports(spark, [(1, "device.txt", "clippings", DEVICE_TXT)]), include_csv=False)
    monkeypatch.setattr(queries, "_staged", lambda *_: staged)
    monkeypatch.setattr(queries, "_files_of", lambda *_: "one device")
    monkeypatch.setattr(queries, "_load_empty", None)
    rows = queries._mentions_with_books_empty(spark, "one device").collect()
    assert sorted((r.rec_seq, r.book_id) for r in rows) == [(1, 1), (3, 2), (4, 1)]
