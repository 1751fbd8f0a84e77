import datetime as dt

import pytest
from pyspark.sql import functions as F

from marginalia.functions.location import location_json
from marginalia.operators.annotations import collapse, mention_existed, merge_keys, merge_repeats, merge_rows, text_id, texts_of_first_mentions, upsert

ROWS = "file_id long, rec_seq long, book_id long, text string, location struct<pageStart:bigint,pageEnd:bigint,locationStart:bigint,locationEnd:bigint>, ts timestamp, origin string, type string"
L1 = (1, None, None, None)
L2 = (2, None, None, None)
E = (None, None, None, None)
T = dt.datetime(2020, 1, 1)


def _merge(spark, values, field):
    rows = []
    for i, v in enumerate(values, start=1):
        loc, ts, origin, typ = E, T, "o", "highlight"
        if field == "location":
            loc = v
        elif field == "ts":
            ts = v
        elif field == "type":
            typ = v
        else:
            origin = v
        rows.append((1, i, 1, "t", loc, ts, origin, typ))
    merged = collapse(merge_rows(spark.createDataFrame(rows, ROWS), None)).first()
    return merged


@pytest.mark.parametrize(
    "values,expected",
    [([L1, L2], L1), ([E, L1], L1), ([L1, E], E), ([L1, E, L2, L1], L2)],
    ids=["kept_beats_new", "new_fills_empty", "empty_erases", "first_of_last_run"],
)
def test_location_survivor(spark, values, expected):
    got = _merge(spark, values, "location").location
    assert tuple(got) == expected


def test_time_survivor(spark):
    assert _merge(spark, [dt.datetime(2021, 1, 1), dt.datetime(2019, 1, 1)], "ts").ts == dt.datetime(2019, 1, 1)
    assert _merge(spark, [dt.datetime(2021, 1, 1), dt.datetime(1970, 1, 1)], "ts").ts == dt.datetime(2021, 1, 1)


def test_type_and_origin_survivors(spark):
    assert _merge(spark, ["highlight", "note"], "type").type == "note"
    assert _merge(spark, ["a", "b", ""], "origin").origin == "b"


def test_stored_row_comes_first(spark):
    stored = spark.createDataFrame(
        [(7, 1, "t", L1, T, "old", "note"), (9, 1, "t", L2, T, "older", "note")],
        "id long, book_id long, text string, location struct<pageStart:bigint,pageEnd:bigint,locationStart:bigint,locationEnd:bigint>, ts timestamp, origin string, type string",
    )
    mentions = spark.createDataFrame([(1, 1, 1, "t", L2, dt.datetime(1970, 1, 1), "", "highlight")], ROWS)
    m = collapse(merge_rows(mentions, stored)).first()
    assert m.stored_id == 7 and tuple(m.location) == L1 and m.ts == T and m.origin == "old" and m.type == "highlight"


def test_mentions_exist_if_stored_or_seen_earlier_in_the_load(spark):
    stored = spark.createDataFrame([(7, 1, "old", E, T, "o", "note")], ROWS.replace("file_id long, rec_seq long", "id long"))
    keys = [(1, 1, 1, "old"), (1, 2, 1, "new"), (1, 3, 2, "new"), (2, 1, 1, "new"), (2, 2, 1, "old")]
    mentions = spark.createDataFrame([(*key, E, T, "o", "note") for key in keys], ROWS)
    merged, _ = upsert(mentions, stored)
    got = {(r.file_id, r.rec_seq): (r.book_id, r.existed) for r in mention_existed(mentions, merged).collect()}
    assert got == {(1, 1): (1, True), (1, 2): (1, False), (1, 3): (2, False), (2, 1): (1, True), (2, 2): (1, True)}


def test_mentions_are_merged_without_their_texts(spark):
    """Texts are added once, from the first mention of each annotation."""
    stored = spark.createDataFrame([(7, 1, "old", L1, T, "o", "note"), (8, 1, "other", L1, T, "o", "note")], ROWS.replace("file_id long, rec_seq long", "id long"))
    keys = [(1, 1, 1, "new"), (1, 2, 1, "old"), (1, 3, 2, "new"), (2, 1, 1, "new")]
    mentions = spark.createDataFrame([(*key, E, T, "o", "note") for key in keys], ROWS)
    short = mentions.withColumn("text_id", text_id("text")).drop("text")
    merged, annotations = upsert(short, stored, texts=mentions.select("file_id", "rec_seq", "text"))
    assert {(r.id, r.book_id, r.text, r.n_mentions) for r in merged.collect()} == {(7, 1, "old", 1), (9, 1, "new", 2), (10, 2, "new", 1)}
    assert {(r.id, r.book_id, r.text, tuple(r.location)) for r in annotations.collect()} == {(7, 1, "old", E), (8, 1, "other", L1), (9, 1, "new", E), (10, 2, "new", E)}


def test_stored_annotations_keep_their_text(spark):
    """Only new annotations ask for the text of a mention; an id that is stored twice still gives one row."""
    stored = spark.createDataFrame([(7, 1, "old", L1, T, "o", "note")] * 2 + [(8, 1, "other", L1, T, "o", "note")] * 2, ROWS.replace("file_id long, rec_seq long", "id long"))
    mentions = spark.createDataFrame([(1, 1, 1, "old", E, T, "p", "note"), (1, 2, 1, "new", E, T, "p", "note")], ROWS)
    short = mentions.withColumn("text_id", text_id("text")).drop("text")
    merged, annotations = upsert(short, stored, texts=mentions.where("text = 'new'").select("file_id", "rec_seq", "text"))
    assert sorted((r.id, r.text) for r in merged.collect()) == [(7, "old"), (9, "new")]
    assert sorted((r.id, r.text, r.origin) for r in annotations.collect()) == [(7, "old", "p"), (8, "other", "o"), (8, "other", "o"), (9, "new", "p")]


def test_only_first_mentions_give_their_text(spark):
    places = [(1, 1), (1, 8), (1, 9), (1, 32_768), (1, 32_769), (1, 70_000), (2, 1), (3, 5)]
    texts = spark.createDataFrame([(*place, f"text {place}") for place in places], "file_id long, rec_seq long, text string")
    firsts = [(1, 1), (1, 9), (1, 32_768), (1, 70_000), (3, 5)]
    new = spark.createDataFrame(firsts, "first_file_id long, first_rec_seq long")
    assert sorted(map(tuple, texts_of_first_mentions(new, texts).collect())) == [(*place, f"text {place}") for place in firsts]


def test_touched_keys_have_ids_without_texts(spark):
    stored = spark.createDataFrame([(7, 1, "old", L1, T, "o", "note")], ROWS.replace("file_id long, rec_seq long", "id long"))
    mentions = spark.createDataFrame([(1, 1, 1, "old", E, T, "o", "note"), (1, 2, 1, "new", E, T, "o", "note")], ROWS)
    keys = merge_keys(mentions.withColumn("text_id", text_id("text")).drop("text"), stored)
    assert "text" not in keys.columns
    assert {(r.id, r.stored_id, r.first_rec_seq) for r in keys.collect()} == {(7, 7, 1), (8, None, 2)}


def test_repeats_merge_without_their_texts(spark):
    rows = [(4, 1, "a", L2, T, "", "note"), (3, 1, "a", L1, T, "o", "note"), (5, 2, "a", L2, T, "p", "note")]
    notes = spark.createDataFrame(rows, ROWS.replace("file_id long, rec_seq long", "id long")).withColumn("text_id", text_id("text")).drop("text")
    assert {(r.id, r.book_id, tuple(r.location), r.origin) for r in merge_repeats(notes).collect()} == {(3, 1, L1, "o"), (5, 2, L2, "p")}
