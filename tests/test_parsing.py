import datetime as dt

import pytest
from pyspark.sql import functions as F

from marginalia.functions import clippings as clip
from marginalia.functions.isbn import isbn_from_url
from marginalia.functions.location import location_json

TITLES = [
    ("T (A)", "T", "A", False),
    ("T (2nd) (A; B)", "T (2nd)", "A; B", False),
    ("T", "T", "", False),
    ("T ()", "T ()", "", False),
    ("T (A) tail", "T", "A", False),
    ("T (A (Ed.))", "T (A", "A (Ed.", False),
    ("T (A) (x", "T (A)", "A", False),
    ("Tide(A)", "Tide", "A", False),
    ("(A)", None, None, True),
]


def test_title_lines(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TITLES], "title string")
    t = F.col("title")
    rows = df.select(
        "title",
        clip.title_name(t).alias("name"),
        F.when(~clip.title_is_bad(t), clip.title_authors(t)).alias("authors"),
        clip.title_is_bad(t).alias("bad"),
    ).collect()
    got = {r.title: (r.name, r.authors, r.bad) for r in rows}
    for title, name, authors, bad in TITLES:
        assert got[title] == (name, authors, bad), title


def test_lossy_title_cut(spark):
    df = spark.createDataFrame([("Tide(A)",), ("T (A)",), ("T",)], "title string")
    got = [r.n for r in df.select(clip.title_name_as_cut(F.col("title")).alias("n")).collect()]
    assert got == ["Tid", "T", "T"]


META = [
    ("- Your Highlight on page 12 | Location 170-172 | ", "highlight", '{"pageStart":12,"locationStart":170,"locationEnd":172}'),
    ("- Your Highlight on Page 3-4 | ", "highlight", '{"pageStart":3,"pageEnd":4}'),
    ("- Highlight Loc. 120-25 | ", "highlight", '{"pageStart":120,"pageEnd":25}'),
    ("- Your Note at location 44 | ", "note", '{"locationStart":44}'),
    ("- Your Note on page 0 | location 007 | ", "note", '{"pageStart":0,"locationStart":7}'),
    ("- Note ", "note", "{}"),
    ("- Note on page 99999999999999999999 | ", "note", "{}"),
    ("- Your Highlight on page xii | ", None, None),
    ("- Your Highlight on Location 5 | ", None, None),
    ("- Highlight on Page 3 | Loc. 40 | ", None, None),
    ("- Your Bookmark on page 13 | ", None, None),
]


def test_metadata_lines(spark):
    lines = [m + "Added on Monday, March 4, 2019 9:05:07 PM" for m, *_ in META]
    df = clip.with_metadata_parts(spark.createDataFrame([(x,) for x in lines], "m string"), F.col("m"))
    f = clip.metadata_fields(F.col("m"))
    loc = F.struct(
        f["page_start"].alias("pageStart"), f["page_end"].alias("pageEnd"),
        f["location_start"].alias("locationStart"), f["location_end"].alias("locationEnd"),
    )
    rows = df.select("m", f["matched"].alias("ok"), f["type"].alias("type"), location_json(loc).alias("loc"),
                     f["time_text"].alias("tt")).collect()
    got = {r.m: r for r in rows}
    for (m, typ, loc_json), line in zip(META, lines):
        r = got[line]
        if typ is None:
            assert not r.ok, m
        else:
            assert r.ok and r.type == typ and r.loc == loc_json, m
            assert r.tt == "Monday, March 4, 2019 9:05:07 PM"


TIMES = [
    ("Monday, March 4, 2019 9:05:07 PM", dt.datetime(2019, 3, 4, 21, 5, 7)),
    ("Monday, March 4, 2019 12:05 AM", dt.datetime(2019, 3, 4, 0, 5)),
    ("Monday, March 4, 2019 0:05 PM", dt.datetime(2019, 3, 4, 12, 5)),
    ("Monday, 4 March 19 21:05:07", dt.datetime(2019, 3, 4, 21, 5, 7)),
    ("Monday, 4 March 2019 9:05:07", dt.datetime(2019, 3, 4, 9, 5, 7)),
    ("Friday, 4 March 2019 21:05:07", dt.datetime(2019, 3, 4, 21, 5, 7)),
    ("Sunday, 4 March 68 21:05:07", dt.datetime(2068, 3, 4, 21, 5, 7)),
    ("Tuesday, 4 March 69 21:05:07", dt.datetime(1969, 3, 4, 21, 5, 7)),
    ("Monday, March 4, 2019 9:05:07.1234567 pm", dt.datetime(2019, 3, 4, 21, 5, 7, 123456)),
    ("Monday, Mar 4, 2019 9:05 PM", None),
    ("Monday, 30 February 2019 1:00:00", None),
    ("4 March 2019 21:05:07", None),
    ("Munday, 4 March 2019 21:05:07", None),
    ("Monday, March 4, 2019 13:05 PM", None),
]


def test_clipping_times(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string").withColumn("p", clip.time_parts(F.col("t")))
    got = {r.t: r.ts for r in df.select("t", clip.time_from_parts(F.col("p")).alias("ts")).collect()}
    for text, expected in TIMES:
        assert got[text] == expected, text


@pytest.mark.parametrize(
    "url,isbn",
    [
        ("https://books.example/9781234567897/", "9781234567897"),
        ("https://x/view/slug/123456789X/", "123456789X"),
        ("https://x/0636920123456/", "0636920123"),
        ("https://x/123456789x/", ""),
        ("https://x/none/", ""),
    ],
)
def test_isbn_from_url(spark, url, isbn):
    df = spark.createDataFrame([(url,)], "u string")
    assert df.select(isbn_from_url(F.col("u")).alias("i")).first().i == isbn
