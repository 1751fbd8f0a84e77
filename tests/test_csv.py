from pyspark.sql import functions as F

from marginalia.operators.extract import stage
from marginalia.sources import highlight_csv

from .conftest import make_exports
from .samples import V1_CSV, V2_CSV

HEADER_V1 = V1_CSV.split("\n")[0]


def _row(url="https://books.example/9781234567897/", date="2021-03-04", text="The tide keeps no ledger."):
    return f"Salt Roads,M. Okafor,One,{date},{url},c1,h1,{text},dropped"


def test_formats_and_records(spark):
    ex = make_exports(
        spark,
        [
            (1, "v1.csv", "csv", V1_CSV),
            (2, "v2.csv", "csv", V2_CSV.replace("\n", "\r\n")),
            (3, "lower.csv", "csv", HEADER_V1.lower() + "\n" + _row()),
            (4, "empty.csv", "csv", None),
            (5, "header only.csv", "csv", "\ufeff" + HEADER_V1 + "\n"),
            (6, "blank.csv", "csv", ""),
        ],
    )
    formats = {r.file_id: r.format for r in highlight_csv.detect_csv_formats(ex).collect()}
    assert formats == {1: "csv_v1", 2: "csv_v2", 3: "unknown", 4: "empty", 5: "csv_v1", 6: "empty"}
    recs = highlight_csv.read_highlight_csv_records(ex).orderBy("file_id", "rec_seq").collect()
    assert [(r.file_id, r.rec_seq, r.n_fields) for r in recs] == [(1, 1, 9), (2, 1, 8)]
    assert recs[1].fields[0] == "Salt Roads, revised"
    assert recs[1].fields[6] == 'Say "when",\nthen stop.'
    assert recs[1].fields[7] == ""


def test_csv_mentions_and_rejects(spark):
    text = "\n".join(
        [
            HEADER_V1,
            _row(url="https://x/view/s/123456789X/"),
            _row(url="https://x/view/s/0636920123456/"),
            _row(url="https://x/view/s/123456789x/"),
            _row(date="2021-3-4"),
            _row(date="2021-02-30"),
            _row(date="2021-03-04T00:00"),
            _row() + ",extra",
            "Salt Roads,M. Okafor,One",
            "",
            _row(text=""),
        ]
    )
    staged = stage(make_exports(spark, [(7, "mixed.csv", "csv", text), (8, "bad.csv", "csv", HEADER_V1.lower())]))
    mentions = {r.rec_seq: r for r in staged.mentions.collect()}
    assert mentions[1].isbn == "123456789X"
    assert mentions[2].isbn == "0636920123"
    assert mentions[9].text == "" and mentions[9].format == "csv_v1"
    assert mentions[1].ts.isoformat() == "2021-03-04T00:00:00"
    assert mentions[1].origin == "https://x/view/s/123456789X/" and mentions[1].type == "highlight"
    reasons = {(r.file_id, r.rec_seq): r.reason for r in staged.rejects.collect()}
    assert reasons == {
        (7, 3): "missing_isbn",
        (7, 4): "bad_date",
        (7, 5): "bad_date",
        (7, 6): "bad_date",
        (7, 7): "bad_csv_row",
        (7, 8): "bad_csv_row",
        (8, 0): "unknown_header",
    }


def test_quoted_fields_spanning_lines_with_stray_quotes(spark):
    text = (
        HEADER_V1 + "\n"
        + 'A "quoted" name,x,c,2021-01-01,https://x/9781234567897/,c,h,"multi\n\nline, with ""quotes""",\n'
        + 'B,y,c,2021-01-02,https://x/9781234567897/,c,h,plain,\n'
    )
    ex = make_exports(spark, [(1, "q.csv", "csv", text)])
    recs = highlight_csv.read_highlight_csv_records(ex).orderBy("rec_seq").collect()
    assert [r.n_fields for r in recs] == [9, 9]
    assert recs[0].fields[0] == 'A "quoted" name'
    assert recs[0].fields[7] == 'multi\n\nline, with "quotes"'
    assert (recs[0].first_line_no, recs[0].last_line_no) == (2, 4)
