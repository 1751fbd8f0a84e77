import pandas as pd
import pytest
from pyspark.sql import functions as F

from marginalia import schemas
from marginalia.operators.extract import stage
from marginalia.operators.numbering import dense_number, running_aggregate
from marginalia.sources.clippings import clipping_file_lines, concatenated_stream_lines, frame_clipping_records, frame_pieces
from marginalia.sources.tables import Exports

from .conftest import make_exports
from .samples import DEVICE_TXT


def _records(spark, text, path="device.txt"):
    ex = make_exports(spark, [(1, path, "clippings", text)])
    return [r.raw for r in frame_clipping_records(ex).orderBy("rec_seq").collect()]


def test_device_file_gives_four_records(spark):
    raws = _records(spark, DEVICE_TXT)
    assert len(raws) == 4
    assert raws[0].startswith("Salt Roads (Mira Okafor)\n- Your Highlight")
    assert raws[2].endswith("first line\nsecond line")


@pytest.mark.parametrize(
    "variant",
    [
        lambda t: t.replace("\n", "\r\n"),
        lambda t: "\ufeff" + t.replace("\nField Notes", "\n\ufeffField Notes"),
        lambda t: t.rstrip("\n"),
        lambda t: t[: -len("==========\n")],
        lambda t: t[: -len("==========\n")].rstrip("\n"),
    ],
)
def test_line_endings_bom_and_missing_tail_do_not_change_records(spark, variant):
    assert _records(spark, variant(DEVICE_TXT)) == _records(spark, DEVICE_TXT)


def test_separator_inside_line_and_runs_of_fifteen(spark):
    text = "A\nx\n\nbody==========B\nm\n\nb\n===============\nC\nm\n\nc"
    assert _records(spark, text) == ["A\nx\n\nbody", "B\nm\n\nb", "=====\nC\nm\n\nc"]


def test_empty_file_gives_no_records(spark):
    ex = make_exports(spark, [(1, "empty.txt", "clippings", None), (2, "my file é.txt", "clippings", "T\nm\n\nb")])
    rows = frame_clipping_records(ex).collect()
    assert [(r.file_id, r.rec_seq) for r in rows] == [(2, 1)]


def test_records_do_not_depend_on_chunk_size(spark):
    text = DEVICE_TXT * 7
    ex = make_exports(spark, [(1, "a.txt", "clippings", text), (2, "b.txt", "clippings", text.replace("\n", "\r\n"))])
    lines = clipping_file_lines(ex)
    from marginalia.operators import numbering

    big = frame_pieces(lines).orderBy("file_id", "rec_seq").collect()
    old = numbering.DEFAULT_CHUNK_ROWS
    try:
        numbering.DEFAULT_CHUNK_ROWS = 3
        small = frame_pieces(lines.repartition(7)).orderBy("file_id", "rec_seq").collect()
    finally:
        numbering.DEFAULT_CHUNK_ROWS = old
    assert big == small
    assert len(big) == 56


def test_running_aggregate_matches_pandas(spark):
    rows = [(f, i * 3 + f, (i * 7) % 5) for f in range(3) for i in range(50)]
    df = spark.createDataFrame(rows, "f long, o long, v long")
    got = running_aggregate(df, "v", out="s", order_by=["o"], partition_by=["f"], chunk_rows=4).toPandas()
    exp = pd.DataFrame(rows, columns=["f", "o", "v"]).sort_values(["f", "o"])
    exp["s"] = exp.groupby("f")["v"].cumsum()
    got = got.sort_values(["f", "o"]).reset_index(drop=True)
    assert list(got["s"]) == list(exp["s"])
    numbered = dense_number(df, out="n", order_by=["f", "o"], chunk_rows=4).orderBy("n").toPandas()
    assert list(numbered["n"]) == list(range(1, 151))
    assert list(zip(numbered["f"], numbered["o"])) == sorted(zip(numbered["f"], numbered["o"]))


def test_two_line_record_is_skipped_and_others_rejected(spark):
    text = (
        "One line only\n==========\n"
        "T (A)\n- Your Highlight on page 1 | Added on Monday, March 4, 2019 9:05 PM\nnot blank\nbody\n==========\n"
        "(A)\n- Your Highlight on page 1 | Added on Monday, March 4, 2019 9:05 PM\n\nbody\n==========\n"
        "T (A)\n- Your Highlight on page xii | Added on Monday, March 4, 2019 9:05 PM\n\nbody\n==========\n"
        "T (A)\n- Your Highlight on page 1 | Added on Monday, Mar 4, 2019 9:05 PM\n\nbody\n==========\n"
        "T (A)\n- Your Bookmark on page 1 | Added on Monday, March 4, 2019 9:05 PM\n==========\n"
        "T (A)\n- Your Highlight on page 1 | Added on Monday, March 4, 2019 9:05 PM\n\n" + "x" * (2 << 20) + "\n==========\n"
    )
    staged = stage(make_exports(spark, [(1, "f.txt", "clippings", text)]))
    reasons = {r.rec_seq: r.reason for r in staged.rejects.collect()}
    assert reasons == {
        1: "too_few_lines",
        2: "missing_blank_line",
        3: "bad_title",
        4: "bad_metadata",
        5: "bad_timestamp",
        7: "record_too_large",
    }
    assert [r.rec_seq for r in staged.skipped.collect()] == [6]
    assert staged.mentions.count() == 0


def test_framing_deals_the_text_out_once(spark):
    ex = make_exports(spark, [(1, "device.txt", "clippings", DEVICE_TXT)])
    plan = frame_clipping_records(ex)._jdf.queryExecution().optimizedPlan().toString()
    # What is left to do reads stored pieces: no line is cut, and only pieces at borders of chunks are grouped.
    assert "Window" not in plan and plan.count("collect_list") == 1


def test_valid_records_are_stored_without_a_second_copy(spark):
    from marginalia.operators.extract import clipping_outcomes

    ex = make_exports(spark, [(1, "device.txt", "clippings", DEVICE_TXT + "lone line")])
    rows = clipping_outcomes(frame_clipping_records(ex), ex.files).collect()
    assert {r.raw is None for r in rows if r.reason is None} == {True}
    assert [r.raw for r in rows if r.reason == "too_few_lines"] == ["lone line"]


def test_files_of_a_stream_join_at_their_ends_only(spark):
    """Lines are numbered on from the last line of the file before; a file of one line joins both its neighbours."""
    files = spark.createDataFrame([(i, f"{i}.txt", "clippings", None, None) for i in (1, 2, 3)], schemas.EXPORT_FILES)
    lines = spark.createDataFrame([(1, 1, "a"), (1, 3, "b"), (1, 5, "c"), (2, 3, "d"), (3, 1, "e"), (3, 2, "f")], schemas.LINES)
    stream = concatenated_stream_lines(Exports(files=files, clipping_lines=lines, csv_lines=lines.limit(0)))
    assert sorted(map(tuple, stream.collect())) == [(0, 0, "a"), (0, 2, "b"), (0, 4, "cde"), (0, 5, "f")]
