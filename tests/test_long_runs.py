"""Cases that only show with many links, large ids or odd stored values."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marginalia.functions.csv import record_fields
from marginalia.functions.location import location_json_problem
from marginalia.operators.books import resolve_books
from marginalia.operators.components import star_components
from marginalia.session import scratch_path
from marginalia.sources.library import LibraryStore


def test_long_chain_in_bad_order_is_one_component(spark):
    order = [i * 149 % 400 for i in range(400)]  # neighbours have far numbers
    edges = spark.createDataFrame([*zip(order, order[1:]), (1000, 1001), (7, 7)], "src bigint, dst bigint")
    found = dict(star_components(edges).collect())
    assert {found[i] for i in range(400)} == {0} and found[1001] == 1000 and len(found) == 402


@pytest.mark.parametrize(
    "record, fields",
    [(",b,c", ["", "b", "c"]), ("", [""]), (",", ["", ""]), ('"a ""x"", b",,', ['a "x", b', "", ""]), (",,", ["", "", ""]), ("a,b", ["a", "b"])],
)
def test_blank_fields_are_kept(spark, record, fields):
    assert spark.createDataFrame([(record,)], "r string").select(record_fields(F.col("r"))).first()[0] == fields


def test_null_location_member_is_no_integer(spark):
    rows = spark.createDataFrame([('{"pageStart":null}',), ('{"pageStart":3}',), ("{}",)], "t string")
    problems = [r[0] for r in rows.select(location_json_problem(F.col("t"))).collect()]
    assert problems == ["pageStart is not an integer", None, None]


def test_ids_beyond_double_precision_stay_exact(spark):
    big = 2**53 + 1
    mentions = spark.createDataFrame(
        [(big, 1, "111", "A", ""), (big, 2, "222", "A", ""), (big + 2, 1, "111", "B", ""), (big + 2, 2, "222", "B", "")],
        "file_id bigint, rec_seq bigint, isbn string, name string, authors string",
    )
    stored = spark.createDataFrame([(big + 4, "111", "A", "x")], "id bigint, isbn string, name string, authors string")
    found = resolve_books(mentions, stored).book_map.select("file_id", "rec_seq").collect()
    assert sorted(map(tuple, found)) == [(big, 1), (big, 2), (big + 2, 1), (big + 2, 2)]


def test_unreadable_commit_log_is_no_empty_library(spark, tmp_path):
    assert LibraryStore(spark, scratch_path(spark, "library")).latest() is None
    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits" / "part-0.parquet").write_text("made up: no Parquet file")
    with pytest.raises(Exception) as error:
        LibraryStore(spark, str(tmp_path)).latest()
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"
