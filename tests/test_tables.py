"""Jobs over the sf0.001 tables, checked against plain SQL statements and invariants."""

import duckdb
import pytest
from pyspark.sql import functions as F

from marginalia.plans import queries as q


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir.rstrip('/')}/sf0.001"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in ("export_files", "clipping_lines", "csv_lines", "library_books", "library_annotations"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(tuple(v) if isinstance(v, list) else v for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("name", q.SQL_STATED)
def test_job_matches_stated_sql(spark, duck, folder, name):
    df = getattr(q, name)(spark, folder)
    expected = duck.execute(q.stated_sql(name)).fetchall()
    cols = [d[0] for d in duck.description]
    got = [tuple(r) for r in df.select(*cols).collect()]
    if name == "late_arriving_files":
        got = [tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v for v in r) for r in got]
        expected = [tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v for v in r) for r in expected]
    assert _norm(got) == _norm(expected)


def test_report_adds_up(spark, folder):
    report = q.ingest_report(spark, folder)
    mentions = q.stage_mentions(spark, folder).count()
    rejects = q.split_rejects(spark, folder).count()
    totals = report.agg(F.sum("inserted"), F.sum("updated"), F.sum("rejected")).first()
    assert totals[0] + totals[1] == mentions
    assert totals[2] == rejects
    files = spark.read.parquet(f"{folder}/export_files.parquet").count()
    assert report.count() == files


def test_every_mention_has_one_book_of_the_final_table(spark, folder):
    books = q.resolve_books(spark, folder).select(F.col("id").alias("book_id"))
    bmap = q.attach_book_ids(spark, folder)
    assert bmap.count() == q.stage_mentions(spark, folder).count()
    assert bmap.join(books, "book_id", "left_anti").count() == 0


def test_stream_equals_batch(spark, folder):
    batch = q.ingest_into_stored_library(spark, folder).collect()
    stream = q.ingest_stream(spark, folder).collect()
    assert sorted(batch, key=lambda r: r.annotation_id) == sorted(stream, key=lambda r: r.annotation_id)


def test_resumed_load_equals_uninterrupted(spark, folder):
    full = q.ingest_into_stored_library(spark, folder).collect()
    resumed = q.resume_interrupted_ingest(spark, folder).collect()
    assert sorted(full, key=lambda r: r.annotation_id) == sorted(resumed, key=lambda r: r.annotation_id)


def test_written_snapshot_reads_back(spark, folder):
    written = q.write_library_snapshot(spark, folder)
    from marginalia.operators.analysis import canonical_annotations

    before = canonical_annotations(q.read_library(spark, folder))
    assert sorted(written.collect()) == sorted(before.select(*written.columns).collect())


def _highlights(spark, folder):
    from marginalia.plans.queries import _load_empty

    ann = _load_empty(spark, folder).library.annotations
    return [(r.id, r.book_id, r.text, r.type) for r in ann.select("id", "book_id", "text", "type").collect()]


def test_superseded_highlights_match_brute_force(spark, folder):
    rows = [r for r in _highlights(spark, folder) if r[3] == "highlight"]
    expected = set()
    for a in rows:
        for b in rows:
            if a[1] == b[1] and a[0] != b[0] and a[2] and a[2] in b[2] and len(b[2]) > len(a[2]):
                expected.add((a[1], a[0], b[0]))
    got = {tuple(r) for r in q.superseded_highlights(spark, folder).select("book_id", "short_id", "long_id").collect()}
    assert got == expected


def _shingles(text):
    words = text.lower().split()
    return {" ".join(words[i : i + 3]) for i in range(len(words) - 2)}


def test_near_duplicate_highlights_equal_all_pairs(spark, folder):
    rows = [r for r in _highlights(spark, folder) if r[3] == "highlight"]
    sh = {r[0]: _shingles(r[2]) for r in rows}
    expected = {}
    for a in rows:
        for b in rows:
            if a[1] == b[1] and a[0] < b[0] and sh[a[0]] and sh[b[0]]:
                s = len(sh[a[0]] & sh[b[0]]) / len(sh[a[0]] | sh[b[0]])
                if s >= 0.7:
                    expected[a[0], b[0]] = s
    assert {(r.id_a, r.id_b): r.similarity for r in q.near_duplicate_highlights(spark, folder).collect()} == expected


def test_text_variant_collisions_match_brute_force(spark, folder):
    import unicodedata
    from collections import defaultdict

    groups = defaultdict(list)
    for i, book, text, _ in _highlights(spark, folder):
        norm = " ".join(unicodedata.normalize("NFC", text.replace("\r\n", "\n")).split())
        groups[(book, norm)].append(i)
    expected = {(k[0], k[1], tuple(sorted(v))) for k, v in groups.items() if len(v) >= 2}
    got = {(r.book_id, r.normal_text, tuple(r.ids)) for r in q.text_variant_collisions(spark, folder).collect()}
    assert got == expected
