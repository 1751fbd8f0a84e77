import random

import pytest

from marginalia.operators import books, rounds
from marginalia.operators.books import distinct_book_mentions, match_books, resolve_books
from marginalia.schemas import BOOKS

MENTIONS = "file_id long, rec_seq long, isbn string, name string, authors string"


def _mentions(spec):
    """'(1,A,x) (1,B,-) / (-,A,y)': '-' is empty and '/' starts a new file."""
    rows, file_id, rec = [], 1, 0
    for token in spec.replace("/", " / ").split():
        if token == "/":
            file_id, rec = file_id + 1, 0
            continue
        isbn, name, authors = (("" if v == "-" else v) for v in token.strip("()").split(","))
        rec += 1
        rows.append((file_id, rec, isbn, name, authors))
    return rows


CASES = {
    "enrich_by_name": ("(-,A,x) / (1,A,-)", [("1", "A", "x")]),
    "rename_by_isbn": ("(1,A,x) (1,B,-)", [("1", "B", "x")]),
    "name_hit_replaces_isbn": ("(1,A,x) (2,A,y)", [("2", "A", "y")]),
    "cache_hit_stops_rename_back": ("(1,A,x) (1,B,x) (1,A,x)", [("1", "B", "x")]),
    "old_name_is_forgotten": ("(1,A,x) (1,B,x) / (-,A,y)", [("1", "B", "x"), ("", "A", "y")]),
    "first_authors_win_in_a_file": ("(-,A,x) (-,A,y)", [("", "A", "x")]),
    "last_authors_win_once_isbn_known": ("(1,A,z) / (-,A,x) (-,A,y)", [("1", "A", "y")]),
    "lowest_id_among_equal_names": ("(1,A,x) (2,B,y) (2,A,-) / (-,A,z)", [("1", "A", "z"), ("2", "A", "y")]),
    "reloading_two_files_adds_a_book": ("(-,A,x) / (1,A,x) (1,B,x) / (-,A,x) / (1,A,x) (1,B,x)", [("1", "B", "x"), ("", "A", "x")]),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_book_merge_cases(spark, case):
    spec, expected = CASES[case]
    m = spark.createDataFrame(_mentions(spec), MENTIONS)
    res = resolve_books(m, spark.createDataFrame([], BOOKS))
    got = [(r.isbn, r.name, r.authors) for r in res.books.orderBy("id").collect()]
    assert got == expected
    assert [r.id for r in res.books.orderBy("id").collect()] == list(range(1, len(expected) + 1))


def _plain_resolution(mentions, stored):
    """The rules as a plain loop: each file has a cache, and every lookup searches all books."""
    books = {book_id: list(fields) for book_id, *fields in stored}
    found, changes, file, cache = [], [], None, {}
    for file_id, rec_seq, *given in sorted(mentions):
        if file_id != file:
            file, cache = file_id, {}
        book_id = cache.get(tuple(given[:2]))
        if book_id is None:
            same = [i for i in sorted(books) if given[0] and books[i][0] == given[0]] or [i for i in sorted(books) if books[i][1] == given[1]]
            if same:
                book_id = same[0]
                for i, field in enumerate(("isbn", "name", "authors")):
                    if given[i] and given[i] != books[book_id][i]:
                        changes.append((book_id, file_id, rec_seq, field, books[book_id][i], given[i]))
                        books[book_id][i] = given[i]
            else:
                book_id = max(books, default=0) + 1
                books[book_id] = given
            cache[tuple(books[book_id][:2])] = book_id
        found.append((file_id, rec_seq, book_id))
    return sorted((i, *fields) for i, fields in books.items()), sorted(found), sorted(changes)


def _resolution(spark, mentions, stored):
    res = resolve_books(spark.createDataFrame(mentions, MENTIONS), spark.createDataFrame(stored, BOOKS), with_changes=True)
    tables = (
        res.books.select("id", "isbn", "name", "authors"), res.book_map.select("file_id", "rec_seq", "book_id"),
        res.changes.select("book_id", "file_id", "rec_seq", "field", "old_value", "new_value"),
    )
    return tuple(sorted(map(tuple, table.collect())) for table in tables)


def test_a_repeat_takes_the_book_its_cache_had_last(spark):
    stored = [(1, "1", "A0", ""), (2, "1", "A", "")]
    mentions = _mentions("(1,A,-) (1,D,-) (-,A,-) (1,A,-)")
    _, found, _ = got = _resolution(spark, mentions, stored)
    assert [book_id for _, _, book_id in found] == [1, 1, 2, 2]
    assert got == _plain_resolution(mentions, stored)


@pytest.mark.parametrize("serial_mentions", [1_000_000, 4])
def test_resolution_matches_a_plain_loop_on_random_loads(spark, monkeypatch, serial_mentions):
    monkeypatch.setattr(books, "SERIAL_MENTIONS", serial_mentions)
    monkeypatch.setattr(rounds, "LEAST_PROGRESS", 1)
    rng = random.Random(7 + serial_mentions)
    mentions, stored, next_id = [], [], 1
    for scenario in range(150):
        names = [f"s{scenario}n{i}" for i in range(rng.randint(1, 3))] + ([""] if rng.random() < 0.05 else [])
        isbns = [""] * 2 + [f"s{scenario}i{i}" for i in range(rng.randint(0, 3))]
        authors = ["", "", "x", "y", "z"]
        for _ in range(rng.randint(0, 3)):
            stored.append((next_id, rng.choice(isbns), rng.choice(names), rng.choice(authors)))
            next_id += rng.randint(1, 3)
        for _ in range(rng.randint(1, 12)):
            mentions.append((rng.randint(1, 3), rng.randint(1, 10_000), rng.choice(isbns), rng.choice(names), rng.choice(authors)))
    mentions = list({m[:2]: m for m in mentions}.values())
    assert _resolution(spark, mentions, stored) == _plain_resolution(mentions, stored)


def test_components_that_do_not_settle_are_replayed(spark, monkeypatch):
    monkeypatch.setattr(books, "SERIAL_MENTIONS", 0)
    monkeypatch.setattr(rounds, "MOST_ROUNDS", 2)
    mentions = _mentions("(1,A,x) (1,B,x) (2,B,x) (2,C,y) (-,B,z) (3,C,-) / (1,C,-) (9,Z,-) (9,Y,-)")
    assert _resolution(spark, mentions, []) == _plain_resolution(mentions, [])


def test_repeated_titles_without_isbn_are_not_replayed(spark, monkeypatch):
    """Clippings name a book with each annotation; only new titles and authors of a file need resolving."""
    asked = []
    resolve = books._resolve_ambiguous
    monkeypatch.setattr(books, "_resolve_ambiguous", lambda mentions, stored: asked.append(mentions.count()) or resolve(mentions, stored))
    titles = "(-,A,-) (-,B,y) (-,A,x) " + "(-,A,x) (-,B,y) (-,A,-) " * 20
    changing = "(-,A,x) (-,A,y) (-,A,x)"
    mentions = _mentions(f"(1,A,w) (1,B,-) (2,A,-) / {titles} / {changing}")
    assert _resolution(spark, mentions, []) == _plain_resolution(mentions, [])
    assert asked == [3 + 3 + 3]


def test_match_books_against_fixed_catalogue(spark):
    catalogue = spark.createDataFrame([(5, "1", "A", ""), (3, "", "A", ""), (9, "2", "B", "")], BOOKS)
    m = spark.createDataFrame(
        [(1, 1, "1", "Z", ""), (1, 2, "7", "A", ""), (1, 3, "", "B", ""), (1, 4, "", "C", "")], MENTIONS
    )
    got = {r.rec_seq: (r.book_id, r.matched_on) for r in match_books(m, catalogue).collect()}
    assert got == {1: (5, "isbn"), 2: (3, "name"), 3: (9, "name"), 4: (None, "none")}


def test_distinct_book_mentions_keep_the_first_place_and_the_last_authors(spark):
    mentions = spark.createDataFrame(_mentions("(1,A,x) (-,A,-) (1,A,y) (1,A,-) / (1,A,-)"), MENTIONS)
    assert sorted(map(tuple, distinct_book_mentions(mentions).collect())) == [
        (1, "", "A", 1, 2, "", ""), (1, "1", "A", 3, 1, "x", "y"), (2, "1", "A", 1, 1, "", ""),
    ]
