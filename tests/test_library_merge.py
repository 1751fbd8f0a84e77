"""Merging books and libraries, against plain loops over small made-up libraries."""

import datetime as dt
import json
import random
import unicodedata
from itertools import combinations

from marginalia import schemas
from marginalia.operators import library_merge as lm
from marginalia.plans.ingest import annotation_rows
from marginalia.sources.library import Library, normalize_books, parse_annotations

ZERO = dt.datetime(1970, 1, 1)


def _library(spark, books, notes):
    return Library(
        normalize_books(spark.createDataFrame(books, schemas.BOOKS)),
        parse_annotations(spark.createDataFrame(notes, schemas.ANNOTATIONS_STORED)),
    )


def _fold(name):
    return " ".join(unicodedata.normalize("NFC", name or "").lower().split())


def _made_up(seed, first_id=1):
    pick = random.Random(seed)
    names = ["Salt Roads", "salt  roads ", "SALT ROADS", "Café", "Café", "Tides", "", None]
    books = [(first_id + i, pick.choice(["", "", "i1", "i2", None]), pick.choice(names), pick.choice(["", "a", "b", None])) for i in range(14)]
    notes = [
        (
            first_id + 2 * i, pick.choice([None, 0] + [b[0] for b in books] * 2), pick.choice(["x", "y", "z", "X", ""]),
            pick.choice(["", "{}", '{"pageStart":1}', '{"locationStart":5,"locationEnd":9}']),
            pick.choice([None, ZERO, dt.datetime(2020, 1, 1 + i % 28)]), pick.choice(["", "o1", "o2", None]), pick.choice(["note", "highlight"]),
        )
        for i in range(90)
    ]
    return books, notes


def _merge(rows):
    """One row of several with the same key, in order of arrival: location, ts, origin, type."""
    location, ts, origin, kind = {}, None, "", ""
    for i, (_, _, _, loc, time, source, what) in enumerate(rows):
        loc = json.loads(loc or "{}")
        location = loc if not loc or not location else location
        if i == 0 or time not in (None, ZERO) or ts in (None, ZERO):
            ts = time
        origin, kind = source or origin, what or kind
    return json.dumps(location, separators=(",", ":")), ts, origin, kind


def _rows(library):
    return sorted((tuple(r) for r in annotation_rows(library).collect()), key=lambda r: r[0])


def test_candidates_are_pairs_of_one_folded_name_without_contradicting_isbns(spark):
    books, notes = _made_up(1)
    texts = {b[0]: {n[2] for n in notes if n[1] == b[0] and n[2]} for b in books}
    expected = []
    for a, b in combinations(books, 2):
        if _fold(a[2]) == _fold(b[2]) != "" and (not a[1] or not b[1] or a[1] == b[1]):
            expected.append((-len(texts[a[0]] & texts[b[0]]), a[0], b[0], a[2], b[2]))
    got = lm.book_merge_candidates(_library(spark, books, notes)).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(i, a, b, na, nb, -n) for i, (n, a, b, na, nb) in enumerate(sorted(expected), 1)]
    assert expected


def test_duplicate_books_become_one_and_a_second_merge_changes_nothing(spark):
    books, notes = _made_up(2)
    library = _library(spark, books, notes)
    head = {b[0]: b[0] for b in books}
    for _ in books:
        for a, b in combinations(books, 2):
            if _fold(a[2]) == _fold(b[2]) != "" and (not a[1] or not b[1] or a[1] == b[1]):
                head[a[0]] = head[b[0]] = min(head[a[0]], head[b[0]])
    fields = {h: tuple(next((b[c] for b in books if head[b[0]] == h and b[c]), "") for c in (1, 2, 3)) for h in head.values()}
    keys, expected = {}, []
    for n in notes:
        if n[1] in head:
            keys.setdefault((head[n[1]], n[2]), []).append(n)
        else:
            location = json.dumps(json.loads(n[3] or "{}"), separators=(",", ":"))
            expected.append((n[0], n[1], None, None, None, n[2], location, n[4], n[5] or "", n[6]))
    expected += [(rows[0][0], book, *fields[book], text, *_merge(rows)) for (book, text), rows in keys.items()]
    merged = lm.merge_duplicate_books(library)
    assert _rows(merged.library) == sorted(expected, key=lambda r: r[0])
    assert dict(map(tuple, merged.book_map.collect())) == {b: h for b, h in head.items() if b != h}
    again = lm.merge_duplicate_books(merged.library)
    assert _rows(again.library) == _rows(merged.library) and again.book_map.isEmpty()


def test_a_second_library_merges_row_by_row(spark):
    (books, notes), (other_books, other_notes) = _made_up(3), _made_up(4, first_id=6)
    state = {b[0]: [b[1] or "", b[2] or "", b[3] or ""] for b in books}
    became = {}
    for ident, *new in other_books:
        new = [v or "" for v in new]
        hits = sorted(i for i, b in state.items() if new[0] and b[0] == new[0]) or sorted(i for i, b in state.items() if b[1] == new[1])
        became[ident] = hits[0] if hits else max(state) + 1
        state[became[ident]] = [n or o for n, o in zip(new, state.get(became[ident], new))]
    keys, table = {}, {}
    for n in notes:
        table[n[0]] = (n[1], n[2], [n])
        keys.setdefault((n[1], n[2]), n[0])
    for n in other_notes:
        if n[1] in became:
            key = (became[n[1]], n[2])
            if key not in keys:
                keys[key] = max(table) + 1
                table[keys[key]] = (*key, [])
            table[keys[key]][2].append(n)
    expected = [(i, book, *state.get(book, (None,) * 3), text, *_merge(rows)) for i, (book, text, rows) in sorted(table.items())]
    merged = lm.merge_libraries(_library(spark, books, notes), _library(spark, other_books, other_notes))
    assert _rows(merged.library) == expected
    assert dict(map(tuple, merged.book_map.collect())) == became
    assert sorted(r.id for r in merged.set_aside.collect()) == [n[0] for n in other_notes if n[1] not in became]


def test_notes_stand_next_to_all_highlights_that_cover_them(spark):
    pick = random.Random(5)
    notes = []
    for i in range(1, 400):
        start = pick.choice([None, pick.randrange(200)])
        end = pick.choice([None, (start or 0) + pick.choice([-1, 0, 1, 3, 40, 5000])])
        location = json.dumps({k: v for k, v in (("locationStart", start), ("locationEnd", end)) if v is not None})
        notes.append((i, pick.choice([None, 1, 2]), pick.choice(["", f"t{i}"]), location, None, "", pick.choice(["note", "highlight", "highlight"])))
    expected = []
    for n in (n for n in notes if n[6] == "note"):
        at, hits = json.loads(n[3]).get("locationStart"), []
        for h in (h for h in notes if h[6] == "highlight" and h[1] == n[1] is not None):
            span = json.loads(h[3])
            first = span.get("locationStart")
            if at is not None and first is not None and first <= at <= span.get("locationEnd", first):
                hits.append((n[0], h[0], n[1], n[2], h[2]))
        expected += hits or [(n[0], None, n[1], n[2], None)]
    got = lm.highlights_with_notes(_library(spark, [], notes).annotations).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert any(r[1] for r in expected)
