"""Resolve the books of very large link components in rounds of joins instead of one serial replay.

Every mention first counts as a book of its own. Each round then derives from these books
which one held an ISBN or name, and which one a file's cache had for a pair of both, at any
point of the load, and looks up every mention's book at its own point. A mention's book
depends on earlier mentions only, so each round settles at least the next one; in practice
it settles whole stretches, and a few rounds are enough unless mentions form long chains. Once a round changes nothing in
a component, its books are those of a replay in arrival order.

Mentions are looked up by running totals over chunks, so a hot name or ISBN is spread over many
tasks. Only changes of the catalogue pass one key at a time through a task.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginalia.operators.numbering import number_sorted, running_last
from marginalia.operators.replay import _NEW_BASE, NOT_SET, REPLAY_SCHEMA
from marginalia.session import materialize

#: Components that still change after so many rounds are left to a replay, as are those left once a round changes
#: more than this share of what the one before did: then each mention depends on the one before it.
MOST_ROUNDS, LEAST_PROGRESS = 25, 0.75
_FIELDS = ("isbn", "name", "authors")
#: Where a lookup may find a book, in the order in which the places count.
_CACHE, _ISBN, _NAME = range(3)


def _key(place: int, *parts: str) -> Column:
    return F.concat_ws("\0", F.lit(str(place)), *(F.col(part).cast("string") for part in parts))


def _lowest_holders(batches):
    """From sorted changes (key, at, book, holds) to steps: the lowest book that holds the key from ``at`` on, or NOT_SET."""
    key = at = None
    holders, waiting = set(), []  # waiting: a heap that may still have books that no longer hold the key

    def step():
        while waiting and waiting[0] not in holders:
            heapq.heappop(waiting)
        return key, at, waiting[0] if waiting else NOT_SET

    def frame(steps):
        return pd.DataFrame(steps, columns=["key", "at", "book"])

    for batch in batches:
        steps = []
        for new_key, new_at, book, holds in zip(*(batch[c] for c in ("key", "at", "book", "holds")), strict=True):
            if key is not None and (new_key, new_at) != (key, at):
                steps.append(step())
            if new_key != key:
                holders, waiting = set(), []
            key, at = new_key, new_at
            if holds:
                holders.add(book)
                heapq.heappush(waiting, book)
            else:
                holders.discard(book)
        yield frame(steps)
    if key is not None:
        yield frame([step()])


def _history(state: DataFrame, stored: DataFrame) -> DataFrame:
    """Every mention that reached a book, and every stored book at 0, with the book's fields after and before it."""
    rows = state.where("resolved").select("component", "book", "at", "file_id", "rec_seq", *_FIELDS)
    none = F.lit(None).cast("long")
    rows = rows.unionByName(stored.select("component", F.col("id").alias("book"), F.lit(0).cast("long").alias("at"), none.alias("file_id"), none.alias("rec_seq"), *_FIELDS))
    values = {f"new_{name}": F.when(F.col(name) != "", F.col(name)) for name in _FIELDS} | {"known": F.lit(True)}
    found = running_last(rows, values, order_by="at", partition_by=["book"])
    filled = {f"new_{name}{end}": F.coalesce(f"new_{name}{end}", F.lit("")) for name in _FIELDS for end in ("", "_before")}
    return found.withColumns(filled).withColumn("is_new", F.col("known_before").isNull()).drop("known", "known_before")


def _steps(history: DataFrame) -> DataFrame:
    """key, at, book: which book each key leads to from ``at`` on."""
    changes = []
    for place, field in ((_ISBN, "new_isbn"), (_NAME, "new_name")):
        moved = F.col("is_new") | (F.col(field) != F.col(f"{field}_before"))
        # A book without an ISBN can't be found by it, but one without a name can.
        taken, left = (F.lit(True), F.lit(True)) if place == _NAME else (F.col(field) != "", F.col(f"{field}_before") != "")
        changes.append(F.when(moved & taken, F.struct(_key(place, field).alias("key"), F.lit(True).alias("holds"))))
        changes.append(F.when(moved & left & ~F.col("is_new"), F.struct(_key(place, f"{field}_before").alias("key"), F.lit(False).alias("holds"))))
    moves = history.select("at", "book", F.inline(F.array_compact(F.array(*changes))))
    holders = moves.repartition("key").sortWithinPartitions("key", "at").select("key", "at", "book", "holds").mapInPandas(_lowest_holders, "key string, at long, book long")
    return holders.unionByName(history.where("at > 0").select(_key(_CACHE, "file_id", "new_isbn", "new_name").alias("key"), "at", "book"))


def _next_state(state: DataFrame, stored: DataFrame) -> DataFrame:
    """Look up every mention's book among the books that the last state implies."""
    places = F.array_compact(F.array(
        F.struct(F.lit(_CACHE).alias("place"), _key(_CACHE, "file_id", "isbn", "name").alias("key")),
        F.when(F.col("isbn") != "", F.struct(F.lit(_ISBN).alias("place"), _key(_ISBN, "isbn").alias("key"))),
        F.struct(F.lit(_NAME).alias("place"), _key(_NAME, "name").alias("key")),
    ))
    asked = state.select("at", F.inline(places)).withColumn("held", F.lit(None).cast("long"))
    told = _steps(_history(state, stored)).select("at", F.lit(None).cast("int").alias("place"), "key", F.col("book").alias("held"))
    # A mention is answered before its own changes count.
    rows = asked.withColumn("turn", F.col("at") * 2).unionByName(told.withColumn("turn", F.col("at") * 2 + 1))
    answers = running_last(rows, {"found": F.col("held")}, order_by="turn", partition_by=["key"])
    best = answers.where(F.col("place").isNotNull() & (F.col("found") != NOT_SET)).groupBy("at").agg(F.min(F.struct("place", "found")).alias("best"))
    new = state.withColumnsRenamed({"book": "old_book", "resolved": "old_resolved"}).join(best, "at", "left")
    new = new.withColumn("book", F.coalesce("best.found", F.col("at") + F.lit(_NEW_BASE))).withColumn("resolved", F.coalesce(F.col("best.place") != _CACHE, F.lit(True)))
    changed = (F.col("book") != F.col("old_book")) | (F.col("resolved") != F.col("old_resolved"))
    return new.withColumn("changed", changed).select(*state.columns)


def resolve_in_rounds(mentions: DataFrame, stored: DataFrame) -> DataFrame:
    """Resolve all ``mentions`` (component, file_id, rec_seq, isbn, name, authors) onto ``stored`` books (with id).

    Returns the same rows as a replay, for all components that settled within ``MOST_ROUNDS``.
    """
    numbered = number_sorted(mentions, out="at", order_by=["file_id", "rec_seq"])
    state = numbered.select("*", (F.col("at") + F.lit(_NEW_BASE)).alias("book"), F.lit(True).alias("resolved"), F.lit(True).alias("changed"))
    state = materialize(state, "round")
    stored = materialize(stored, "stored")
    before = state.count()
    for _ in range(MOST_ROUNDS):
        state = materialize(_next_state(state, stored), "round")
        changed = state.where("changed").count()
        if not changed or before * LEAST_PROGRESS < changed < before:
            break
        before = changed
    open_ = state.where("changed").select("component").distinct()
    state, stored = (rows.join(open_, "component", "left_anti") for rows in (state, stored))
    return _as_replayed(state, _history(state, stored))


def _as_replayed(state: DataFrame, history: DataFrame) -> DataFrame:
    history = materialize(history, "history")
    arrived = history.where("at > 0")
    written = arrived.select("component", "book", "file_id", "rec_seq", F.col("new_isbn").alias("isbn"), F.col("new_name").alias("name"))
    cached = state.where("not resolved").select("component", "book", "file_id", "rec_seq")
    books = history.groupBy("component", "book").agg(
        F.max_by(F.struct(*(f"new_{name}" for name in _FIELDS)), "at").alias("last"), F.min_by(F.struct("file_id", "rec_seq"), "at").alias("first")
    )
    books = books.select("component", "book", *(F.coalesce(f"first.{c}", F.lit(NOT_SET)).alias(c) for c in ("file_id", "rec_seq")), *(F.col(f"last.new_{name}").alias(name) for name in _FIELDS))
    fields = F.array(*(F.struct(F.lit(n).alias("field"), F.col(f"new_{n}_before").alias("old_value"), F.col(f"new_{n}").alias("new_value")) for n in _FIELDS))
    changes = arrived.where("not is_new").select("component", "book", "file_id", "rec_seq", F.inline(fields)).where("old_value != new_value")
    rows = written.withColumn("kind", F.lit("mention"))
    for kind, more in (("mention", cached), ("book", books), ("change", changes)):
        rows = rows.unionByName(more.withColumn("kind", F.lit(kind)), allowMissingColumns=True)
    return rows.withColumnRenamed("book", "book_ref").select(*REPLAY_SCHEMA.names)
