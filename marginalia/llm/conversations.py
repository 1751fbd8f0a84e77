"""Repair the turn structure of conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Each turn is kept, given another role or deleted, and turns without
text may be inserted. A depth-first search finds the cheapest edits, and of equally cheap
ones the first in the order of their letters; see ``cheapest_edits``.

Turns are sorted over all tasks and searched in segments of bounded length, from every
state in which a segment can be entered, so a conversation of any length is spread
over many tasks. Only the costs of its segments meet in one place.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginalia.operators.numbering import number_sorted
from marginalia.session import materialize

#: Turns that are searched at a time.
SEGMENT_TURNS = 1000
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: What the repaired conversation ends with so far: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The state after the one role that may be inserted or given in each state, and after a turn that keeps its role.
_NEXT = (USER, USER, ASSISTANT, USER)
_KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_LEGAL_PAIRS = {"su", "ua", "au"}
_FAULTS = ("blank", "duplicate", "truncated")


@dataclass(frozen=True)
class Repaired:
    turns: DataFrame  # conv_id, place, role, text: the repaired turns; place orders them within a conversation
    report: DataFrame  # conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit


def _steps(turn: tuple[str, str] | None, state: int):
    """letter, cost, next state and whether the turn is used up, for each edit that is possible here."""
    if turn is not None:
        role, fault = turn
        yield "D", DELETE_COST, state, True
        if fault not in ("blank", "duplicate"):
            cost = TRUNCATED_COST if fault == "truncated" else 0
            yield "R", REROLE_COST + cost, _NEXT[state], True
            if state in _KEPT.get(role, {}):
                yield "K", cost, _KEPT[role][state], True
    yield "I", INSERT_COST, _NEXT[state], False


def least_costs(turns: list[tuple[str, str]], goals: tuple[int, ...], to_end: bool) -> list[list[float]]:
    """For each number of turns used up and each state: a lower bound of what the edits still to come cost."""
    bounds = [[0 if state in goals else float("inf") for state in STATES]]
    for turn in [None, *reversed(turns)]:
        if turn is not None:
            after = bounds[-1]
            bounds.append([min(cost + after[then] for letter, cost, then, used in _steps(turn, state) if used) for state in STATES])
        elif not to_end:
            continue
        here = bounds[-1]
        for _ in STATES:  # inserted turns lead on to other states
            here[:] = [min(here[state], INSERT_COST + here[_NEXT[state]]) for state in STATES]
    return bounds[::-1]


def cheapest_edits(turns: list[tuple[str, str]], entry: int = NOTHING, goals: tuple[int, ...] = (NOTHING, ASSISTANT), to_end: bool = True) -> tuple[int, str] | None:
    """Cost and letters of the edits that lead from state ``entry`` to one of ``goals``; None if there are none.

    ``turns`` are pairs of a role's initial and a fault. Branch and bound: partial repairs wait
    on a stack, the most promising on top. One is given up if its cost and the bound for
    the rest can't beat the best whole repair (by cost, then letters), or if another one
    reached the same place at no greater cost and with no later letters. Once the stack is
    empty, the best repair is proved. Unless ``to_end``, no turn is inserted after the last one.
    """
    bounds = least_costs(turns, goals, to_end)
    best, reached = None, {}
    stack = [(0, entry, 0, "")]
    while stack:
        used, state, cost, letters = stack.pop()
        bound = (cost + bounds[used][state], letters)
        if bound[0] == float("inf") or (best is not None and bound >= best) or reached.get((used, state), bound) < bound:
            continue
        if used == len(turns) and state in goals:
            best = (cost, letters)
            continue
        if used == len(turns) and not to_end:
            continue
        branches = []
        for letter, more, then, uses in _steps(turns[used] if used < len(turns) else None, state):
            node, label = (used + uses, then), (cost + more + bounds[used + uses][then], letters + letter)
            if label[0] < float("inf") and (node not in reached or label < reached[node]):
                reached[node] = label
                branches.append((label, (*node, cost + more, letters + letter)))
        stack += [branch for _, branch in sorted(branches, reverse=True)]
    return best


def _repairs_of_segments(batches):
    """The cheapest repair of each segment between each pair of states it can be entered and left in."""
    names = ["entry", "exit", "cost", "letters", "steps"]
    way = pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("letters", pa.string()), ("steps", pa.string())])
    for batch in batches:
        found, illegal = [], []
        for turns, before, is_last in zip(*(batch.column(c).to_pylist() for c in ("turns", "before", "is_last")), strict=True):
            turns = [(t["initial"], t["fault"]) for t in turns]
            initials = ([before] if before is not None else []) + [role for role, _ in turns]
            illegal.append(sum(a + b not in _LEGAL_PAIRS for a, b in zip(initials, initials[1:])))
            ways = []
            for entry in [NOTHING] if before is None else STATES:
                for goals in [(NOTHING, ASSISTANT)] if is_last else [(state,) for state in STATES]:
                    best = cheapest_edits(turns, entry, goals, is_last)
                    if best:
                        ways.append(dict(zip(names, (entry, goals[-1], *best, _with_roles(best[1], turns, entry)), strict=True)))
            found.append(ways)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("segment"), batch.column("first_at"), batch.column("is_last"), pa.array(illegal, pa.int64()), pa.array(found, pa.list_(way))],
            names=["conv_id", "segment", "first_at", "is_last", "illegal", "ways"],
        )


def _with_roles(letters: str, turns: list[tuple[str, str]], state: int) -> str:
    """One character for each edit: K and D as they are, U and A for a turn that gets this role, u and a for one that is new."""
    steps, used = [], 0
    for letter in letters:
        if letter == "K":
            state = _KEPT[turns[used][0]][state]
        elif letter != "D":
            state = _NEXT[state]
            letter = ("U" if state == USER else "A") if letter == "R" else ("u" if state == USER else "a")
        used += letter in "KDUA"
        steps.append(letter)
    return "".join(steps)


def _best_path(ways: pd.DataFrame) -> pd.DataFrame:
    """The cheapest chain of repairs through the segments of one conversation; ``place`` orders a segment's repairs by their letters."""
    best, chosen = {NOTHING: (0, 0)}, []  # state: cost, and place of the letters so far among those of all states
    for segment, rows in ways.sort_values("segment").groupby("segment", sort=True):
        reached = {}
        for entry, leave, cost, place in zip(rows["entry"], rows["exit"], rows["cost"], rows["place"], strict=True):
            if entry in best:
                label = (best[entry][0] + cost, best[entry][1], place, entry)
                reached[leave] = min(reached.get(leave, label), label)
        order = {letters: i for i, letters in enumerate(sorted({label[1:3] for label in reached.values()}))}
        best = {leave: (label[0], order[label[1:3]]) for leave, label in reached.items()}
        chosen.append((segment, {leave: label[3] for leave, label in reached.items()}))
    state, rows = min(best, key=best.get), []
    for segment, entries in reversed(chosen):
        rows.append((segment, entries[state], state))
        state = entries[state]
    return pd.DataFrame(rows, columns=["segment", "entry", "exit"]).assign(conv_id=ways["conv_id"].iloc[0])[["conv_id", "segment", "entry", "exit"]]


def _faults(turns: DataFrame) -> DataFrame:
    """at, conv_id, turn, initial, fault of each turn: the first fault that applies."""
    rows = turns.select("at", "conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), F.sha2(F.concat_ws("\0", "role", "text"), 256).alias("content"),
                        F.rtrim(F.regexp_replace("text", r"[\x09-\x0D]", " ")).alias("text"))
    rows = rows.withColumn("last", F.right("text", F.lit(1))).drop("text")
    first = rows.groupBy("conv_id", "content").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    fault = F.when(F.col("last") == "", "blank").when(F.col("is_first").isNull(), "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    return rows.join(first, "at", "left").select("at", "conv_id", "turn", "initial", fault.alias("fault"))


def repair_conversations(turns: DataFrame) -> Repaired:
    """Repair all conversations of ``turns`` (conv_id, turn, role, text).

    Turns are read in the order of turn (nulls first), then role and text. A null text is
    blank, a null role is one that must be changed. Of repeated rows all but the first are
    duplicates. Rows without a conv_id belong to no conversation and are left out, as are other columns.
    """
    rows = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = number_sorted(rows, out="at", order_by=["conv_id", F.asc_nulls_first("turn"), "role", "text"], start=0)
    faults = materialize(_faults(rows), "faults")

    segments = faults.groupBy("conv_id", F.floor(F.col("at") / SEGMENT_TURNS).alias("segment")).agg(
        F.min("at").alias("first_at"), F.array_sort(F.collect_list(F.struct("at", "initial", "fault"))).alias("turns")
    )
    order = Window.partitionBy("conv_id").orderBy("segment")
    last = F.element_at("turns", -1)["initial"]
    segments = segments.withColumn("before", F.lag(last).over(order)).withColumn("is_last", F.lead("segment").over(order).isNull())
    segments = segments.select("conv_id", "segment", "first_at", "turns", "before", "is_last").mapInArrow(
        _repairs_of_segments,
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, segment bigint, first_at bigint, is_last boolean, illegal bigint, "
        "ways array<struct<entry:int,exit:int,cost:bigint,letters:string,steps:string>>",
    )
    segments = materialize(segments, "segments")
    alone = (F.size("ways") == 1) & F.col("is_last")
    ways = segments.select("*", alone.alias("alone"), F.inline("ways")).drop("ways")
    place = F.expr("size(filter(ways, w -> w.letters < letters))")
    open_ways = segments.where(~alone).select("conv_id", "segment", "ways", F.inline("ways")).select("conv_id", "segment", "entry", "exit", "cost", place.alias("place"))
    path = open_ways.groupBy("conv_id").applyInPandas(_best_path, segments.select("conv_id", "segment", F.lit(0).alias("entry"), F.lit(0).alias("exit")).schema)
    chosen = ways.where("alone").drop("alone").unionByName(ways.where("not alone").drop("alone").join(path, ["conv_id", "segment", "entry", "exit"], "left_semi"))
    chosen = materialize(chosen, "repairs")

    edits = chosen.select("first_at", F.posexplode(F.regexp_extract_all("steps", F.lit("([ua]*[KDUA](?:[ua]+$)?)"), F.lit(1))).alias("n", "steps"))
    edits = edits.select((F.col("first_at") + F.col("n")).alias("at"), "steps")
    written = F.expr("""
        filter(transform(split(steps, ''), s -> named_struct(
            'role', case lower(s) when 'k' then role when 'u' then 'user' when 'a' then 'assistant' end,
            'text', if(s in ('u', 'a'), '', text))), t -> t.role is not null)
    """)
    repaired = rows.join(edits, "at").select("conv_id", "at", F.posexplode(written).alias("n", "new"))
    repaired = repaired.select("conv_id", F.struct("at", "n").alias("place"), "new.role", "new.text")

    distinct = F.count_distinct("turn")
    report = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - distinct, F.lit(0)).cast("bigint").alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in _FAULTS),
    )
    audits = chosen.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("segment", "letters"))), lambda x: x["letters"]), "").alias("audit"),
    )
    return Repaired(turns=repaired, report=report.join(audits, "conv_id"))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, sha256: the digest of each conversation's ``role:text`` turns, joined by line feeds, in the order of ``place``.

    A digest can't be split, so one task reads a conversation's turns, but holds one batch of them only.
    """

    def run(batches):
        current, digest = None, None

        def row():
            return pa.RecordBatch.from_pydict({"conv_id": [current], "sha256": [digest.hexdigest()]})

        for batch in batches:
            done = {"conv_id": [], "sha256": []}
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if digest is None or conv != current:
                    if digest is not None:
                        done["conv_id"].append(current)
                        done["sha256"].append(digest.hexdigest())
                    current, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if done["conv_id"]:
                yield pa.RecordBatch.from_pydict(done)
        if digest is not None:
            yield row()

    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
    return rows.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
