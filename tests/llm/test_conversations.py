"""Repairs of conversations against an exhaustive search. All turns are made up or damaged for the tests."""

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from marginalia.llm import conversations


def exhaustive(turns):
    """Try all edits in the order of cost and letters; returns cost, letters and the repaired turns."""
    waiting = [(0, "", 0, ())]
    while waiting:
        cost, letters, used, new = heapq.heappop(waiting)
        roles = "".join((role or "-")[0] for role, _ in new)
        if used == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, list(new)
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 3, letters + "I", used, (*new, (role, ""))))
        if used < len(turns):
            role, text, fault = turns[used]
            heapq.heappush(waiting, (cost + 4, letters + "D", used + 1, new))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault == "truncated" else 0
                heapq.heappush(waiting, (cost + more, letters + "K", used + 1, (*new, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(waiting, (cost + more + 3, letters + "R", used + 1, (*new, (other, text))))


def plain_report(rows):
    """What the repair of one conversation's (turn, role, text) rows must return."""
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns, seen = [], set()
    for _, role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, letters, new = exhaustive(turns)
    faults = [sum(t[2] == name for t in turns) for name in ("blank", "duplicate", "truncated")]
    return gaps, *faults, illegal, cost, letters, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in new).encode()).hexdigest()


def random_rows(rnd, n):
    texts = ["Yes.", "No!", "Why?\n", "and then", "", " \t", None, "ok.  ", "É."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    return [(rnd.choice([None, *range(6)]), rnd.choice(roles), rnd.choice(texts)) for _ in range(n)]


@pytest.mark.parametrize("segment", [2, 1000])
def test_repairs_match_an_exhaustive_search(spark, monkeypatch, segment):
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", segment)
    rnd = random.Random(segment)
    talks = {i: random_rows(rnd, rnd.randint(1, 6)) for i in range(60)}
    rows = [(conv, *row, 1.5, "x") for conv, turns in talks.items() for row in turns]
    table = spark.createDataFrame([*rows, (None, 0, "user", "No conversation.", 1.5, "x")], "conv_id long, turn long, role string, text string, at double, fault string")
    repaired = conversations.repair_conversations(table)
    digests = conversations.digest_conversations(repaired.turns)
    report = repaired.report.join(digests, "conv_id", "left").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.coalesce("sha256", F.sha2(F.lit(""), 256)))
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {conv: plain_report(turns) for conv, turns in talks.items()}


def test_long_conversations_need_no_long_search():
    rnd = random.Random(5)
    turns = [(rnd.choice("usaua"), rnd.choice([None, None, "truncated", "blank"])) for _ in range(1000)]
    cost, letters = conversations.cheapest_edits(turns)
    assert cost == conversations.least_costs(turns, (0, 3), True)[0][0]
    assert len(letters) - letters.count("I") == 1000


def test_no_turns_give_no_conversations(spark):
    repaired = conversations.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert not repaired.report.collect() and not conversations.digest_conversations(repaired.turns).collect()
