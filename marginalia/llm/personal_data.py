"""Find personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns give sure spans. Loose patterns give more candidates, on which three weak
labelers vote: the form of the value, known prefixes and endings, and words just before
it. Expectation-maximisation estimates from the votes alone how reliable each labeler is;
a logistic classifier trained on its answers then decides about the candidates.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginalia.session import materialize

KINDS = ("email", "ip", "card", "phone")

# A run of characters is tried from its start only; within it a later start can't match either.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# An address spelt out against harvesting, as in "name (at) host (dot) com"; a phone number without a country code.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[(\[{]at[)\]}]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[{]dot[)\]}])\x20?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+().-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
}
MAY_HAVE = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][\\x20-]?[0-9]", "phone": "\\+[0-9]"}
LOOSE_MAY_HAVE = {"email": "[(\\[{]at[)\\]}]", "phone": "[0-9]{3}[\\x20.-][0-9]{4}"}

# Endings of common addresses, and area codes that numbering plans never assign.
KNOWN = {"email": r"(?i)(?:com|org|net|edu|gov|de|fr|es|uk|io)$", "phone": r"^\(?[2-9]"}
CONTEXT = {
    "email": r"(?i)(?:mail|contact|write|kontakt|correo|courriel)[^\n]{0,20}$",
    "phone": r"(?i)(?:phone|call|tel|fax|mobile|telefon|teléfono|téléphone)[^\n]{0,20}$",
}
VOTERS = ("form", "known", "context")
BEFORE = 40


def _spans(text: Column, pattern: str, may_have: str, kind: str) -> Column:
    """Matches in order: kind, start and end in code points, value, and the characters before it."""
    at = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>").alias("spans"))

    def add(so_far, piece):
        start = so_far["end"] + F.char_length(piece["gap"])
        end = start + F.char_length(piece["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["value"].alias("value"), F.right(piece["gap"], F.lit(BEFORE)).alias("before"))
        return F.struct(end.alias("end"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern), F.lit(1), F.size(values))
    pieces = F.arrays_zip(gaps.alias("gap"), values.alias("value"))
    found = F.aggregate(pieces, at, add, lambda x: x["spans"])
    return F.when(text.rlike(may_have), found).otherwise(at["spans"])


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in the right check digit: every second digit from the right counts double."""
    places = F.sequence(F.lit(1), F.char_length(digits))

    def worth(place):
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(places, F.lit(0), lambda total, place: total + worth(place)) % 10 == 0


def is_valid(kind: Column, value: Column) -> Column:
    """Whether the value of a strict match is possible: IP parts to 255, the lengths of numbers, check digits of cards."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.char_length(digits)
    return (
        F.when(kind == "ip", value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"))
        .when(kind == "card", F.when(n.between(14, 19), passes_luhn(digits)).otherwise(False))
        .when(kind == "phone", n.between(10, 15))
        .otherwise(True)
    )


def _votes(span: Column) -> Column:
    """A loose candidate with the votes: 1 for personal data, -1 against, 0 if the labeler can't tell."""

    def vote(patterns, of, against):
        return reduce(lambda c, k: c.when((span["kind"] == k) & of.rlike(patterns[k]), 1), patterns, F.when(F.lit(False), 0)).otherwise(against)

    form = F.when(F.char_length(span["value"]) > 60, -1).otherwise(1)
    return F.struct(
        span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
        form.alias("form"), vote(KNOWN, span["value"], -1).alias("known"), vote(CONTEXT, span["before"], 0).alias("context"),
    )


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def estimate_labels(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """By expectation-maximisation, how likely candidates with each pattern of votes are personal data.

    ``patterns``: votes and how many candidates have them. Labelers start as right four
    times in five; counts are smoothed with ten votes of that kind, so rare ones keep it.
    """
    right, share, likely = [0.8] * len(VOTERS), 0.5, [0.5] * len(patterns)
    for _ in range(rounds):
        for i, (votes, _) in enumerate(patterns):
            odds = math.log(share / (1 - share)) + sum(v * math.log(r / (1 - r)) for v, r in zip(votes, right, strict=True))
            likely[i] = _sigmoid(odds)
        total = sum(n for _, n in patterns)
        share = min(0.95, max(0.05, (5 + sum(p * n for p, (_, n) in zip(likely, patterns, strict=True))) / (10 + total)))
        for j in range(len(right)):
            agreed = sum(n * (p if votes[j] > 0 else 1 - p) for p, (votes, n) in zip(likely, patterns, strict=True) if votes[j])
            right[j] = min(0.99, max(0.55, (8 + agreed) / (10 + sum(n for votes, n in patterns if votes[j]))))
    return likely


def train_classifier(patterns: list[tuple[tuple[int, ...], int]], likely: list[float], rounds: int = 500) -> list[float]:
    """Weights of a logistic regression (constant, then one for each vote) on the estimated labels."""
    weights = [0.0] * (len(VOTERS) + 1)
    total = sum(n for _, n in patterns) or 1
    for _ in range(rounds):
        slope = [0.0] * len(weights)
        for (votes, n), p in zip(patterns, likely, strict=True):
            x = (1, *votes)
            error = n / total * (_sigmoid(sum(w * v for w, v in zip(weights, x, strict=True))) - p)
            slope = [s + error * v for s, v in zip(slope, x, strict=True)]
        weights = [w - 2 * s for w, s in zip(weights, slope, strict=True)]
    return weights


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id, sure and added: arrays of spans (start, rank, kind, end) in order; rank is the kind's place in KINDS.

    ``sure`` has the valid matches of the strict patterns, ``added`` the loose candidates that
    the classifier accepts and no sure span overlaps. Null and empty texts have none. Offsets
    are in code points.
    """
    text = F.coalesce("text", F.lit(""))
    strict = F.concat(*(_spans(text, STRICT[k], MAY_HAVE[k], k) for k in KINDS))
    loose = F.concat(*(_spans(text, p, LOOSE_MAY_HAVE[k], k) for k, p in LOOSE.items()))
    found = documents.select(
        "doc_id",
        F.transform(F.filter(strict, lambda s: is_valid(s["kind"], s["value"])), lambda s: s.dropFields("value", "before")).alias("sure"),
        F.transform(loose, _votes).alias("candidates"),
    ).transform(materialize)
    free = F.filter("candidates", lambda c: ~F.exists("sure", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    found = found.withColumn("candidates", free)

    votes = found.select(F.explode("candidates").alias("c")).groupBy(*(F.col(f"c.{v}").alias(v) for v in VOTERS)).count()
    patterns = sorted((tuple(row[:-1]), row[-1]) for row in votes.collect())  # 27 at most
    weights = train_classifier(patterns, estimate_labels(patterns))

    def accepted(c):
        return sum((w * c[v] for w, v in zip(weights[1:], VOTERS, strict=True)), F.lit(weights[0])) > 0

    def ordered(spans):
        return F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"))))

    return found.select("doc_id", ordered(F.col("sure")).alias("sure"), ordered(F.filter("candidates", accepted)).alias("added"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
