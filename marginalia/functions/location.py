"""Annotation locations: build, test for emptiness, encode as JSON and read back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginalia.schemas import LOCATION, LOCATION_FIELDS


def make_location(page_start: Column, page_end: Column, loc_start: Column, loc_end: Column) -> Column:
    return F.struct(
        page_start.cast("long").alias("pageStart"),
        page_end.cast("long").alias("pageEnd"),
        loc_start.cast("long").alias("locationStart"),
        loc_end.cast("long").alias("locationEnd"),
    )


def empty_location() -> Column:
    return F.struct(*[F.lit(None).cast("long").alias(n) for n in LOCATION_FIELDS])


def location_is_empty(loc: Column) -> Column:
    """A location is empty when all four members are NULL (or it is NULL itself)."""
    return F.coalesce(*[loc[n] for n in LOCATION_FIELDS]).isNull()


def normalize_location(loc: Column) -> Column:
    """Replace a NULL struct by the empty location, keeping the member names."""
    return F.struct(*[loc[n].alias(n) for n in LOCATION_FIELDS])


def location_json(loc: Column) -> Column:
    """Canonical JSON: the non-NULL members in fixed order, no white space, '{}' if empty."""
    return F.to_json(normalize_location(loc))


def _json_kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def location_json_problem(text: Column) -> Column:
    """Why a stored location text is unreadable, or NULL when it is fine.

    '' and '{}' are empty locations. Otherwise the text must be a JSON object whose
    pageStart, pageEnd, locationStart and locationEnd members, where present, are
    integers. With ``strict_members`` handled by the caller, other members are
    ignored here.
    """
    v = F.try_parse_json(text)
    member_bad = [
        F.when(
            F.array_contains(F.json_object_keys(text), n)
            & ~F.coalesce(
                F.schema_of_variant(F.try_variant_get(v, f"$.{n}", "variant")).isin(
                    "BIGINT", "INT", "SMALLINT", "TINYINT"
                ),
                F.lit(False),
            ),
            F.lit(f"{n} is not an integer"),
        )
        for n in LOCATION_FIELDS
    ]
    return (
        F.when(text.isNull() | (text == "") | (text == "{}"), F.lit(None).cast("string"))
        .when(v.isNull(), F.lit("not JSON"))
        .when(~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not a JSON object"))
        .otherwise(F.coalesce(*member_bad))
    )


def location_json_extra_members(text: Column) -> Column:
    """True when a JSON object location has members other than the four known ones."""
    v = F.try_parse_json(text)
    known = F.array(*[F.lit(n) for n in LOCATION_FIELDS])
    keys = F.json_object_keys(text)
    return F.when(
        v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT"),
        F.size(F.array_except(F.coalesce(keys, F.array().cast("array<string>")), known)) > 0,
    ).otherwise(F.lit(False))


def parse_location(text: Column) -> Column:
    """The typed location of a stored JSON text; '' and '{}' give the empty location."""
    parsed = F.from_json(text, LOCATION)
    return F.when(text.isNull() | (text == "") | (text == "{}"), empty_location()).otherwise(
        normalize_location(parsed)
    )
