"""Parsing expressions for clippings records: title, metadata line and date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginalia.functions.text import trim_unicode

# The authors are the last "(...)" group of a title line: '(' then one or more
# characters other than ')' then ')'.
AUTHORS_PATTERN = r"\(([^)]+)\)"

# The metadata line grammar of e-reader clippings (case-sensitive, unanchored,
# first match wins). Groups: type, page start, page end, location start,
# location end, date text.
METADATA_PATTERN = (
    r"- (?:Your )?(Note|Highlight) "
    r"(?:(?:Loc.|on Page|on page) (\d+)(?: |-(\d+) )\| )?"
    r"(?:(?:Location|(?:at )?location) (\d+)(?:-(\d+))? \| )?"
    r"Added on (.*)"
)
# '.' must match any character, CR and U+2028 included.
_METADATA = "(?s)" + METADATA_PATTERN

# English weekday and month names, in calendar order.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_WD = "(?:" + "|".join(WEEKDAYS) + ")"
_MO = "(" + "|".join(MONTHS) + ")"
_FRAC = r"(?:[.,](\d+))?"
_AMPM = "(AM|PM|am|pm)"
# The four date layouts of clippings files, tried in this order:
#   Monday, March 4, 2019 9:05:07 PM
#   Monday, March 4, 2019 9:05 PM
#   Monday, 4 March 19 21:05:07
#   Monday, 4 March 2019 21:05:07
LAYOUT_12H_SECONDS = rf"\A{_WD}, {_MO} (\d{{1,2}}), (\d{{4}}) (\d{{1,2}}):(\d{{2}}):(\d{{2}}){_FRAC} {_AMPM}\z"
LAYOUT_12H_MINUTES = rf"\A{_WD}, {_MO} (\d{{1,2}}), (\d{{4}}) (\d{{1,2}}):(\d{{2}}) {_AMPM}\z"
LAYOUT_24H_SHORT_YEAR = rf"\A{_WD}, (\d{{1,2}}) {_MO} (\d{{2}}) (\d{{1,2}}):(\d{{2}}):(\d{{2}}){_FRAC}\z"
LAYOUT_24H_LONG_YEAR = rf"\A{_WD}, (\d{{1,2}}) {_MO} (\d{{4}}) (\d{{1,2}}):(\d{{2}}):(\d{{2}}){_FRAC}\z"


def title_authors(title: Column) -> Column:
    """Content of the last bracketed group, or '' when there is none."""
    groups = F.regexp_extract_all(title, F.lit(AUTHORS_PATTERN), 1)
    return F.when(F.size(groups) > 0, F.element_at(groups, -1)).otherwise(F.lit(""))


def title_has_authors(title: Column) -> Column:
    return title.rlike(AUTHORS_PATTERN)


def _before_last_paren(title: Column) -> Column:
    return F.regexp_extract(title, r"(?s)\A(.*)\(", 1)


def title_name(title: Column) -> Column:
    """Text before the last '(' less one final space; the whole line without a group.

    NULL when the last '(' opens the line (a bad title).
    """
    before = _before_last_paren(title)
    return (
        F.when(~title_has_authors(title), title)
        .when(before == "", F.lit(None).cast("string"))
        .otherwise(F.regexp_replace(before, r" \z", ""))
    )


def title_name_as_cut(title: Column) -> Column:
    """The byte-compatible name: the text before the last '(' less one character,
    whatever that character is; the whole line without a group."""
    before = _before_last_paren(title)
    return (
        F.when(~title_has_authors(title), title)
        .when(before == "", F.lit(None).cast("string"))
        .otherwise(before.substr(F.lit(1), F.length(before) - 1))
    )


def title_is_bad(title: Column) -> Column:
    return title_has_authors(title) & (_before_last_paren(title) == "")


def metadata_matched(meta: Column) -> Column:
    return meta.rlike(_METADATA)


def _meta_parts(meta: Column) -> Column:
    # One regex pass: the six groups joined by '|'; only the last group (the
    # date text) can hold '|', so a split with limit 6 is exact.
    canon = F.regexp_replace(meta, r"(?s)\A.*?(?:" + METADATA_PATTERN + ")", "$1|$2|$3|$4|$5|$6")
    return F.when(metadata_matched(meta), F.split(canon, r"\|", 6))


def metadata_fields(meta: Column) -> dict[str, Column]:
    """Type, the four range numbers and the trimmed date text, NULL when unmatched.

    The returned expressions refer to a column ``_meta_parts`` that
    :func:`with_metadata_parts` adds.
    """
    parts = F.col("_meta_parts")
    return {
        "matched": parts.isNotNull(),
        "type": F.lower(F.get(parts, 0)),
        "page_start": F.get(parts, 1).try_cast("long"),
        "page_end": F.get(parts, 2).try_cast("long"),
        "location_start": F.get(parts, 3).try_cast("long"),
        "location_end": F.get(parts, 4).try_cast("long"),
        "time_text": trim_unicode(F.get(parts, 5)),
    }


def with_metadata_parts(df, meta: Column):
    return df.withColumn("_meta_parts", _meta_parts(meta))


def _month_number(name: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MONTHS]), name).cast("int")


# All four layouts in one pattern; each field's value comes from whichever
# alternative matched (groups of the others are empty).
_ANY_LAYOUT = (
    r"\A(?:"
    + "|".join(p[2:-2] for p in (LAYOUT_12H_SECONDS, LAYOUT_12H_MINUTES, LAYOUT_24H_SHORT_YEAR, LAYOUT_24H_LONG_YEAR))
    + r")\z"
)
# month, day, four-digit year, two-digit year, hour, minute, second, fraction, AM/PM
_LAYOUT_FIELDS = "$1$9$16$23|$2$10$15$22|$3$11$24|$17|$4$12$18$25|$5$13$19$26|$6$20$27|$7$21$28|$8$14"


def time_parts(text: Column) -> Column:
    """The fields of a date text in a fixed order, or NULL when no layout matches."""
    return F.when(text.rlike(_ANY_LAYOUT), F.split(F.regexp_replace(text, _ANY_LAYOUT, _LAYOUT_FIELDS), r"\|"))


def time_from_parts(parts: Column) -> Column:
    """Build the UTC timestamp from :func:`time_parts`; NULL for impossible values."""
    month, day, year4, year2, hour, minute, sec, frac, ampm = (F.get(parts, i) for i in range(9))
    yy = year2.try_cast("int")
    year = F.when(year4 != "", year4.try_cast("int")).otherwise(
        F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    )
    h = hour.try_cast("int")
    hour_value = F.when(
        ampm != "", F.when(h <= 12, F.pmod(h, F.lit(12)) + F.when(F.upper(ampm) == "PM", 12).otherwise(0))
    ).otherwise(F.when(h <= 23, h))
    m = minute.try_cast("int")
    s = F.when(sec == "", F.lit(0)).otherwise(sec.try_cast("int"))
    micros = F.when(frac == "", F.lit(0)).otherwise(F.rpad(F.substring(frac, 1, 6), 6, "0").try_cast("int"))
    seconds = (s + micros / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.when(
        (m <= 59) & (s <= 59),
        F.try_make_timestamp(year, _month_number(month), day.try_cast("int"), hour_value, m, seconds),
    )
