"""Expressions that read RFC 4180 records line by line, without a per-file task.

A record can span lines when a quoted field holds a line break. Whether a line
ends inside quotes depends only on whether it starts inside quotes, so each line
is summarised by two flags (ends inside quotes when starting at a field start,
and when starting inside a quoted field); the flags of consecutive lines compose
with a parallel prefix scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Content of a quoted field up to its closing quote: doubled quotes are escapes.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
# A complete field followed by its comma: quoted (with any stray text up to the
# comma), unquoted (a quote inside it is a plain character), or empty.
_FIELD_COMMA = rf'(?:"{_QUOTED}"[^,]*+|[^,"][^,]*+|),'

ENDS_IN_QUOTE_FROM_FIELD_START = rf'\A(?:{_FIELD_COMMA})*+"{_QUOTED}\z'
ENDS_IN_QUOTE_FROM_INSIDE_QUOTES = rf'\A(?:{_QUOTED}\z|{_QUOTED}"[^,]*+,(?:{_FIELD_COMMA})*+"{_QUOTED}\z)'

# One field with the comma before it; the record's first field is given one too.
FIELD_TOKEN = rf',(?:"{_QUOTED}"[^,]*+|[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED})"(.*)\z'


def ends_in_quote_from_field_start(line: Column) -> Column:
    return line.rlike(ENDS_IN_QUOTE_FROM_FIELD_START)


def ends_in_quote_from_inside_quotes(line: Column) -> Column:
    return line.rlike(ENDS_IN_QUOTE_FROM_INSIDE_QUOTES)


def record_fields(record: Column) -> Column:
    """The fields of one record's text (CRLF already made LF), quotes removed."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_TOKEN), 0)

    def unquote(token: Column) -> Column:
        bare = F.substr(token, F.lit(2))
        return F.when(
            bare.rlike(_QUOTED_FIELD),
            F.concat(
                F.replace(F.regexp_extract(bare, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')),
                F.regexp_extract(bare, _QUOTED_FIELD, 2),
            ),
        ).otherwise(bare)

    return F.transform(tokens, unquote)
