"""ISBN extraction from web Book URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISBN-shaped run: an optional 978 or 979, nine digits, then a digit or 'X'.
# The leftmost run wins; there is no checksum or word-boundary test.
ISBN_PATTERN = r"(?:97[89])?[0-9]{9}[0-9X]"


def isbn_from_url(url: Column) -> Column:
    """The first ISBN-shaped run in the URL, or ''."""
    return F.coalesce(F.regexp_extract(url, ISBN_PATTERN, 0), F.lit(""))
