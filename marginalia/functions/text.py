"""String expressions shared by the parsers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf



def is_blank(col: Column) -> Column:
    """True when the string is empty or holds only Unicode white space."""
    return col.rlike(r"(?U)\A\s*\z")


def trim_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, r"(?U)\A\s+|\s+\z", "")


def squeeze_spaces(col: Column) -> Column:
    """Trim Unicode white space at both ends and make inner runs one space."""
    return F.regexp_replace(trim_unicode(col), r"(?U)\s+", " ")


def empty_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


@pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC normalisation (no JVM built-in exists for it)."""
    return values.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))
