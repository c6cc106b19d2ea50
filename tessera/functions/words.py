"""Word tokenizers for text lines.

``raw_words`` splits exactly at single spaces, keeping case, punctuation and
empty words.  ``normal_words`` gives case- and form-insensitive words: the
line is brought to Unicode NFKC form and lower-cased (the one step Spark has
no built-in for, done in an Arrow-batched pandas UDF), then split on runs of
Unicode white space with leading and trailing punctuation removed by Spark
regular expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def raw_words(line: Column) -> Column:
    """Words of a line split at each single space.

    Trailing spaces are dropped first; leading or doubled spaces give empty
    words, and an empty line gives one empty word.  Lines made only of spaces
    should be filtered out beforehand (see ``is_blank_line``).
    """
    return F.split(F.rtrim(line), " ", -1)


def is_blank_line(line: Column) -> Column:
    """True for a line made only of one or more spaces."""
    return (line != "") & (F.rtrim(line) == "")


def _nfkc_lower(text: str | None) -> str | None:
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).lower()


@F.pandas_udf(StringType())
def nfkc_lower(lines: pd.Series) -> pd.Series:
    """NFKC form, then full Unicode lower-casing, of each line."""
    return lines.map(_nfkc_lower)


def normal_words(line: Column) -> Column:
    """Normalized words of a line (empty words dropped)."""
    tokens = F.split(nfkc_lower(line), r"(?U)\s+", -1)
    stripped = F.transform(tokens, lambda t: F.regexp_replace(t, r"^\p{P}+|\p{P}+$", ""))
    return F.filter(stripped, lambda t: t != "")
