"""Splitting delimited text lines into fields and typing them.

All functions return Spark ``Column`` expressions, so parsing runs inside
whole-stage code generation next to the scan instead of in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field of a comma-separated line: either a double-quoted field (``""``
# stands for one quote inside it) that ends at a comma or the line end, or
# any run of characters without a comma.  The line gets a comma in front, so
# every field, an empty first one too, is matched from the comma before it.
_CSV_FIELD = r',("(?:[^"]|"")*+"(?=,|\z)|[^,]*)'

_INT_TEXT = r"^[+-]?[0-9]+\z"


def csv_tokens(line: Column) -> Column:
    """Raw fields of a comma-separated line, quotes still attached."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)


def is_quoted(token: Column) -> Column:
    """True when a raw field is a complete double-quoted field."""
    return (F.length(token) >= 2) & token.startswith('"') & token.endswith('"')


def csv_text(token: Column) -> Column:
    """Field text of a raw CSV token (quoted fields lose their quotes)."""
    inner = F.replace(F.substr(token, F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"'))
    return F.when(is_quoted(token), inner).otherwise(token)


def int_or_null(text: Column, bits: int = 64) -> Column:
    """Integer value of text that, after trimming spaces, is an optional sign
    followed by ASCII digits and fits in ``bits`` bits; NULL otherwise."""
    trimmed = F.trim(text)
    target = "int" if bits == 32 else "bigint"
    return F.when(trimmed.rlike(_INT_TEXT), trimmed.try_cast(target))
