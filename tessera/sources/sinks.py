"""Writing results: headerless CSV folders and one-text-line-per-row folders.

Writers never overwrite: an existing target folder is an error, so a rerun
cannot silently replace an earlier result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import new_output_dir


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless CSV part files into a new folder ``path``.

    Leading and trailing spaces are kept (Spark's CSV writer trims them by
    default).  Quotes inside fields are doubled, NULL is written as an empty
    field and the empty string as ``""``, so the two stay distinct when read
    back with ``read_csv``.
    """
    (df.write.mode("errorifexists")
     .option("header", False)
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` back under its schema, line breaks inside fields included."""
    return (spark.read.schema(schema)
            .option("header", False)
            .option("escape", '"')
            .option("multiLine", True)
            .option("lineSep", "\n")
            .option("nullValue", "\u0000")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))


def _text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.ArrayType):
        rendered = F.concat(F.lit("["), F.array_join(c.cast("array<string>"), ", ", "null"), F.lit("]"))
    else:
        rendered = c.cast("string")
    return F.coalesce(rendered, F.lit("null"))


def format_lines(df: DataFrame, style: str = "plain", sep: str = ", ") -> DataFrame:
    """One ``value`` text line per row.

    ``plain`` joins the fields with ``sep`` (``a, b``); ``tuple`` gives
    ``(a,b)`` and ``row`` gives ``[a,b]``.  NULL fields are written ``null``
    and arrays as ``[x, y]``.
    """
    parts = [_text(F.col(f.name), f.dataType) for f in df.schema.fields]
    if style == "plain":
        line = F.concat_ws(sep, *parts)
    elif style == "tuple":
        line = F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
    elif style == "row":
        line = F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))
    else:
        raise ValueError(f"unknown line style {style!r}")
    return df.select(line.alias("value"))


def write_lines(df: DataFrame, path: str, style: str = "plain", sep: str = ", ") -> None:
    """Write one text line per row of ``df`` into a new folder ``path``."""
    format_lines(df, style, sep).write.mode("errorifexists").text(path)


def counted(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run ``write`` on ``df`` and return how many rows it wrote, counted while writing."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("n")))
    return seen.get.get("n", 0)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared checkpoint folder and return that table.

    Use it where several later steps read the same intermediate result.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
