"""Text, number and airport jobs over a data folder holding ``text_lines``,
``number_lines``, ``factor_sets`` and ``airport_lines``.

Every job has the signature ``job(spark, data_dir) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import airports as air
from tessera.operators import nearest
from tessera.operators import text as ops
from tessera.session import new_output_dir
from tessera.sources.airports import parse_airport_lines
from tessera.sources.sinks import write_lines
from tessera.sources.tables import read_table


def _lines(table: str):
    def wrap(op):
        def job(spark: SparkSession, data_dir: str) -> DataFrame:
            return op(read_table(spark, data_dir, table).select("value"))
        job.__name__ = op.__name__
        job.__doc__ = op.__doc__
        return job
    return wrap


word_count_normalized = _lines("text_lines")(ops.word_count_normalized)
word_top_k = _lines("text_lines")(ops.word_top_k)
word_heavy_hitters = _lines("text_lines")(ops.word_heavy_hitters)
sum_of_numbers = _lines("number_lines")(ops.sum_of_numbers)
number_token_validation = _lines("number_lines")(ops.number_token_validation)


def _with_lines(result: DataFrame, name: str, style: str, sep: str = ", ") -> DataFrame:
    """Compute ``result`` once into a table, write its text lines from there, and return the table."""
    spark = result.sparkSession
    out = new_output_dir(spark, name)
    result.write.parquet(f"{out}/table")
    table = spark.read.schema(result.schema).parquet(f"{out}/table")
    write_lines(table, f"{out}/lines", style=style, sep=sep)
    return table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count space-separated words and write one ``(word,n)`` line per word."""
    counts = ops.word_count(read_table(spark, data_dir, "text_lines").select("value"))
    return _with_lines(counts, "word_count", style="tuple")


def product_of_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product of the values of each numbered list."""
    return ops.product_of_numbers(read_table(spark, data_dir, "factor_sets"))


def load_airports(spark: SparkSession, data_dir: str, as_written: bool = False) -> DataFrame:
    """Parsed airport records (lines with a wrong field count left out)."""
    rows, _ = parse_airport_lines(read_table(spark, data_dir, "airport_lines").select("value"), as_written)
    return rows


def airport_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse airport lines, write the airport table and the quarantine of
    lines with a wrong field count, and return the table."""
    rows, quarantine = parse_airport_lines(read_table(spark, data_dir, "airport_lines").select("value"))
    out = new_output_dir(spark, "airport_csv_ingest")
    rows.write.mode("errorifexists").parquet(f"{out}/airports")
    quarantine.write.mode("errorifexists").text(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/airports")


def airports_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports in the United States, written as ``name, city`` lines."""
    result = air.airports_in_country(load_airports(spark, data_dir, as_written=True))
    return _with_lines(result, "airports_in_country", style="plain")


def airports_above_latitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports north of latitude 40, written as ``name, latitude`` lines."""
    result = air.airports_above_latitude(load_airports(spark, data_dir, as_written=True))
    return _with_lines(result, "airports_above_latitude", style="plain")


def airport_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports per country and how many lie north of 40 degrees."""
    return air.airport_country_counts(load_airports(spark, data_dir))


def airport_nearest_alternate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport's nearest other airport and its distance."""
    return nearest.nearest_alternates(load_airports(spark, data_dir))
