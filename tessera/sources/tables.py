"""Loading the Parquet tables the jobs read.

A data folder holds one ``<name>.parquet`` per table.  Reading through
``spark.read.parquet`` keeps column pruning and filter pushdown: a job that
touches two columns reads only those column chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the data folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one ``value`` row per line (blank lines included)."""
    return spark.read.text(path)
