"""Intermediate tables in the shared checkpoint folder.

A written table cuts the plan and is computed once; when an executor is lost,
later steps read it again instead of repeating what led to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import new_output_dir


def bound_batches(spark: SparkSession, most_bytes: int = 1 << 20) -> None:
    """Have this session send rows to Python in batches of about ``most_bytes``.

    By default a batch has ten thousand rows however long they are; with whole texts
    that takes hundreds of megabytes beside the executor's heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(most_bytes))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
