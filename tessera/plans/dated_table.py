"""A Parquet table divided by day, in which a load replaces only the days it touches.

Every load writes whole days to a folder of its own and then names them in a small
list, ``days``; readers take each day from the load that named it last.  So a load
that is cut short changes nothing, one that is repeated writes the same days again,
and a load never reads or writes other days.  Loads follow each other; two at the
same time are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class DatedTable:
    """``day`` gives each row's day as text that may stand in a folder's name.

    ``combine`` turns the stored rows of the touched days and the new ones together
    into what these days hold afterwards.  A day is written as ``files_per_day``
    files or fewer, so a heavy day is written by several tasks.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, day: Column,
                 combine: Callable[[DataFrame], DataFrame], files_per_day: int = 8):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.day, self.combine, self.files_per_day = day, combine, files_per_day

    def _days(self) -> dict[str, tuple[int, str]]:
        """For each day the number and folder of the load that holds it; one entry per day of the table."""
        try:
            named = self.spark.read.schema("load int, folder string, day string").parquet(f"{self.path}/days")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r["day"]: tuple(r["last"]) for r in named.groupBy("day").agg(F.max(F.struct("load", "folder")).alias("last")).collect()}

    def read(self, days: list[str] | None = None) -> DataFrame:
        """All rows, or those of some days; later loads do not change a table already read."""
        folders = [f"{self.path}/{folder}/day={day}" for day, (_, folder) in self._days().items() if days is None or day in days]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def load(self, rows: DataFrame) -> list[str]:
        """Merge ``rows``, a stored table, into their days; returns the days."""
        days = [r["day"] for r in rows.select(self.day.alias("day")).distinct().collect()]
        if days:
            columns = self.schema.names
            merged = self.combine(rows.select(*columns).unionByName(self.read(days))).select(*columns, self.day.alias("day"))
            folder = f"load-{uuid.uuid4().hex}"
            part = F.pmod(F.xxhash64(*columns), F.lit(self.files_per_day))
            merged.repartition("day", part).write.partitionBy("day").parquet(f"{self.path}/{folder}")
            number = max((n for n, _ in self._days().values()), default=-1) + 1
            (self.spark.createDataFrame([(number, folder, day) for day in days], "load int, folder string, day string")
             .coalesce(1).write.mode("append").parquet(f"{self.path}/days"))
        return days


def day_text(date: Column) -> Column:
    """A date as text for ``DatedTable``; a missing one has a day of its own."""
    return F.coalesce(date.cast("string"), F.lit("none"))
