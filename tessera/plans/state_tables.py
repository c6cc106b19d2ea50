"""Keyed tables maintained by upsert on plain Parquet folders.

Without a transactional table format, an upsert writes a complete new
version of the table into a folder of its own and, once that is complete, adds
the folder's name to the small table ``versions``; readers take the newest name
there.  So an upsert that is cut short leaves the previous version in place, and
a retried one simply writes again.

``DeviceStateTable`` keeps each set-top box's latest power state.
``TallyTable`` keeps the distinct enrolment rows merged so far by date and
serves per-key tallies; merging the same input again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.stb import latest_power_state_of
from tessera.plans.dated_table import DatedTable
from tessera.sources.enrolment import SCHEMA as ENROL_SCHEMA


class DeviceStateTable:
    """Latest power state per device: ``device_id, power_state, state_ts``.

    The stored rows also keep the receive hour that breaks ties, so a later
    upsert compares exactly as a batch over all input would.
    """

    SCHEMA = "device_id string, event_ts timestamp_ntz, secondary_ts string, power_state string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _latest_version(self) -> tuple[int, str | None]:
        """Number and folder of the newest complete version (-1 when there is none)."""
        try:
            versions = self.spark.read.schema("version int, folder string").parquet(f"{self.path}/versions")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1, None
        newest = versions.agg(F.max(F.struct("version", "folder")).alias("v")).first()["v"]
        return tuple(newest) if newest else (-1, None)

    def _stored(self, folder: str | None) -> DataFrame:
        if folder is None:
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.path}/{folder}")

    def upsert(self, updates: DataFrame) -> int:
        """Merge rows with ``device_id, event_ts, secondary_ts, power_state``
        (NULL states are ignored) and write the next version; returns it."""
        columns = ["device_id", "event_ts", "secondary_ts", "power_state"]
        version, folder = self._latest_version()
        rows = updates.where(F.col("power_state").isNotNull()).select(*columns).unionByName(self._stored(folder))
        best = F.max(F.struct("event_ts", "secondary_ts", "power_state")).alias("b")
        merged = rows.groupBy("device_id").agg(best).select(
            "device_id", "b.event_ts", "b.secondary_ts", "b.power_state")
        version, folder = version + 1, f"data-{uuid.uuid4().hex}"
        merged.write.parquet(f"{self.path}/{folder}")
        (self.spark.createDataFrame([(version, folder)], "version int, folder string").coalesce(1)
         .write.mode("append").parquet(f"{self.path}/versions"))
        return version

    def read(self) -> DataFrame:
        """The current table: one row per device."""
        return latest_power_state_of(self._stored(self._latest_version()[1]))


class TallyTable:
    """Enrolment tallies keyed by date, registrar, agency, place, gender and age.

    Stores the distinct 13-column rows merged so far, divided by enrolment date, so
    re-sent input leaves the table unchanged, merging in parts equals merging all at
    once, and a merge reads and writes only the dates it brings.
    """

    KEY = ["enrol_date", "registrar", "agency", "state", "district", "sub_district",
           "pin_code", "gender", "age"]
    MEASURES = ["n_generated", "n_rejected", "mobile", "email"]

    def __init__(self, spark: SparkSession, path: str):
        date = F.col("enrol_date")
        day = F.when(date.rlike(r"^[0-9]{8}\z"), date).otherwise("other")
        self.table = DatedTable(spark, path, ENROL_SCHEMA, day, DataFrame.distinct)

    def merge(self, rows: DataFrame) -> list[str]:
        """Add the distinct rows of ``rows`` that the table does not hold yet; returns the dates they touch."""
        return self.table.load(rows)

    def tally(self, days: list[str] | None = None) -> DataFrame:
        """One row per key, of all or only some dates: summed measures and the number of rows merged."""
        sums = [F.sum(F.col(m).cast("bigint")).alias(m) for m in self.MEASURES]
        return self.table.read(days).groupBy(*self.KEY).agg(*sums, F.count(F.lit(1)).alias("n_source_rows"))
