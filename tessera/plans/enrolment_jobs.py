"""Enrolment jobs over a data folder holding ``enrolments`` and ``enrol_lines``.

Every job has the signature ``job(spark, data_dir) -> DataFrame``.  Jobs
that produce files write them under the session's shared checkpoint folder
(``tessera.session.new_output_dir``) and return what they wrote.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import enrolment as ops
from tessera.operators import forecast, release
from tessera.session import new_output_dir
from tessera.sources.enrolment import SCHEMA, parse_enrol_lines, select_enrolment
from tessera.sources.sinks import counted, read_csv, stored, write_csv
from tessera.sources.tables import read_table


def load_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrolment table under its declared schema."""
    return select_enrolment(read_table(spark, data_dir, "enrolments"))


def _simple(op):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return op(load_enrolments(spark, data_dir))
    job.__name__ = op.__name__
    job.__doc__ = op.__doc__
    return job


count_by_registrar = _simple(ops.count_by_registrar)
state_count = _simple(ops.state_count)
districts_per_state = _simple(ops.districts_per_state)
subdistricts_per_district = _simple(ops.subdistricts_per_district)
gender_counts = _simple(ops.gender_counts)
state_agency_counts = _simple(ops.state_agency_counts)
state_agency_pairs = _simple(ops.state_agency_pairs)
contact_count = _simple(ops.contact_count)
distinct_pincodes = _simple(ops.distinct_pincodes)
generated_by_state = _simple(ops.generated_by_state)
rejected_by_state = _simple(ops.rejected_by_state)
rejected_in_states = _simple(ops.rejected_in_states)
rejected_total_in_states = _simple(ops.rejected_total_in_states)
top_states = _simple(ops.top_states)
demand_forecast = _simple(forecast.demand_forecast)
top_agencies = _simple(ops.top_agencies)
top_districts = _simple(ops.top_districts)
top_states_male_share = _simple(ops.top_states_male_share)
top_states_female_share = _simple(ops.top_states_female_share)
top_districts_female_rejection = _simple(ops.top_districts_female_rejection)
top_districts_male_rejection = _simple(ops.top_districts_male_rejection)
age_band = _simple(ops.with_age_band)
acceptance_by_age_band = _simple(ops.acceptance_by_age_band)
acceptance_by_age_band_sql = _simple(ops.acceptance_by_age_band_sql)
state_summary = _simple(ops.state_summary)
gender_age_rollup = _simple(ops.gender_age_rollup)
daily_running_totals = _simple(ops.daily_running_totals)
agency_rank_in_state = _simple(ops.agency_rank_in_state)
duplicate_rows = _simple(ops.duplicate_rows)
registrar_agency_matrix = _simple(ops.registrar_agency_matrix)
agency_rejection_ratio = _simple(ops.agency_rejection_ratio)
data_quality = _simple(ops.data_quality)
district_name_collisions = _simple(ops.district_name_collisions)
approx_distinct_pincodes_by_state = _simple(ops.approx_distinct_pincodes_by_state)

TOP_ROWS_SCHEMA = T.StructType(SCHEMA.fields + [T.StructField("rn", T.IntegerType())])


def top_rows_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agency's 24 rows with the most identities issued, written as a
    headerless CSV folder and returned as read back from it."""
    out = new_output_dir(spark, "enrol_top_rows_per_agency")
    write_csv(ops.top_rows_per_agency(load_enrolments(spark, data_dir)), out)
    return read_csv(spark, out, TOP_ROWS_SCHEMA)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw enrolment CSV lines into the typed table.

    Lines with another field count and header lines go to a quarantine
    folder with their raw text; the typed rows are written as Parquet and
    returned as read back.
    """
    rows, quarantine = parse_enrol_lines(read_table(spark, data_dir, "enrol_lines"))
    out = new_output_dir(spark, "enrol_csv_ingest")
    rows.write.mode("errorifexists").parquet(f"{out}/enrolments")
    quarantine.write.mode("errorifexists").text(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/enrolments")


# Enrolment results of the KPI report: folder name -> operator.
KPI_RESULTS = {
    "enrol_top_rows_per_agency": ops.top_rows_per_agency,
    "enrol_count_by_registrar": ops.count_by_registrar,
    "enrol_state_count": ops.state_count,
    "enrol_districts_per_state": ops.districts_per_state,
    "enrol_subdistricts_per_district": ops.subdistricts_per_district,
    "enrol_gender_counts": ops.gender_counts,
    "enrol_state_agency_counts": ops.state_agency_counts,
    "enrol_state_agency_pairs": ops.state_agency_pairs,
    "enrol_contact_count": ops.contact_count,
    "enrol_generated_by_state": ops.generated_by_state,
    "enrol_rejected_by_state": ops.rejected_by_state,
    "enrol_distinct_pincodes": ops.distinct_pincodes,
    "enrol_rejected_in_states": ops.rejected_in_states,
    "enrol_rejected_total_in_states": ops.rejected_total_in_states,
    "enrol_acceptance_by_age_band": ops.acceptance_by_age_band,
    "enrol_top_states": ops.top_states,
    "enrol_top_agencies": ops.top_agencies,
    "enrol_top_districts": ops.top_districts,
    "enrol_top_states_male_share": ops.top_states_male_share,
    "enrol_top_states_female_share": ops.top_states_female_share,
    "enrol_top_districts_female_rejection": ops.top_districts_female_rejection,
    "enrol_top_districts_male_rejection": ops.top_districts_male_rejection,
}


def run_kpi_report(enrol: DataFrame, out_dir: str, parallelism: int = 4) -> DataFrame:
    """Write every enrolment result as headerless CSV into ``out_dir/<name>``.

    The input is read once and kept (memory, spilling to disk) while the
    results are computed; independent result jobs are submitted from a few
    threads so small jobs share the cluster.  An existing result folder is an
    error.  Returns one row per result with the number of rows written.
    """
    spark = enrol.sparkSession
    enrol = enrol.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def run(item):
            name, op = item
            path = f"{out_dir.rstrip('/')}/{name}"
            return name, counted(op(enrol), lambda df: write_csv(df, path))
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            counts = list(pool.map(run, KPI_RESULTS.items()))
    finally:
        enrol.unpersist()
    return spark.createDataFrame(counts, "result string, n_rows bigint")


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All enrolment results of the report, written to a new output folder."""
    return run_kpi_report(load_enrolments(spark, data_dir), new_output_dir(spark, "enrol_kpi_report"))


def tally_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the enrolment rows into a new keyed tally table and return its tallies."""
    from tessera.plans.state_tables import TallyTable
    table = TallyTable(spark, new_output_dir(spark, "enrol_tally"))
    table.merge(load_enrolments(spark, data_dir))
    return table.tally()


def pin_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enrolment table with postal codes repaired to a new folder, and return it."""
    return stored(ops.pin_code_repair(load_enrolments(spark, data_dir)), "enrol_pin_code_repair")


def public_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the figures that may be published to a new folder, and return them."""
    return stored(release.public_release(load_enrolments(spark, data_dir)), "enrol_public_release")
