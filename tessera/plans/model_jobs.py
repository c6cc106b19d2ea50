"""Graph and learning jobs over the set-top-box log and enrolment tallies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import models
from tessera.operators import stb as stb_ops
from tessera.operators.graph import pagerank
from tessera.plans.enrolment_jobs import load_enrolments
from tessera.plans.stb_jobs import load_events


def channel_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of channels over the channel-switch graph (edge weight =
    number of switches)."""
    switches = stb_ops.channel_switches(load_events(spark, data_dir))
    ranks = pagerank(switches, src="from_channel", dst="to_channel", weight="n_switches")
    return ranks.select(F.col("node").alias("channel_number"), "rank")


def device_viewing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour segment of every set-top box."""
    return models.viewing_clusters(load_events(spark, data_dir))


def rejection_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enrolment row scored with its predicted rejection share."""
    return models.rejection_rate_model(load_enrolments(spark, data_dir))
