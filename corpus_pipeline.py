"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes a session, the documents that
the step before kept, and the data folder, and returns a DataFrame; all but the
last keep the columns of the documents.  ``run`` writes every step's result to
the shared checkpoint folder and reads it again, so a lost executor repeats one
step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, jobs, minmax_dedup, pairwise_quality, pii_crf
from tessera.llm.storage import bound_batches, saved


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality ranking accepts."""
    bound_batches(spark)
    model = pairwise_quality.train(docs, jobs.table(spark, data_dir, "labels"), F.lit(True))
    return docs.where(pairwise_quality.quality_score(model) >= model.accept)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first row of each group of near copies, whatever its id; documents without words stay."""
    bound_batches(spark)
    rows = saved(docs.select("*", F.monotonically_increasing_id().alias("_row")), "numbered")
    copies = minmax_dedup.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).where("doc_id <> component_id")
    return rows.join(copies.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(*docs.columns)


def without_test_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents not made of benchmark passages; shorter passages in them are cut out."""
    bound_batches(spark)
    return decontaminate.decontaminated(docs, jobs.table(spark, data_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data in their texts replaced by its kind."""
    bound_batches(spark)
    return pii_crf.masked(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    bound_batches(spark)
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_test_passages),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
