"""Learned models: device viewing segments and enrolment rejection shares.

Both use Spark ML estimators, which train from distributed aggregates
(per-partition statistics combined by tree aggregation), so the training
data never has to fit on one machine.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.age_band import age_band
from tessera.operators import stb as stb_ops

# Event codes whose share of a device's events describes its behaviour.
MIX_CODES = [0, 100, 101, 102, 107, 113, 115, 118]
# Parts of the day by event hour: night 0-5, morning 6-11, afternoon 12-17, evening 18-23.
DAY_PARTS = ["night", "morning", "afternoon", "evening"]


def device_features(log: DataFrame) -> DataFrame:
    """Per-device behaviour features: share of events per event code, share
    per part of the day, log of the event count and distinct channels tuned."""
    part = F.floor(F.hour("event_ts") / 6).cast("int")
    base = log.select("device_id", "event_code", part.alias("part"))
    mix = base.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        *[F.count_if(F.col("event_code") == c).alias(f"code_{c}") for c in MIX_CODES],
        *[F.count_if(F.col("part") == i).alias(f"part_{name}") for i, name in enumerate(DAY_PARTS)])
    channels = (stb_ops.features(log, [stb_ops.TUNING]).groupBy("device_id")
                .agg(F.count_distinct("channel_number").alias("n_channels")))
    shares = [(F.col(f"code_{c}") / F.col("n_events")).alias(f"share_code_{c}") for c in MIX_CODES] + \
             [(F.col(f"part_{p}") / F.col("n_events")).alias(f"share_{p}") for p in DAY_PARTS]
    return (mix.join(channels, "device_id", "left")
            .select("device_id", "n_events", *shares, F.log1p("n_events").alias("log_events"),
                    F.coalesce(F.col("n_channels"), F.lit(0)).cast("double").alias("n_channels")))


def viewing_clusters(log: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Assign every device to one of k behaviour segments (k-means on
    standardised features); returns device_id, segment and the features."""
    feats = device_features(log)
    cols = [c for c in feats.columns if c not in ("device_id", "n_events")]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select("device_id", F.col("segment").cast("int"), *cols)


_CATEGORIES = ["state", "agency", "gender", "age_band"]


def rejection_training_rows(enrol: DataFrame) -> DataFrame:
    """Rows with the categorical inputs, the rejection share and its weight
    (applications in the tally)."""
    applications = F.col("n_generated").cast("double") + F.col("n_rejected").cast("double")
    rows = enrol.select("*", age_band(F.col("age")).alias("age_band"))
    # Category labels get a prefix so that the empty text is a usable label.
    labels = [F.concat(F.lit("="), F.col(c)).alias(f"{c}_label") for c in _CATEGORIES]
    return rows.select(
        "*", *labels,
        applications.alias("applications"),
        F.try_divide(F.col("n_rejected").cast("double"), applications).alias("rejection_share"))


def fit_rejection_model(rows: DataFrame, regs: tuple[float, ...] = (0.01, 0.1, 1.0, 10.0),
                        seed: int = 11) -> PipelineModel:
    """Weighted ridge regression of the rejection share on state, agency,
    gender and age band (one-hot; unseen values share a bucket).

    The ridge strength is chosen on a held-out fifth of the training rows
    (weighted mean squared error), so categories with few tallies are shrunk
    towards the overall mean instead of being fitted to noise.
    """
    train = rows.where(F.col("rejection_share").isNotNull() & (F.col("applications") > 0))
    stages = []
    for c in _CATEGORIES:
        stages.append(StringIndexer(inputCol=f"{c}_label", outputCol=f"{c}_ix", handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in _CATEGORIES],
                                outputCols=[f"{c}_vec" for c in _CATEGORIES], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in _CATEGORIES], outputCol="features"))
    lr = LinearRegression(featuresCol="features", labelCol="rejection_share",
                          weightCol="applications", elasticNetParam=0.0, predictionCol="raw_prediction")
    stages.append(lr)
    grid = ParamGridBuilder().addGrid(lr.regParam, list(regs)).build()
    evaluator = RegressionEvaluator(labelCol="rejection_share", predictionCol="raw_prediction",
                                    weightCol="applications", metricName="mse")
    search = TrainValidationSplit(estimator=Pipeline(stages=stages), estimatorParamMaps=grid,
                                  evaluator=evaluator, trainRatio=0.8, seed=seed)
    return search.fit(train).bestModel


def score_rejection(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Every row with its predicted rejection share, clipped to [0, 1]."""
    scored = model.transform(rows)
    pred = F.least(F.greatest(F.col("raw_prediction"), F.lit(0.0)), F.lit(1.0))
    keep = [c for c in rows.columns if not c.endswith("_label")]
    return scored.select(*keep, pred.alias("predicted_share"))


def rejection_rate_model(enrol: DataFrame) -> DataFrame:
    """Fit the model on every tally with applications and score every row."""
    rows = rejection_training_rows(enrol)
    return score_rejection(fit_rejection_model(rows), rows)

