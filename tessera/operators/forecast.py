"""Identities that each state will issue in the coming week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.sinks import stored

HISTORY_WEEKS = 12  # weeks that are looked at
METHODS = ["level", "weekday", "last_week"]


def calendar_date(text: Column) -> Column:
    """The date of a ``yyyyMMdd`` text; NULL if it is not a real date written so."""
    return F.when(text.rlike(r"^[0-9]{8}\z"), F.regexp_replace(text, "^(....)(..)(..)$", "$1-$2-$3").try_cast("date"))


def middle(values: Column) -> Column:
    """The median of an array, NULL if it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    at = lambda i: F.get(ordered, F.floor(i).cast("int"))
    return (at((n - 1) / 2) + at(n / 2)) / 2


def demand_forecast(enrol: DataFrame) -> DataFrame:
    """Per state: a forecast for each of the last seven known days and of the next seven.

    A week is forecast from the weeks before it alone, in one of three ways: the
    median day of the last four weeks, the median of the same weekday in them, or
    the last week again.  All states use the way that erred least, over all states,
    in the weeks before.  Rows without a real date are skipped.
    """
    totals = stored(enrol.select("state", calendar_date(F.col("enrol_date")).alias("date"), "n_generated").where("date is not null")
                    .groupBy("state", "date").agg(F.coalesce(F.sum(F.col("n_generated").cast("bigint")), F.lit(0)).alias("total")), "daily_totals")
    first, last = (F.lit(end).cast("date") for end in totals.agg(F.min("date"), F.max("date")).first())
    oldest = F.least(F.greatest(first, F.date_sub(last, 7 * HISTORY_WEEKS - 1)), F.date_sub(last, 6))
    calendar = totals.select("state").distinct().select("state", F.explode(F.sequence(oldest, F.date_add(last, 7))).alias("date"), F.lit(0).alias("total"))
    back = F.date_diff(last, F.col("date"))  # week 0 is the last known one, week -1 the next
    daily = (totals.where(F.col("date") >= oldest).unionByName(calendar).groupBy("state", "date").agg(F.sum("total").alias("total"))
             .select("state", "date", F.when(F.col("date") <= last, F.col("total")).alias("total"),
                     F.when(F.col("date").between(first, last), F.col("total")).alias("known"),
                     F.floor(back / 7).alias("week"), F.pmod(back, F.lit(7)).alias("weekday_back")))

    weekday = Window.partitionBy("state", "weekday_back").orderBy("week")
    weeks_before = Window.partitionBy("state").orderBy("week").rangeBetween(1, 4)
    guesses = (daily.withColumn("level", middle(F.collect_list("known").over(weeks_before)))
               .withColumn("weekday", middle(F.collect_list("known").over(weekday.rowsBetween(1, 4))))
               .withColumn("last_week", F.lead("known").over(weekday).cast("double")))

    # How far each way was off in the weeks before the tested one and before the next one.
    errors = [F.sum(F.abs(F.col(m) - F.col("known"))) for m in METHODS]
    least = F.array_min(F.array(*(F.struct(e.alias("error"), F.lit(i).alias("method")) for i, e in enumerate(errors))))
    chosen = (guesses.where("known is not null and last_week is not null").withColumn("target", F.explode(F.array(F.lit(0), F.lit(-1))))
              .where("week > target").groupBy(F.col("target").cast("bigint").alias("week")).agg(least["method"].alias("method")))
    guess = F.coalesce(F.get(F.array(*METHODS), F.col("method")), *METHODS, F.lit(0.0))
    return guesses.where("week <= 0").join(chosen, "week", "left").select(
        "state", F.col("date").alias("forecast_date"), F.col("total").alias("total_generated"), F.greatest(guess, F.lit(0.0)).alias("forecast"))
