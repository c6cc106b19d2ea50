"""Recorded programmes that share their audience.

Most boxes record few programmes, and their pairs are counted directly.  The pairs
of a box that recorded very many are never listed.  Programmes recorded by the same
*very active* boxes form a class; for all of a class, those of another class rank by
the size of their audience alone, so the first few of each class are enough.

Few boxes make many pairs, so steps that count or rank pairs are dealt over tasks by
the number of pairs: a task's memory does not grow with the log.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.stb import RECORDINGS, features
from tessera.operators.stb_sql import READABLE, attr
from tessera.sources.sinks import stored


#: About how many pairs one task counts or ranks.
PAIRS = 1_000_000


def dealt(df: DataFrame, pairs: int, *by: str) -> DataFrame:
    """``df`` by the columns ``by`` over as many tasks as its ``pairs`` need."""
    return df.repartition(max(8, -(-pairs // PAIRS)), *by)


def pairs_of_lists(recorded: DataFrame) -> DataFrame:
    """``a, b, n``: how many boxes recorded both programmes, each pair once with ``a < b``."""
    counts = recorded.groupBy("device_id").agg(F.count("*").alias("n"))
    listed, = counts.agg(F.sum(F.expr("n * (n - 1) div 2"))).first()
    lists = dealt(recorded, listed or 0, "device_id").groupBy("device_id").agg(F.sort_array(F.collect_list("program_id")).alias("programs"))
    later = F.expr("slice(programs, at + 2, size(programs))")
    return (lists.select("programs", F.posexplode("programs").alias("at", "a")).select("a", F.explode(later).alias("b"))
            .groupBy("a", "b").agg(F.count("*").alias("n")))


def boxes_in_common(boxes: DataFrame) -> DataFrame:
    """``class, other, n_active``: how many boxes of ``boxes (class, device_id)`` two classes share.

    Classes are dealt into slices, and the pairs of one slice with one other are counted together.
    """
    counts = boxes.groupBy("device_id").agg(F.count("*").alias("n"))
    listed, = counts.agg(F.sum(F.col("n") * F.col("n"))).first()
    different = boxes.select("class").distinct().count() ** 2
    n_slices = isqrt(min(listed or 0, different) // PAIRS) + 1
    slices = (boxes.groupBy("device_id", F.pmod(F.xxhash64("class"), F.lit(n_slices)).alias("slice")).agg(F.collect_list("class").alias("classes"))
              .groupBy("device_id").agg(F.collect_list(F.struct("slice", "classes")).alias("slices")))
    both = slices.select("slices", F.inline("slices").alias("x", "left")).select("x", "left", F.inline("slices").alias("y", "right"))
    return (both.repartition(2 * n_slices ** 2, "x", "y").select("x", "y", "right", F.explode("left").alias("class"))
            .select("x", "y", "class", F.explode("right").alias("other"))
            .groupBy("x", "y", "class", "other").agg(F.count("*").alias("n_active")).drop("x", "y"))


def program_recommendations(log: DataFrame, k: int = 10, many: int = 200) -> DataFrame:
    """For each recorded programme, the ``k`` others that most share its audience.

    Similarity is the boxes that recorded both, divided by those that recorded either;
    ties go to the smaller id.  Boxes with more than ``many`` programmes count like
    all others; the number only decides how their pairs are found.
    """
    recorded = stored(features(log, RECORDINGS).where("program_id <> ''").select("device_id", "program_id").distinct(), "recorded_programs")
    active = recorded.groupBy("device_id").agg(F.count("*").alias("n")).where(F.col("n") > many)
    by_active = stored(recorded.join(active, "device_id", "left_semi"), "recorded_by_active_boxes")

    # Programmes are of one class if the sets of active boxes that recorded them have the same 128-bit hash.
    box_set = F.struct(F.bit_xor(F.xxhash64("device_id")).alias("x"), F.bit_xor(F.xxhash64(F.lit("second"), "device_id")).alias("y"))
    sets = by_active.groupBy("program_id").agg(box_set.alias("set"))
    examples = stored(sets.groupBy("set").agg(F.min("program_id").alias("program_id"))
                      .withColumn("class", F.monotonically_increasing_id()), "program_classes")
    classes = sets.join(examples.select("set", "class"), "set").select("program_id", "class")
    programs = stored(recorded.groupBy("program_id").agg(F.count("*").alias("size")).join(classes, "program_id", "left"), "program_sizes")
    boxes = stored(by_active.join(examples, "program_id").select("class", "device_id"), "boxes_of_classes")
    shared = stored(boxes_in_common(boxes), "shared_active_boxes")

    one, other = (programs.select(F.col("program_id").alias(p), F.col("size").alias(f"size_{p}"), F.col("class").alias(c))
                  for p, c in (("a", "class"), ("b", "other")))
    pairs = pairs_of_lists(recorded.join(active, "device_id", "left_anti"))
    both_ways = pairs.select(F.inline(F.array(F.struct("a", "b", "n"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "n"))))
    # programmes without a class get a number that no class has, or one task would join all of them
    unclassed = -1 - F.pmod(F.xxhash64("a"), F.lit(1 << 40))
    direct = (both_ways.join(one, "a").join(other, "b").withColumn("class", F.coalesce("class", unclassed))
              .join(shared, ["class", "other"], "left")
              .select("a", "b", "size_a", "size_b", (F.col("n") + F.coalesce("n_active", F.lit(0))).alias("n_both")))

    # One more than k, as a programme is among its own class.
    similarity = F.col("n_both") / (F.col("size_a") + F.col("size_b") - F.col("n_both"))
    smallest = Window.partitionBy("other").orderBy("size_b", "b")
    first = other.where("other is not null").withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1).drop("place")
    nearest = Window.partitionBy("class", "size_a").orderBy(F.desc("similarity"), "b")
    by_class = (one.where("class is not null").select("class", "size_a").distinct()
                .join(dealt(shared.withColumnRenamed("n_active", "n_both"), shared.count(), "class"), "class").join(first, "other").withColumn("similarity", similarity)
                .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1))
    through_active = one.join(by_class, ["class", "size_a"]).where("a <> b").select("a", "b", "size_a", "size_b", "n_both")

    best = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    return (direct.unionByName(through_active).groupBy("a", "b", "size_a", "size_b").agg(F.max("n_both").alias("n_both"))
            .withColumn("similarity", similarity).withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select(F.col("a").alias("program_id"), "position", F.col("b").alias("recommended_id"), "n_both", "similarity"))


PROGRAM_RECOMMENDATIONS_SQL = f"""
WITH recorded AS (
  SELECT DISTINCT device_id, {attr('ProgramId')} AS p FROM stb_events WHERE event_code IN (115, 118) AND {READABLE} AND {attr('ProgramId')} <> ''),
sizes AS (SELECT p, count(*) AS n FROM recorded GROUP BY p),
pairs AS (SELECT a.p AS a, b.p AS b, count(*) AS n_both FROM recorded a JOIN recorded b ON a.device_id = b.device_id AND a.p <> b.p GROUP BY ALL),
ranked AS (
  SELECT a, b, n_both, n_both / (s.n + t.n - n_both) AS similarity FROM pairs JOIN sizes s ON s.p = a JOIN sizes t ON t.p = b)
SELECT a AS program_id, CAST(row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS INTEGER) AS position,
       b AS recommended_id, n_both, similarity
FROM ranked QUALIFY position <= 10
"""
