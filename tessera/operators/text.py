"""Word counts and number sums over text lines (a ``value`` column).

Counting is a two-phase aggregate: each task counts its own words and only
(word, partial count) pairs cross the shuffle, so a very frequent word costs
one row per task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.words import is_blank_line, normal_words, raw_words
from tessera.operators.ranking import top_k

# Separators between numbers: space, tab, carriage return, line feed, form
# feed and vertical tab.
_NUMBER_SEPARATORS = r"[ \t\r\n\f\x0B]+"
_INTEGER = r"^[+-]?[0-9]+$"


def words(lines: DataFrame) -> DataFrame:
    """One ``word`` row per space-separated token (case and punctuation kept)."""
    return (lines.where(~is_blank_line(F.col("value")))
            .select(F.explode(raw_words(F.col("value"))).alias("word")))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each space-separated word."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(rtrim(value, ' '), ' ')) AS word
      FROM text_lines WHERE NOT regexp_full_match(value, ' +'))
GROUP BY word
"""


def word_count_normalized(lines: DataFrame) -> DataFrame:
    """Occurrences of each word regardless of case, Unicode form,
    surrounding punctuation and spacing.

    Tokens are counted as written first, so that Python normalizes each distinct
    token once.  Normalizing may bring up new white space, hence the second split.
    """
    tokens = (lines.select(F.explode(F.split("value", r"(?U)\s+", -1)).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    return (tokens.select(F.explode(normal_words(F.col("token"))).alias("word"), "n")
            .groupBy("word").agg(F.sum("n").alias("n")))


def word_top_k(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent normalized words; ties by word."""
    return top_k(word_count_normalized(lines), "n", ["word"], k)


def word_heavy_hitters(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all normalized tokens.

    Counts are exact two-phase aggregates; the token total is a scalar
    subquery over the same counts, so the shuffle that produced them is
    reused instead of scanning the text twice.
    """
    counts = word_count_normalized(lines)
    total = counts.agg(F.sum("n")).scalar()
    return (counts.where(F.col("n") >= F.lit(support) * total)
            .select("word", F.col("n").alias("n_est")))


def number_tokens(lines: DataFrame) -> DataFrame:
    """Non-empty tokens of number lines with their integer value (NULL when
    the token is not an optional sign and ASCII digits fitting in 64 bits)."""
    tok = F.explode(F.split(F.col("value"), _NUMBER_SEPARATORS, -1)).alias("token")
    return (lines.select(tok).where(F.col("token") != "")
            .withColumn("number", F.when(F.col("token").rlike(_INTEGER),
                                         F.col("token").try_cast("bigint"))))


def sum_of_numbers(lines: DataFrame) -> DataFrame:
    """The 64-bit sum of all integer tokens; NULL when there is none."""
    return number_tokens(lines).agg(F.sum("number").alias("total"))


SUM_OF_NUMBERS_SQL = r"""
SELECT CAST(sum(TRY_CAST(tok AS BIGINT)) AS BIGINT) AS total
FROM (SELECT unnest(regexp_split_to_array(value, '[ \t\r\n\f\x0B]+')) AS tok FROM number_lines)
WHERE regexp_full_match(tok, '[+-]?[0-9]+')
"""


def number_token_validation(lines: DataFrame) -> DataFrame:
    """Distinct tokens that are not 64-bit integers, with their occurrences."""
    return (number_tokens(lines).where(F.col("number").isNull())
            .groupBy("token").agg(F.count(F.lit(1)).alias("n")))


NUMBER_TOKEN_VALIDATION_SQL = r"""
SELECT tok AS token, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(value, '[ \t\r\n\f\x0B]+')) AS tok FROM number_lines)
WHERE tok <> '' AND (NOT regexp_full_match(tok, '[+-]?[0-9]+') OR TRY_CAST(tok AS BIGINT) IS NULL)
GROUP BY tok
"""


def product_of_numbers(values: DataFrame, group: str = "set_id", column: str = "n") -> DataFrame:
    """Product of the non-NULL values of each group as DOUBLE (NULL if none)."""
    return values.groupBy(group).agg(F.product(F.col(column).cast("double")).alias("product"))


PRODUCT_OF_NUMBERS_SQL = """
SELECT set_id, product(CAST(n AS DOUBLE)) AS product FROM factor_sets GROUP BY set_id
"""
