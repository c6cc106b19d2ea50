"""Quality rules for documents and for the hosts they come from.

Each document is measured by surface rules.  Failures are added up by host, and
a host's failure rate is shrunk towards the rate of all hosts by an empirical
beta prior, so a host with few documents is not judged by chance.  A host whose
shrunk rate is too high is rejected, and its verdict is joined back: from a
rejected host only documents that pass every rule, the soft ones too, are kept.

Only DataFrame functions are used.  Measures are written once and read for both
purposes; a host's sums are formed before the shuffle, so a host with a third of
all documents is no heavier than others.

Defined results: a missing text counts as having no words and fails; a missing
host is a host of its own; an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import saved

WHITE_SPACE = "\t\n\x0b\f\r "
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words inside windows that occur twice or more in the text.

    Windows are compared by a 64-bit hash, and most texts end there, as all are
    distinct.  Otherwise, sorted by hash, equal windows are neighbours; sorted
    back by place, each adds the words not yet covered.
    """
    places = F.when(F.size(words) > window, F.sequence(F.lit(1), F.size(words) - window + 1)).otherwise(
        F.array().cast("array<int>"))
    hashes = F.transform(places, lambda i: F.xxhash64(F.slice(words, i, window)))

    def places_of_equals(s: Column) -> Column:
        same = lambda x, k: F.coalesce(x["h"] == F.get(s, k)["h"], F.lit(False))
        return F.transform(F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])

    def covered(h: Column) -> Column:
        in_order = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.aggregate(
            F.array_sort(bound(in_order, places_of_equals)), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct((a["n"] + i + window - F.greatest(a["end"], i)).alias("n"), (i + window).alias("end")),
            lambda a: a["n"])

    return bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def measured(docs: DataFrame, host: str = "source") -> DataFrame:
    """Surface measures of every row of ``docs (doc_id, text, <host>)``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda x: F.translate(x, WHITE_SPACE, "") != "")
    n = lambda c, name: c.cast("long").alias(name)
    by_word = bound(words_of(text), lambda w: F.struct(n(F.size(w), "n_words"), n(repeated_words(w), "n_repeat_words")))
    by_line = bound(filled, lambda x: F.struct(n(F.size(x), "n_lines"), n(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines")))
    return docs.select(
        "doc_id", F.col(host).alias("host"), by_word.alias("by_word"), by_line.alias("by_line"),
        n(F.length(F.translate(text, WHITE_SPACE, "")), "word_chars"),
        n(F.length(text) - F.length(F.translate(text, SYMBOLS, "")), "n_symbols"),
    ).select("doc_id", "host", "by_word.*", "by_line.*", "word_chars", "n_symbols")


def base_failed() -> Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def soft_failed() -> Column:
    """Signs of poor text that alone don't reject a document."""
    return ((10 * F.col("n_symbols") > F.col("n_words")) | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))
            | ~(F.col("word_chars") / F.greatest("n_words", F.lit(1))).between(2, 15))


def host_verdicts(measures: DataFrame, most_failures: float = 0.5) -> DataFrame:
    """``host, failure_rate, host_rejected``: failure rates shrunk by a beta prior fitted to all hosts.

    The prior's mean is the mean rate, and its strength follows from how much
    more the hosts' rates vary than chance alone would make them (moments).
    """
    failed = (base_failed() | soft_failed()).cast("double")
    hosts = measures.groupBy("host").agg(F.count("*").alias("n"), F.sum(failed).alias("failures"))
    rate = F.col("failures") / F.col("n")
    spread = hosts.agg((F.sum("failures") / F.sum("n")).alias("mean"), F.var_samp(rate).alias("variance"),
                       F.avg(1 / F.col("n")).alias("inverse_n"))
    even = F.col("mean") * (1 - F.col("mean"))
    true_variance = F.greatest(F.coalesce("variance", F.lit(0.0)) - even * F.col("inverse_n"), 1e-4 * even + 1e-9)
    prior = spread.select("mean", F.greatest(even / true_variance - 1, F.lit(1.0)).alias("strength"))
    shrunk = (F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))
    return (hosts.join(F.broadcast(prior)).select("host", shrunk.alias("failure_rate"))  # the prior is one row
            .withColumn("host_rejected", F.col("failure_rate") > most_failures))


def judged(docs: DataFrame, host: str = "source") -> DataFrame:
    """All measures with ``base_failed``, the host's ``failure_rate`` and the verdict ``kept``."""
    measures = saved(measured(docs, host), "measures")
    verdicts = host_verdicts(measures).withColumnRenamed("host", "of_host")
    return (measures.join(verdicts, F.col("host").eqNullSafe(F.col("of_host")), "left").drop("of_host")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~(F.col("host_rejected") & soft_failed())))
