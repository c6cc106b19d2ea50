"""Secrets in texts, told apart by who owns them.

Patterns find candidates: values assigned to words like ``password``, access
keys and long hexadecimal strings.  Two more forms, tokens with a vendor prefix
and private-key headers, extend them.  Each candidate value is hashed, and the
number of distinct repositories and owners that hold it is counted over the
whole corpus.  A value that several owners share, or that one owner has in many
repositories, is a copied example; one that stays in few places looks live.

Only DataFrame functions are used.  Counts are formed in two steps, value and
owner first, so a value copied into a third of all documents is no hot key.

Defined results: missing texts hold nothing; a missing owner counts as one
owner; repeated rows are reported each; an empty table gives none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.host_rules import bound
from tessera.llm.storage import saved


@dataclass(frozen=True)
class Kind:
    """A pattern, the group that holds the secret, its least length, and a text that must occur for it to match."""

    name: str
    pattern: str
    group: int = 0
    least: int = 0
    needs: tuple[str, ...] = ()


BASE_KINDS = (
    Kind("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12, ("=", ":")),
    Kind("access", "AKIA[A-Z0-9]+", 0, 18, ("AKIA",)),
    Kind("hex", "[0-9a-f]{16,}"),  # a maximal run, as a match of [0-9a-f]+ is
)
MORE_KINDS = (
    Kind("vendor", r"(?:gh[pousr]_|github_pat_|xox[abprs]-|sk_live_|glpat-)[A-Za-z0-9_-]{16,}", 0, 0, ("_", "-")),
    Kind("private", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0, ("-----BEGIN",)),
)


def sums_before(values: Column, block: int = 256) -> Column:
    """For each of an array's numbers the sum of those before it.

    Arrays are copied when they grow, so sums are formed in blocks: a text with a
    hundred thousand matches costs little more than its length.
    """
    def running(numbers: Column, start: Column) -> Column:
        first = F.struct(start.alias("sum"), F.array().cast("array<long>").alias("before"))
        return F.aggregate(numbers, first, lambda a, x: F.struct((a["sum"] + x).alias("sum"), F.concat(a["before"], F.array(a["sum"])).alias("before")),
                           lambda a: a["before"])

    zero = F.lit(0).cast("long")
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int")), lambda i: F.slice(values, i * block + 1, block))
    totals = F.transform(blocks, lambda b: F.aggregate(b, zero, lambda a, x: a + x))
    found = F.flatten(F.zip_with(blocks, running(totals, zero), running))
    return F.when(F.size(values) > 0, found).otherwise(F.array().cast("array<long>"))


def matches(text: Column, kind: Kind, rank: int) -> Column:
    """``start, rank, end, kind, value`` of all leftmost matches; places count code points from 0.

    What lies between the matches gives their places.
    """
    pattern = F.lit(kind.pattern)
    found = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")

    def placed(found: Column) -> Column:
        sizes = F.transform(found, lambda x: (F.length(x["gap"]) + F.length(x["whole"])).cast("long"))
        return F.zip_with(found, sums_before(sizes), lambda x, before: F.struct(
            (before + F.length(x["gap"])).cast("int").alias("start"), F.lit(rank).alias("rank"),
            (before + F.length(x["gap"]) + F.length(x["whole"])).cast("int").alias("end"), F.lit(kind.name).alias("kind"), x["value"].alias("value")))

    hits = F.filter(bound(F.filter(found, lambda x: x["whole"].isNotNull()), placed), lambda h: F.length(h["value"]) >= kind.least)
    possible = F.lit(False) if kind.needs else text.rlike(kind.pattern)
    for part in kind.needs:
        possible = possible | F.contains(text, F.lit(part))
    return F.when(possible, hits).otherwise(none)


def candidates(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """``doc_id, row, owner, repository, hits``: all candidate spans of every row, in order."""
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.flatten(F.array(*[matches(text, k, i) for i, k in enumerate(BASE_KINDS)]))
    more = F.flatten(F.array(*[matches(text, k, i + len(BASE_KINDS)) for i, k in enumerate(MORE_KINDS)]))
    return docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.col(owner).cast("string").alias("owner"),
                       F.col(repository).cast("string").alias("repository"), F.array_sort(F.concat(base, more)).alias("hits"))


def secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", shared_owners: int = 2,
            shared_repositories: int = 10) -> DataFrame:
    """``doc_id, hits`` of every row; each hit tells its place, kind, ``n_owners``, ``n_repositories`` and ``live``.

    A value is live-looking while fewer than ``shared_owners`` owners and fewer
    than ``shared_repositories`` repositories hold it.
    """
    found = saved(candidates(docs, owner, repository), "candidates")
    each = found.where(F.size("hits") > 0).select(
        "row", "owner", "repository", F.explode("hits").alias("hit")).withColumn("value", F.xxhash64("hit.value"))
    somewhere = each.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = somewhere.groupBy("value", "owner").agg(F.count("*").alias("n"))
    held = by_owner.groupBy("value").agg(F.count("*").alias("n_owners"), F.sum("n").alias("n_repositories"))
    told = each.join(held, "value").groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "hit.start", "hit.rank", "hit.end", "hit.kind", "n_owners", "n_repositories",
        ((F.col("n_owners") < shared_owners) & (F.col("n_repositories") < shared_repositories)).alias("live")))).alias("told"))
    none = F.array().cast(told.schema["told"].dataType)
    return found.join(told, "row", "left").select("doc_id", F.coalesce("told", none).alias("hits"))
