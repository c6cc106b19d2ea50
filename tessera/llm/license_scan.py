"""Licences named in texts, found by ordered signature rules.

Texts are brought to lower-case words with one space between.  Three kinds of
rules look for licences there, the surest first: sentences of licence texts and
machine-readable tags, grants (``released under the ... license``), and mere names.
A rule is tried only on texts that hold its keyword.  Where detections overlap, one
that lies inside another of the same or a surer kind is dropped, so ``GNU Lesser
General Public License`` is not also reported as the GPL.

Only DataFrame functions are used.  Detections are compared in sorted order by
running maxima, so a text with very many of them takes little more than sorting.

Defined results: missing texts count as empty and name no licence; repeated rows
are reported each; of equal detections the first rule's stays; an empty table
gives none.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import license_rules
from tessera.llm.host_rules import bound
from tessera.llm.storage import saved

#: How sure each kind of detection is, the surest first; the last are the fixed phrases.
STRENGTHS = (1.0, 0.9, 0.6, 0.5)
SIGNATURE, GRANT, NAME, PHRASE = range(4)
_GRANT = (r"(?:licen[sc]ed|released|distributed|redistributed|available|published|provided|covered|governed|use)"
          r" (?:under|by|with)(?: the| a| an| terms| conditions| and| of| same){0,7} ")
_TAG = r"spdx licen[sc]e identifier "


@dataclass(frozen=True)
class Rule:
    """``pattern`` is matched against whole words; ``rank`` orders rules of one kind."""

    label: str
    keyword: str
    pattern: str
    kind: int
    rank: int


def rules() -> list[Rule]:
    """All rules in order: written signatures, then tags, grants and names made from each licence's name."""
    def lines(table: str) -> list[list[str]]:
        return [line.split("; ") for line in table.strip().splitlines()]

    names = lines(license_rules.NAMES)
    labels = dict.fromkeys(label for label, _, _ in names)
    drafts = [(*line, SIGNATURE) for line in lines(license_rules.SIGNATURES)]
    drafts += [(label, "spdx license", _TAG + label.replace("-", " ").replace(".", " ") + "(?: only)?", SIGNATURE) for label in labels]
    drafts += [(label, keyword, f"{_GRANT}(?:{pattern})", GRANT) for label, keyword, pattern in names]
    drafts += [(*line, NAME) for line in names]
    drafts += [(*line, PHRASE) for line in lines(license_rules.PHRASES)]
    return [Rule(label, keyword, f"(?<![^ ])(?:{pattern})(?![^ ])", kind, rank)
            for rank, (label, keyword, pattern, kind) in enumerate(drafts)]


def rules_by_keyword() -> Column:
    """The rules as a constant array, grouped by keyword."""
    groups: dict[str, list[dict]] = {}
    for rule in rules():
        groups.setdefault(rule.keyword, []).append(asdict(rule))
    shape = "array<struct<keyword:string,rules:array<struct<label:string,pattern:string,kind:int,rank:int>>>>"
    return F.from_json(F.lit(json.dumps([{"keyword": k, "rules": r} for k, r in groups.items()])), shape)


def word_text(text: Column) -> Column:
    """Lower-case words, runs of ASCII letters and digits and of any other characters beyond ASCII, with one space between."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def places(words: Column, rule: Column) -> Column:
    """All matches of a rule, counted in words: they are marked in the text, and marked words are looked up."""
    marked = F.split(F.regexp_replace(words, rule["pattern"], F.lit("\x01$0\x02")), " ")

    def spans(w: Column) -> Column:
        numbered = F.transform(w, lambda x, i: F.struct(x.alias("word"), i.alias("i")))
        opened = F.filter(numbered, lambda x: F.startswith(x["word"], F.lit("\x01")))
        closed = F.filter(numbered, lambda x: F.endswith(x["word"], F.lit("\x02")))
        return F.zip_with(opened, closed, lambda a, b: F.struct(
            a["i"].alias("start"), (b["i"] + 1).alias("end"), rule["kind"].alias("kind"), rule["rank"].alias("rank"),
            rule["label"].alias("label")))

    found = bound(marked, spans)
    return F.when(F.regexp(words, rule["pattern"]), found).otherwise(F.array().cast(
        "array<struct<start:int,end:int,kind:int,rank:int,label:string>>"))


def detections(docs: DataFrame) -> DataFrame:
    """``row, doc_id, n_words, found``: every match of every rule, overlapping ones too."""
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), word_text(F.col("text")).alias("words"))
    possible = F.flatten(F.transform(F.filter(rules_by_keyword(), lambda g: F.contains(F.col("words"), g["keyword"])),
                                     lambda g: g["rules"]))
    n_words = F.when(F.col("words") == "", 0).otherwise(F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1)
    return texts.select("row", "doc_id", n_words.cast("long").alias("n_words"),
                        F.flatten(F.transform(possible, lambda r: places(F.col("words"), r))).alias("found"))


def outermost(each: DataFrame) -> DataFrame:
    """Detections that no other of the same or a surer kind encloses.

    In order of their start, the longer first, whatever encloses a detection
    stands before it.
    """
    before = (Window.partitionBy("row").orderBy("start", F.desc("end"), "kind", "rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    enclosed = F.lit(False)
    for kind in (SIGNATURE, GRANT, NAME):
        reach = F.max(F.when(F.col("kind") == kind, F.col("end"))).over(before)
        enclosed = enclosed | ((F.col("kind") >= kind) & F.coalesce(reach >= F.col("end"), F.lit(False)))
    return each.withColumn("enclosed", enclosed).where(~F.col("enclosed")).drop("enclosed")


def licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, score, found`` of every row of ``docs (doc_id, text)``.

    ``found`` lists ``start, end, label, base`` in order, in words from 0; ``base``
    marks the fixed phrases, which nothing suppresses.  ``score`` is how sure the
    surest detection is, 0 if there is none.
    """
    all_found = saved(detections(docs), "detections")
    each = all_found.where(F.size("found") > 0).select("row", F.inline("found"))
    kept = outermost(each.where(F.col("kind") != PHRASE)).unionByName(each.where(F.col("kind") == PHRASE))
    strength = F.element_at(F.array(*map(F.lit, STRENGTHS)), F.col("kind") + 1)
    told = kept.groupBy("row").agg(F.max(strength).alias("score"), F.array_sort(F.collect_list(F.struct(
        "start", "end", "label", (F.col("kind") == PHRASE).alias("base")))).alias("kept"))
    none = F.array().cast(told.schema["kept"].dataType)
    return all_found.drop("found").join(told, "row", "left").select(
        "doc_id", "n_words", F.coalesce("score", F.lit(0.0)).alias("score"), F.coalesce("kept", none).alias("found"))
