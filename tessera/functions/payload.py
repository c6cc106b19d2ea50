"""Reading the XML name/value payload of set-top-box events.

A payload looks like ``<d><nv n="Duration" v="24375" /><nv n="ChannelType"
v="LiveTVMediaChannel" /></d>``.  It is parsed once per event with Spark's
native ``from_xml`` into ``attrs``, an array of ``(name, value)`` structs in
document order, one per direct ``nv`` child of the root.  Lookups are then
plain higher-order array expressions.

An event is *readable* when its payload contains ``<d>`` and the whole text
is one well-formed XML document whose root element is ``d`` (white space
around it allowed).  ``from_xml`` reports malformed text through a corrupt
record column; root name, trailing text and a second root are checked with
regular expressions and, for the rare payload with two closing tags, a
second parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NV_SCHEMA = "nv array<struct<_n:string,_v:string>>, _corrupt_record string"
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    # keep spaces inside values exactly as written
    "ignoreSurroundingSpaces": "false",
}
_MISC = r"<!--.*?-->\s*|<\?.*?\?>\s*"
_PROLOG = rf"(?s)^\s*({_MISC}|<!DOCTYPE[^>\[]*(\[.*?\]\s*)?>\s*)*"
_ROOT_IS_D = _PROLOG + r"<d[\s/>]"
_ENDS_WITH_ROOT = rf"(?s)</d\s*>\s*({_MISC})*\z"
# ``from_xml`` ignores the case of names, XML does not: names that differ from ours in case only get a prefix.
_OTHER_CASE = r"<(/?)(NV|Nv|nV)(?=[\s/>])"
_ATTRIBUTES = r"""(<nv(?:\s+[^\s=<>"']+\s*=\s*(?:"[^"]*"|'[^']*'))*\s+)"""
_ROOTS_SCHEMA = "d array<string>"

ATTR_TYPE = "array<struct<name:string,value:string>>"


def _exact_names(payload: Column) -> Column:
    renamed = F.regexp_replace(payload, _OTHER_CASE, "<$1other-$2")
    for name in "NV":
        renamed = F.regexp_replace(renamed, rf"{_ATTRIBUTES}{name}(?=\s*=)", f"$1other-{name}")
    return F.when(payload.rlike(r"<(NV|Nv|nV)|\s[NV]\s*="), renamed).otherwise(payload)


def _single_root(payload: Column) -> Column:
    body = F.regexp_replace(payload, _PROLOG, "")
    wrapped = F.from_xml(F.concat(F.lit("<r>"), body, F.lit("</r>")), _ROOTS_SCHEMA,
                         {"mode": "PERMISSIVE"})
    return F.coalesce(F.size(wrapped.getField("d")) == 1, F.lit(False))


def parse_payload(events: DataFrame, payload_col: str = "payload",
                  keep_unreadable: bool = False) -> DataFrame:
    """Add ``attrs`` (array of name/value structs) and ``readable`` to events.

    Unless ``keep_unreadable`` is set, events whose payload is not readable
    are dropped.  The parse sits behind a generator so that later filters on
    its result cannot be pushed below it, which would copy ``from_xml`` into
    every predicate; ``from_xml`` therefore runs once per event.
    """
    payload = F.col(payload_col)
    has_d = F.coalesce(payload.contains("<d>"), F.lit(False))
    src = events if keep_unreadable else events.where(has_d)
    parsed = F.when(has_d, F.from_xml(_exact_names(payload), _NV_SCHEMA, _XML_OPTIONS))
    out = src.select("*", F.inline(F.array(F.struct(parsed.alias("_x")))))
    x = F.col("_x")
    several_ends = F.size(F.split(payload, "</d")) > 2
    readable = (has_d & x.isNotNull() & x.getField("_corrupt_record").isNull()
                & payload.rlike(_ROOT_IS_D) & payload.rlike(_ENDS_WITH_ROOT)
                & F.when(several_ends, _single_root(payload)).otherwise(F.lit(True)))
    attrs = F.transform(F.coalesce(x.getField("nv"), F.array().cast(
        "array<struct<_n:string,_v:string>>")),
        lambda a: F.struct(a.getField("_n").alias("name"), a.getField("_v").alias("value")))
    out = out.select(*[c for c in src.columns], F.coalesce(readable, F.lit(False)).alias("readable"),
                     attrs.alias("attrs"))
    if not keep_unreadable:
        out = out.where("readable")
    return out


def attr(name: str, attrs: str = "attrs") -> Column:
    """Value of the last ``nv`` child named exactly ``name`` (NULL if there is
    none or that child has no value)."""
    matches = F.filter(F.col(attrs), lambda a: a.getField("name") == F.lit(name))
    return F.try_element_at(matches, F.lit(-1)).getField("value")


def attr_nonempty(name: str, attrs: str = "attrs") -> Column:
    """Value of the last ``nv`` child named ``name`` whose value is not empty."""
    matches = F.filter(F.col(attrs), lambda a: (a.getField("name") == F.lit(name))
                       & (F.length(a.getField("value")) > 0))
    return F.try_element_at(matches, F.lit(-1)).getField("value")


def has_attr(name: str, attrs: str = "attrs") -> Column:
    """True when some ``nv`` child is named exactly ``name``."""
    return F.exists(F.col(attrs), lambda a: a.getField("name") == F.lit(name))


def any_attr_equals(name: str, value: str, attrs: str = "attrs") -> Column:
    """True when some ``nv`` child named ``name`` has exactly ``value``."""
    return F.exists(F.col(attrs), lambda a: (a.getField("name") == F.lit(name))
                    & (a.getField("value") == F.lit(value)))


_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def decimal_or_null(text: Column) -> Column:
    """A finite decimal number written in text (spaces trimmed), else NULL."""
    trimmed = F.trim(text)
    value = trimmed.try_cast("double")
    return F.when(trimmed.rlike(_DECIMAL) & ~F.isnan(value)
                  & (F.abs(value) != F.lit(float("inf"))), value)
