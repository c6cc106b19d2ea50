"""Main text of web pages by deducing each host's page template.

Pages of a host are made from one template.  Its tokens are the structural tags,
told apart by their path.  Tokens that occur equally often on exactly the same
pages form an equivalence class; classes that are large and frequent are valid
and, nested by path, make up the template.  What stands between template tokens
are slots.  A slot of the template whose text is the same on all pages is
boilerplate, such as a notice.  So is a passage that recurs in running text: its
words are a class of their own.  Both are left out wherever they stand, inside
the article too.  Tags and names are a further check: slots of menus, forms,
comments and the like are left out, and where a page marks its article, only
slots inside it count.

An occurrence vector over all pages of a host is kept as one number, the sum of
a hash of each page times the count there.  Such sums are formed before the
shuffle, so a host with a third of all pages needs no task of its own.  Pages with
the same text count once, so an article does not become template by being copied.

Defined results: missing or empty pages have the text ``""``; a missing or odd
address counts as its own host; hosts of fewer than three different pages have
no deduced template and rely on tags; malformed markup is read as far as it goes.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import saved

#: Quotes enclose a value only right after ``=``.  A tag without end takes the rest, so no text is searched twice for it.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                     r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i kbd label mark q s samp small span strike strong sub "
                    "sup time tt u var img wbr".split())
#: Shorter passages recur in running text by chance, as headings do.
_PASSAGE_WORDS = 3
_ARTICLE = frozenset(("article", "main"))
_LEFT_OUT = frozenset("head nav header footer aside form button select dialog iframe object menu".split())
#: Words in class, id and role names that mark what is not the article.
_BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice alert popup modal newsletter "
    "subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs header masthead footer contentinfo complementary share "
    "sharing social related comment comments reply replies respond disqus widget toolbar pagination pager login signup search".split())


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


class Page:
    """A page's slots in order: the path of structural tags, blocks of text, and how much of it is links."""

    def __init__(self, source: str):
        self.blocks: list[tuple[str, bool, bool, str, int]] = []  # path, left out, in article, text, link characters
        self.tags: Counter[str] = Counter()
        self._open: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # tag, path, left out, in article
        self._text: list[str] = []
        self._links = 0
        at, in_link = 0, False
        for m in _MARKUP.finditer(source):
            self._add(source[at:m.start()], in_link)
            at = m.end()
            closing, tag = m[2], (m[3] or "").lower()
            if tag == "br":
                self._text.append(" ")
            elif tag and tag not in _VOID:
                if tag == "a":
                    in_link = not closing
                if closing:
                    self._close(tag)
                else:
                    self._start(tag, m[4])
            elif tag == "hr":
                self._flush()
        self._add(source[at:], in_link)
        self._flush()

    def _add(self, raw: str, in_link: bool) -> None:
        if raw:
            self._text.append(raw)
            self._links += len(raw) if in_link else 0

    def _flush(self) -> None:
        text = " ".join(html.unescape("".join(self._text)).split())
        if text:
            _, path, out, article = self._open[-1]
            self.blocks.append((path, out, article, text, self._links))
        self._text, self._links = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        names = re.findall(r"[a-z]+", " ".join(n.strip("\"'") for n in _NAMES.findall(attributes)).lower()) if "=" in attributes else []
        marked = not _BOILERPLATE.isdisjoint(names)
        if tag in _INLINE and not marked:
            return
        self._flush()
        while len(self._open) > 1 and (self._open[-1][0] == "p" and tag not in _INLINE or self._open[-1][0] == tag in ("li", "tr", "td", "option")):
            self._open.pop()
        _, path, out, article = self._open[-1]
        path = f"{path}/{'.'.join([tag, *names])}" if tag not in ("p", "li", "tr", "td") or marked else path
        hides = tag in _LEFT_OUT and not (tag == "header" and article)
        out = out or hides or marked and tag not in ("html", "body", "article", "main")
        self._open.append((tag, path, out, article or tag in _ARTICLE))
        self.tags[path] += 1

    def _close(self, tag: str) -> None:
        depth = next((i for i in range(len(self._open) - 1, 0, -1) if self._open[i][0] == tag), 0)
        if depth:
            self._flush()
            del self._open[depth:]
        elif tag not in _INLINE:
            self._flush()

    def slots(self) -> dict[str, str]:
        """All text by path."""
        found: dict[str, list[str]] = {}
        for path, _, _, text, _ in self.blocks:
            found.setdefault(path, []).append(text)
        return {path: "\n".join(texts) for path, texts in found.items()}

    def tokens(self) -> list[tuple[int, int, int, int]]:
        """``key, n, text, words`` of each structural path and of each passage: its count, its slot's text, its size."""
        texts = self.slots()
        passages = Counter((path, text) for path, _, _, text, _ in self.blocks)
        return [(_digest(path), n, _digest(texts.get(path, "")), 1) for path, n in self.tags.items()] + [
            (_digest(f"{path} {text}"), n, 0, words) for (path, text), n in passages.items()
            if (words := text.count(" ") + 1) >= _PASSAGE_WORDS]

    def text(self, constant: frozenset[int] = frozenset()) -> str:
        """Blocks of the remaining slots, in page order, without the paths and passages whose keys are ``constant``."""
        kept = [b for b in self.blocks if not b[1]]
        marked = any(b[2] for b in kept)
        return "\n\n".join(text for path, _, article, text, links in kept if (article if marked else 2 * links < len(text))
                           and not (constant and (_digest(path) in constant or _digest(f"{path} {text}") in constant)))


def with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    return pages.select("page_id", "url", host.alias("host"), "html")


def template_tokens(pages: DataFrame) -> DataFrame:
    """``host, page, key, n, text, words``: the tokens of each page, once for all pages of a host with the same text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, digests, tokens, ends = [], [], [], [0]
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if source:
                    page = Page(source)
                    hosts.append(host)
                    digests.append(_digest(page.text()))
                    tokens += page.tokens()
                    ends.append(len(tokens))
            fields = [pa.array(c, pa.int64()) for c in (zip(*tokens) if tokens else [[]] * 4)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(digests, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["key", "n", "text", "words"]))],
                names=["host", "page", "tokens"])

    found = pages.select("host", "html").mapInArrow(
        run, "host string, page long, tokens array<struct<key: long, n: long, text: long, words: long>>")
    return found.groupBy("host", "page").agg(F.min("tokens").alias("tokens")).select("host", "page", F.inline("tokens"))


def constant_slots(pages: DataFrame, least_pages: int = 3) -> DataFrame:
    """``host, constant``: keys of the paths of each host's template whose text never changes, and of its passages.

    A class is valid when it has two tokens or more, on at least half of the
    host's pages.
    """
    tokens = template_tokens(pages)
    part = F.pmod(F.xxhash64("page"), F.lit(1 << 31))  # small enough for exact sums over billions of pages
    by_key = tokens.groupBy("host", "key").agg(
        F.sum((part * F.col("n")).cast("decimal(38,0)")).alias("vector"), F.count("*").alias("on_pages"), F.sum("n").alias("total"),
        F.max("words").alias("words"), F.min("text").alias("low"), F.max("text").alias("high")).where(F.col("on_pages") >= least_pages)
    classes = by_key.groupBy("host", "vector", "on_pages", "total").agg(
        F.sum("words").alias("tokens"), F.collect_set(F.when(F.col("low") == F.col("high"), F.col("key"))).alias("constant"))
    most = classes.groupBy("host").agg(F.max("on_pages").alias("pages"))
    return (classes.join(most, "host").where((F.col("tokens") > 1) & (2 * F.col("on_pages") >= F.col("pages")))
            .groupBy("host").agg(F.flatten(F.collect_list("constant")).alias("constant")))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages (page_id, url, html)``."""
    hosted = with_host(pages)
    templates = saved(constant_slots(hosted), "templates").withColumnRenamed("host", "of_host")

    @F.pandas_udf("string")
    def extract(sources: pd.Series, constant: pd.Series) -> pd.Series:
        return pd.Series([Page(s).text(frozenset(() if c is None else c)) if s else "" for s, c in zip(sources, constant)], dtype=object)

    return (hosted.join(templates, F.col("host") == F.col("of_host"), "left")
            .select("page_id", "url", extract("html", "constant").alias("text")))
