"""The operators of this package applied to the tables of a data folder.

Every job takes a session and a folder with one Parquet table per name
(``documents``, ``labels``, ``benchmark``, ``pages``), works on whole tables and
whole texts, and returns one row per document, page or piece.  Digest columns
summarise the operators' spans and ids, so results are small and comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (alignment, decontaminate, host_rules, html_template, license_scan, maxent_lm, minmax_dedup, packing,
                         pairwise_quality, pii_crf, secret_scan, spelling, storage, toxicity_cnn)
from tessera.llm.text import id_remainder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def decision(score: Column, least: float = 0.7) -> Column:
    return (score >= least).cast("int")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stems from test items, and from which."""
    automata = decontaminate.item_automata(table(spark, data_dir, "benchmark"))
    found = table(spark, data_dir, "documents").select("doc_id", decontaminate.overlap(automata).alias("found"))
    counted = found.select("doc_id", F.col("found.n_words").alias("n_words"),
                           decontaminate.n_hit(F.col("found")).alias("n_hit"), F.col("found.items").alias("items"))
    return counted.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a third of the ids is never learnt from."""
    docs = table(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    net = toxicity_cnn.train(docs, table(spark, data_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_cnn.toxicity_score(net).alias("score"),
                         toxicity_cnn.language_threshold(net).alias("language_threshold"))
    return scored.select("doc_id", "held_out", "score", decision(F.col("score")).alias("predicted"), "language_threshold")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies each document belongs to; its first document is kept."""
    found = minmax_dedup.near_duplicates(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document; a quarter of the ids is never learnt from."""
    docs = table(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = pairwise_quality.train(docs, table(spark, data_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), pairwise_quality.quality_score(model).alias("score"))
    return scored.select("doc_id", "held_out", "score", decision(F.col("score")).alias("predicted"))


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file, by default the word pieces, in ``folder`` or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_pieces(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document goes, with a checksum in place of its token ids."""
    pieces = packing.token_pieces(docs, tokenizer_file or tokenizer_path())
    digests = storage.saved(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), "pieces")
    return packing.packed(digests)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_pieces(table(spark, data_dir, "documents"))


def span_list(hits: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    return F.array_join(F.transform(hits, lambda h: F.concat_ws(":", h["kind"], h["start"].cast("string"),
                                                                h["end"].cast("string"))), ",")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of each document and whether it is kept, its host's record considered."""
    return host_rules.judged(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failure_rate")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document, how many of them look live and how many are widely copied."""
    found = secret_scan.secrets(table(spark, data_dir, "documents"))
    names = [k.name for k in secret_scan.BASE_KINDS]
    base = F.filter("hits", lambda h: h["rank"] < len(names))
    kinds = F.transform("hits", lambda h: h["kind"])
    counts = [(F.size("hits") - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{n}") for n in names]
    return found.select("doc_id", *counts, F.sha2(span_list(base).cast("binary"), 256).alias("base_sha256"),
                        span_list(F.col("hits")).alias("spans"),
                        F.size(F.filter("hits", lambda h: h["live"])).cast("long").alias("n_live"),
                        F.size(F.filter("hits", lambda h: ~h["live"])).cast("long").alias("n_copied"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document; counts are of the exact patterns, ``spans`` holds what was learnt too."""
    found = table(spark, data_dir, "documents").select("doc_id", pii_crf.personal_spans(pii_crf.fit()).alias("found"))
    named = found.select("doc_id", F.transform("found", lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, pii_crf.KINDS)), s["rank"] + 1).alias("kind"), s["start"].alias("start"),
        s["end"].alias("end"), s["base"].alias("base"))).alias("hits"))
    base = F.filter("hits", lambda h: h["base"])
    kinds = F.transform(base, lambda h: h["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in pii_crf.KINDS]
    return named.select("doc_id", *counts, F.sha2(span_list(base).cast("binary"), 256).alias("base_sha256"),
                        span_list(F.col("hits")).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return html_template.main_text(table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document; a tenth of the ids is never learnt from."""
    return maxent_lm.scores(table(spark, data_dir, "documents"), id_remainder("doc_id", 10) == 0)


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the documents with the form that each is a misspelling or variant of."""
    return spelling.spelling_variants(table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary overlap in each document."""
    found = alignment.aligned_tokens(table(spark, data_dir, "documents"), tokenizer_path(name="byte_bpe_50k.json"),
                                     tokenizer_path(name="piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    digests = storage.saved(found.withColumn("groups_sha256", digest).drop("groups"), "alignments")
    return alignment.with_link_counts(digests).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names, and how sure that is."""
    found = license_scan.licenses(table(spark, data_dir, "documents"))
    places = F.filter("found", lambda d: d["base"])
    labels = lambda d: F.array_join(F.array_sort(F.array_distinct(F.transform(d, lambda x: x["label"]))), ",")
    return found.select("doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
                        F.array_min(F.transform(places, lambda d: d["start"])).cast("long").alias("first_word"),
                        F.array_max(F.transform(places, lambda d: d["start"])).cast("long").alias("last_word"),
                        labels(places).alias("base_labels"), labels(F.col("found")).alias("labels"), "score")
