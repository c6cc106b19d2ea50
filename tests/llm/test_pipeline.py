"""The corpus pipeline, stage by stage on odd rows and as a whole."""

import random
import tracemalloc

from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.text import WordHashes
from tessera.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join(draw.choice("river stone green walks under light of evening quiet birds and trees the a when".split()) for _ in range(n))


def test_one_row_of_each_group_of_copies_stays(spark, data_dir):
    # one id with two texts, rows without id, and texts without words
    texts = [(1, prose(1)), (1, prose(1)), (None, prose(1)), (None, prose(1) + " end"), (2, prose(2)), (2, prose(1)), (3, None), (4, ""), (5, " ")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in texts], SCHEMA)
    kept = corpus_pipeline.without_near_copies(spark, docs, data_dir)
    assert kept.columns == docs.columns
    left = sorted((r.text or "" for r in kept.collect()))
    assert len(left) == 5 and prose(2) in left and sum(t.startswith(prose(1)) for t in left) == 1


def test_hashes_of_very_many_words_take_little_memory():
    tracemalloc.start()
    hashes = WordHashes()
    for start in range(0, 400_000, 1000):
        hashes.of([b"word%d" % i for i in range(start, start + 1000)])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 30_000_000


def test_filters_keep_their_columns_and_empty_tables(spark, data_dir):
    none = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, none, data_dir)
        assert result.collect() == []
        assert name == "packing" or result.columns == none.columns


def test_whole_documents_are_packed_without_gaps(spark, data_dir):
    pieces = corpus_pipeline.run(spark, data_dir)
    documents = read_table(spark, data_dir, "documents")
    by_document = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    assert by_document.where("n <> all").isEmpty()
    assert 0 < by_document.count() < documents.count()
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).where(
        "n > 2048 or n <> end").isEmpty()
