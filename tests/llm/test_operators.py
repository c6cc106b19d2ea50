"""The language-model operators on small tables built here, odd rows included."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import (decontaminate, host_rules, html_template, jobs, maxent_lm, minmax_dedup, packing, pairwise_quality,
                         secret_scan, toxicity_cnn)

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, score double"


def documents(spark, texts, schema=SCHEMA):
    """Documents with two extra columns whose names the operators use for results."""
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, -1, 0.5)
                                  for i, t in enumerate(texts)], schema)


def prose(n, seed=0, size=40):
    rng = random.Random(seed)
    words = ["river", "stone", "green", "walks", "under", "The", "light", "of", "evening,", "quiet", "birds", "and", "trees."]
    return [" ".join(rng.choice(words) + rng.choice(["", "", "s"]) for _ in range(size)) for _ in range(n)]


ODD = [None, "", " \n\t ", "one", "one", "a b été \U0001F600", "word " * 30_000]


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_overlap_matches_window_lookup(spark):
    texts = [*prose(60, 1), *ODD]
    items = [("b", " ".join(texts[3].split()[5:30])), ("a", " ".join(texts[3].split()[8:22]).upper()), ("short", "one"),
             (None, texts[4]), ("none", "..."), ("nil", None)]
    texts[7] = texts[7] + " " + items[0][1]
    bench = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for block in (2_000_000, 20):  # one automaton, and one for each item or two
        automata = decontaminate.item_automata(bench, block_words=block)
        got = rows(documents(spark, texts).select("doc_id", decontaminate.overlap(automata).alias("f"))
                   .select("doc_id", "f.*", decontaminate.n_hit(F.col("f")).alias("hit")))
        for i, t in enumerate(texts):
            words, hit, names = split(t), set(), set()
            for name, item in items:
                w = split(item)
                n = min(13, len(w))
                windows = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if w else set()
                for k in range(len(words) - n + 1):
                    if tuple(words[k:k + n]) in windows:
                        hit.update(range(k, k + n))
                        names.update([name] if name else [])
            assert (got[i]["n_words"], got[i]["hit"], got[i]["items"]) == (len(words), len(hit), sorted(names))


def test_decontaminated_drops_and_cuts(spark):
    item = " ".join(f"item{k}" for k in range(14))
    docs = documents(spark, [item, "clean text here", "x " * 400 + item + " y", None])
    left = rows(decontaminate.decontaminated(docs, spark.createDataFrame([("i", item)], "item_id string, text string")))
    assert sorted(left) == [1, 2, 3] and left[1]["text"] == "clean text here" and left[3]["text"] is None
    assert left[2]["text"].split() == ["x"] * 400 + ["y"] and left[2]["score"] == 0.5


def brute_components(texts):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    name = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and name[i] != name[j]:
                low, high = sorted((name[i], name[j]))
                name = [low if x == high else x for x in name]
    return name, [len(s) for s in sets]


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [*ODD[:6]]
    for base in prose(12, 5, 120):
        texts += [base, base]
        for _ in range(12):  # copies with changed words, some near the limit
            w = base.split()
            for _ in range(rng.randrange(9)):
                w[rng.randrange(len(w))] = "changed"
            texts.append(" ".join(w))
    got = rows(minmax_dedup.near_duplicates(documents(spark, texts)))
    names, sizes = brute_components(texts)
    assert [(got[i]["component_id"], got[i]["n_shingles"]) for i in range(len(texts))] == list(zip(names, sizes))


def test_texts_that_share_a_passage_match_all_pairs(spark):
    passage, rng = " ".join(f"common{i}" for i in range(90)), random.Random(4)
    texts = [f"{passage} " + " ".join(f"own{rng.randrange(10**6)}" for _ in range(rng.choice([12, 14, 18, 22]))) for _ in range(90)]
    texts += [t + " end" for t in texts[:5]]
    got = rows(minmax_dedup.near_duplicates(documents(spark, texts)))
    assert [got[i]["component_id"] for i in range(len(texts))] == brute_components(texts)[0]


def test_blocks_find_every_similar_pair(spark):
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base[:60 - i] + [f"x{i}y{k}" for k in range(i)]) for i in range(0, 20, 2)] + ["none of these words"]
    docs = documents(spark, texts)
    side = docs.select(F.lit("t").alias("topic"), "doc_id")
    sets = [{tuple(t.split()[k:k + 5]) for k in range(max(1, len(t.split()) - 4))} for t in texts]
    near = {(a, b) for b in range(len(texts)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    for chunk in (3, 500):
        found = minmax_dedup.similar_in_blocks(side, side, docs, 75, chunk).collect()
        assert len(found) == len(near) > 5 and {tuple(r) for r in found} == near


def test_repeated_words_and_host_verdicts(spark):
    texts = [*prose(20, 2), "a b c d e f g h i " * 5, "x " * 12, *ODD]
    got = rows(host_rules.judged(documents(spark, texts)))
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        starts = {}
        for k in range(len(w) - 7):
            starts.setdefault(tuple(w[k:k + 8]), []).append(k)
        again = {x for s in starts.values() if len(s) > 1 for k in s for x in range(k, k + 8)}
        assert (got[i]["n_words"], got[i]["n_repeat_words"]) == (len(w), len(again))
        assert got[i]["base_failed"] == (len(w) < 20 or 100 * len(again) > 30 * len(w))
        assert got[i]["kept"] <= (not got[i]["base_failed"])


def test_host_prior_shrinks_small_hosts(spark):
    measures = spark.createDataFrame([("big", 100, 0)] * 200 + [("bad", 5, 0)] * 100 + [("small", 5, 0)],
                                     "host string, n_words long, n_repeat_words long").selectExpr(
        "*", "0L n_symbols", "0L n_dup_lines", "1L n_lines", "5 * n_words word_chars")
    got = rows(host_rules.host_verdicts(measures), "host")
    assert got["bad"]["host_rejected"] and not got["big"]["host_rejected"]
    assert got["small"]["failure_rate"] < got["bad"]["failure_rate"]


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    texts = [*prose(40, 4), *ODD, "It's <|endoftext|> ÉTÉ é ***don't*** 12,50!! İ"]
    got = packing.packed_documents(documents(spark, texts), jobs.tokenizer_path(), capacity=256).toPandas()
    for i, t in enumerate(texts):
        mine = got[got.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(mine.ids), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 256


def test_cutting_plan_is_near_the_bound():
    histogram = {k: 50 + 7 * k % 31 for k in range(5, 60)}
    plan = packing.cutting_plan(histogram, 64)
    placed = {}
    for times, pattern in plan:
        assert sum(k * n for k, n in pattern.items()) <= 64
        for k, n in pattern.items():
            placed[k] = placed.get(k, 0) + times * n
    assert placed == histogram


def test_secrets_found_and_told_apart(spark):
    # Made-up credentials for the test.
    shared, own = "password=abcdefgh12345678zz", 'Token: "0123456789abcdef0123"'
    texts = [f"x {shared} y", f"{shared}", f"é {own} AKIA{'Q7' * 8}", "token=short secret: x", *ODD]
    got = rows(secret_scan.secrets(documents(spark, texts)))
    spans = {i: [(h["kind"], h["start"], h["end"], h["live"]) for h in r["hits"]] for i, r in got.items()}
    assert spans[0] == [("assign", 2, 2 + len(shared), False)] and spans[1] == [("assign", 0, len(shared), False)]
    assert spans[2] == [("assign", 2, 30, True), ("hex", 10, 30, True), ("access", 32, 52, True)]
    assert all(spans[i] == [] for i in range(3, len(texts)))


def test_secret_in_many_places_of_one_owner_is_copied(spark, tmp_path):
    # Made-up credentials for the test.
    texts = ["password=abcdefgh12345678zz"] * 12 + ["password=zyxwvuts87654321aa"] * 2
    documents(spark, texts).withColumn("source", F.lit("one")).write.parquet(f"{tmp_path}/documents.parquet")
    got = rows(jobs.secret_spans(spark, str(tmp_path)))
    assert [(got[i]["n_live"], got[i]["n_copied"]) for i in range(14)] == [(0, 1)] * 12 + [(1, 0)] * 2


def test_page_text(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use</div>"
            "<article><h1>Head {0}</h1><p>A &amp; <b>b</b>\n c{0}<br>d<p>Second<div class='comments'><p>Nice!</p></div></article>"
            "<footer>(c)</footer><script>var a='</p>';</script></body></html>")
    plain = "<body><div>Same on all</div><section><p>Only here {0}</p></section></body>"
    pages = [(i, "http://a.example/x", page.format(i)) for i in range(3)] + [(3 + i, "http://b.example", plain.format(i)) for i in range(4)]
    got = rows(html_template.main_text(spark.createDataFrame([*pages, (8, None, None), (9, "?", "<p")],
                                                             "page_id long, url string, html string")), "page_id")
    assert got[1]["text"] == "Head 1\n\nA & b c1 d\n\nSecond"
    assert got[4]["text"] == "Only here 1" and got[8]["text"] == ""


def test_page_text_without_what_recurs_in_articles(spark):
    page = ("<body><p>Menu {1}</p><article><h1>Head {0}</h1><p>Own text {0}</p><p>Get our letter every week</p><div>Join us</div>"
            "</article></body>")
    pages = [(i, "http://a.example/x", page.format(i, i)) for i in range(4)]
    pages += [(4 + i, "http://copies.example", page.format("x", i)) for i in range(4)]  # one article under four menus
    got = rows(html_template.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    assert [got[i]["text"] for i in range(4)] == [f"Head {i}\n\nOwn text {i}" for i in range(4)]
    assert all(got[i]["text"] == "Head x\n\nOwn text x\n\nGet our letter every week\n\nJoin us" for i in range(4, 8))


def test_language_model_beats_its_base(spark):
    texts = []
    for i in range(400):  # two made-up languages with equal word frequencies
        rng = random.Random(i)
        texts.append(" ".join(f"{'ab'[i % 2]}{rng.randrange(40)}" for _ in range(60)))
    texts += ODD[:6]
    held_out = F.col("doc_id") % 10 == 0
    got = maxent_lm.scores(documents(spark, texts), held_out, rounds=2, share=1.0).toPandas()
    small = maxent_lm.scores(documents(spark, texts), held_out, head_words=10, rounds=1).toPandas()
    assert np.allclose(got.sort_values("doc_id").base_score, small.sort_values("doc_id").base_score)
    test = got[got.held_out & (got.doc_id < 400)]
    assert test.score.sum() > 0.95 * test.base_score.sum() and len(got) == len(texts)
    assert got[got.doc_id == 401].n_tokens.item() == 1


def test_language_model_learns_from_every_position(spark, monkeypatch):
    clustered, trained = [], []
    cluster, steps = maxent_lm.word_classes, maxent_lm.train_round

    def word_classes(texts, *rest):
        clustered.extend(r["text"] for r in texts.collect())
        return cluster(texts, *rest)

    def train_round(texts, weights, bias, codes, rate, share, seed):
        trained.extend((r["text"], share) for r in texts.collect())
        return steps(texts, weights, bias, codes, rate, share, seed)

    monkeypatch.setattr(maxent_lm, "word_classes", word_classes)
    monkeypatch.setattr(maxent_lm, "train_round", train_round)
    texts = prose(30, 6)
    maxent_lm.scores(documents(spark, texts), F.col("doc_id") >= 25)
    learnt = sorted(t.encode() for t in texts[:25])
    assert sorted(map(bytes, clustered)) == learnt and sorted((bytes(t), s) for t, s in trained) == [(t, 1) for t in learnt]


def labels_of(spark, values, name):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)] + [(None, 1), (10 ** 9, 0)], f"doc_id long, {name} int")


def test_classifiers_on_held_out_rows(spark):
    texts = prose(300, 8)
    poor = [i % 4 == 0 for i in range(300)]
    rude = [t + " awful1 dreadful2" if p else t for t, p in zip(texts, poor)]
    usable = F.col("doc_id") % 3 != 1
    junk = documents(spark, [t.replace(" ", "### ") if p else t for t, p in zip(texts, poor)] + ODD)
    model = pairwise_quality.train(junk, labels_of(spark, [int(not p) for p in poor], "quality"), usable)
    score = rows(junk.select("doc_id", pairwise_quality.quality_score(model).alias("s")))
    assert all((score[i]["s"] >= 0.7) != poor[i] for i in range(1, 300, 3))
    docs = documents(spark, rude + ODD)
    net = toxicity_cnn.train(docs, labels_of(spark, [int(p) for p in poor], "toxic"), usable)
    score = rows(docs.select("doc_id", toxicity_cnn.toxicity_score(net).alias("s"), toxicity_cnn.language_threshold(net)))
    assert np.mean([(score[i]["s"] >= 0.7) == poor[i] for i in range(1, 300, 3)]) > 0.95
    assert all(0 <= r["s"] <= 1 for r in score.values()) and len(score) == 300 + len(ODD)


def test_quality_cut_accepts_as_many_labelled_documents_as_are_good(spark):
    draw = random.Random(5)
    good = [int(draw.random() < 0.6) for _ in range(9000)]
    # made-up texts: poor ones have more marks on average, and the two kinds overlap
    word = lambda marked: f"{draw.randrange(10 ** draw.randrange(1, 9))}{draw.choice('aBcDeé')}" + draw.choice("#*$%&") * (draw.random() < marked)
    texts = [" ".join(word(0.2 if g else 0.35) for _ in range(draw.randrange(20, 60))) for g in good]
    docs = documents(spark, texts)
    model = pairwise_quality.train(docs, labels_of(spark, good, "quality"), F.lit(True))
    assert docs.where(pairwise_quality.quality_score(model) >= model.accept).count() == sum(good)


def test_ids_are_split_by_checksum(spark, data_dir):
    got = spark.range(50).select("id", jobs.id_remainder("id", 10).alias("r")).collect()
    assert all(r["r"] == zlib.crc32(str(r["id"]).encode()) % 10 for r in got) and os.path.isdir(data_dir)


def test_base_scores_follow_the_formula(spark):
    draw = random.Random(8)
    texts = [None, "", " \t", "Ünder the\x0bHill. the", *(" ".join(f"w{int(draw.paretovariate(0.7))}" for _ in range(draw.randrange(60))) for _ in range(60))]
    tokens = [[*(t or "").encode().lower().split(), b"<end>"] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 3 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for head_words in (5, 1000):
        found = maxent_lm.scores(documents(spark, texts), F.col("doc_id") % 3 == 0, head_words=head_words, rounds=1).collect()
        assert len(found) == len(texts)
        for r in found:
            words = tokens[r.doc_id]
            base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
            assert r.base_score == pytest.approx(base) and r.score < 0
