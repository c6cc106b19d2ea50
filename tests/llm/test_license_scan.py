"""Licence detections: fixed phrases against plain Python, and how overlaps are resolved."""

import random
import re

from tessera.llm import license_scan

SCHEMA = "doc_id long, text string, label string"
PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


def labels(spark, *texts):
    rows = license_scan.licenses(spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)).orderBy("doc_id").collect()
    return [sorted({d.label for d in r.found if not d.base}) for r in rows]


def test_each_licence_is_told_from_its_relatives(spark):
    assert labels(
        spark, "Released under the GNU Lesser General Public License, version 2.1.", "GPL-3.0-or-later", "the Apache License, Version 2.0",
        "CC BY-NC-SA 4.0", "SPDX-License-Identifier: MIT", "Redistribution and use in source and binary forms, with or without "
        "modification, are permitted", "Licensed under the MIT License or the Apache License 2.0", "wir gehen mit dem Hund", "apache helicopter",
    ) == [["lgpl-2.1"], ["gpl-3.0-or-later"], ["apache-2.0"], ["cc-by-nc-sa"], ["mit"], ["bsd"], ["apache-2.0", "mit"], [], []]


def test_phrases_are_found_wherever_they_stand(spark):
    draw = random.Random(5)
    parts = ["CC", "by", "-", " ", "General", "public", "LICENSE", "all", "rights", "reserved", "é", "K", "\n", "İ", "7", "_", "cc by", "\x01"]
    texts = ["".join(draw.choice(parts) + draw.choice(["", " "]) for _ in range(draw.randrange(40))) for _ in range(400)] + [None, "", "cc by " * 3000]
    rows = license_scan.licenses(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
        assert row.n_words == len(words)
        assert [(d.start, d.end, d.label) for d in row.found if d.base] == [
            (i, i + len(p), label) for i in range(len(words)) for p, label in PHRASES.items() if tuple(words[i:i + len(p)]) == p]


def test_enclosed_detections_are_dropped_unless_surer(spark):
    each = [(1, 0, 9, 2, 5, "name"), (1, 2, 4, 2, 6, "inside"), (1, 3, 5, 1, 1, "surer inside"), (1, 0, 9, 2, 7, "equal"),
            (1, 8, 12, 2, 8, "overlapping"), (2, 2, 4, 2, 6, "other text")]
    kept = license_scan.outermost(spark.createDataFrame(each, "row long, start int, end int, kind int, rank int, label string"))
    assert {r.label for r in kept.collect()} == {"name", "surer inside", "overlapping", "other text"}


def test_scores_tell_grants_from_names_and_empty_texts(spark):
    texts = ["licensed under the mit license", "mit license", "all rights reserved", "", None]
    rows = license_scan.licenses(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)).orderBy("doc_id").collect()
    assert [r.score for r in rows] == [0.9, 0.6, 0.5, 0.0, 0.0]


def test_every_pattern_compiles_and_no_documents_give_no_rows(spark):
    for rule in license_scan.rules():
        re.compile(rule.pattern)
    assert license_scan.licenses(spark.createDataFrame([], SCHEMA)).collect() == []
