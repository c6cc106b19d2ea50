"""Spelling variants against a plain search through all edits of all words."""

import re
import zlib
from collections import Counter

from tessera.llm import spelling

SCHEMA = "doc_id long, text string, word string"
LETTERS = [chr(c) for c in spelling.LETTERS.tolist()]


def word_totals(rows):
    total = Counter()
    for doc_id, text, _ in rows:
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for run in re.findall("[a-zÀ-ÿ]+", folded):
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            total[run] += 1
    return {w: n for w, n in total.items() if len(w) >= 6 and n >= 5}


def neighbours(word):
    made = {word[:i] + word[i + 1:] for i in range(len(word))}
    made |= {word[:i] + x + word[i + 1:] for i in range(len(word)) for x in LETTERS}
    made |= {word[:i] + x + word[i:] for i in range(len(word) + 1) for x in LETTERS}
    return made - {word}


def expected(rows):
    words = word_totals(rows)
    near = {w: [x for x in neighbours(w) if x in words] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: b if b and words[b] >= 5 * words[w] else None for w, b in best.items()}
    found = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        found[w] = (form[w], root, words[w], len(near[w]), words.get(form[w]))
    return found


def test_variants_equal_a_search_through_all_edits(spark):
    # made-up words: each group holds misspellings of its first word, in chains and with ties
    counts = {"letters": 150, "leters": 30, "leterss": 6, "lettres": 5, "lettèrs": 5, "Àngström": 40, "àngström": 5,
              "ngström": 7, "aaaaaa": 30, "aaaaaaa": 6, "aaaaaaaa": 5, "aaaaab": 6, "baaaaa": 30, "single": 9, "rare": 50, "seldom": 4}
    rows = [(i, f"{word} x-{word.upper() if word.isascii() else word}", "clash")
            for i, (word, n) in enumerate((w, k) for w, n in counts.items() for k in range((n + 1) // 2))]
    rows += [(None, "letters letters", None), (1, None, None), (1, "", None), (7, "q" * 5000 + " " + "q" * 4999, "long")] + [(8, "ab" * 3000, "long")] * 5
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = expected([r for r in rows if len(r[1] or "") < 5000])
    long_word = "ab" * 3000
    assert got.pop(long_word)[1:4] == (long_word, 5, 0)
    assert got == want
    assert got["leterss"][:2] == ("leters", "letters")


def test_no_documents_give_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []


def test_counts_passed_on_early_add_up(spark):
    rows = [(i, "wonder wander winter " * 3, None) for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert (sorted(map(tuple, spelling.word_counts(docs, max_words=2).collect()))
            == sorted(map(tuple, spelling.word_counts(docs).collect())))


def test_a_crowded_filter_changes_no_result(spark):
    words = spark.createDataFrame([(f"{a}{b}{c}word", 9) for a in "abc" for b in "abc" for c in "abc"], "word string, n long")
    tiny = spelling.length_filters(words, max_blocks=1)
    assert len(tiny.blocks[7]) == 1
    assert spelling.near_words(words).where("word = 'aaaword'").count() == 6
