"""Single texts that once stopped or stalled a job, and token ids of every kind of character."""

import os
import time
import unicodedata

import numpy as np

from tessera.llm import html_template, packing, secret_scan


def test_quotes_enclose_only_values():
    page = html_template.Page("<article><p title=it's>one two</p><p>three</p><p title='>'>that's it</p></article>")
    assert [b[3] for b in page.blocks] == ["one two", "three", "that's it"]


def test_unclosed_markup_is_read_once():
    start = time.process_time()
    for part in ("<p ", "<title ", "<!", '<p a="', "<p x='>' "):
        html_template.Page("<p>text</p>" + part * 200_000)
    assert time.process_time() - start < 20


def test_a_hundred_thousand_secrets_in_one_text(spark):
    # made-up keys
    one = "AKIA" + "X1" * 8 + " é "
    docs = spark.createDataFrame([(0, one * 100_000, "s"), (1, one, "s"), (2, None, "s")], "doc_id long, text string, source string")
    found = {r.doc_id: r.hits for r in secret_scan.candidates(docs).select("doc_id", "hits").collect()}
    assert [(h.start, h.end) for h in found[0]] == [(i * len(one), i * len(one) + 20) for i in range(100_000)]
    assert len(found[1]) == 1 and found[2] == []


def test_token_ids_of_every_kind_of_character():
    ids = packing.ChunkIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    kinds = {}
    for code in range(1, 0x20000):
        kinds.setdefault(unicodedata.category(chr(code)), []).append(chr(code))
    kinds.pop("Cs")
    for characters in kinds.values():
        for c in characters[:40] + characters[-10:]:
            for text in (c, f"ab{c}cd", f"({c}1"):
                expected = ids.tokenizer.encode(text, add_special_tokens=False).ids
                assert np.frombuffer(ids.of([text.encode()])[0], dtype="<u4").tolist() == expected, text


def test_packing_remembers_a_word_once_for_all_marks_around_it():
    ids = packing.ChunkIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole, = ids.of([b"fox, (fox)"])
    assert {b"fox", b",", b"(", b")"} < set(ids)
    assert whole == np.array(ids.tokenizer.encode("fox, (fox)", add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_packing_keeps_common_words_and_forgets_the_rest():
    ids = packing.ChunkIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), limit=10)
    for i in range(20):
        text = "fox " + " ".join("".join(chr(97 + (i * 10 + k) // d % 26) for d in (676, 26, 1)) for k in range(10))
        expected = np.array(ids.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        assert ids.of([text.encode()]) == [expected]
        assert i == 0 or b"fox" in ids.earlier
        assert len(ids) + len(ids.earlier) <= 40
