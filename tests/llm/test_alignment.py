"""Token alignment against a comparison of all byte ranges."""

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import alignment, storage

TEXTS = ["The quick brown fox", "  two  spaces\n and\tlines ", "naïve café №½ ﬁ 漢字かな 🙂🙂", "<|endoftext|> <s> </s> <0x41> Ġ",
         "x" * 3000 + " " + "ab " * 400, "", None, "▁ is read as a space", "don't we'll 12345 3.14!!! ...", "\x00\x1c a\u0085b c d",
         "The quick brown fox", " ", "\n", "é à İstanbul"]
SCHEMA = "doc_id long, text string, links string"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def token_bytes(files):
    a, b = alignment.ByteTokens(files[0]).tokens, alignment.PieceTokens(files[1]).tokens
    return a, b


def spans(ids, tokens):
    end, found = 0, []
    for i in ids:
        found.append((end, end + len(tokens[i]), i))
        end += len(tokens[i])
    return found


def expected(texts, files):
    whole = Tokenizer.from_file(files[0])
    whole.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=files[1])
    a_bytes, b_bytes = token_bytes(files)
    rows, linked = [], []
    for text in texts:
        a = spans(whole.encode(" " + text, add_special_tokens=False).ids if text else [], a_bytes)
        b = spans(pieces.encode(text) if text else [], b_bytes)
        full = (" " + (text or "")).encode()
        if any(b"".join(t[i] for _, _, i in s) != full for s, t in ((a, a_bytes), (b, b_bytes))):
            a, b = [], []
        shared = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = [[",".join(str(i) for s, e, i in side if lo < e <= hi) for side in (a, b)] for lo, hi in zip([0, *shared], shared)]
        linked.append([(i, j) for s, e, i in a for t, f, j in b if max(s, t) < min(e, f)])
        rows.append([len(a), len(b), len(groups), len(linked[-1]), ";".join("|".join(g) for g in groups)])
    held = Counter(pair for links in linked for pair in set(links))
    highest = {}
    for (a, _), n in held.items():
        highest[a] = max(n, highest.get(a, 0))
    return [(*row, sum(held[p] == highest[p[0]] for p in links), sum(held[p] for p in links)) for row, links in zip(rows, linked)]


@pytest.mark.parametrize("broadcast_pairs", [2_000_000, 0])
def test_alignment_equals_a_comparison_of_all_ranges(spark, files, broadcast_pairs):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], SCHEMA)
    found = storage.saved(alignment.aligned_tokens(docs, *files), "alignments")
    rows = alignment.with_link_counts(found, broadcast_pairs).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in rows] == expected(TEXTS, files)


def test_repeated_rows_and_missing_ids_count_each(spark, files):
    docs = spark.createDataFrame([(None, "one word", None)] * 3, SCHEMA)
    found = storage.saved(alignment.aligned_tokens(docs, *files), "alignments")
    assert {(r.count_sum, r.n_best) for r in alignment.with_link_counts(found).collect()} == {(3 * found.first().n_links, found.first().n_links)}


def test_forgotten_windows_are_aligned_again(files):
    a, b = alignment.Side(alignment.ByteTokens(files[0])), alignment.Side(alignment.PieceTokens(files[1]))
    texts = [t.encode() for t in TEXTS if t]
    forgetful = alignment.Windows(a, b, limit=0)
    for text in texts:
        again = alignment.aligned([text], a, b, forgetful)
        assert again == alignment.aligned([text], a, b, alignment.Windows(a, b))


def test_words_seen_before_are_not_tokenised_again(files):
    a, b = alignment.Side(alignment.ByteTokens(files[0])), alignment.Side(alignment.PieceTokens(files[1]))
    windows = alignment.Windows(a, b)
    first = alignment.aligned([b"a fox and a dog"], a, b, windows)
    a.tokenizer = b.tokenizer = None
    assert alignment.aligned([b"a dog and a fox"], a, b, windows)["n_a"] == first["n_a"]


def test_no_documents_give_no_rows(spark, files):
    found = storage.saved(alignment.aligned_tokens(spark.createDataFrame([], SCHEMA), *files), "alignments")
    assert alignment.with_link_counts(found).collect() == []
