"""Aligned tokens against the tokenizer itself and a token-by-token merge."""

import random
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import queries, token_alignment
from riskloom.session import stage

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


def odd_texts(n, seed=3):
    """Made-up strings of characters that tokenizers treat in special ways, with control strings among them."""
    rng = random.Random(seed)
    pool = [*"ab Z9.,\n\t\r\u0085\x00\xa0é漢😀'st<|>İß²", "<|endoftext|>", "</s>", "<0x0A>", "  ", "'ll", "the ", "word"]
    return ["".join(rng.choices(pool, k=rng.randint(1, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    long = " ".join(odd_texts(300, seed=8))
    return [*odd_texts(200), None, "", " ", long, "same text", "same text", "a ▁ mark that the pieces use for a space"]


def merged(a, b, text, size_a, size_b):
    """Groups of ids that end at the same byte, one token at a time."""
    groups, at_a, at_b, i, j = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if at_a <= at_b and i < len(a):
            groups[-1][0].append(a[i])
            at_a, i = at_a + int(size_a[a[i]]), i + 1
        else:
            groups[-1][1].append(b[j])
            at_b, j = at_b + int(size_b[b[j]]), j + 1
        if at_a == at_b:
            groups.append(([], []))
    assert at_a == len(text.encode()) + 1 and groups.pop() == ([], [])
    return groups


def test_ids_equal_the_tokenizers():
    import sentencepiece
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.vocabulary(A))
    tokenizer.encode_special_tokens = True
    texts = [*odd_texts(3000), "", " ", "  ", " a ", "a  b   ", " \n "]
    found = token_alignment.load(queries.vocabulary(A)).encode(texts)
    assert [f.tolist() for f in found] == [e.ids if t else [] for t, e in zip(texts, tokenizer.encode_batch([" " + t for t in texts], add_special_tokens=False))]
    pieces = sentencepiece.SentencePieceProcessor(model_file=queries.vocabulary(B))
    found = token_alignment.load(queries.vocabulary(B)).encode(texts)
    assert [f.tolist() for f in found] == pieces.encode(texts)


def test_alignment_equals_a_plain_merge(spark, texts):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id bigint, text string, n_a int")
    aligned = stage(token_alignment.align(docs, queries.vocabulary(A), queries.vocabulary(B)), "aligned")
    tokenizers = [token_alignment.load(queries.vocabulary(name)) for name in (A, B)]
    want, counts = {}, Counter()
    for i, text in enumerate(texts):
        groups = []
        if text and "▁" not in text:
            a, b = (t.encode([text])[0].tolist() for t in tokenizers)
            groups = merged(a, b, text, *(t.tokens.sizes for t in tokenizers))
        want[i] = groups
        counts.update((g[0][-1], g[1][-1]) for g in groups)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = token_alignment.agreement(aligned).collect()
    assert len(rows) == len(texts)
    for r in rows:
        groups = want[r.doc_id]
        links = [(a[-1], b[-1]) for a, b in groups]
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert r.count_sum == sum(counts[x] for x in links) and r.n_best == sum(counts[x] == most[x[1]] for x in links)


@pytest.mark.parametrize("stretch", [1, 7, 1000])
def test_common_ends_of_any_stretch(stretch):
    rng = np.random.default_rng(2)
    a, b = (np.append(np.unique(rng.integers(1, 900, 300)), 900) for _ in range(2))
    found_a, found_b = token_alignment.common_ends(a, b, stretch)
    assert a[found_a].tolist() == b[found_b].tolist() == np.intersect1d(a, b).tolist()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    aligned = stage(token_alignment.align(docs, queries.vocabulary(A), queries.vocabulary(B)), "aligned")
    assert token_alignment.agreement(aligned).count() == 0
