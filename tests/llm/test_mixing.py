"""The mix of sources against budgets worked out one source at a time."""

import random
import re
from collections import defaultdict

import pytest

from riskloom.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, size string, before string, weight int"


def words(n):
    return " \n".join(f"w{i}" for i in range(n))


def wanted_targets(sizes, weights, share, most):
    """Share words by weight; what a source can't take goes to the others, until all is dealt."""
    target, left = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    while left > 1e-6:
        able = [s for s in sizes if target[s] < most * sizes[s] - 1e-9]
        total = sum(weights[s] for s in able)
        if not able:
            break
        parts = {s: min(left * weights[s] / total, most * sizes[s] - target[s]) for s in able}
        for s, part in parts.items():
            target[s] += part
        left -= sum(parts.values())
    return target


@pytest.fixture(scope="module")
def docs(spark):
    """A hot source, a null and an empty one, texts without words, a repeated row and columns named like the operator's."""
    rng = random.Random(4)
    rows = [(i, words(rng.randint(0, 90)), "hot" if i % 3 == 0 else rng.choice(["a", "b", "é", "", "\U0001F600", None, "￮"]), "x", "y", 1)
            for i in range(400)]
    return spark.createDataFrame([*rows, (900, None, "a", None, None, None), (901, " \t", "only blanks", "", "", 0), rows[7]], SCHEMA)


def test_each_source_fills_its_budget(docs):
    weights = mixing.cycled_weights(docs, [5, 2, 1])
    given = {r.source: r.weight for r in weights.collect()}
    order = sorted((s for s in given if s is not None), key=lambda s: [ord(c) for c in s]) + [None]
    assert [given[s] for s in order] == [[5, 2, 1][i % 3] for i in range(len(order))]
    rows = mixing.mix(docs, weights, share=1.5, most=2.0).collect()
    texts = sorted((r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs.collect())
    assert sorted((r.doc_id, r["size"]) for r in rows) == texts
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
    want = wanted_targets(sizes, given, 1.5, 2.0)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert abs(taken[r.source] - r.target) <= 0.5 and 0 <= r.taken <= 2 * r["size"]
    assert any(w < 2 * sizes[s] for s, w in want.items())


def test_reruns_take_the_same_words(spark, docs):
    weights = mixing.cycled_weights(docs, [3, 1])
    first = sorted(tuple(r) for r in mixing.mix(docs, weights).select("doc_id", "size", "taken").collect())
    assert first == sorted(tuple(r) for r in mixing.mix(docs.repartition(5, "text"), weights).select("doc_id", "size", "taken").collect())


def test_texts_are_repeated_and_cut(spark):
    docs = spark.createDataFrame([(1, "a  b\nc", "s"), (2, "d e", "s"), (3, "", "s"), (4, "left out", "t")], "doc_id bigint, text string, source string")
    taken = spark.createDataFrame([(1, 3, 7), (2, 2, 2), (3, 0, 0), (4, 2, 0)], "doc_id bigint, size bigint, taken bigint")
    found = sorted((r.doc_id, r["pass"], r.text) for r in mixing.mixed_texts(docs, taken).collect())
    assert found == [(1, 0, "a  b\nc"), (1, 1, "a  b\nc"), (1, 2, "a"), (2, 0, "d e")]


def test_empty_corpus_and_sources_without_weight(spark, docs):
    weights = mixing.cycled_weights(docs, [1])
    assert mixing.mix(docs.where("doc_id < 0"), weights).count() == 0
    assert {r.source for r in mixing.mix(docs, weights.where("source = 'a'")).collect()} == {"a"}
