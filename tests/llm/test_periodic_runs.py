"""Periodic runs against a plain scan of every period."""

import random

import numpy as np
import pytest

from riskloom.llm import periodic_runs, queries


def plain_runs(words, shortest=periodic_runs.SHORTEST):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(shortest, 2 * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looped(rng, kinds, n):
    words = [str(rng.randrange(kinds)) for _ in range(n)]
    if n and rng.random() < 0.5:
        at = rng.randrange(n)
        period = 1 + (n - at) // rng.randint(2, 6)
        words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
    return words


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_a_plain_scan(seed):
    rng = random.Random(seed)
    texts = [looped(rng, rng.choice([1, 2, 3, 5, 40]), rng.choice([0, 1, 5, 12, 13, 40, 150])) for _ in range(rng.randint(0, 9))]
    bounds = np.cumsum([0, *map(len, texts)])
    found = periodic_runs.runs(np.array([int(w) for t in texts for w in t], dtype=np.int64), bounds)
    assert [tuple(r) for r in found.tolist()] == [(i, *r) for i, t in enumerate(texts) for r in plain_runs(t)]


def test_small_steps_find_the_same(monkeypatch):
    rng = random.Random(9)
    words = np.array([int(w) for w in looped(rng, 2, 500)])
    whole = periodic_runs.runs(words, np.array([0, 500]))
    monkeypatch.setattr(periodic_runs, "PLACES", 64)
    assert (periodic_runs.runs(words, np.array([0, 500])) == whole).all()


def test_texts_lose_their_repeats(spark):
    phrase = "call now and save"
    rows = [(1, f"Offer: {phrase}\n{phrase} {phrase}\t{phrase} today"), (2, None), (3, ""), (4, " \n "), (5, "no loop here"),
            (5, "ha " * 50), (6, " ".join(map(str, range(3000))) + " " + "x y " * 3000)]
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in rows], "doc_id bigint, text string, runs string, collapsed string")
    found = {(r.doc_id, len(r.runs)): ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.find_runs(docs).collect()}
    assert found[1, 1] == ([(1, 16, 4)], "Offer: call now and save today")
    assert found[2, 0] == found[3, 0] == found[4, 0] == ([], "")
    assert found[5, 0][1] == "no loop here" and found[5, 1] == ([(0, 50, 1)], "ha")
    assert found[6, 1] == ([(3000, 6000, 2)], " ".join(map(str, range(3000))) + " x y")
    digest = queries.run_digest(periodic_runs.find_runs(docs.where("doc_id = 1"))).first()
    assert (digest.n_runs, digest.start, digest.length, digest.period, digest.exponent_milli) == (1, 1, 16, 4, 4000)
    assert periodic_runs.find_runs(docs.where("doc_id < 0")).count() == 0
