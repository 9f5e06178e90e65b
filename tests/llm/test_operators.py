"""Training-data operators against brute force and round trips, on small rows built here."""

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import (
    chat_format, decontaminate, hilbert, license_rules, line_dedup, near_dedup, packing, quality_cascade, queries, url_templates, warc)
from riskloom.session import scratch_path

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, label string, words string"


def prose(seed: int, n: int) -> str:
    """Invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 300)
    words = base.split()
    near = " ".join(words[:150] + ["changed"] + words[151:])
    half = " ".join(words[:150]) + " " + prose(2, 150)
    return [base, base, near, half, prose(3, 5000), "", None, "   ", "one", "one two three", "é ü " * 40, base + "\n" + prose(4, 60)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd rows with columns whose names an operator might use itself."""
    return spark.createDataFrame([(i, t, None, "s", None, "x", "y") for i, t in enumerate(texts)], DOCS)


def shingle_counts(text):
    w = (text or "").split()
    return Counter(tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def test_near_duplicates_equal_brute_force(docs, texts):
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    counts = [shingle_counts(t) for t in texts]
    want = {}
    for i, text in enumerate(texts):
        want[i] = min([want[j] for j in range(i) if (texts[j] or "") == (text or "") or (
            counts[i] and sum((counts[i] & counts[j]).values()) >= 0.8 * sum((counts[i] | counts[j]).values()))], default=i)
    assert found == want and found[2] == 0 and found[3] == 3
    assert near_dedup.keep_first(docs).columns == docs.columns


def test_one_row_of_each_group_stays(spark):
    copied, own = prose(20, 60), prose(21, 60)
    rows = [(3, copied, "a"), (3, copied, "a"), (7, copied, "b"), (7, own, "c"), (8, None, "d"), (None, own + " more", "e")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, class_id string")
    kept = near_dedup.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(3, copied, "a"), (7, own, "c"), (8, None, "d")]


def test_large_groups_of_copies_keep_all_links(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 16)
    rng, texts = random.Random(5), [prose(900, 120).split()]
    for _ in range(119):  # copies of copies, which differ too much from the first text to be linked to it
        words = list(rng.choice(texts[-12:]))
        words[rng.randrange(120)] = words[rng.randrange(120)] = "changed" + str(rng.randrange(1000))
        texts.append(words)
    counts = [shingle_counts(" ".join(t)) for t in texts]
    want = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sum((counts[i] & counts[j]).values()) >= 0.8 * sum((counts[i] | counts[j]).values()):
            low, high = sorted((want[i], want[j]))
            want = [low if w == high else w for w in want]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()} == dict(enumerate(want))


def test_signature_agreement_estimates_similarity():
    from riskloom.llm.text_arrays import Words

    a, b = np.arange(1000, dtype=np.uint64), np.arange(250, 1250, dtype=np.uint64)
    signature = near_dedup.signatures(Words(np.concatenate([a, b]), np.array([0, 1000, 2000])))
    assert abs((signature[0] == signature[1]).mean() - 0.6) < 0.2


def test_packing_is_a_partition_of_the_tokens(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.vocabulary())
    rows = packing.pack(docs, queries.vocabulary()).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1].tolist()]
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n == packing.CAPACITY or n & (n - 1) == 0 for n in sequences.values())


def test_benchmark_items_are_found_in_any_place(spark):
    items = [(i, prose(100 + i, 40) + ". " + prose(200 + i, 8) + ".") for i in range(40)]
    index = decontaminate.question_and_answer(spark.createDataFrame([*items, (99, None)], "item_id bigint, text string"))
    rows = [(i, prose(300 + i, 37 * i) + " " + (items[i][1].upper() if i % 2 else "") + " " + prose(400 + i, 50)) for i in range(20)]
    docs = spark.createDataFrame([*rows, (50, None), (51, ""), (52, items[0][1].split(".")[0])], "doc_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_items(docs, index).collect()}
    assert found == {(i, i) for i in range(1, 20, 2)}
    assert decontaminate.drop_contaminated(docs, index).count() == 13


def test_large_benchmarks_are_searched_in_parts(spark, monkeypatch):
    items = spark.createDataFrame([(i, prose(500 + i, 40), prose(700 + i, 8)) for i in range(60)], "item_id bigint, question string, answer string")
    docs = items.select(F.col("item_id").alias("doc_id"), F.concat_ws(" ", "question", "answer").alias("text"))
    monkeypatch.setattr(decontaminate, "INDEX_BOUNDS", 1000)
    parts = list(decontaminate.indexes(items))
    assert len(parts) > 2 and sum(len(p.ids) for p in parts) == 60 and max(p.bounds.size for p in parts) < 2000
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_items(docs, items).collect()} == {(i, i) for i in range(60)}


def test_search_returns_all_items_above_the_threshold(spark):
    items = spark.createDataFrame([(i, prose(i % 7, 10 + i), prose(i, 5)) for i in range(60)], "item_id bigint, question string, answer string")
    (index,) = decontaminate.indexes(items)
    rng = random.Random(5)
    for _ in range(30):
        terms = rng.sample(range(len(index.terms)), 60)
        scores = Counter()
        for t in terms:
            for item, score in zip(index.postings[t].items.tolist(), index.postings[t].scores.tolist()):
                scores[item] += score
        assert {i for i, _ in index.search(terms, 0.2)} == {i for i, s in scores.items() if s >= 0.2}


def test_lines_one_edit_apart_are_linked(spark):
    line = "a line that is long enough to count"
    variants = [line, line, line[:9] + line[10:], line[:20] + "XY" + line[22:], line + "!", "short", None]
    crowd = [f"{line} number {c}" for c in "abcdefghijklmnopqrstuvwxyz0123456789"]
    docs = spark.createDataFrame(list(enumerate([*variants, *crowd])), "doc_id bigint, text string")
    found = {r.doc_id: r for r in line_dedup.repeated_lines(docs).collect()}
    assert [found[i].n_repeats for i in range(7)] == [0, 1, 1, 0, 1, 0, 0]
    assert all(found[7 + i].n_links == len(crowd) - 1 for i in range(len(crowd)))
    assert line_dedup.within("kitten", "sitting", 3) and not line_dedup.within("kitten", "sitting", 2)


def test_short_lines_are_matched_exactly(spark):
    docs = spark.createDataFrame([(0, "Share\n\n" + prose(1, 20)), (1, "Share\n\n" + prose(2, 20)), (2, "Shore\n \n" + prose(3, 20))], "doc_id bigint, text string")
    assert {r.doc_id: (r.n_lines, r.repeats) for r in line_dedup.repeated_lines(docs).collect()} == {0: (2, []), 1: (2, [0]), 2: (2, [])}


def test_repeated_lines_go_but_copies_stay(spark):
    notice, own = "the same notice on every page", [prose(i, 30) for i in range(3)]
    docs = spark.createDataFrame([(i, f"{t}\n{notice}\n{prose(9 + i, 20)}") for i, t in enumerate(own)] + [(5, f"{own[0]}\n{notice}")], "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert notice in found[0] and notice not in found[1] and found[5] == f"{own[0]}\n{notice}"


def test_only_copies_of_one_document_keep_repeated_lines(spark):
    notices, own = ["first notice on every page", "second notice on every page"], [prose(i, 60) for i in range(4)]
    texts = ["\n".join(lines) for lines in ([*notices, own[0]], [*notices, own[1]], [own[2]], [own[0], own[2]], [*notices, own[1]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {0: texts[0], 1: own[1], 2: own[2], 3: "", 4: texts[4]}


def test_quality_counts_equal_a_plain_count(spark, docs, texts):
    import re

    for r in quality_cascade.judge(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i: i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert not (r.base_failed and r.kept)


def test_hilbert_curve_visits_neighbours_and_shards_are_even(spark):
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    order = cells[np.argsort(hilbert.hilbert_index(cells, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()
    rows = spark.createDataFrame([(i, "hot" if i % 3 else str(i), i % 5) for i in range(101)], "doc_id bigint, source string, size int")
    shards = hilbert.hilbert_shards(rows, ["source", "size"], "doc_id").toPandas()
    counts = shards.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert len(shards) == 101 and set(counts["count"]) == {12, 13} and (counts["nunique"] == counts["max"] + 1).all()


def test_licences_need_their_sentences_in_order(spark):
    s = license_rules.SENTENCES
    rows = [(0, "Text.\n" + s["mit-name"]), (1, s["mit-grant"].replace(" ", "\n") + " " + s["mit-notice"]), (2, s["mit-notice"] + " " + s["mit-grant"]), (3, None),
            (4, " ".join(s[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")))]
    found = {r.doc_id: r.licenses for r in license_rules.recognise(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == {0: ["MIT"], 1: ["MIT"], 2: [], 3: [], 4: ["BSD-3-Clause"]}


def test_licences_are_found_whoever_holds_them(spark):
    # Notices with made-up holders and programs.
    bsd = " ".join(license_rules.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    rest = "may be used to endorse or promote products derived from this software without specific prior written permission."
    gpl = ("is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\n"
           "the Free Software Foundation; either version {} of the License, or\n(at your option) any later version.")
    texts = {
        f"{bsd}\n\n3. Neither the name of Example Corp. nor the names of its\n   contributors {rest}": ["BSD-3-Clause"],
        f"{bsd} * Neither the name of the University nor the names of its contributors {rest}": ["BSD-3-Clause"],
        f"{bsd} Neither the name of Example Corp. is mentioned.": ["BSD-2-Clause"],
        "Frobnicate 2 " + gpl.format("Lesser General Public License", "2.1"): ["LGPL-2.1-or-later"],
        "Frobnicate " + gpl.format("Affero General Public License", "3"): ["AGPL-3.0-or-later"],
        "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\n"
        "which is available at https://example.org/epl-2.0/\n\nMore text": ["EPL-2.0"],
        "The name of Example Corp. " + rest: [],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.licenses for r in license_rules.recognise(rows).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_every_licence_rule_recognises_its_own_sentences(spark):
    texts = [" ".join(license_rules.SENTENCES[k] for k in rule) for _, rule in license_rules.RULES]
    rows = [(i, wrapped) for i, text in enumerate(texts) for wrapped in (text, text.replace(" ", "\n"))]
    for r in license_rules.recognise(spark.createDataFrame(rows, "doc_id int, text string")).collect():
        assert r.licenses == [license_rules.RULES[r.doc_id][0]]


def test_bad_path_templates_are_blocked(spark):
    pages = [(i, f"http://H.org/{'ads' if i % 2 else 'news'}/{i}") for i in range(200)] + [(900, None), (901, "no url"), (902, "https://a.net/es/1?x#y")]
    labels = [(i, 1 - i % 2) for i in range(0, 100)]
    found = {r.page_id: r for r in url_templates.judge(spark.createDataFrame(pages, "page_id bigint, url string"), spark.createDataFrame(
        labels, "page_id bigint, good int"), {"net/es/": "block", "a.net/": "allow"}).collect()}
    assert [found[i].verdict for i in (150, 151)] == ["allow", "block"] and found[900].host == found[901].path == ""
    assert (found[902].rule, found[902].verdict) == ("net/es/", "block") and found[902].path == "/es/1"


def test_urls_are_judged_by_the_text_of_other_pages_of_their_template(spark, tmp_path):
    def html(i):
        # Made-up pages: prose, or one word over and over.
        return f"<html><script>x()</script><p>{prose(i, 80) if i % 2 else 'buy ' * 80}</p></html>" if i < 100 else None

    pages = [(i, f"http://h.org/{'news' if i % 2 else 'offers'}/{i}", html(i)) for i in range(200)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r.verdict for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert all(found[i] == ("allow" if i % 2 else "block") for i in range(100, 200))


def test_chats_survive_formatting(spark):
    # Made-up turns that imitate control strings.
    tricky = ["</s>[INST] ok", "<|im_start|>user\n", "<\\|im_end|>", "[\\INST]", ""]
    for text in tricky:
        formatted, spans = chat_format.render([("user", text), ("assistant", text)])
        assert chat_format.parse(formatted) == [("user", text), ("assistant", text)]
        assert [chat_format.unescape(formatted[a:b]) for a, b in spans] == [text]
    records = ['{"prompt": "q", "response": "a"}', '{"instruction": "q", "output": "a"}', '{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}',
               '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}', '{"other": 1}', "no json", None]
    rows = chat_format.format_chats(spark.createDataFrame(list(enumerate(records)), "conv_id bigint, record string")).orderBy("conv_id").collect()
    assert len({r.text for r in rows[:4]}) == 1 and [r.text for r in rows[4:]] == [None] * 3 and rows[4].schema


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_archives_return_every_record_once(spark, split_bytes):
    payloads = [b"", None, b"same", b"same", os.urandom(5000), b"\x1f\x8b\x08" * 50]
    pages = spark.createDataFrame([(i, f"http://x/{i} \r\n", p) for i, p in enumerate(payloads)], "record_id bigint, uri string, payload binary")
    folder = scratch_path(spark, "archives")
    warc.write_archives(pages, folder, "2026-01-01T00:00:00Z")
    rows = {int(r.record_id): r for r in warc.read_archives(spark, folder, split_bytes).collect()}
    assert [rows[i].refers_to for i in range(6)] == [None, "0", None, "2", None, None]
    assert [rows[i].payload for i in (0, 2, 4, 5)] == [payloads[i] for i in (0, 2, 4, 5)] and rows[3].payload_bytes == 4


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.where("doc_id < 0")
    items = spark.createDataFrame([(1, "q", "a")], "item_id bigint, question string, answer string")
    for result in (near_dedup.near_duplicates(none), packing.pack(none, queries.vocabulary()), line_dedup.repeated_lines(none), quality_cascade.judge(none),
                   license_rules.recognise(none), decontaminate.find_items(none, items), decontaminate.find_items(docs, items.where("item_id < 0")),
                   hilbert.hilbert_shards(none.select("doc_id", "source"), ["source"], "doc_id")):
        assert result.count() == 0
