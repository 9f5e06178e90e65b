"""Find passages of benchmark items in training documents.

Benchmark items form a BM25 inverted index whose postings lie in blocks with the
highest score of each block. Every passage of every document is a query to it; block-max WAND
returns all items above a threshold without scoring the others. An item found this
way counts only if both its question and its answer overlap the passage word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import text_arrays as ta

K1, B = 1.2, 0.75
#: Least BM25 score of a passage, as a share of the score that the item's own text has.
LEAST_SCORE = 0.5
#: Least share of the word runs of a question, and of an answer, that the passage must hold.
LEAST_OVERLAP = 0.5
#: Words per run when overlap is verified; a shorter question or answer is one run.
RUN = 5
#: Words per term of the index. Pairs of words are rare enough to pass over most passages unread.
TERM_WORDS = 2
#: Items per block of a posting list.
BLOCK = 16
#: Characters of benchmark text that one index may hold; a larger benchmark is searched in several passes.
INDEX_CHARS = 64 << 20
#: Highest scores, one per block of items and term, that one index may hold (128 MB).
INDEX_BOUNDS = 16 << 20

MATCHES = "doc_id bigint, item_id bigint, first_word bigint, score double, question_overlap double, answer_overlap double"
_NAMES = [c.split()[0] for c in MATCHES.split(", ")]
_SCHEMA = pa.schema(list(zip(_NAMES, [pa.int64()] * 3 + [pa.float64()] * 3)))


@dataclass
class Postings:
    items: np.ndarray
    scores: np.ndarray
    last: np.ndarray
    most: np.ndarray
    top: float


class Index:
    """BM25 postings of benchmark items, with scores divided by each item's own score."""

    def __init__(self, items: pa.Table):
        size = pc.binary_length(pc.binary_join_element_wise(
            *(pc.fill_null(items[c], "") for c in ("question", "answer")), ""))
        items = items.take(pc.sort_indices(size))  # items of like length share blocks, which makes their bounds tight
        self.ids = items["item_id"].to_pylist()
        question, answer = (ta.words(pc.utf8_lower(items[c].combine_chunks()), ta.ALPHANUMERIC) for c in ("question", "answer"))
        self.parts = [(ta.shingles(part, RUN), part.counts) for part in (question, answer)]
        terms_of = [ta.shingles(part, TERM_WORDS) for part in (question, answer)]
        n = len(self.ids)
        owner = np.concatenate([np.repeat(np.arange(n), t.counts) for t in terms_of])
        sizes = np.bincount(owner, minlength=n)
        #: Words of the longest item; a passage of twice as many, begun every so many, holds any item whole.
        self.stride = max(32, int((question.counts + answer.counts).max(initial=0)))
        terms, at = np.unique(np.concatenate([t.hashes for t in terms_of]), return_inverse=True)
        pairs, counts = np.unique(at.astype(np.int64) * n + owner, return_counts=True)
        term, item = pairs // n, pairs % n
        found_in = np.bincount(term, minlength=len(terms))
        idf = np.log1p((n - found_in + 0.5) / (found_in + 0.5))
        norm = K1 * (1 - B + B * sizes / max(1.0, sizes.sum() / max(1, n)))
        score = idf[term] * counts * (K1 + 1) / (counts + norm[item])
        score /= np.bincount(item, score, minlength=n)[item]
        self.terms, self.postings = terms, []
        bounds = np.searchsorted(term, np.arange(len(terms) + 1))
        for a, b in zip(bounds, bounds[1:]):
            starts = a + np.unique(item[a:b] // BLOCK, return_index=True)[1]
            self.postings.append(Postings(item[a:b], score[a:b], item[np.append(starts[1:], b) - 1],
                                          np.maximum.reduceat(score, starts), float(score[a:b].max())))
        self.bounds = np.zeros((-(-n // BLOCK), len(terms) + 1))
        np.maximum.at(self.bounds, (item // BLOCK, term), score)
        self._seen = np.zeros(1 << 20, dtype=bool)
        self._seen[terms & np.uint64((1 << 20) - 1)] = True

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's place in ``terms``, or their number for a word that no item has."""
        out = np.full(len(hashes), len(self.terms))
        maybe = np.flatnonzero(self._seen[hashes & np.uint64((1 << 20) - 1)])
        at = np.searchsorted(self.terms, hashes[maybe])
        at[at == len(self.terms)] = 0
        known = self.terms[at] == hashes[maybe]
        out[maybe[known]] = at[known]
        return out

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """All items that score ``least`` or more for a set of terms, by block-max WAND."""
        lists = [[0, self.postings[t]] for t in terms]
        found = []
        while True:
            lists = sorted((x for x in lists if x[0] < len(x[1].items)), key=lambda x: x[1].items[x[0]])
            total, pivot = 0.0, None
            for k, (_, p) in enumerate(lists):
                total += p.top
                if total >= least:
                    pivot = k
                    break
            if pivot is None:
                return found
            item = lists[pivot][1].items[lists[pivot][0]]
            while pivot + 1 < len(lists) and lists[pivot + 1][1].items[lists[pivot + 1][0]] == item:
                pivot += 1
            bound, skip_to = 0.0, len(self.ids)
            for _, p in lists[: pivot + 1]:
                block = int(np.searchsorted(p.last, item))
                if block < len(p.last):
                    bound += p.most[block]
                    skip_to = min(skip_to, int(p.last[block]) + 1)
            if pivot + 1 < len(lists):
                skip_to = min(skip_to, int(lists[pivot + 1][1].items[lists[pivot + 1][0]]))
            if bound >= least:
                score = 0.0
                for x in lists[: pivot + 1]:
                    x[0] = int(np.searchsorted(x[1].items, item))
                    if x[0] < len(x[1].items) and x[1].items[x[0]] == item:
                        score += x[1].scores[x[0]]
                        x[0] += 1
                if score >= least:
                    found.append((int(item), float(score)))
            else:
                for x in lists[: pivot + 1]:
                    x[0] = int(np.searchsorted(x[1].items, max(skip_to, int(item) + 1)))

    def overlaps(self, item: int, passage: np.ndarray) -> list[float]:
        """Shares of the item's question and of its answer that a passage holds word for word."""
        shares = []
        passage = ta.Words(passage, np.array([0, len(passage)]))
        for runs, sizes in self.parts:
            own = runs.hashes[runs.bounds[item]: runs.bounds[item + 1]]
            held = ta.shingles(passage, min(RUN, max(1, int(sizes[item])))).hashes
            shares.append(float(np.isin(own, held).mean()) if len(own) else 1.0)
        return shares

    def candidates(self, terms: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, first word and end of the passages that can reach the threshold in some block of items.

        Every text is cut into strides, and a passage is two neighbouring ones. The highest scores that a stride's
        words have in a block of items add up to a bound for it.
        """
        counts = np.diff(bounds)
        strides = -(-counts // self.stride)
        first = np.cumsum(strides) - strides
        known = np.flatnonzero(terms < len(self.terms))
        text = np.searchsorted(bounds, known, side="right") - 1
        stride = first[text] + (known - bounds[text]) // self.stride
        pairs = np.unique(stride * len(self.terms) + terms[known])
        stride, term = pairs // len(self.terms), pairs % len(self.terms)
        owner = np.repeat(np.arange(len(counts)), strides)
        with_next = np.append(owner[1:] == owner[:-1], False)
        reaches = np.zeros(len(owner), dtype=bool)
        for block in self.bounds:
            reach = np.bincount(stride, block[term], minlength=len(owner))
            reaches |= reach + np.where(with_next, np.append(reach[1:], 0.0), 0.0) >= LEAST_SCORE - 1e-9
        found = np.flatnonzero(reaches)
        start = bounds[owner[found]] + self.stride * (found - first[owner[found]])
        return owner[found], start, np.minimum(start + 2 * self.stride, bounds[owner[found] + 1])

    def matches(self, texts: pa.Array) -> list[tuple]:
        """(text number, item, first word, score, question overlap, answer overlap) per matching passage."""
        found = ta.words(pc.utf8_lower(texts), ta.ALPHANUMERIC)
        pairs = ta.shingles(found, TERM_WORDS)
        terms = self.term_numbers(pairs.hashes)
        rows = []
        for text, first, end in zip(*(x.tolist() for x in self.candidates(terms, pairs.bounds))):
            query = np.unique(terms[first:end])
            for item, score in self.search(query[query < len(self.terms)].tolist(), LEAST_SCORE):
                word = first - int(pairs.bounds[text])
                start = int(found.bounds[text]) + word
                shares = self.overlaps(item, found.hashes[start: start + end - first + TERM_WORDS - 1])
                if min(shares) >= LEAST_OVERLAP:
                    rows.append((text, self.ids[item], word, score, *shares))
        return rows


def question_and_answer(items: DataFrame) -> DataFrame:
    """Split items that are one text: the last sentence is the answer, all before it the question."""
    text = F.coalesce("text", F.lit(""))
    last = r"(?s)^(.*[.!?])\s+(\S.*)$"
    split = text.rlike(last)
    return items.select("item_id", F.when(split, F.regexp_extract(text, last, 1)).otherwise(text).alias("question"),
                        F.when(split, F.regexp_extract(text, last, 2)).otherwise("").alias("answer"))


def indexes(items: DataFrame) -> Iterator[Index]:
    """Indexes over all items, each small enough for a task: of about ``INDEX_CHARS`` characters and ``INDEX_BOUNDS`` bounds at most.

    Both the blocks and the terms of an index grow with its items, so the number of bounds falls with the square of the number of parts.
    """
    items = items.select("item_id", "question", "answer")
    text = F.concat_ws(" ", "question", "answer")
    count, chars, words = (n or 0 for n in items.agg(
        F.count("*"), F.sum(F.length(text)), F.sum(F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+")))).first())
    parts = 1 + int(max(chars / INDEX_CHARS, (count / BLOCK * words / INDEX_BOUNDS) ** 0.5))
    for part in range(parts):
        yield Index(items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow())


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items (item_id, question, answer) that documents contain: one row per document and item.

    Gives the place of the first matching passage, the highest score relative to the
    item's own, and the highest overlaps. Case and punctuation don't matter. Null and empty texts
    or items match nothing; repeated rows give what one gives; an empty benchmark or table gives no
    rows. Documents are only read, never shuffled: what is broadcast is an index of bounded size.
    """
    out = None
    for index in indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in ta.blocks(batches):
                if rows := shared.value.matches(batch.column("text")):
                    text, *columns = (list(c) for c in zip(*rows))
                    ids = batch.column("doc_id").take(pa.array(text)).to_pylist()
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(_NAMES, row)) for row in zip(ids, *columns)], schema=_SCHEMA)

        part = docs.select("doc_id", "text").mapInArrow(run, MATCHES)
        out = part if out is None else out.unionAll(part)
    return out.groupBy("doc_id", "item_id").agg(
        F.min("first_word").alias("first_word"), *(F.max(c).alias(c) for c in _NAMES[3:]))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    for index in indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in ta.blocks(batches):
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[row[0] for row in shared.value.matches(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
