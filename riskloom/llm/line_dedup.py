"""Find lines that repeat in a corpus, exactly or with one character edited.

A line within one edit of another keeps at least one of its two halves. So the halves of
every line go into an index by line length, position and content, and each line probes it with its own
halves, shifted by one where lengths differ. Lines that meet there are compared by a banded bit-parallel
edit distance. Where very many lines share a half, the other half is split again: three of four quarters must
then agree, and so on, so that crowded groups fall apart into ever more similar lines and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm import text_arrays as ta
from riskloom.session import stage

#: Shorter lines are only matched exactly, since one edit can make another word of them.
MIN_CHARS = 20
#: Edits that two lines may be apart; the index has one segment more.
EDITS = 1
#: Lines sharing a segment that are all compared; larger groups are split by finer segments.
SMALL_GROUP = 24
#: Size of the filter that finds the lines whose text is needed (8 MB).
FILTER_BITS = 1 << 26
#: Factor by which segments get finer.
FINER = 4
#: A document with this share of its text (in characters of lines) from one earlier document is a copy of it.
COPY_SHARE = 0.8


def within(a: str, b: str, limit: int) -> bool:
    """Whether the edit distance of two strings is ``limit`` at most.

    After equal ends are cut off, the band of 2 * limit + 1 diagonals around the main one lies in one
    integer, whose bits say for a number of edits which diagonals are reached in the current row.
    """
    start, most = 0, min(len(a), len(b))
    while start < most and a[start] == b[start]:
        start += 1
    end = 0
    while end < most - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start: len(a) - end], b[start: len(b) - end]
    if abs(len(a) - len(b)) > limit:
        return False
    width = 2 * limit + 1
    every = (1 << width) - 1
    # reached[e] has bit d if a[:i] turns into b[:i + d - limit] with e edits at most.
    reached = [(every >> (limit - e)) & (every << limit) & every for e in range(limit + 1)]
    for i, char in enumerate(a):
        same = 0
        for d in range(width):
            j = i + d - limit
            if 0 <= j < len(b) and b[j] == char:
                same |= 1 << d
        inside = sum(1 << d for d in range(width) if 0 <= i + 1 + d - limit <= len(b))
        now = []
        for e in range(limit + 1):
            row = reached[e] & same
            if e:
                row |= reached[e - 1] | reached[e - 1] >> 1 | now[e - 1] << 1
            now.append(row & inside)
        reached = now
        if not reached[limit]:
            return False
    return bool(reached[limit] >> (len(b) - len(a) + limit) & 1)


class Lines:
    """Lines of a column of texts as code points, with the text and line number of each; blank lines are left out."""

    def __init__(self, texts: pa.Array):
        texts = [t or "" for t in texts.to_pylist()]
        points = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        breaks = np.flatnonzero(points == 10)
        self.start = np.concatenate([[0], breaks + 1])
        self.end = np.concatenate([breaks, [len(points)]])
        counts = np.array([t.count("\n") + 1 for t in texts])
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.number = np.arange(len(self.text)) - np.repeat(np.cumsum(counts) - counts, counts)
        self._prefix = ta.prefix_hash(ta.mix(points.astype(np.uint64) + np.uint64(1)))
        visible = np.concatenate([[0], np.cumsum(points > 32)])
        keep = visible[self.end] > visible[self.start]
        self.start, self.end, self.text, self.number = (x[keep] for x in (self.start, self.end, self.text, self.number))
        self.hash = self.span(self.start, self.end)

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return ta.span_hash(self._prefix, start, end)

    def keys(self, segments: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(key, line hash, whether it probes) for every way to leave one of ``segments`` segments out.

        An entry of the index stands for a line's own length; a probe looks for lines shorter by one.
        """
        _, once = np.unique(self.hash, return_index=True)
        once = once[(self.end - self.start)[once] >= MIN_CHARS]
        start, size, line = self.start[once], (self.end - self.start)[once], self.hash[once]
        found = []
        for longer in (0, 1):
            length = size - longer
            for k in range(segments):
                left, right = start + length * k // segments, start + length * (k + 1) // segments + longer
                where = ta.mix((length * segments + k).astype(np.uint64) * np.uint64(2 * segments + 1))
                key = ta.mix(self.span(start, left) + ta.mix(self.span(right, start + size) + where))
                found.append((key, line, np.full(len(line), bool(longer))))
        return tuple(np.concatenate(x) for x in zip(*found))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ta.blocks(batches):
        lines = Lines(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [_signed(lines.hash), batch.column("doc_id").take(pa.array(lines.text)), pa.array(lines.number.astype(np.int32)),
             pa.array((lines.end - lines.start).astype(np.int32))],
            names=["line", "doc_id", "number", "size"])


def _keys(texts: DataFrame, segments: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.blocks(batches):
            key, line, probes = Lines(batch.column("text")).keys(segments)
            yield pa.RecordBatch.from_arrays([_signed(key), _signed(line), pa.array(probes)], names=["key", "line", "probes"])

    return texts.select("text").mapInArrow(run, "key bigint, line bigint, probes boolean")


def _filter(lines: DataFrame) -> np.ndarray:
    """A Bloom filter of line hashes: ``FILTER_BITS`` bits, however many lines there are."""
    bit = F.pmod("line", F.lit(FILTER_BITS))
    words = lines.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(bit, F.lit(64)).cast("int"))).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out


def _contents(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """The text of each of some lines. A filter keeps most others from being shuffled, and a join all."""
    shared = texts.sparkSession.sparkContext.broadcast(_filter(lines))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.blocks(batches):
            found = Lines(batch.column("text"))
            line, once = np.unique(found.hash, return_index=True)
            bit = (line.view(np.int64) % FILTER_BITS).astype(np.int64)
            once = once[shared.value[bit >> 6] >> (bit & 63) & 1 == 1]
            split: dict[int, list[str]] = {}
            content = []
            for t, n in zip(found.text[once].tolist(), found.number[once].tolist()):
                if t not in split:
                    split[t] = batch.column("text")[t].as_py().split("\n")
                content.append(split[t][n])
            yield pa.RecordBatch.from_arrays([_signed(found.hash[once]), pa.array(content, pa.string())], names=["line", "text"])

    return texts.select("text").mapInArrow(run, "line bigint, text string").join(lines, "line", "left_semi").dropDuplicates(["line"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [within(a, b, EDITS) for a, b in zip(batch.column("left_text").to_pylist(), batch.column("right_text").to_pylist())]
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def similar_lines(docs: DataFrame) -> DataFrame:
    """All pairs (a, b), a < b, of different lines (by hash) that are one edit apart."""
    crowded, contents, pairs = docs, None, None
    segments, longest = EDITS + 1, None
    same = Window.partitionBy("key")
    while longest != 0:
        keys = _keys(crowded, segments).repartition("key").distinct()
        shared = stage(keys.select("*", F.count("*").over(same).alias("members"), *(
            f("line").over(same).alias(n) for n, f in (("low", F.min), ("high", F.max))), F.min("probes").over(same).alias("only_probes")).where(
            "low < high AND NOT only_probes").select("key", "line", "probes", "members"), "shared-segments")
        if contents is None:
            contents = stage(_contents(docs, shared.select("line").distinct()), "lines")
        last = longest is not None and segments >= longest  # only one place is left where lines of a group differ
        small = shared if last else shared.where(F.col("members") <= SMALL_GROUP)
        left, right = small.where("NOT probes").select("key", F.col("line").alias("x")), small.select("key", F.col("line").alias("y"))
        met = stage(left.join(right, "key").where("x != y").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "line-pairs")
        pairs = met if pairs is None else pairs.unionAll(met)
        if last:
            break
        large = shared.where(F.col("members") > SMALL_GROUP).select("line").distinct()
        crowded = stage(contents.join(large, "line", "left_semi"), "crowded-lines")
        longest = crowded.agg(F.max(F.length("text"))).first()[0] or 0
        segments *= FINER
    texts = [contents.select(F.col("line").alias(n), F.col("text").alias(t)) for n, t in (("a", "left_text"), ("b", "right_text"))]
    return pairs.distinct().join(texts[0], "a").join(texts[1], "b").select("a", "b", "left_text", "right_text").mapInArrow(
        _verify, "a bigint, b bigint")


def _marked(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All lines by place, with the earliest place of an equal or similar line, and the links in both directions."""
    occurrences = stage(docs.select("doc_id", "text").mapInArrow(_occurrences, "line bigint, doc_id bigint, number int, size int"), "line-places")
    links = stage(similar_lines(docs), "line-links")
    place = F.struct("doc_id", "number")
    firsts = stage(occurrences.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("copies")), "first-lines")
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    similar = both.join(firsts.select(F.col("line").alias("b"), F.col("first").alias("other")), "b").groupBy(
        F.col("a").alias("line")).agg(F.min("other").alias("other"), F.count("*").alias("links"))
    known = stage(firsts.join(similar, "line", "left").where("copies > 1 OR links > 0").select(
        "line", F.least("first", "other").alias("earliest"), F.coalesce("links", F.lit(0)).alias("links")), "repeated-lines")
    return occurrences.join(known, "line", "left").withColumn("repeat", F.coalesce(place > F.col("earliest"), F.lit(False))), both


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per document, the lines that equal an earlier line of the corpus or are, from ``MIN_CHARS`` characters on, one edit away from one.

    Returns doc_id, n_lines (without blank ones), n_links (pairs of one of its lines
    and another line text one edit away), n_repeats, repeats (their line numbers from 0) and class_id:
    the smallest doc_id that has one of its lines or a similar one, its own if there is none. Lines are in
    order of doc_id and line number, and rows that share a doc_id are one document. A null text has no
    lines, other columns are ignored, and an empty table gives no rows.
    """
    marked, _ = _marked(docs)
    per_document = marked.groupBy("doc_id").agg(
        F.count("*").alias("n_lines"), F.coalesce(F.sum("links"), F.lit(0)).alias("n_links"),
        F.count_if("repeat").alias("n_repeats"), F.collect_set(F.when(F.col("repeat"), F.col("number"))).alias("repeats"),
        F.min("earliest.doc_id").alias("class_id"))
    return docs.select("doc_id").distinct().join(per_document, "doc_id", "left").select(
        "doc_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_lines", "n_links", "n_repeats")),
        F.coalesce(F.array_sort("repeats"), F.array().cast("array<int>")).alias("repeats"),
        F.least(F.coalesce("class_id", "doc_id"), "doc_id").alias("class_id"))


def _without(texts: pd.Series, numbers: pd.Series) -> pd.Series:
    def kept(text: str | None, drop: np.ndarray | None) -> str | None:
        if text is None or drop is None:
            return text
        drop = set(drop.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in drop)

    return pd.Series([kept(t, n) for t, n in zip(texts, numbers)], dtype=object)


def _copies(marked: DataFrame, links: DataFrame) -> DataFrame:
    """doc_id of the documents that have ``COPY_SHARE`` of their text from one earlier document.

    Each document is compared with two that had its lines first: the latest of them, which is the original if all
    lines come from one document, and the one with the most of its text, in case some lines come from elsewhere.
    """
    source = F.col("earliest.doc_id").alias("source")
    shares = marked.where("repeat AND earliest.doc_id < doc_id").groupBy("doc_id", source).agg(F.sum("size").alias("size"))
    originals = shares.groupBy("doc_id").agg(F.array_distinct(F.array(F.max("source"), F.max(F.struct("size", "source"))["source"])).alias("sources"))
    sought = stage(marked.where("repeat").join(originals, "doc_id").select(
        "doc_id", F.explode("sources").alias("source"), "number", "size", "line"), "sought-lines")
    alike = sought.join(links.select(F.col("a").alias("line"), "b"), "line").select("doc_id", "source", "number", "size", F.col("b").alias("line"))
    there = marked.select(F.col("doc_id").alias("source"), "line")
    common = sought.unionByName(alike).join(there, ["source", "line"], "left_semi").select("doc_id", "source", "number", "size").distinct()
    common = common.groupBy("doc_id", "source").agg(F.sum("size").alias("common")).groupBy("doc_id").agg(F.max("common").alias("common"))
    sizes = marked.groupBy("doc_id").agg(F.sum("size").alias("size"))
    return common.join(sizes, "doc_id").where(F.col("common") >= COPY_SHARE * F.col("size")).select("doc_id")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without lines that repeat earlier ones; all rows and other columns stay.

    A document whose text as a whole comes from one earlier document is a copy and keeps its lines, so that it
    can be compared with its original. Lines taken from several documents go, however many they are.
    """
    marked, links = _marked(docs)
    marked = stage(marked, "marked-lines")
    repeats = marked.where("repeat").groupBy("doc_id").agg(F.collect_set("number").alias("_repeats"))
    repeats = stage(repeats.join(_copies(marked, links), "doc_id", "left_anti"), "dropped-lines")
    return docs.join(repeats, "doc_id", "left").withColumn("text", F.pandas_udf(_without, "string")("text", "_repeats")).select(*docs.columns)
