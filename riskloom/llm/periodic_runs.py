"""Find periodic runs: stretches of text that say the same phrase over and over, back to back.

The words of many texts are compressed by turns: equal neighbours become one symbol, then pairs of neighbours
do, until no symbol occurs twice. Equal stretches get equal symbols wherever they lie, so how far a text
goes on alike from two places is found by climbing these levels while symbols agree and descending where they
stop to. A run of period q holds two words q apart at some multiple of q, so asking for these places finds every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm import text_arrays as ta

#: Words of the shortest run that counts.
SHORTEST = 12
#: Pairs of places that are compared at once; bounds a task's memory.
PLACES = 1 << 19

RUNS = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


@dataclass
class Level:
    """One step of compression: the symbols before it, and which of them became one."""

    symbols: np.ndarray
    #: Number of the next level's symbol that each symbol is part of.
    parent: np.ndarray
    #: Place of the first part of each of the next level's symbols, and the end of the last.
    start: np.ndarray
    #: Whether pairs were joined, or else equal neighbours.
    pairs: bool

    def mirrored(self) -> Level:
        """The same step on the symbols in reverse order."""
        return Level(self.symbols[::-1], len(self.start) - 2 - self.parent[::-1], len(self.symbols) - self.start[::-1], self.pairs)


def compress(symbols: np.ndarray) -> list[Level]:
    """Join symbols until none occurs twice. The first and the last one must occur only once."""
    levels, step = [], 0
    while True:
        pairs = step % 2 == 1
        first = np.ones(len(symbols), dtype=bool)
        if pairs:
            # Each symbol is a left or a right one by a hash that changes with every step.
            left = ta.mix(symbols.astype(np.uint64) + np.uint64(step << 40)) & np.uint64(1) == 1
            first[1:] = ~left[:-1] | left[1:]
        else:
            first[1:] = symbols[1:] != symbols[:-1]
        step += 1
        start = np.append(np.flatnonzero(first), len(symbols))
        size = np.diff(start)
        second = np.where(size > 1, symbols[np.minimum(start[:-1] + 1, len(symbols) - 1)] + 1, 0) if pairs else size
        names, known = pd.factorize(symbols[start[:-1]] * (len(symbols) + 2) + second)
        if len(start) <= len(symbols) or step == 1:
            levels.append(Level(symbols, np.cumsum(first) - 1, start, pairs))
            symbols = names
        if len(known) == len(names):
            return [*levels, Level(symbols, np.arange(len(symbols)), np.arange(len(symbols) + 1), False)]


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of symbols that are equal from places a and b on, for many pairs of different places."""
    who, i, j = np.arange(len(a)), a, b
    differing = []
    for level in levels:
        same = level.symbols[i] == level.symbols[j]
        found = [(who[~same], i[~same], j[~same])]
        who, i, j = who[same], i[same], j[same]
        up, over = level.parent[i], level.parent[j]
        inside = (level.start[up] != i) | (level.start[over] != j)
        left, right = level.start[up + 1] - i, level.start[over + 1] - j
        uneven = inside & (left != right)  # rests of two blocks of one symbol: the longer one goes on where the other ends
        on = np.minimum(left, right)[uneven]
        found.append((who[uneven], i[uneven] + on, j[uneven] + on))
        differing.append([np.concatenate(x) for x in zip(*found)])
        who, i, j = (who[~uneven], (up + inside)[~uneven], (over + inside)[~uneven])
    who, i, j = (np.zeros(0, np.int64) for _ in range(3))
    for level, more in zip(reversed(levels), reversed(differing)):
        left, right = level.start[i], level.start[j]
        on = 1 if level.pairs else np.minimum(level.start[i + 1] - left, level.start[j + 1] - right)
        on = on * (level.symbols[left] == level.symbols[right])
        who, i, j = (np.concatenate(x) for x in zip((who, left + on, right + on), more))
    out = np.zeros(len(a), dtype=np.int64)
    out[who] = i - a[who]
    return out


def _grid(ends: np.ndarray, counts: np.ndarray, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to ask for. Texts lie in descending order of their word ``counts``, each up to its end."""
    period = np.arange(1, (counts[0] if len(counts) else 0) // 2 + 1)
    long_enough = np.searchsorted(-counts, -np.maximum(2 * period, shortest), side="right")
    step = np.maximum(period, shortest - period)
    each = np.where(long_enough > 0, (ends[long_enough - 1] - period) // step + 1, 0)
    total = np.concatenate([[0], np.cumsum(each)])
    at = 0
    while at < total[-1]:
        numbers = np.arange(at, min(at + PLACES, total[-1]))
        which = np.searchsorted(total, numbers, side="right") - 1
        yield (numbers - total[which]) * step[which], period[which]
        at += PLACES


def runs(words: np.ndarray, bounds: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs of texts that lie end to end, as rows (text, start in it, length, period) in this order.

    ``words`` are numbers from 0, equal for equal words. A run is at least ``shortest`` words and two periods long,
    can't be extended, and is listed with its smallest period.
    """
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    counts = counts[order]
    ends = np.cumsum(counts + 1)  # a mark that occurs nowhere else stands before the first text and after each one
    place = np.arange(len(words)) + np.repeat(bounds[order] - np.cumsum(counts) + counts, counts)
    symbols = np.empty(len(words) + len(counts) + 1, dtype=np.int64)
    marks = np.concatenate([[0], ends])
    between = np.ones(len(symbols), dtype=bool)
    between[marks] = False
    symbols[between] = words[place]
    symbols[marks] = np.arange(len(marks)) + (words.max(initial=-1) + 1)
    symbols = pd.factorize(symbols)[0]
    levels = compress(symbols)
    back = [level.mirrored() for level in levels]
    found = [np.zeros((0, 3), dtype=np.int64)]
    for at, period in _grid(ends, counts, shortest):
        alike = symbols[at] == symbols[at + period]
        at, period = at[alike], period[alike]
        before = agreement(back, len(symbols) - at, len(symbols) - at - period)
        length = before + period + agreement(levels, at, at + period)
        long = length >= np.maximum(2 * period, shortest)
        rows = np.stack([(at - before)[long], length[long], period[long]], axis=1)
        found.append(np.unique(rows, axis=0))
    rows = np.unique(np.concatenate(found), axis=0)
    if len(rows):  # equal stretches stand together, the smallest period first
        rows = rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))]
    text = np.searchsorted(marks, rows[:, 0]) - 1
    rows = np.column_stack([order[text], rows[:, 0] - marks[text] - 1, rows[:, 1:]])
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def collapsed(words: pa.Array, bounds: np.ndarray, found: np.ndarray) -> pa.Array:
    """Each text's words without the repeats of its runs, joined by single spaces."""
    text, start, length, period = found.T
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(depth, bounds[text] + start + period, 1)
    np.add.at(depth, bounds[text] + start + length, -1)
    kept = np.cumsum(depth)[:-1] == 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[bounds]
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets), words.filter(pa.array(kept))), pa.scalar(" ", pa.large_string()))


def find_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Periodic runs of the words of every text, and the text without their repeats.

    Returns doc_id, runs (start and length in words, smallest period; by start) and collapsed: the text's words
    joined by spaces, of each run only the first period. Words are parted by ASCII white space.
    A null or empty text has no runs and collapses to an empty one. Repeated rows are treated alike,
    other columns are ignored, and an empty table gives no rows.

    Each row is treated on its own, in blocks of about ``text_arrays.BLOCK_BYTES``, so nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.blocks(batches):
            words, bounds = ta.word_texts(batch.column("text"))
            found = runs(words.dictionary_encode().indices.to_numpy(), bounds, shortest)
            offsets = np.searchsorted(found[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32)
            rows = pa.StructArray.from_arrays([pa.array(c) for c in found.T[1:]], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), rows), collapsed(words, bounds, found).cast(pa.string())],
                names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(run, RUNS)
