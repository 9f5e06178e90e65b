"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into tokens of whole bytes. Where a token of each ends at the same byte, the two are
linked and the text is cut, so that between two cuts lie the smallest groups of tokens that say the same
in both vocabularies. Two pointers per stretch of text, one for each tokenizer, move on in lockstep:
one array operation advances those of all stretches at once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import text_arrays as ta

#: Bytes of text that one pair of pointers passes over; longer texts get several pairs.
STRETCH = 1024
#: Links that are looked up at once; bounds a task's memory.
LINKS = 1 << 18

#: How the byte-level vocabulary parts a text before it joins bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, "
           "linked_a array<int>, linked_b array<int>")


class Tokens:
    """Bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self._data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self._start = np.cumsum(self.sizes) - self.sizes

    def joined(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for, end to end."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self._data[np.repeat(self._start[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


class ByteLevel:
    """Byte-level pair encoding from a JSON vocabulary file, with special tokens as plain text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        # Printable bytes stand for themselves in the file, all others for characters from 256 on.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        other = [b for b in range(256) if b not in set(plain)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        special = {t["id"] for t in saved["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): n for token, n in saved["model"]["vocab"].items() if n not in special}
        self._encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, n in ranks.items():
            tokens[n] = token
        self.tokens = Tokens(tokens)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text, with a space put before it."""
        return [np.array(self._encoding.encode_ordinary(" " + t) if t else [], np.int32) for t in texts]


class Pieces:
    """Sentence pieces from a model file, which puts a space before each text itself."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = Tokens([
            bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, self._model.id_to_piece(i)) for i in range(self._model.get_piece_size()))])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text, with a space put before it."""
        return [np.array(self._model.encode(t), np.int32) for t in texts]


_LOADED: dict[str, ByteLevel | Pieces] = {}


def load(path: str) -> ByteLevel | Pieces:
    """This process's tokenizer for a vocabulary file."""
    if path not in _LOADED:
        _LOADED[path] = ByteLevel(path) if path.endswith(".json") else Pieces(path)
    return _LOADED[path]


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens of A and of B that end together, in order.

    Every stretch of text has a pointer to its current token of A and one to that of B. In each step
    the pointer whose token ends first moves on; where both end together, a link is emitted and both do.
    Stretches that are done leave the arrays.
    """
    edges = np.append(np.arange(0, ends_a[-1], stretch), ends_a[-1]) if len(ends_a) else np.zeros(1, np.int64)
    a, b = np.searchsorted(ends_a, edges, side="right"), np.searchsorted(ends_b, edges, side="right")
    a, last_a, b, last_b = a[:-1], a[1:], b[:-1], b[1:]
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(a):
        going = (a < last_a) & (b < last_b)
        if not going.all():
            a, last_a, b, last_b = a[going], last_a[going], b[going], last_b[going]
        left, right = ends_a[a], ends_b[b]
        together = left == right
        found_a.append(a[together])
        found_b.append(b[together])
        a, b = a + (left <= right), b + (right <= left)
    return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))


def _written(numbers: Tokens, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Groups as text, ``a1,a2|b1;a3|b2,b3``, for texts that hold the groups between ``bounds``.

    ``numbers`` has every id as text, with one character behind it.
    """
    groups = len(cuts_a)
    size_a, size_b = np.diff(cuts_a, prepend=-1), np.diff(cuts_b, prepend=-1)
    of_a, of_b = np.repeat(np.arange(groups), size_a), np.repeat(np.arange(groups), size_b)
    place_a = np.arange(len(a)) + (cuts_b + 1 - size_b)[of_a]
    place_b = np.arange(len(b)) + (cuts_a + 1)[of_b]
    ids, mark = np.empty(len(a) + len(b), np.int32), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = a, b
    mark[place_a[cuts_a]], mark[place_b[cuts_b]] = ord("|"), ord(";")
    ends = np.cumsum(numbers.sizes[ids])
    out = np.frombuffer(numbers.joined(ids), np.uint8).copy()
    out[ends - 1] = mark
    stops = np.append(0, ends)[np.append(0, place_b[cuts_b] + 1)[bounds]]
    data = out.tobytes()
    return pa.array([data[x: max(x, y - 1)].decode() for x, y in zip(stops[:-1].tolist(), stops[1:].tolist())], pa.string())


def align(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Tokens of every text by two vocabulary files, cut into the smallest groups that cover the same bytes.

    A ``.json`` file is a byte-level vocabulary, any other a sentence-piece model. Returns doc_id, the numbers
    of tokens (n_a, n_b) and of groups, the groups as text (``a1,a2|b1;a3|b2,b3``) and the ids of the linked
    tokens, which end together. Texts are encoded with a space before them. A text that is null or empty, or
    whose tokens stand for other bytes than its own, has no tokens. Repeated rows are treated
    alike, other columns are ignored, and an empty table gives no rows. Nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = Tokens([b"%d," % i for i in range(max(len(load(path).tokens.sizes) for path in (a, b)))])
        for batch in ta.blocks(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            want = [b" " + t.encode() if t else b"" for t in texts]
            ids, ends, counts = [], [], []
            right = np.array([bool(t) for t in texts])
            encoded = [(load(path).tokens, load(path).encode(texts)) for path in (a, b)]
            for tokens, found in encoded:
                flat = np.concatenate(found)
                sizes = np.array([len(f) for f in found], np.int64)
                data, stops = tokens.joined(flat), np.append(0, np.cumsum(tokens.sizes[flat]))[np.append(0, np.cumsum(sizes))]
                right &= [data[x:y] == w for x, y, w in zip(stops[:-1].tolist(), stops[1:].tolist(), want)]
                ids.append(flat)
                counts.append(sizes)
            for k, (tokens, _) in enumerate(encoded):
                ids[k] = ids[k][np.repeat(right, counts[k])]
                counts[k] = np.where(right, counts[k], 0)
                ends.append(np.cumsum(tokens.sizes[ids[k]]))
            cuts = common_ends(*ends)
            bounds = np.searchsorted(cuts[0], np.append(0, np.cumsum(counts[0])))
            offsets = pa.array(bounds.astype(np.int32))
            linked = [pa.ListArray.from_arrays(offsets, pa.array(i[c])) for i, c in zip(ids, cuts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, counts), pa.array(np.diff(bounds)), _written(numbers, *ids, *cuts, bounds), *linked],
                names=[c.split()[0] for c in ALIGNED.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links hold each pair of ids (a, b), over all texts."""
    link = F.explode(F.arrays_zip("linked_a", "linked_b")).alias("link")
    return aligned.select(link).groupBy(F.col("link.linked_a").alias("a"), F.col("link.linked_b").alias("b")).count()


def agreement(aligned: DataFrame) -> DataFrame:
    """Add to aligned texts how usual their links are, and drop the ids of the links.

    ``n_best`` counts the links that hold their B id's most frequent partner over all texts, ties included, and
    ``count_sum`` adds up the counts of all links' pairs. ``aligned`` is read twice, so it should be a written table.

    The table of pairs is broadcast. Its size is bounded by the vocabularies, however many texts there are: of two tokens
    that end together, one is the end of the other, so each token has at most as many partners as bytes.
    """
    pairs = link_counts(aligned).toArrow()
    a, b, count = (pairs[c].to_numpy().astype(np.int64) for c in ("a", "b", "count"))
    key = a << 32 | b
    most = np.zeros(b.max(initial=-1) + 1, np.int64)
    np.maximum.at(most, b, count)
    order = np.argsort(key)
    shared = aligned.sparkSession.sparkContext.broadcast((key[order], count[order], (count == most[b])[order]))
    kept = [f for f in aligned.schema.fields if f.name not in ("linked_a", "linked_b")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = shared.value
        for batch in (part for whole in batches for part in ta.pieces(
                whole, whole.column("linked_a").value_lengths().to_numpy(zero_copy_only=False), LINKS)):
            links = [batch.column(c) for c in ("linked_a", "linked_b")]
            left, right = (x.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for x in links)
            at = np.searchsorted(keys, left << 32 | right)
            ends = np.append(0, np.cumsum(links[0].value_lengths().to_numpy(zero_copy_only=False)))
            sums = [np.diff(np.append(0, np.cumsum(x[at]))[ends]) for x in (best.astype(np.int64), counts)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *map(pa.array, sums)],
                                             names=[*(f.name for f in kept), "n_best", "count_sum"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return aligned.mapInArrow(run, f"{schema}, n_best bigint, count_sum bigint")
