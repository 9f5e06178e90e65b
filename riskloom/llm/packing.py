"""Pack tokenised documents into fixed-length training sequences of balanced attention cost."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from riskloom.llm import text_arrays as ta

#: Sequence length in tokens.
CAPACITY = 4096
#: Relative cost of a document's token pairs against its tokens: attention grows with the
#: square of a document's length, all other layers with the length.
PAIR_COST = 1 / 8192
#: Tokens that are packed together; bounds a task's memory.
BLOCK_TOKENS = 2 << 20
#: Bytes of text that are encoded at a time. Where they end can decide which sequence a document goes to.
ENCODED_BYTES = 1 << 20
#: Words after which a Python worker forgets those that it hasn't met since the last time. It holds twice as many at most,
#: apart from those of one step, at about 250 bytes each.
KNOWN_WORDS = 300_000

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"

#: Stands between words that are encoded together. The tokenizer makes each digit a token of its own.
_MARK = "7"


#: Punctuation that the tokenizer always parts from letters before it.
_PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordEncoder:
    """Token ids of texts, looked up word by word.

    The vocabulary drops white space and never joins across it, so a text's
    ids are those of its space-separated words. Each word is encoded once. Latin words are
    looked up in lower case, which the vocabulary uses throughout, and apart from punctuation behind them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        (self._mark,) = self._tokenizer.encode(_MARK, add_special_tokens=False).ids
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[n for token, n in vocabulary.items() if token.endswith("</w>")]] = True
        self._known: dict[str, bytes] = {"": b""}
        self._older: dict[str, bytes] = {}

    def _encode_joined(self, words: list[str], between: str, ends: Callable[[np.ndarray], np.ndarray], skip: int) -> None:
        """Encode words in long texts. ends: tells the last id of each word, or the mark after it, which skip leaves out."""
        lots = [words[i: i + 512] for i in range(0, len(words), 512)]
        texts = [between.join(lot) + between for lot in lots]
        for lot, found in zip(lots, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            data, start = ids.tobytes(), 0
            for word, end in zip(lot, np.flatnonzero(ends(ids)).tolist(), strict=True):
                self._known[word] = data[4 * start: 4 * (end + 1 - skip)]
                start = end + 1

    def _learn(self, new: list[str]) -> None:
        stems, other = [], set()
        for word in new:
            stem = word.rstrip(_PUNCTUATION)
            lower = stem.lower()
            if lower.isalpha() and max(stem) < "\u0250":
                stems.append(lower)
                other.add(word[len(stem):])
            else:
                stems.append(None)
                other.add(word)
        other -= self._known.keys()
        alone = [w for w in other if _MARK in w]
        for word, found in zip(alone, self._tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            self._known[word] = np.array(found.ids, "<u4").tobytes()
        self._encode_joined([w for w in other if _MARK not in w], f" {_MARK} ", lambda ids: ids == self._mark, 1)
        plain = {w for w in stems if w and w not in self._known}
        self._encode_joined(list(plain), " ", lambda ids: self._ends_word[ids], 0)
        for word, stem in zip(new, stems):
            if stem:
                self._known[word] = self._known[stem] + self._known[word[len(stem):]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and each text's bounds among them; null counts as empty."""
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\n", " ")
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        used = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > KNOWN_WORDS:
            self._known, self._older = {"": b""}, self._known
        found = list(map(self._known.get, used))
        missed = [i for i, ids in enumerate(found) if ids is None]
        self._known |= {used[i]: self._older[used[i]] for i in missed if used[i] in self._older}
        self._learn([used[i] for i in missed if used[i] not in self._known])
        for i in missed:
            found[i] = self._known[used[i]]
        ids = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        at = words.indices.to_numpy()
        each = sizes[at]
        ends = np.concatenate([[0], np.cumsum(each)])
        places = np.repeat((np.cumsum(sizes) - sizes)[at] - ends[:-1], each) + np.arange(ends[-1])
        last = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        return ids[places], ends[np.concatenate([[0], last]).astype(np.int64)]


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This process's encoder for a vocabulary file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def balance(lengths: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Assign documents to sequences: (document, start, length, sequence, offset) per piece.

    The sequences hold exactly all tokens: as many full ones as there are, and for the
    rest shorter ones whose lengths are powers of two. In descending order of cost, each
    document goes whole to the sequence of lowest cost that has room for it.
    What fits nowhere whole is cut over the largest gaps. Documents beyond the
    capacity first give full sequences of their own.
    """
    pieces, rest = [], []
    sequence = 0
    for document, length in enumerate(lengths.tolist()):
        start = 0
        while length - start >= capacity:
            pieces.append((document, start, capacity, sequence, 0))
            start, sequence = start + capacity, sequence + 1
        if start < length:
            rest.append((length - start, document, start))
    total = sum(r[0] for r in rest)
    tail = total % capacity
    room = np.array([capacity] * (total // capacity) + [1 << b for b in range(tail.bit_length() - 1, -1, -1) if tail >> b & 1])
    size, cost = room.copy(), np.zeros(len(room))
    rest.sort(key=lambda r: (-r[0], r[1]))

    def put(k: int, document: int, start: int, length: int) -> None:
        pieces.append((document, start, length, sequence + k, int(size[k] - room[k])))
        room[k] -= length
        cost[k] += length + PAIR_COST * length * length

    left = []
    for length, document, start in rest:
        k = int(np.argmin(np.where(room >= length, cost, np.inf)))
        if room[k] >= length:
            put(k, document, start, length)
        else:
            left.append((length, document, start))
    for length, document, start in left:
        while length:
            k = int(np.argmax(room))
            part = min(length, int(room[k]))
            put(k, document, start, part)
            start, length = start + part, length - part
    return pieces


def pack(docs: DataFrame, vocabulary: str, end_id: int = 2) -> DataFrame:
    """Tokenise documents and pack their ids into sequences of ``CAPACITY`` tokens.

    Returns one row per piece of a document: its place in the document and in the
    sequence, and its ``ids`` (little-endian 32-bit). Every document ends with ``end_id``;
    a null or empty text is that id alone. Repeated rows are packed as often as they
    occur. An empty table gives no rows, and other columns are ignored.

    Each task packs blocks of about ``BLOCK_TOKENS`` tokens of the rows that it reads, so
    nothing is shuffled and memory stays bounded. All sequences are full or a power of two
    long, so none needs padding.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        last = np.array([end_id], "<u4").tobytes()
        base = TaskContext.get().partitionId() << 33
        ids, texts, tokens = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal base
            lengths = np.array([len(t) // 4 for t in texts], dtype=np.int64)
            pieces = balance(lengths)
            pieces.sort(key=lambda p: (p[3], p[4]))
            for i in range(0, len(pieces), 4096):
                part = pieces[i: i + 4096]
                document, start, length, sequence, offset = (np.array(x, dtype=np.int64) for x in zip(*part))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[d] for d in document.tolist()], pa.int64()), pa.array(start), pa.array(length),
                     pa.array(lengths[document]), pa.array(base + sequence), pa.array(offset),
                     pa.array([texts[d][4 * s: 4 * (s + n)] for d, s, n, _, _ in part], pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            base += max((p[3] for p in pieces), default=-1) + 1

        for rows in ta.blocks(batches, limit=ENCODED_BYTES):
            found, bounds = encode(rows.column("text"))
            data, bounds = found.tobytes(), (4 * bounds).tolist()
            ids += rows.column("doc_id").to_pylist()
            texts += [data[a:b] + last for a, b in zip(bounds, bounds[1:])]
            tokens += len(found) + rows.num_rows
            if tokens >= BLOCK_TOKENS:
                yield from packed()
                ids, texts, tokens = [], [], 0
        if texts:
            yield from packed()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
