"""Near-duplicate documents by DartMinHash signatures, banded joins and exact similarity.

A document is the weighted set of its five-word shingles, weighted by their counts.
Darts fly at each shingle's region (its hash says when they arrive and which of ``COORDINATES`` they
hit) and the earliest dart per coordinate makes up the signature. Two documents agree
in a coordinate with the probability of their weighted Jaccard similarity. Only as
many darts are thrown as the signature needs, however many shingles a document has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import text_arrays as ta
from riskloom.llm.components import components
from riskloom.session import stage

#: Bands of rows: a pair of similarity 0.8 shares a band with a probability above 0.9999.
BANDS, ROWS = 25, 5
COORDINATES = BANDS * ROWS
SIMILARITY = 0.8
#: Documents sharing a band that are paired directly; larger groups are first linked to one member.
SMALL_GROUP = 24

#: Differing sample bits beyond which a pair isn't compared. A pair of similarity 0.8 differs in 12.5 of them on
#: average and in more than 30 with a probability of about one in a million.
MOST_BITS = 30

#: Texts of a large group that are compared at a time with as many others, fewer if they are longer than ``BLOCK_TEXT`` bytes.
BLOCK, BLOCK_TEXT = 512, 16 << 10
#: Shingles whose occurrences are multiplied at a time.
COLUMNS = 2048

_STEP = np.uint64(0xD1342543DE82EF95)


def _numbered(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Tell a document's repeats of a shingle apart: the n-th one gets the same new hash in every document."""
    order = np.lexsort((values, owner))
    v, o = values[order], owner[order]
    new = np.ones(len(v), dtype=bool)
    new[1:] = (v[1:] != v[:-1]) | (o[1:] != o[:-1])
    start = np.flatnonzero(new)
    repeat = np.arange(len(v)) - np.repeat(start, np.diff(np.append(start, len(v))))
    out = np.empty_like(values)
    out[order] = np.where(repeat, ta.mix(v + repeat.astype(np.uint64) * _STEP), v)
    return out


def signatures(found: ta.Words) -> np.ndarray:
    """Earliest dart per document and coordinate; all ones for a document without shingles.

    Each unit of a shingle's weight receives darts at exponential intervals. A dart's
    hash gives the interval, its coordinate and its name. Darts are thrown up to a time by which
    a document's coordinates are all hit in most cases, and further where one is still empty.
    """
    counts = found.counts
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(len(counts) * COORDINATES, none, dtype=np.uint64)
    every_owner = np.repeat(np.arange(len(counts)), counts)
    every = _numbered(found.hashes, every_owner)
    limit = (math.log(COORDINATES) + 3) / np.maximum(counts, 1)
    open_ = counts > 0
    while open_.any():
        chosen = open_[every_owner]
        state, owner = every[chosen], every_owner[chosen]
        time, most = np.zeros(len(state)), limit[owner]
        while len(state):
            state = state + _STEP
            dart = ta.mix(state)
            time = time - np.log(((dart >> np.uint64(24)).astype(np.float64) + 1) / (1 << 40)) / COORDINATES
            hit = time < most
            state, owner, time, most, dart = state[hit], owner[hit], time[hit], most[hit], dart[hit]
            coordinate = ((dart & np.uint64(0xFFFFFF)) % np.uint64(COORDINATES)).astype(np.int64)
            arrived = time.astype(np.float32).view(np.uint32).astype(np.uint64)
            np.minimum.at(out, owner * COORDINATES + coordinate, (arrived << np.uint64(32)) | (ta.mix(dart) >> np.uint64(32)))
        open_ &= (out.reshape(-1, COORDINATES) == none).any(axis=1)
        limit = limit * 2
    return out.reshape(-1, COORDINATES)


def bands(signature: np.ndarray) -> np.ndarray:
    """One hash per document and band."""
    parts = signature.reshape(-1, BANDS, ROWS)
    total = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP, (len(parts), 1))
    for k in range(ROWS):
        total = ta.mix(total + parts[:, :, k])
    return total


def sample_bits(signature: np.ndarray) -> np.ndarray:
    """One bit of every coordinate, in two 64-bit numbers per document."""
    bits = np.zeros((len(signature), 128), dtype=np.uint8)
    bits[:, :COORDINATES] = signature & np.uint64(1)
    return np.packbits(bits, axis=1).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ta.blocks(batches):
        found = ta.shingles(ta.words(batch.column("text")))
        signature = signatures(found)
        values, bits = pa.array(bands(signature).view(np.int64).ravel()), sample_bits(signature)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS), values)
        none = pa.array(found.counts == 0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("digest"), pc.if_else(none, None, lists),
             pa.array(bits[:, 0]), pa.array(bits[:, 1])], names=["doc_id", "digest", "bands", "bits", "more_bits"])


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the lesser counts over the sum of the greater counts."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(at[: len(a)], minlength=len(values)), np.bincount(at[len(a):], minlength=len(values))
    return float(np.minimum(x, y).sum() / max(1, np.maximum(x, y).sum()))


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ta.blocks(batches, "left_text"):
        left, right = (ta.shingles(ta.words(batch.column(c))) for c in ("left_text", "right_text"))
        similar = [weighted_jaccard(left.hashes[a:b], right.hashes[c:d]) >= SIMILARITY for a, b, c, d in zip(
            left.bounds, left.bounds[1:], right.bounds, right.bounds[1:])]
        yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Of pairs of representatives (a, b), those whose texts are similar enough."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("left_text"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("right_text"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left_text", "right_text").mapInArrow(
        _verify, "a bigint, b bigint")


def _alike(left: DataFrame, right: DataFrame, either: bool = False) -> DataFrame:
    """Pairs (a, b), a < b, of members of a band that have no common label and whose sample bits allow that they are similar.

    either: the smaller of a pair may be on the right as well.
    """
    l, r = left.alias("left"), right.alias("right")
    differ = sum(F.bit_count(F.col(f"left.{c}").bitwiseXOR(F.col(f"right.{c}"))) for c in ("bits", "more_bits"))
    order = F.col("left.node") != F.col("right.node") if either else F.col("left.node") < F.col("right.node")
    if "label" in left.columns:
        order &= F.col("left.label") != F.col("right.label")
    return l.join(r, (F.col("left.band") == F.col("right.band")) & order & (differ <= MOST_BITS)).select(
        F.least("left.node", "right.node").alias("a"), F.greatest("left.node", "right.node").alias("b"))


def _apart(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """Members, with their labels, of the groups whose members have more than one label."""
    labelled = stage(groups.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")), "large-groups")
    apart = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    return labelled.join(apart.select("band"), "band", "left_semi")


def _compare_blocks(table: pa.Table) -> pa.Table:
    """Similar pairs of different labels between the left and the right rows of a table of texts.

    Shingles that both sides have are columns of two 0/1 matrices, whose product counts what each pair has in common.
    """
    found = ta.shingles(ta.words(table["text"].combine_chunks()))
    owner = np.repeat(np.arange(table.num_rows), found.counts)
    values, column = np.unique(_numbered(found.hashes, owner), return_inverse=True)
    on_left = table["on_left"].to_numpy()
    place = np.where(on_left, np.cumsum(on_left), np.cumsum(~on_left)) - 1
    left, right = np.flatnonzero(on_left), np.flatnonzero(~on_left)
    shared = np.bincount(column[on_left[owner]], minlength=len(values)).astype(bool)
    shared &= np.bincount(column[~on_left[owner]], minlength=len(values)).astype(bool)
    kept = shared[column]
    column, owner = (np.cumsum(shared) - 1)[column[kept]], owner[kept]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        here = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        rows, at = owner[here], column[here] - first
        sides = []
        for side, size in ((on_left[rows], len(left)), (~on_left[rows], len(right))):
            matrix = np.zeros((size, COLUMNS), dtype=np.float32)
            matrix[place[rows[side]], at[side]] = 1
            sides.append(matrix)
        common += sides[0] @ sides[1].T
    sizes, node, label = found.counts, table["node"].to_numpy(), table["label"].to_numpy()
    together = sizes[left][:, None] + sizes[right][None, :] - common.astype(np.float64)
    similar = (common >= SIMILARITY * together) & (common > 0) & (label[left][:, None] != label[right][None, :])
    i, j = np.nonzero(similar)
    a, b = node[left[i]], node[right[j]]
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _between_classes(members: DataFrame, texts: DataFrame) -> DataFrame:
    """All links (a, b) between members of one band that have different labels.

    The members outside a band's largest class are compared with all of its members. Both are cut into blocks of
    bounded size, and each pair of blocks is one small task, so no group is ever in one place and only links are written.
    """
    size = 1 + F.col("size") / BLOCK_TEXT
    classes = members.join(texts.select("node", "size"), "node").groupBy("band", "label").agg(F.count("*").alias("n"), F.sum(size).alias("size"))
    groups = classes.groupBy("band").agg(F.max(F.struct("n", "label", "size")).alias("main"), F.sum("size").alias("size")).select(
        "band", F.col("main.label").alias("main"), F.ceil(F.col("size") / BLOCK).alias("columns"),
        F.greatest(F.ceil((F.col("size") - F.col("main.size")) / BLOCK), F.lit(1)).alias("rows"))
    placed = members.join(stage(groups, "group-sizes"), "band")
    block, all_of = (lambda n: F.pmod(F.xxhash64("node"), n)), (lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)))
    left = placed.where("label != main").select("band", "node", "label", F.lit(True).alias("on_left"), block("rows").alias("row"), all_of("columns").alias("column"))
    right = placed.select("band", "node", "label", F.lit(False).alias("on_left"), all_of("rows").alias("row"), block("columns").alias("column"))
    return left.unionAll(right).join(texts.select("node", "text"), "node").groupBy("band", "row", "column").applyInArrow(
        _compare_blocks, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal or have a weighted Jaccard similarity of 0.8 or more.

    Returns doc_id and class_id for every row: the smallest doc_id of the connected group,
    which is the document's own if it has no duplicate. A null text counts as an
    empty one; empty texts are copies of each other; texts of white space alone are grouped only
    with equal ones. Fewer than five words make one shingle. Rows that share a doc_id are one
    document. Other columns are ignored, and an empty table gives no rows.

    Equal texts are first reduced to one representative. Representatives that share a band
    are candidates. Up to ``SMALL_GROUP`` of them are all paired; in a larger group each member is
    paired with the first one. If that leaves a group in several classes, its members are paired with the one
    that has the most links, which is the text that the others were copied from. What is still outside a
    group's largest class is compared with the whole group, block by block. So large groups of copies cost a few
    comparisons a member, and no link between different texts is lost.
    """
    text = F.coalesce("text", F.lit(""))
    hashed = docs.select("doc_id", text.alias("text"), F.unhex(F.md5(text)).alias("digest"))
    sketch = stage(hashed.mapInArrow(_sketch, "doc_id bigint, digest binary, bands array<bigint>, bits bigint, more_bits bigint"), "sketches")
    nodes = stage(sketch.groupBy("digest").agg(F.min("doc_id").alias("node")), "representatives")
    keyed = (sketch.join(nodes.withColumnRenamed("node", "doc_id"), ["digest", "doc_id"], "left_semi")
             .select(F.col("doc_id").alias("node"), "bits", "more_bits", F.explode("bands").alias("band")))
    groups = keyed.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("members")).where("members > 1")
    shared = stage(keyed.join(groups, "band"), "bands")

    small = shared.where(F.col("members") <= SMALL_GROUP)
    pairs = _alike(small, small)
    stars = shared.where((F.col("members") > SMALL_GROUP) & (F.col("first") < F.col("node"))).select(
        F.col("first").alias("a"), F.col("node").alias("b"))
    pairs = stage(pairs.unionAll(stars).distinct(), "pairs")
    involved = stage(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "candidates")
    texts = stage(docs.select(F.col("doc_id").alias("node"), text.alias("text"), F.octet_length(text).alias("size")).join(involved, "node", "left_semi"), "texts")
    links = stage(_similar(pairs, texts), "links")
    labels = components(links)

    large = shared.where(F.col("members") > SMALL_GROUP).select("band", "node", "bits", "more_bits")
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    members = stage(_apart(large, labels), "groups-apart")
    hubs = members.join(degrees, "node", "left").groupBy("band").agg(
        F.max(F.struct(F.coalesce("count", F.lit(0)), -F.col("node"), "node", "bits", "more_bits", "label")).alias("hub")).select("band", "hub.*")
    tried = _alike(members, hubs, either=True).distinct().join(pairs, ["a", "b"], "left_anti")
    links = stage(links.unionAll(_similar(tried, texts)), "links")
    labels = components(links)
    members = stage(_apart(large, labels), "groups-apart")
    if not members.isEmpty():
        labels = components(links.unionAll(_between_classes(members, texts)))

    classes = nodes.join(labels, "node", "left").select("digest", F.coalesce("label", "node").alias("class_id"))
    return sketch.select("doc_id", "digest").join(classes, "digest").select("doc_id", "class_id")


def keep_first(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest doc_id, with all its columns.

    Rows are told apart by their place in the table. So of a row that was delivered twice one stays, and of two rows that
    share a doc_id only one whose text is a copy goes. Null texts count as empty ones, a null doc_id comes last, and an
    empty table gives no rows.
    """
    row = "_" * (1 + max(map(len, docs.columns)))  # longer than any other name
    numbered = stage(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    classes = near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text")).withColumnRenamed("doc_id", row)
    placed = stage(classes.join(numbered.select(row, "doc_id"), row), "classes")
    firsts = placed.groupBy("class_id").agg(
        F.count("*").alias("members"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row].alias("first")).where("members > 1")
    repeats = placed.join(firsts, "class_id").where(F.col(row) != F.col("first")).select(row)
    return numbered.join(repeats, row, "left_anti").drop(row)
