"""The operators with production parameters over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    decontaminate,
    hilbert,
    license_rules,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality_cascade,
    token_alignment,
    url_templates,
)
from riskloom.session import stage

#: Hosts and paths with a fixed verdict.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

#: Weights that the sources of a mix take by turns, and the size of the mix against the corpus.
MIX_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names: the one of lower-case words unless told otherwise."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    items = decontaminate.question_and_answer(_table(spark, folder, "benchmark"))
    return decontaminate.find_items(_table(spark, folder, "documents"), items)


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in eight shards of equal row counts along a Hilbert curve over source, language and length."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        "source", "lang")
    return hilbert.hilbert_shards(docs, ["source", "lang", "size"], "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' tokens in training sequences, with a checksum of each piece's ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its lines that repeat or nearly repeat earlier lines."""
    return line_dedup.repeated_lines(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents grant, with the sentences that say so."""
    return license_rules.recognise(_table(spark, folder, "documents")).select("doc_id", "licenses", "sentences")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and the quality verdict of every document."""
    return quality_cascade.judge(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for every page's url, by rules and else by the text quality of the pages of its path template."""
    pages = _table(spark, folder, "pages")
    return url_templates.judge(pages, url_templates.quality_labels(pages), URL_RULES)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document."""
    docs = _table(spark, folder, "documents")
    taken = mixing.mix(docs, mixing.cycled_weights(docs, MIX_WEIGHTS), MIX_SHARE)
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def run_digest(found: DataFrame) -> DataFrame:
    """Per document, the number of its periodic runs, the longest one, and checksums of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.back")).alias("start"), "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece vocabulary match in every document."""
    docs = _table(spark, folder, "documents")
    aligned = token_alignment.align(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    found = token_alignment.agreement(stage(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "linked_a", "linked_b"), "aligned-tokens"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
