"""Reject low-quality documents by a cascade of rules, the cheapest rejections first.

Every rule is a native column expression over counts of a document's words. On a small sample
each rule's running time and share of rejected documents are measured; the cascade then
asks the rules in order of rejections per second, and the first rule that rejects a
document spares it the others. The order changes the running time, never the verdict.
"""

from __future__ import annotations

import time

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import bind
from riskloom.session import stage

SPACE = r"[\x20\x09-\x0D]+"
#: Documents whose rules are timed to find the cascade's order.
SAMPLE_ROWS = 500


def word_list(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of three words that occurs twice or more in the text."""

    def runs(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
                           lambda x, i: F.xxhash64(x, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
        repeats = bind(ordered, lambda s: F.filter(F.transform(s, lambda x, i: F.when(
            (x["run"] == F.get(s, i + 1)["run"]) | (x["run"] == F.get(s, i - 1)["run"]), x["at"])), lambda x: x.isNotNull()))
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(F.sort_array(repeats), start, lambda a, at: F.struct(
            (a["words"] + at + 3 - F.greatest(a["end"], at)).alias("words"), (at + 3).alias("end")))["words"]

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return bind(bind(hashes, runs), lambda r: F.when(
        F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r))).cast("bigint")


def measures(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = F.coalesce("text", F.lit(""))
    return (docs.withColumn("words", word_list(text))
            .withColumns({"n_words": F.size("words").cast("bigint"),
                          "word_chars": F.length(F.array_join("words", "")).cast("bigint"),
                          "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("bigint"),
                          "n_dup_lines": repeated_lines(text),
                          "n_repeat_words": repeated_words(F.col("words"))})
            .drop("words"))


def base_failed() -> Column:
    """Too short, or mostly repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rules() -> dict[str, Column]:
    """Conditions that reject a document, by name."""
    text = F.coalesce("text", F.lit(""))
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    capitals = F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
    return {
        "symbols": F.col("n_symbols") * 10 > F.col("n_words"),
        "word length": (F.col("word_chars") < 3 * F.col("n_words")) | (F.col("word_chars") > 12 * F.col("n_words")),
        "repeated lines": F.col("n_dup_lines") * 10 > 3 * F.size(F.split(text, "\n")),
        "capitals": capitals * 10 > 3 * letters,
        "few letters": letters * 10 < 6 * F.col("word_chars"),
        "exclamations": F.length(F.regexp_replace(text, "[^!]+", "")) * 5 > F.col("n_words"),
    }


def first_texts(docs: DataFrame, rows: int) -> DataFrame:
    """Some texts, read from as few partitions as hold ``rows`` of them."""
    texts = pa.table({"text": pa.array([r.text for r in docs.select("text").take(rows)], pa.string())})
    return docs.sparkSession.createDataFrame(texts)


def cascade_order(docs: DataFrame, conditions: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejected documents per second on a sample, the most first; ties by name."""
    sample = stage(measures(first_texts(docs, sample_rows)), "rule-sample")
    gains = {}
    for name, rejects in conditions.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        gains[name] = rejected / (time.perf_counter() - began)
    return sorted(conditions, key=lambda name: (-gains[name], name))


def judge(docs: DataFrame) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to documents; all their columns stay.

    Columns named like an added one are replaced. A null text counts as empty and fails for
    having too few words. Repeated rows are judged alike, and an empty table gives no rows. Each row is
    judged on its own, so nothing is shuffled.
    """
    measured = measures(docs)
    conditions = rules()
    rejected = F.lit(False)
    for name in cascade_order(docs, conditions):
        rejected = rejected | conditions[name]
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", ~(F.col("base_failed") | rejected))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with their own columns, whatever their names.

    Nulls, repeated rows and empty tables are treated as by ``judge``.
    """
    return judge(docs.select(F.struct("*").alias("_row"), "text")).where("kept").select("_row.*")
