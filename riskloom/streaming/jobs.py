"""Structured Streaming versions of the repayment, origination, band and scoring jobs.

Sources are Parquet folders (or files) read as streams with declared
schemas; every query runs with a checkpoint folder, so a stopped query
restarts where it left off.  Results are committed as numbered versions of a
table (see :class:`riskloom.sources.store.VersionedTable`): micro-batch ``b``
reads version ``b`` and commits version ``b + 1`` exactly once, so a batch
replayed after a failure neither loses nor double-counts rows, and readers
always see the last complete version.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.expressions import risk_band, risk_tier
from riskloom.operators.dedupe import nulls_last_struct
from riskloom.operators.joins import attach_repayments, loan_book_join, unique_activity, unique_borrowers
from riskloom.operators.master import apply_cleaning
from riskloom.operators.models import predict_default
from riskloom.operators.repayment import distinct_installments, finish_summary, merge_partials, repayment_partials, repayment_summary
from riskloom.session import stage
from riskloom.sources.schemas import INSTALLMENTS, LOAN_ACCOUNTS
from riskloom.sources.store import VersionedTable, is_file, publish

#: Versions of a table of counters after which all are merged into one.
MERGE_EVERY = 32


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files at ``path`` (a folder, or one file) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(writer, available_now: bool = True, timeout: float | None = None):
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination(timeout) if timeout else q.awaitTermination()
    return q


def current_partials(table: VersionedTable, n: int | None = None, merge: Callable[[DataFrame], DataFrame] = merge_partials) -> DataFrame | None:
    """The counters as of version ``n`` (the last by default); None before the first version.

    Merges the counters of all versions back to the last one that holds everything.
    """
    found = table.committed()
    paths = []
    for version in sorted((v for v in found if n is None or v <= n), reverse=True):
        paths.append(found[version])
        if not table.meta(version).get("part"):
            break
    return merge(table.spark.read.parquet(*paths)) if paths else None


def add_partials(table: VersionedTable, new: DataFrame, n: int, meta: dict | None = None,
                 merge: Callable[[DataFrame], DataFrame] = merge_partials) -> None:
    """Commit the counters of new records as version ``n``.

    The version holds only these, so a small delivery writes little. Every
    ``MERGE_EVERY``-th version holds all counters merged, which bounds what a reader opens.
    """
    part = n % MERGE_EVERY != 0
    old = None if part else current_partials(table, n - 1, merge)
    if old is not None:
        new = merge(old.select(*new.columns).unionByName(new))
    table.write(new, n, {**(meta or {}), "part": part})


def _add_new_records(table: VersionedTable, batch: DataFrame, n: int) -> DataFrame:
    """Commit the distinct records of a batch that no version before ``n`` holds as version ``n``, and return them.

    Copies share their due date, so only earlier files with due dates of the batch are read.
    """
    earlier = [path for version, path in table.committed().items() if version < n]
    new = distinct_installments(batch)
    if earlier and not table.path(n):
        first, last = batch.agg(F.min("due_date"), F.max("due_date")).first()
        new = batch.subtract(table.spark.read.schema(INSTALLMENTS).parquet(*earlier).where(
            F.col("due_date").isNull() | F.col("due_date").between(F.lit(first), F.lit(last))))
    return table.spark.read.schema(INSTALLMENTS).parquet(table.write(new, n))


def installment_dedupe_stream(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None,
                              available_now: bool = True) -> DataFrame:
    """Append each distinct installment record to the table ``out_dir/rows`` exactly once.

    A batch is compared with the records already in the table, so a copy arriving in a later batch is dropped too,
    and no record is kept anywhere else. A batch repeated after a stop finds its version committed.
    """
    table = VersionedTable(spark, os.path.join(out_dir, "rows"))
    writer = (read_stream(spark, source, INSTALLMENTS, files_per_batch).writeStream
              .foreachBatch(lambda batch, batch_id: _add_new_records(table, batch, batch_id + 1) and None)
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")))
    _run(writer, available_now)
    found = list(table.committed().values())
    return spark.read.schema(INSTALLMENTS).parquet(*found) if found else spark.createDataFrame([], INSTALLMENTS)


def repayment_summary_stream(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None,
                             available_now: bool = True) -> DataFrame:
    """Keep the per-loan repayment summary current as installment records stream in.

    New distinct records of each micro-batch are reduced to additive per-loan
    counters and committed beside the earlier ones; the summary adds them up.
    """
    records, table = (VersionedTable(spark, os.path.join(out_dir, name)) for name in ("records", "partials"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        if not table.path(batch_id + 1):
            add_partials(table, repayment_partials(_add_new_records(records, batch, batch_id + 1)), batch_id + 1)

    writer = (read_stream(spark, source, INSTALLMENTS, files_per_batch).writeStream.foreachBatch(merge)
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")))
    _run(writer, available_now)
    latest = current_partials(table)
    if latest is None:
        return repayment_summary(spark.createDataFrame([], INSTALLMENTS))
    return finish_summary(latest)


def _first_loan_rows(stream: DataFrame) -> DataFrame:
    """Streaming state of each loan_id's first row (ascending order of all columns, nulls last)."""
    others = [c for c in LOAN_ACCOUNTS.fieldNames() if c != "loan_id"]
    return stream.groupBy("loan_id").agg(F.min(nulls_last_struct(others)).alias("_first"))


def _expand_first(first: DataFrame, *more: str) -> DataFrame:
    others = [c for c in LOAN_ACCOUNTS.fieldNames() if c != "loan_id"]
    return first.select("loan_id", *more, *[F.col(f"_first.v{i}").alias(c) for i, c in enumerate(others)])


def _first_rows(rows: DataFrame) -> DataFrame:
    """The first of the rows kept for each loan."""
    return rows.groupBy("loan_id").agg(F.min("_first").alias("_first"))


def _first_row_changes(loans: VersionedTable, batch: DataFrame, n: int) -> DataFrame:
    """What batch ``n`` changes in the table of every loan's first row, as rows with a ``sign``.

    A new loan gives its row with sign 1. A row that sorts before the one a loan had gives the old
    row with sign -1 and itself with sign 1. All other rows, repeated ones too, give nothing. So sums over sign
    times a value are sums over one row per loan. The first rows that changed are committed as version ``n``.
    """
    changed = _first_loan_rows(batch)
    earlier = current_partials(loans, n - 1, _first_rows)
    if earlier is None:
        changed = changed.withColumn("_old", F.lit(None).cast(changed.schema["_first"].dataType))
    else:
        old = earlier.select(F.col("loan_id").alias("_id"), F.col("_first").alias("_old"))
        changed = changed.join(old, F.col("loan_id").eqNullSafe(F.col("_id")), "left").where("_old IS NULL OR _first < _old").drop("_id")
    changed = stage(changed, "changed-loans")
    add_partials(loans, changed.select("loan_id", "_first"), n, merge=_first_rows)
    signed = changed.select("loan_id", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), "_first"), F.struct(F.lit(-1).alias("sign"), F.col("_old").alias("_first")))).alias("r"))
    return _expand_first(signed.select("loan_id", "r.*").where("_first IS NOT NULL"), "sign")


def _signed_counts(rows: DataFrame, key: str) -> DataFrame:
    """Counters per ``key`` of signed loan rows; those of several batches add up."""
    def total(value):
        return F.coalesce(F.sum(F.col("sign") * value), F.lit(0))

    return rows.groupBy(key).agg(
        total(F.lit(1)).alias("loans"), total(F.col("loan_amount")).alias("amount"),
        total(F.col("loan_amount").isNotNull().cast("int")).alias("amounts"), total(F.col("is_default")).alias("defaults"),
        total(F.col("is_default").isNotNull().cast("int")).alias("flags"))


def _added(key: str) -> Callable[[DataFrame], DataFrame]:
    return lambda counts: counts.groupBy(key).agg(*(F.sum(c).alias(c) for c in ("loans", "amount", "amounts", "defaults", "flags")))


def _counting_stream(spark: SparkSession, source: str, out_dir: str, key: str, keyed: Callable[[DataFrame], DataFrame],
                     files_per_batch: int | None, available_now: bool) -> DataFrame:
    """Keep counters per ``key`` of every loan's first row. Each batch commits those of the keys that it changes."""
    loans, table = (VersionedTable(spark, os.path.join(out_dir, name)) for name in ("loans", "changes"))

    def write(batch: DataFrame, batch_id: int) -> None:
        if not table.path(batch_id + 1):
            changes = _first_row_changes(loans, batch, batch_id + 1)
            add_partials(table, _signed_counts(keyed(changes), key), batch_id + 1, merge=_added(key))

    writer = (read_stream(spark, source, LOAN_ACCOUNTS, files_per_batch).writeStream.foreachBatch(write)
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")))
    _run(writer, available_now)
    counts = current_partials(table, merge=_added(key))
    if counts is None:
        counts = _signed_counts(keyed(spark.createDataFrame([], LOAN_ACCOUNTS).withColumn("sign", F.lit(1))), key)
    return counts.where("loans > 0")


def origination_trends_stream(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None,
                              available_now: bool = True) -> DataFrame:
    """Monthly origination counts, amounts and default rate as loan records stream in.

    Each loan's first row is kept beside the result, so a re-delivered or
    refreshed record replaces nothing it should not and counts once. A batch
    writes only the months in which it changes something.
    """
    month = "origination_month"
    counts = _counting_stream(spark, source, out_dir, month, lambda loans: loans.withColumn(
        month, F.date_format("origination_date", "yyyy-MM")), files_per_batch, available_now)
    return counts.select(month, F.col("loans").alias("loans_originated"), F.when(F.col("amounts") > 0, F.col("amount")).alias("total_disbursed"),
                         F.try_divide("defaults", "flags").alias("default_rate"))


def default_rate_by_band_stream(spark: SparkSession, source: str, borrowers: DataFrame, out_dir: str,
                                files_per_batch: int | None = None, available_now: bool = True) -> DataFrame:
    """Default rate per credit risk band (stored score) as loans stream in, matched to static borrowers.

    The bands of all borrowers are saved beside the result when the stream first starts and hold for its whole
    life, so a loan leaves the band that it was counted in.
    """
    banded = unique_borrowers(borrowers).select("customer_id", risk_band(F.col("credit_score")).alias("risk_band")).where("risk_band IS NOT NULL")
    banded = publish(banded, os.path.join(out_dir, "borrower-bands"), os.path.join(out_dir, "_unfinished"))
    counts = _counting_stream(spark, source, out_dir, "risk_band", lambda loans: loans.join(banded, "customer_id"), files_per_batch, available_now)
    return counts.select("risk_band", "loans", "defaults", (F.col("defaults") / F.col("loans")).alias("default_rate"))


def _latest_scores(scores: DataFrame) -> DataFrame:
    """The score of each loan from the last batch that scored it."""
    others = [c for c in scores.columns if c not in ("loan_id", "batch")]
    latest = scores.groupBy("loan_id").agg(F.max_by(F.struct(*others), "batch").alias("_last"), F.max("batch").alias("batch"))
    return latest.select("loan_id", *(F.col(f"_last.{c}").alias(c) for c in others), "batch")


def loan_scoring_stream(spark: SparkSession, source: str, borrowers: DataFrame, activity: DataFrame,
                        installments: DataFrame, model, cleaning: dict[str, DataFrame], out_dir: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> DataFrame:
    """Score each streamed loan once with a saved model and its saved cleaning statistics.

    The loans of a micro-batch are joined to the static borrower, activity and repayment
    tables, cleaned with the saved fill values and caps, and scored with the first row they have so far. A batch
    writes only its own scores; a loan's last one counts. The static tables are reduced to one row per key
    when the stream first starts, and saved beside the scores for all later batches and restarts.
    """
    table = VersionedTable(spark, os.path.join(out_dir, "scores"))
    static = {"borrowers": unique_borrowers(borrowers), "activity": unique_activity(activity), "repayment": repayment_summary(installments)}
    b, a, summary = (publish(df, os.path.join(out_dir, name), os.path.join(out_dir, "_unfinished")) for name, df in static.items())

    def score(batch: DataFrame, batch_id: int) -> None:
        if table.path(batch_id + 1):
            return
        joined = attach_repayments(loan_book_join(_expand_first(batch), b, a), summary)
        scored = predict_default(model, apply_cleaning(joined, cleaning), ["loan_id", "customer_id", "is_default"], "default_probability")
        scored = scored.select("*", risk_tier(F.col("default_probability")).alias("predicted_risk_tier"), F.lit(batch_id).alias("batch"))
        add_partials(table, scored, batch_id + 1, merge=_latest_scores)

    first = _first_loan_rows(read_stream(spark, source, LOAN_ACCOUNTS, files_per_batch))
    writer = (first.writeStream.outputMode("update").foreachBatch(score)
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")))
    _run(writer, available_now)
    scores = current_partials(table, merge=_latest_scores)
    return None if scores is None else scores.drop("batch")
