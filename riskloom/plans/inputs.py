"""Shared inputs of the jobs: the raw tables and the written master table.

The master table feeds most reports, the models, the segments and the
forecasts.  Like any pipeline stage it is built once per run and written as
Parquet under the work root; later jobs in the same application read that
table.  The cache key includes each input file's size and modification time,
so changed inputs rebuild it.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.joins import unique_borrowers, unique_loans
from riskloom.operators.master import clean, joined_loans
from riskloom.session import scratch_path
from riskloom.sources import store
from riskloom.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from riskloom.sources.tables import RawTables, load_raw_tables, read_table, table_path

_BUILT: dict[tuple, str] = {}


def raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    return load_raw_tables(spark, data_dir)


def _fingerprint(spark: SparkSession, data_dir: str, suffix: str = "") -> tuple:
    """Size and modification time of each raw table, on any Hadoop file system."""
    parts = []
    for name in RAW_TABLES:
        path = table_path(data_dir, name + suffix)
        fs, p = store._fs(spark, path)
        status = fs.getFileStatus(p)
        parts.append((name, int(fs.getContentSummary(p).getLength()), int(status.getModificationTime())))
    return tuple(parts)


def _memo(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), name, _fingerprint(spark, data_dir))
    path = _BUILT.get(key)
    if path is not None:
        try:
            return spark.read.parquet(path)
        except Exception:
            _BUILT.pop(key, None)
    path = scratch_path(spark, name)
    build().write.parquet(path)
    _BUILT[key] = path
    return spark.read.parquet(path)


def joined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique loans joined to borrower, activity and repayment columns before cleaning, written once."""
    return _memo(spark, data_dir, "joined-loans", lambda: joined_loans(raw_tables(spark, data_dir)))


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned master table for ``data_dir``, written once per application."""
    return _memo(spark, data_dir, "master", lambda: clean(joined_table(spark, data_dir)))


def split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table with its exact 75/25 stratified ``split`` column, written once per application."""
    from riskloom.operators.sampling import stratified_split
    return _memo(spark, data_dir, "master-split",
                 lambda: stratified_split(master_table(spark, data_dir), "is_default", "loan_id", 0.25, seed=42))


def loans_with_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique loans left-joined to unique borrowers, with a ``_borrower_found`` flag; written once per run."""
    from riskloom.operators.joins import attach_borrowers

    def build() -> DataFrame:
        raw = raw_tables(spark, data_dir)
        return attach_borrowers(unique_loans(raw.loan_accounts), unique_borrowers(raw.borrowers))

    return _memo(spark, data_dir, "loans-with-borrowers", build)


def later_snapshot(spark: SparkSession, data_dir: str) -> str:
    """A folder with the raw tables as of the later extract, written once per application.

    The later extract repeats three tables whole and delivers only new installments, which are added to the earlier ones.
    """
    paths = {name: table_path(data_dir, f"{name}_later") for name in RAW_TABLES}
    later = {name: read_table(spark, path, RAW_SCHEMAS[name], name) for name, path in paths.items()}
    later["installments"] = raw_tables(spark, data_dir).installments.unionByName(later["installments"])
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), "later", _fingerprint(spark, data_dir, "_later"), _fingerprint(spark, data_dir))
    if key not in _BUILT:
        folder = scratch_path(spark, "later-extract")
        for name, df in later.items():
            df.write.parquet(table_path(folder, name))
        _BUILT[key] = folder
    return _BUILT[key]
