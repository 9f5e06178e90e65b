"""Readers for the raw tables and CSV import/export.

Raw tables are read with their declared schema.  The file schema is checked
first, so a column that changed type or name fails the job instead of being
silently cast.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.sources.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A table's stored schema differs from its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: stored schema {got} differs from declared {want}")


def read_table(spark: SparkSession, path: str, schema: StructType, name: str | None = None) -> DataFrame:
    """Read a Parquet table with its declared schema; fail if the files disagree."""
    check_schema(spark.read.parquet(path).schema, schema, name or path)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class RawTables:
    """The four raw lending tables."""

    borrowers: DataFrame
    loan_accounts: DataFrame
    installments: DataFrame
    account_summaries: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"borrowers": self.borrowers, "loan_accounts": self.loan_accounts,
                "installments": self.installments, "account_summaries": self.account_summaries}


def load_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """Read the four raw tables from ``data_dir`` (one ``<name>.parquet`` each)."""
    return RawTables(**{name: read_table(spark, table_path(data_dir, name), schema, name)
                        for name, schema in RAW_SCHEMAS.items()})


#: A file whose texts may hold line breaks is read by one task, so files are kept small.
CSV_RECORDS = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV files in a new folder.

    Null and empty text are told apart: null is written as an empty field and
    an empty string as a quoted ``""``, so a read with the declared schema gives
    back exactly the rows written.
    """
    (df.write.option("header", True)
       .option("nullValue", None)
       .option("emptyValue", '""')
       .option("dateFormat", "yyyy-MM-dd")
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("escape", '"')
       .option("maxRecordsPerFile", CSV_RECORDS)
       .csv(path))


# Reader-side null marker.  The CSV parser reports an unquoted empty field as this
# token (so it becomes null) and a quoted "" as the empty string.
NULL_TOKEN = "\u0000null\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read header CSV written by :func:`write_csv` with a declared schema.

    The header must name the declared columns (``enforceSchema`` off), an empty
    field is null, and values keep their leading and trailing spaces.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("nullValue", NULL_TOKEN)
            .option("emptyValue", "")
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"')
            .option("multiLine", True)
            .csv(path))


def register_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """Read the raw tables and expose them to ``spark.sql`` as temporary views under their own names."""
    raw = load_raw_tables(spark, data_dir)
    for name, df in raw.as_dict().items():
        df.createOrReplaceTempView(name)
    return raw
