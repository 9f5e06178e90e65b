"""riskloom: lending-risk analytics on Spark.

From four raw lending extracts (borrowers, a loan book, installment records and an
account-activity summary) the library builds a cleaned loan-level master table,
portfolio statistics, borrower risk segments, default models and scores, monthly
forecasts and a reporting star schema.  Every job is a Spark DataFrame plan, an
MLlib pipeline or a Structured Streaming query, so the same code runs on a laptop
and on a cluster.

Packages:
  sources    declared schemas, table readers and CSV import/export
  functions  column expressions (rounding, bins, instalments, scorecard)
  operators  DataFrame -> DataFrame building blocks
  plans      named jobs over a folder of raw tables
  streaming  incremental versions of the repayment and origination jobs
"""

__version__ = "0.1.0"
