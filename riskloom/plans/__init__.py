"""Named jobs over a folder of raw tables.

Each ``(spark, data_dir)`` function reads the four raw tables from
``data_dir`` (``<name>.parquet`` each) with their declared schemas and returns
the job's result as a DataFrame.
"""
