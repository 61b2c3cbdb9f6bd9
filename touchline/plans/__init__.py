"""The named football jobs.

Each job is a function of DataFrames (easy to test and to reuse on any source)
plus a ``<name>_job(spark, tables_dir)`` entry that reads the tables it needs
from a folder of Parquet datasets and returns the result DataFrame.
"""
