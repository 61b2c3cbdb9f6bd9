"""Football analytics on Spark.

Turns raw football feeds (players, clubs, appearances, club game results and a
competition list) into leaderboards, per-player and per-club totals,
data-quality reports, ratings and streaming views. Every job is a lazy
DataFrame plan: the caller owns the SparkSession and decides when to run it.

Sub-packages:

* ``sources``   -- reading the tables (Parquet, CSV with header binding),
                   JDBC publishing and tables of appended batches.
* ``functions`` -- column expressions: lenient number parsing, seasons, weeks.
* ``operators`` -- reusable DataFrame building blocks: ranking, dedupe,
                   positions, a distributed sparse linear solver.
* ``plans``     -- the named jobs, each a function of DataFrames plus a
                   ``*_job(spark, tables_dir)`` entry that reads the tables.
* ``streaming`` -- Structured Streaming versions of the live views.
"""

__version__ = "0.1.0"
