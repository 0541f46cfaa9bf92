"""starmart: a movie-ratings warehouse built as Spark DataFrame jobs.

The package loads typed staging tables (from Parquet or raw CSV records),
reshapes them into a star schema (genre, movie, tag, user, date and time
dimensions around a ratings fact), keeps dimension history, audits the
inputs and answers reporting and analytics questions.  Everything is
declared with the DataFrame API so Catalyst plans it and executors run it.

Layout:

* ``sources``    - staging schemas and readers, CSV record parsing, table publishing
* ``functions``  - column expressions (calendar parts, rounding, sorted lists)
* ``operators``  - reusable DataFrame operators (dense keys, rollups, audits, history)
* ``plans``      - the warehouse's jobs and queries, each ``(spark, root) -> DataFrame``
* ``streaming``  - Structured Streaming versions of the ingest and rolling jobs
"""

__version__ = "0.1.0"
