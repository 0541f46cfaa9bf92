"""Loading uploaded CSV files into the staging tables.

Each upload is a file of records (see :mod:`starmart.sources.landing`).  A
tolerant load keeps the good records and sets the bad ones aside with a
reason; a strict load takes a file all or nothing.  Loaded rows are stored
per source file (a ``file_name`` partition), so loading the same file again
replaces its rows instead of adding them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.session import scratch_path
from starmart.sources.landing import (LOADABLE_TABLES, load_records, per_table, reject_report,
                                      strict_rows)
from starmart.sources.staging import STAGING_SCHEMAS, read_table
from starmart.sources.warehouse import Warehouse


def _files_of(records: DataFrame, table: str) -> DataFrame:
    return records.where(F.col("file_name").startswith(f"{table}-"))


def csv_load_tolerant(records: DataFrame, table: str = "ratings",
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Typed rows of every good record of ``table``'s files, with file_name and record_no.

    With a ``warehouse``, the other records go to its ``quarantine`` table
    with their text and the reason, partitioned by file name.
    """
    good, bad = load_records(_files_of(records, table), table)
    if warehouse is not None:
        warehouse.write("quarantine", bad, partition_by=["file_name"])
    return good


def file_summary(records: DataFrame) -> DataFrame:
    """Per file, also one with only a header: its table, data records, loaded and rejected counts."""
    def counts(rows: DataFrame, _: str | None) -> DataFrame:
        return (rows.groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("records"),
                     F.count(F.when(F.col("reason").isNull(), 1)).alias("loaded"),
                     F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected")))
    files = records.select("file_name", F.substring_index("file_name", "-", 1).alias("table_name")).distinct()
    return (files.join(per_table(records, counts), "file_name", "left")
            .select("file_name", "table_name", *[F.coalesce(c, F.lit(0)).alias(c)
                                                 for c in ("records", "loaded", "rejected")]))


def stage_load_all(records: DataFrame, warehouse: Warehouse | None = None) -> DataFrame:
    """Load every upload into its staging table and quarantine the rejects.

    With a ``warehouse``, loaded rows go to ``staging/<table>`` and rejects to
    ``quarantine``, both partitioned by file name with dynamic partition
    overwrite: a rerun replaces exactly the files it loads.  Returns the per
    file summary.
    """
    if warehouse is not None:
        for table in LOADABLE_TABLES:
            good, _ = load_records(_files_of(records, table), table)
            warehouse.write(f"staging/{table}", good, partition_by=["file_name"])
        warehouse.write("quarantine", reject_report(records), partition_by=["file_name"])
    return file_summary(records)


def csv_load_strict(records: DataFrame, file_name: str, table: str = "users") -> DataFrame:
    """All rows of one upload, or a failure naming the file and a bad record."""
    return strict_rows(records.where(F.col("file_name") == file_name), table)


def load_files_strictly(records: DataFrame, warehouse: Warehouse, table: str = "users") -> dict[str, str]:
    """Load each file of ``records`` into ``table`` by a run of its own; returns the error of each failed file.

    A failed file leaves no rows and does not affect the others.  Loading a file again replaces its rows.
    """
    failed = {}
    for name in sorted(r.file_name for r in records.select("file_name").distinct().collect()):
        try:
            rows = csv_load_strict(records, name, table)
        except ValueError as error:
            failed[name] = str(error)
        else:
            warehouse.write(table, rows, partition_by=["file_name"])
    return failed


# ------------------------------------------------------- (spark, root) queries

def q_csv_load_tolerant(spark: SparkSession, root: str) -> DataFrame:
    return csv_load_tolerant(read_table(spark, root, "landing_records"), "ratings",
                             Warehouse(spark, scratch_path(spark, "csv_load_tolerant")))


def q_csv_reject_report(spark: SparkSession, root: str) -> DataFrame:
    return reject_report(read_table(spark, root, "landing_records"))


def q_stage_load_all(spark: SparkSession, root: str) -> DataFrame:
    records = read_table(spark, root, "landing_records")
    return stage_load_all(records, Warehouse(spark, scratch_path(spark, "stage_load_all")))


def q_csv_load_strict(spark: SparkSession, root: str) -> DataFrame:
    """The users of every uploaded or delivered file without a single bad record."""
    delivered = read_table(spark, root, "delivery_records").where(F.col("file_name") == "users.csv")
    records = _files_of(read_table(spark, root, "landing_records"), "users").unionByName(delivered.select(
        F.concat_ws("/", "folder", "file_name").alias("file_name"), "record_no", "record"))
    warehouse = Warehouse(spark, scratch_path(spark, "csv_load_strict"))
    load_files_strictly(records, warehouse)
    schema = T.StructType([*STAGING_SCHEMAS["users"].fields, T.StructField("file_name", T.StringType()),
                           T.StructField("record_no", T.LongType())])
    if not warehouse.exists("users"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(warehouse.path("users")).select(schema.names)


# ------------------------------------------------------------ reference SQL
# Record parsing has no SQL counterpart here; the tests check it against a
# brute-force Python CSV parser instead.
