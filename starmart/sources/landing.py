"""Parse uploaded CSV records into typed staging rows, with a reject list.

Uploads arrive as records: ``(file_name, record_no, record)``, one CSV record
each, record 1 of every file being its header.  The staging table is the
file name before the first ``-`` or ``.``.  Fields are comma-separated and bind by
position to the table's declared columns.  A field may be enclosed in double
quotes, inside which ``""`` is one quote and commas or line breaks are text.
An unenclosed empty field or ``\\N`` is null; an enclosed empty field is ''.

Parsing is done with built-in regular expressions, row by row, with no
shuffle and no Python: the record is checked against the CSV grammar, split
into raw fields, decoded, and each field is converted only when its text
matches the target type exactly.  Rejected records keep their text and get
a reason.  Because every field of every record is checked explicitly, a bad
value is caught even when the caller later selects other columns.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.staging import LENGTH_LIMITS, STAGING_SCHEMAS

# One field: enclosed (quotes doubled inside) or bare.  Possessive quantifiers
# consume whole runs at once, so long fields cannot exhaust the regex stack.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
# \A and \z anchor at the very ends (a trailing line break is not ignored).
RECORD_PATTERN = rf"\A{_FIELD}(?:,{_FIELD})*\z"
FIELD_PATTERN = rf",({_FIELD})"

_PATTERNS = {
    "long": r"\A-?[0-9]{1,19}\z",
    "int": r"\A-?[0-9]{1,10}\z",
    "timestamp": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z",
}

LOADABLE_TABLES = ("movies", "users", "ratings", "tags")


def _type_key(dt: T.DataType) -> str:
    if isinstance(dt, T.LongType):
        return "long"
    if isinstance(dt, T.IntegerType):
        return "int"
    if isinstance(dt, T.TimestampNTZType):
        return "timestamp"
    return "string"


def split_records(records: DataFrame) -> DataFrame:
    """Data records with their table name, syntax check and raw fields.

    Adds ``table_name``, ``well_formed`` and ``raw_fields`` (array of field
    texts as written, quotes included).  Header records are dropped.
    """
    data = records.where(F.col("record_no") > 1)
    return (data
            .withColumn("table_name", F.regexp_extract("file_name", r"\A[^-.]*", 0))
            .withColumn("well_formed", F.col("record").rlike(RECORD_PATTERN))
            .withColumn("raw_fields", F.when(
                F.col("well_formed"),
                F.regexp_extract_all(F.concat(F.lit(","), F.col("record")),
                                     F.lit(FIELD_PATTERN), F.lit(1)))))


def decode_field(raw: Column) -> Column:
    """Text of one raw field: enclosing quotes removed, ``""`` unescaped; null rules applied."""
    enclosed = raw.startswith('"')
    inner = F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return (F.when(enclosed, inner)
            .when((raw == "") | (raw == r"\N"), F.lit(None).cast("string"))
            .otherwise(raw))


def _convert(text: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, ok flag) for one decoded field; null text converts to null."""
    if kind == "string":
        return text, F.lit(True)
    target = {"long": "bigint", "int": "int", "timestamp": "timestamp_ntz"}[kind]
    value = text.try_cast(target)
    ok = text.isNull() | (text.rlike(_PATTERNS[kind]) & value.isNotNull())
    return value, ok


def typed_rows(parsed: DataFrame, table: str,
               carried: tuple[str, ...] = ("file_name", "record_no", "record")) -> DataFrame:
    """Typed columns of ``table`` plus ``reason`` (null for a good record).

    Input: the output of :func:`split_records`; only records of ``table``
    are kept.  Each field is decoded once into its own column, then
    converted and checked; two small projections keep the generated code
    well inside the JVM's method size limit.  Output columns: the table's
    columns, the ``carried`` ones and reason.
    """
    schema = STAGING_SCHEMAS[table]
    limits = LENGTH_LIMITS.get(table, {})
    n = len(schema.fields)
    raw = F.col("raw_fields")
    decoded = parsed.where(F.col("table_name") == table).select(
        *carried, "well_formed", F.size(raw).alias("_n"),
        *[decode_field(F.try_element_at(raw, F.lit(i + 1))).alias(f"_f{i}") for i in range(n)])
    values, checks = [], []
    for i, f in enumerate(schema.fields):
        text = F.col(f"_f{i}")
        value, ok = _convert(text, _type_key(f.dataType))
        values.append(value.cast(f.dataType).alias(f.name))
        checks.append(F.when(~ok, F.lit(f"{f.name}: not a valid {_type_key(f.dataType)}")))
        if f.name in limits:
            checks.append(F.when(F.length(text) > limits[f.name],
                                 F.lit(f"{f.name}: longer than {limits[f.name]} characters")))
    shape = (F.when(~F.col("well_formed"), F.lit("malformed CSV record"))
             .when(F.col("_n") != n, F.concat(F.lit("expected %d fields, found " % n),
                                              F.col("_n").cast("string"))))
    null_id = F.when(F.col("_f0").isNull(), F.lit("id is null"))
    field_reasons = F.concat_ws("; ", null_id, *checks)  # concat_ws skips the nulls
    reason = F.coalesce(shape, F.when(field_reasons != "", field_reasons))
    return decoded.select(*values, *carried, reason.alias("reason"))


def rows_where(df: DataFrame, keep: Column, columns: list[str]) -> DataFrame:
    """``df.where(keep).select(columns)``, evaluating ``keep`` only once per row.

    A plain filter on a computed column is pushed below the projection that
    computes it, copying the whole reject-reason expression into the filter;
    the doubled code no longer fits one generated method and Spark falls
    back to slow interpreted evaluation.  Selecting through a generator of
    zero or one row keeps the condition in place.
    """
    row_type = T.ArrayType(T.StructType([df.schema[c] for c in columns]))
    picked = F.when(keep, F.array(F.struct(*columns))).otherwise(F.array().cast(row_type))
    return df.select(F.explode(picked).alias("_row")).select("_row.*")


def table_records(records: DataFrame, table: str) -> DataFrame:
    """The records of ``table``'s files (a prefix filter the Parquet scan can push down)."""
    return records.where(F.col("file_name").startswith(f"{table}-"))


def per_table(records: DataFrame, build) -> DataFrame:
    """Union of ``build(typed rows, table)`` over the loadable tables and unknown files.

    Each table's records get their own small projection; the file-name
    prefix filter prunes what each branch reads.
    """
    parts = [build(typed_rows(split_records(table_records(records, t)), t), t)
             for t in LOADABLE_TABLES]
    known = reduce(lambda a, b: a | b, [F.col("file_name").startswith(f"{t}-")
                                        for t in LOADABLE_TABLES])
    unknown = (records.where(~known & (F.col("record_no") > 1))
               .select("file_name", "record_no", "record",
                       F.lit("no staging table for this file").alias("reason")))
    return reduce(lambda a, b: a.unionByName(b), parts + [build(unknown, None)])


def load_records(records: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(good rows with file_name and record_no, rejects with record and reason)."""
    return _good_and_bad(typed_rows(split_records(table_records(records, table)), table), table)


def _good_and_bad(typed: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    cols = [f.name for f in STAGING_SCHEMAS[table].fields]
    good = rows_where(typed, F.col("reason").isNull(), [*cols, "file_name", "record_no"])
    bad = rows_where(typed, F.col("reason").isNotNull(),
                     ["file_name", "record_no", "record", "reason"])
    return good, bad


def reject_report(records: DataFrame) -> DataFrame:
    """Every data record of any upload that cannot be loaded, with a reason."""
    return per_table(records, lambda rows, _: rows_where(
        rows, F.col("reason").isNotNull(), ["file_name", "record_no", "record", "reason"]))


def strict_rows(records: DataFrame, table: str) -> DataFrame:
    """Rows of ``table`` if every data record is good; otherwise fails before it returns any.

    ``records`` are those of files of this table, whatever their names.  All
    are checked in full first, so a bad field also fails a caller that would
    read only some rows or columns.
    """
    parsed = split_records(records).withColumn("table_name", F.lit(table))
    good, bad = _good_and_bad(typed_rows(parsed, table), table)
    first = bad.orderBy("file_name", "record_no").first()
    if first is not None:
        raise ValueError(f"bad record in {first.file_name} at record {first.record_no}: {first.reason}")
    return good


def read_upload_files(spark, path: str) -> DataFrame:
    """Upload records ``(file_name, record_no, record)`` from CSV files under ``path`` (a folder or a glob)."""
    return _file_records(spark, path).select("file_name", "record_no", "record")


def read_delivered_folders(spark, path: str) -> DataFrame:
    """Records ``(folder, file_name, record_no, record)`` of the CSV files in the folders directly under ``path``."""
    parent = F.element_at(F.split("_file", "/"), -2)
    return (_file_records(spark, f"{path.rstrip('/')}/*/*.csv")
            .select(_decoded(parent).alias("folder"), "file_name", "record_no", "record"))


def _decoded(name) -> Column:
    """A name from a file's URI, in which blanks and other characters are written as ``%..``."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _count_in_splits(batches):
    """Add to each line what precedes it in its file split; a task reads the lines of a split one after another.

    ``_parity``: 1 if an odd number of earlier lines have an odd number of quotes.  ``_even`` and ``_odd``: lines up
    to this one, blank ones left out, whose parity is 0 and 1.  Only counts are carried from batch to batch.
    """
    split, parity, counts = None, 0, [0, 0]
    for batch in batches:
        paths, starts = batch.column("_path"), batch.column("_start")
        unbalanced = batch.column("_unbalanced").to_numpy(zero_copy_only=False).astype("int64")
        filled = ~batch.column("_blank").to_numpy(zero_copy_only=False)
        n = batch.num_rows
        if not n:
            continue
        changes = pc.or_(pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(starts[1:], starts[:-1]))
        bounds = [0, *(np.flatnonzero(changes.to_numpy(zero_copy_only=False)) + 1), n]
        found = np.zeros((3, n), dtype="int64")
        for a, b in zip(bounds, bounds[1:]):
            if (here := (paths[a].as_py(), starts[a].as_py())) != split:
                split, parity, counts = here, 0, [0, 0]
            ends = (parity + np.cumsum(unbalanced[a:b])) % 2
            found[0, a:b] = np.concatenate(([parity], ends[:-1]))
            for p in (0, 1):
                found[1 + p, a:b] = counts[p] + np.cumsum(filled[a:b] & (found[0, a:b] == p))
            parity, counts = int(ends[-1]), found[1:, b - 1].tolist()
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)],
                                         names=[*batch.schema.names, "_parity", "_even", "_odd"])


def _file_records(spark, path: str) -> DataFrame:
    """Records ``(_file, file_name, record_no, record)`` of CSV files; ``_file`` is the whole path.

    Files are read as splittable text, so a large file is spread over many
    tasks.  A record may span lines (a quoted field holding a line break): a
    line starts a record when the quotes before it in its file are balanced.
    That running quote parity, and the running count of record starts that
    numbers the records, are both computed in two levels - within each file
    split as its lines are read, and across splits from one small row per
    split.  So a record on one line stays in the task that read it, and only
    the lines of longer records are gathered to rebuild them.  Lines outside
    quotes that are empty are not records.  A folder named ``*.csv`` counts
    as one file, its parts following each other by path.
    """
    # Only line feeds end a line, so that carriage returns inside fields survive.
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"), (quotes % 2 == 1).alias("_unbalanced"),
        line.isin("", "\r").alias("_blank"), line.alias("_line"))

    def counted(df: DataFrame) -> DataFrame:
        return df.mapInArrow(_count_in_splits, T.StructType(
            [*df.schema.fields, *(T.StructField(c, T.LongType()) for c in ("_parity", "_even", "_odd"))]))

    file = F.regexp_replace("_path", r"(?<=\.csv)/.*", "")
    earlier = Window.partitionBy("_file").orderBy("_path", "_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = (counted(lines.drop("_pos", "_line")).groupBy("_path", "_start")
              .agg(F.count_if("_unbalanced").alias("_quotes"), F.max("_even").alias("_evens"), F.max("_odd").alias("_odds"))
              .withColumn("_file", file)
              .withColumn("_open", F.coalesce(F.sum("_quotes").over(earlier), F.lit(0)) % 2)
              .withColumn("_before", F.coalesce(F.sum(F.when(F.col("_open") == 0, F.col("_evens"))
                                                      .otherwise(F.col("_odds"))).over(earlier), F.lit(0)))
              .select("_path", "_start", "_file", _decoded(F.element_at(F.split("_file", "/"), -1)).alias("file_name"),
                      "_open", "_before"))
    numbered = (counted(lines).join(F.broadcast(splits), ["_path", "_start"])
                .withColumn("_inside", F.col("_open") != F.col("_parity"))
                .where(F.col("_inside") | ~F.col("_blank"))
                .withColumn("record_no", F.col("_before") + F.when(F.col("_open") == 0, F.col("_even"))
                            .otherwise(F.col("_odd"))))
    key = ["_file", "file_name", "record_no"]
    on_one_line = ~F.col("_inside") & ~F.col("_unbalanced")
    pieces = F.array_sort(F.collect_list(F.struct("_path", "_start", "_pos", "_line")))
    longer = numbered.where(~on_one_line).groupBy(*key).agg(
        F.array_join(F.transform(pieces, lambda p: p["_line"]), "\n").alias("_text"))
    return (numbered.where(on_one_line).select(*key, F.col("_line").alias("_text")).unionByName(longer)
            .select(*key, F.regexp_replace("_text", r"\r\z", "").alias("record")))
