"""CSV record parsing checked against a brute-force character-by-character parser."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from starmart.plans.loads import csv_load_strict, csv_load_tolerant, file_summary
from starmart.sources.warehouse import Warehouse
from starmart.sources.landing import reject_report
from starmart.sources.staging import EXTRA_SCHEMAS, LENGTH_LIMITS, STAGING_SCHEMAS, read_table
from tests.conftest import sf

KINDS = {"LongType()": "long", "IntegerType()": "int", "TimestampNTZType()": "ts"}


def split_csv(record: str):
    """Fields as (enclosed, text), or None when the record breaks the CSV grammar."""
    fields, i, n = [], 0, len(record)
    while True:
        if i < n and record[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if record[j] == '"':
                    if j + 1 < n and record[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(record[j])
                j += 1
            fields.append((True, "".join(buf)))
            if j == n:
                return fields
            if record[j] != ",":
                return None
            i = j + 1
        else:
            j = record.find(",", i)
            raw = record[i:] if j < 0 else record[i:j]
            if '"' in raw:
                return None
            fields.append((False, raw))
            if j < 0:
                return fields
            i = j + 1


def convert(kind: str, text):
    """(ok, value) for one decoded field."""
    if text is None or kind == "string":
        return True, text
    if kind in ("long", "int"):
        if not re.fullmatch(r"-?[0-9]+", text):
            return False, None
        v = int(text)
        bits = 63 if kind == "long" else 31
        return (-(2 ** bits) <= v < 2 ** bits), v
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?", text)
    if not m:
        return False, None
    try:
        frac = int((m.group(7) or "0").ljust(6, "0"))
        return True, dt.datetime(*map(int, m.groups()[:6]), frac)
    except ValueError:
        return False, None


def parse_record(table: str, record: str):
    """(typed row, None) for a good record, (None, reason) for a bad one."""
    schema = STAGING_SCHEMAS[table]
    fields = split_csv(record)
    if fields is None or len(fields) != len(schema.fields):
        return None, "shape"
    row = []
    for (enclosed, raw), f in zip(fields, schema.fields):
        text = raw if enclosed else (None if raw in ("", r"\N") else raw)
        ok, value = convert(KINDS.get(repr(f.dataType), "string"), text)
        limit = LENGTH_LIMITS.get(table, {}).get(f.name)
        if not ok or (limit and text is not None and len(text) > limit):
            return None, f.name
        row.append(value)
    if row[0] is None:
        return None, "id"
    return tuple(row), None


def expected(records):
    good, bad = {}, set()
    for r in records:
        if r.record_no == 1:
            continue
        table = r.file_name.split("-", 1)[0]
        row, reason = parse_record(table, r.record)
        if reason:
            bad.add((r.file_name, r.record_no))
        else:
            good[(r.file_name, r.record_no)] = row
    return good, bad


# Made-up upload records for the edge cases of the grammar and the types.
EDGE_RECORDS = [
    ("ratings-90.csv", 1, '"id","user_id","movie_id","rating","rated_at"'),
    ("ratings-90.csv", 2, '1,2,3,4,2001-02-03 04:05:06'),
    ("ratings-90.csv", 3, '2,2,3,,2001-02-03 04:05:06.5'),
    ("ratings-90.csv", 4, '3,2,3,\\N,"2001-02-03 04:05:06"'),
    ("ratings-90.csv", 5, '4,2,3,4,2001-02-30 04:05:06'),
    ("ratings-90.csv", 6, ',2,3,4,2001-02-03 04:05:06'),
    ("ratings-90.csv", 7, '5,2,3,4.0,2001-02-03 04:05:06'),
    ("ratings-90.csv", 8, '6,2,3,4,2001-02-03 04:05:06,'),
    ("ratings-90.csv", 9, '7, 2,3,4,2001-02-03 04:05:06'),
    ("ratings-90.csv", 10, '8,2,3,99999999999,2001-02-03 04:05:06'),
    ("ratings-90.csv", 11, '"9",2,3,4,"2001-02-03 04:05:06"\n'),
    ("movies-90.csv", 1, '"id","title","release_year"'),
    ("movies-90.csv", 2, '10,"A ""quoted"", title",1999'),
    ("movies-90.csv", 3, '11,"two\nlines",'),
    ("movies-90.csv", 4, '12,"",""'),
    ("movies-90.csv", 5, '13,"open quote,1999'),
    ("movies-90.csv", 6, '14,bad"quote,1999'),
    ("movies-90.csv", 7, '15,"x" y,1999'),
    ("movies-90.csv", 8, '16,' + "t" * 256 + ',1999'),
    ("movies-90.csv", 9, '17,"\\N",None'),
]


@pytest.fixture(scope="module")
def edge_records(spark):
    return spark.createDataFrame(EDGE_RECORDS, EXTRA_SCHEMAS["landing_records"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tolerant_load_and_rejects_match_brute_force(spark, folder):
    records = read_table(spark, sf(folder), "landing_records")
    good, bad = expected(records.collect())
    got = {(r.file_name, r.record_no): tuple(r)[:5]
           for r in csv_load_tolerant(records, "ratings").collect()}
    assert got == {k: v for k, v in good.items() if k[0].startswith("ratings-")}
    rejected = {(r.file_name, r.record_no) for r in reject_report(records).collect()}
    assert rejected == bad


def test_edge_cases(spark, edge_records):
    good, bad = expected(edge_records.collect())
    got = {(r.file_name, r.record_no): tuple(r)[:5]
           for r in csv_load_tolerant(edge_records, "ratings").collect()}
    assert got == {k: v for k, v in good.items() if k[0].startswith("ratings-")}
    assert {(r.file_name, r.record_no) for r in reject_report(edge_records).collect()} == bad
    movies = {r.id: (r.title, r.release_year) for r in
              csv_load_tolerant(edge_records, "movies").collect()}
    assert movies[10] == ('A "quoted", title', "1999")
    assert movies[11] == ("two\nlines", None)
    assert movies[12] == ("", "")
    assert movies[17] == ("\\N", "None")
    assert 16 not in movies and 13 not in movies and 14 not in movies


def test_summary_counts(spark, edge_records):
    s = {r.file_name: r for r in file_summary(edge_records).collect()}
    assert s["ratings-90.csv"].records == 10
    assert s["ratings-90.csv"].loaded + s["ratings-90.csv"].rejected == 10


def test_strict_load_fails_even_on_unselected_column(spark):
    records = read_table(spark, sf("sf0.01"), "landing_records")
    name = records.where(F.col("file_name").startswith("users-")).first().file_name
    with pytest.raises(Exception, match="bad record in users-"):
        csv_load_strict(records, name).select("id").collect()


def test_strict_load_returns_no_row_of_a_bad_file(spark):
    # Made-up users file whose last record is bad.
    rows = [("users-92.csv", 1, "id,age,gender,zip_code,occupation_id"), ("users-92.csv", 2, "1,25,F,02139,3"),
            ("users-92.csv", 3, "2,old,F,02139,3")]
    records = spark.createDataFrame(rows, EXTRA_SCHEMAS["landing_records"])
    with pytest.raises(ValueError, match="users-92.csv at record 3"):
        csv_load_strict(records, "users-92.csv").take(1)


def test_summary_lists_a_file_with_only_a_header(spark):
    records = spark.createDataFrame([("tags-93.csv", 1, "id,user_id,movie_id,tags,created_at")],
                                    EXTRA_SCHEMAS["landing_records"])
    assert [tuple(r) for r in file_summary(records).collect()] == [("tags-93.csv", "tags", 0, 0, 0)]


def test_tolerant_load_stores_rejects(spark, edge_records, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    good = csv_load_tolerant(edge_records, "ratings", warehouse).count()
    bad = warehouse.read("quarantine")
    assert bad.count() > 0 and good + bad.count() == 10
    assert bad.where("record is null or reason is null").count() == 0


def test_strict_load_passes_clean_file(spark):
    # Made-up users file without bad records.
    rows = [("users-91.csv", 1, '"id","age","gender","zip_code","occupation_id"'),
            ("users-91.csv", 2, '1,25,"F","02139",3'), ("users-91.csv", 3, '2,35,M,,4')]
    records = spark.createDataFrame(rows, EXTRA_SCHEMAS["landing_records"])
    got = sorted(tuple(r)[:5] for r in csv_load_strict(records, "users-91.csv").collect())
    assert got == [(1, 25, "F", "02139", 3), (2, 35, "M", None, 4)]


def test_upload_files_round_trip(spark, tmp_path):
    """Records written out as CSV files read back as the same records."""
    from starmart.sources.landing import read_upload_files
    records = read_table(spark, sf("sf0.01"), "landing_records").collect()
    by_file = {}
    for r in records:
        by_file.setdefault(r.file_name, []).append((r.record_no, r.record))
    for name, rows in by_file.items():
        rows.sort()
        assert [n for n, _ in rows] == list(range(1, len(rows) + 1))
        (tmp_path / name).write_text("\n".join(rec for _, rec in rows) + "\n", encoding="utf-8")
    got = {(r.file_name, r.record_no, r.record)
           for r in read_upload_files(spark, str(tmp_path)).collect()}
    assert got == {(r.file_name, r.record_no, r.record) for r in records}


def test_upload_files_across_many_splits(spark, tmp_path):
    """Tiny splits cut files mid-record; records still come back whole and in order."""
    from starmart.sources.landing import read_upload_files
    # Made-up upload: quoted line breaks, doubled quotes and blank lines.
    records = ['"id","title","release_year"']
    for i in range(1, 400):
        title = f'"Title {i}\nsecond ""line"" {i}"' if i % 7 == 0 else f"Title {i}"
        records.append(f"{i},{title},19{i % 100:02d}")
    text = "\n".join(r + ("\n" if i % 50 == 0 else "") for i, r in enumerate(records)) + "\n"
    (tmp_path / "movies-77.csv").write_text(text, encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
        got = sorted((r.record_no, r.record) for r in
                     read_upload_files(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i + 1, r) for i, r in enumerate(records)]


def test_records_on_one_line_are_not_shuffled(spark, tmp_path):
    """Of uploaded text, only records with line breaks leave the task that read them."""
    from starmart.sources.landing import read_upload_files
    (tmp_path / "movies-78.csv").write_text('"id","title","release_year"\n1,"A\n\nB",1999\n\n2,C,2000\r\n')  # made up
    records = read_upload_files(spark, str(tmp_path))
    assert sorted(map(tuple, records.select("record_no", "record").collect())) == [
        (1, '"id","title","release_year"'), (2, '1,"A\n\nB",1999'), (3, "2,C,2000")]
    plan = records._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = re.findall(r"\) Exchange\nInput[^:]*: (.*)", plan)
    assert moved and not any("_line" in columns for columns in moved)


def test_each_file_is_loaded_whole_or_not_at_all(spark, tmp_path):
    from starmart.plans.loads import load_files_strictly
    from starmart.sources.warehouse import Warehouse

    # Made-up files: one with a bad record, one delivered in a folder, one with only its header.
    files = {"users-01.csv": ["1,20,M,01234,3", "2,old,F,1,1"], "in/users.csv": ["3,20,,\"\",", "3,20,,\"\","],
             "users-02.csv": []}
    records = spark.createDataFrame([(f, n, r) for f, rows in files.items() for n, r in enumerate(["header", *rows], 1)],
                                    "file_name string, record_no long, record string")
    warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        failed = load_files_strictly(records, warehouse)
        assert list(failed) == ["users-01.csv"] and "users-01.csv at record 3" in failed["users-01.csv"]
        rows = warehouse.read("users").select("id", "gender", "zip_code", "file_name", "record_no").collect()
        assert sorted(map(tuple, rows)) == [(3, None, "", "in/users.csv", 2), (3, None, "", "in/users.csv", 3)]
