"""Stored tables and atomic publication of table sets.

A *table set* (the seven star tables, the five dashboard reports) is written
to one of three places, ``<root>/<set>/slot=<0..2>/<table>``, and then
published by creating one small marker file
``<root>/<set>/_published/<seq>-<version>``, where ``seq`` also tells the
place.  Readers take the marker with the greatest sequence number, so they see
the complete old set or the complete new set, never a mix.  Creating a marker
is a single atomic rename on every Hadoop file system.

The places are used in turn: a publication replaces the set before last, so
the current set and the one before it stay readable, however often a job runs.
A run that stops half-way leaves its tables in the place that the next run
writes to.

File system calls go through the Hadoop ``FileSystem`` of the session, so
the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.session import run_together


class FileSystem:
    """Minimal Hadoop file system access for markers and clean-up."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs(p).listStatus(self._path(p)))

    def write_text_atomically(self, p: str, text: str) -> None:
        """Create file ``p`` with ``text``: written under a temporary name, then renamed."""
        fs = self._fs(p)
        final = self._path(p)
        tmp = self._path(p + ".tmp")
        out = fs.create(tmp, True)
        out.writeBytes(text)
        out.close()
        if not fs.rename(tmp, final):
            raise IOError(f"could not publish {p}")

    def delete(self, p: str) -> None:
        """Delete ``p`` recursively.  Callers pass only folders they created in this run."""
        if self.exists(p):
            self._fs(p).delete(self._path(p), True)

    def fingerprint(self, paths: list[str], salt: str = "") -> str:
        """A short hash of ``salt`` and the path, size and modification time of every file under ``paths``."""
        h = hashlib.sha1(salt.encode())
        for p in paths:
            fs, path = self._fs(p), self._path(p)
            h.update(p.encode())
            if fs.exists(path):
                files, found = fs.listFiles(path, True), []
                while files.hasNext():
                    f = files.next()
                    found.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
                h.update("\n".join(sorted(found)).encode())
        return h.hexdigest()[:16]


class Warehouse:
    """Tables under one root folder, with versioned sets published atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    # -- single tables ---------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> str:
        """Store ``df`` as table ``name`` (``mode`` as in DataFrameWriter).

        With ``partition_by``, an overwrite replaces only the partitions that
        ``df`` holds rows for (dynamic partition overwrite).
        """
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.path(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        return self.fs.exists(self.path(name))

    # -- table sets --------------------------------------------------------
    SLOTS = 3

    def _set_dir(self, set_name: str) -> str:
        return f"{self.root}/{set_name}"

    def slot_path(self, set_name: str, seq: int, table: str) -> str:
        return f"{self._set_dir(set_name)}/slot={seq % self.SLOTS}/{table}"

    def published(self, set_name: str) -> list[tuple[int, str]]:
        """(sequence number, version) of every publication of a set, oldest first."""
        markers = [m.split("-", 1) for m in self.fs.list_names(f"{self._set_dir(set_name)}/_published")
                   if not m.endswith(".tmp")]
        return [(int(seq), version) for seq, version in markers]

    def current_version(self, set_name: str) -> str | None:
        """Version of the last published set, or None."""
        published = self.published(set_name)
        return published[-1][1] if published else None

    def publish_set(self, set_name: str, version: str, tables: dict[str, DataFrame]) -> None:
        """Write every table of the set, then make the set current in one step."""
        published = self.published(set_name)
        seq = published[-1][0] + 1 if published else 1
        run_together([partial(df.write.mode("overwrite").parquet, self.slot_path(set_name, seq, name))
                      for name, df in tables.items()])
        self.fs.write_text_atomically(f"{self._set_dir(set_name)}/_published/{seq:012d}-{version}", version)

    def read_current(self, set_name: str, table: str) -> DataFrame:
        return self.read_published(set_name, table, -1)

    def read_published(self, set_name: str, table: str, position: int) -> DataFrame:
        """A table of the current set (position -1) or of the one before it (-2)."""
        published = self.published(set_name)
        if len(published) < -position:
            raise FileNotFoundError(f"no such published version of {set_name} under {self.root}")
        return self.spark.read.parquet(self.slot_path(set_name, published[position][0], table))

    def empty_superseded(self, set_name: str, tables, keep: int = 1) -> None:
        """Replace the tables of all but the last ``keep`` publications, and of a half-written one, by empty tables."""
        published = self.published(set_name)
        kept = {seq % self.SLOTS for seq, _ in published[-keep:]}

        def replace(path: str, table: str) -> None:
            empty = self.spark.createDataFrame([], self.read_current(set_name, table).schema)
            empty.write.mode("overwrite").parquet(path)

        paths = [(self.slot_path(set_name, slot, t), t) for slot in set(range(self.SLOTS)) - kept for t in tables]
        run_together([partial(replace, path, t) for path, t in paths if self.fs.exists(path)])
