"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "starmart",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so Spark re-plans joins from runtime sizes,
    coalesces small shuffle partitions and splits skewed join partitions
    (one movie draws a tenth of all ratings).  Timestamps in the warehouse
    carry no zone, so no value depends on the session time zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Broadcast a join side only when its measured runtime size is small;
               # never on the planner's guess from compressed file sizes.  Code
               # lookups of fixed size are broadcast explicitly.
               .config("spark.sql.autoBroadcastJoinThreshold", "-1")
               .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "32m"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local session without that setting gets a fresh folder of its own; on a
    cluster the setting is required, because a machine-local folder is not
    visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # SparkContext appends a per-application folder; use its parent.
        return current.rsplit("/", 1)[0]
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="starmart-")
    sc.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable (see :func:`work_dir`)."""
    work_dir(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the work folder for one run of a job."""
    base = work_dir(spark)
    return os.path.join(base, "starmart", f"{name}-{uuid.uuid4().hex[:12]}") \
        if "://" not in base else f"{base}/starmart/{name}-{uuid.uuid4().hex[:12]}"


def run_together(jobs: list[Callable]) -> list:
    """Run Spark jobs that don't need each other at the same time; return their results in order.

    A small job leaves most of a cluster idle, so several of them take little longer than one.
    """
    inherit = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        return [f.result() for f in [pool.submit(inherit(job)) for job in jobs]]
