"""Structured Streaming versions of the ingest, rolling-statistics and load jobs.

Every job reads a stored table as a file stream, keeps its progress in a
checkpoint folder and writes to a stored table, so it can be stopped at any
point and restarted from the checkpoint:

* Append-only outputs use the file sink, whose commit log makes each
  micro-batch land exactly once.
* Outputs whose rows change (rolling statistics, hourly counts, sessions)
  are written by ``foreachBatch`` into a change table partitioned by batch
  id, overwriting that batch's partition: a batch replayed after a failure
  replaces its own earlier attempt.  Readers take each key's row from the
  latest batch that wrote it.

Event time must be a zone-aware timestamp for watermarks; the wall-clock
``rated_at`` is carried as the instant with the same UTC reading, and turned
back into wall-clock values with arithmetic only, so the session time zone
never shifts a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import MICROS_PER_HOUR, epoch_micros
from starmart.functions.measures import half_up_mean
from starmart.operators.history import null_safe_join
from starmart.operators.sessions import session_summary, sessionize
from starmart.plans.analytics import USER_SESSIONS_SQL
from starmart.plans.audits import RATINGS_DEDUP_SQL
from starmart.plans.loads import file_summary
from starmart.plans.star import MOVIE_RATING_STATS_SQL, dim_users
from starmart.sources.landing import LOADABLE_TABLES, load_records, reject_report
from starmart.sources.staging import EXTRA_SCHEMAS, STAGING_SCHEMAS, Staging, table_path
from starmart.sources.warehouse import Warehouse

RATING_COLUMNS = ["id", "user_id", "movie_id", "rating", "rated_at"]

MOVIE_STATS = "movie_stats"


def configure_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store (state on local disk, not the JVM heap) unless set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state."
                            "RocksDBStateStoreProvider")


def stream_table(spark: SparkSession, root: str, name: str, batch_bytes: int = 16 << 30) -> DataFrame:
    """Read stored table ``name`` under ``root`` as a stream of its files, in batches by volume."""
    schema = STAGING_SCHEMAS.get(name) or EXTRA_SCHEMAS[name]
    path = table_path(root, name)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    # A table stored as one file: watch its folder for that file name.
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])


def event_time(ts) -> Column:
    """The instant whose UTC reading equals the wall-clock ``ts`` (for watermarks)."""
    return F.timestamp_micros(epoch_micros(ts))


def wall_clock(instant: Column) -> Column:
    """Inverse of :func:`event_time`: the zone-less timestamp of an instant's UTC reading."""
    micros = F.unix_micros(instant)
    day_micros = 24 * MICROS_PER_HOUR
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(micros / day_micros).cast("int"))
    rest = F.pmod(micros, F.lit(day_micros))
    return F.make_timestamp_ntz(
        F.year(date), F.month(date), F.dayofmonth(date),
        F.floor(rest / MICROS_PER_HOUR).cast("int"),
        F.floor(F.pmod(rest, F.lit(MICROS_PER_HOUR)) / 60_000_000).cast("int"),
        (F.pmod(rest, F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(16,6)"))


def _run(query_builder, checkpoint: str):
    """Start a query over everything available now, and wait for it to finish."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _changelog_writer(target: str):
    """foreachBatch function writing each batch into its own batch_id partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target))
    return write


def latest_rows(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from the latest batch that wrote it."""
    latest = changelog.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return null_safe_join(changelog, latest, [*keys, "batch_id"]).drop("batch_id")


# ------------------------------------------------------------------ ingest

def ratings_ingest(spark: SparkSession, root: str, target: str, checkpoint: str) -> DataFrame:
    """Store every streamed rating once per id; returns the stored table."""
    configure_state_store(spark)
    deduped = stream_table(spark, root, "ratings").dropDuplicates(["id"])
    _run(deduped.writeStream.format("parquet").option("path", target).outputMode("append"),
         checkpoint)
    return spark.read.schema(STAGING_SCHEMAS["ratings"]).parquet(target)


def hourly_counts(spark: SparkSession, root: str, target: str, checkpoint: str,
                  lateness: str = "31 days 1 second") -> DataFrame:
    """Ratings and mean rating per one-hour event-time window, late rows included.

    A row exactly as late as the watermark delay is dropped, so the delay is a
    second longer than the month that rows may be late.
    """
    s = (stream_table(spark, root, "ratings").where(F.col("rated_at").isNotNull())
         .withColumn("_event", event_time("rated_at"))
         .withWatermark("_event", lateness)
         .dropDuplicatesWithinWatermark(["id"]))
    counts = s.groupBy(F.window("_event", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("ratings"), F.count("rating").alias("rated"),
        F.sum("rating").alias("rating_sum"))
    _run(counts.writeStream.outputMode("update").foreachBatch(_changelog_writer(target)),
         checkpoint)
    final = latest_rows(spark.read.parquet(target).withColumn("_start", F.col("w.start")),
                        ["_start"])
    return final.select(wall_clock(F.col("w.start")).alias("window_start"),
                        wall_clock(F.col("w.end")).alias("window_end"),
                        "ratings", (F.col("rating_sum") / F.col("rated")).alias("avg_rating"))


def movie_running_stats(spark: SparkSession, root: str, target: str,
                        checkpoint: str) -> DataFrame:
    """Per-movie count and half-up rounded mean, kept current as ratings stream in.

    Every batch publishes the whole table of current statistics, one row per
    movie, so readers need no history of changes.  Copies of a rating may
    arrive much later than the rating, so the id deduplication keeps its
    state for the life of the stream.
    """
    configure_state_store(spark)
    warehouse = Warehouse(spark, target)
    s = stream_table(spark, root, "ratings").dropDuplicates(["id"])
    stats = s.groupBy("movie_id").agg(F.count(F.lit(1)).alias("num_ratings"),
                                      F.count("rating").alias("rated"),
                                      F.sum("rating").alias("rating_sum"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Stored first: the batch must be computed only once.
        warehouse.write("changed_movies", batch.select(
            "movie_id", "num_ratings", "rated", half_up_mean("rating_sum", "rated").alias("avg_rating")))
        current = changed = warehouse.read("changed_movies")
        if warehouse.published(MOVIE_STATS):
            before = warehouse.read_current(MOVIE_STATS, "current")
            same = before["movie_id"].eqNullSafe(changed["movie_id"])
            current = before.join(changed, same, "left_anti").unionByName(changed)
        warehouse.publish_set(MOVIE_STATS, f"batch{batch_id}", {"current": current})

    _run(stats.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    return warehouse.read_current(MOVIE_STATS, "current")


def rating_enrichment(spark: SparkSession, root: str, target: str, checkpoint: str) -> DataFrame:
    """Streamed ratings joined to the user dimension and movie titles, stored once per id."""
    configure_state_store(spark)
    st = Staging.read(spark, root)
    users = dim_users(st).select(F.col("dim_userid").alias("user_id"), "age_group", "gender",
                                 "occupation")
    movies = st.movies.select(F.col("id").alias("movie_id"), "title")
    s = (stream_table(spark, root, "ratings").dropDuplicates(["id"])
         .join(users, "user_id").join(movies, "movie_id")
         .select("id", "rated_at", "rating", "user_id", "age_group", "gender", "occupation",
                 "movie_id", "title"))
    _run(s.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
    return spark.read.parquet(target)


# ------------------------------------------------------------------ landing files

def landing_load(spark: SparkSession, root: str, warehouse: str, checkpoint: str) -> DataFrame:
    """Load uploaded files as they land: staging rows, quarantine and a per-file summary.

    Each micro-batch stores its records and then loads every file it touched
    from all records received so far, so a file that arrives in several parts
    ends up whole.  Rows, rejects and the summary are partitioned by file
    name; a replay or a later part overwrites the partitions of its files.
    """
    summary_path, received_path = f"{warehouse}/load_summary", f"{warehouse}/received"

    def load(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(received_path))
        received = spark.read.parquet(received_path)
        touched = received.where(F.col("batch_id") == batch_id).select("file_name").distinct()
        batch = (received.drop("batch_id").join(touched, "file_name", "left_semi")
                 .dropDuplicates(["file_name", "record_no"]).select(*batch.columns).persist())
        for t in LOADABLE_TABLES:
            good, _ = load_records(batch.where(F.col("file_name").startswith(f"{t}-")), t)
            (good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("file_name").parquet(f"{warehouse}/staging/{t}"))
        (reject_report(batch).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_name").parquet(f"{warehouse}/quarantine"))
        (file_summary(batch).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("file_name")
         .parquet(summary_path))
        batch.unpersist()

    _run(stream_table(spark, root, "landing_records").writeStream.foreachBatch(load), checkpoint)
    return (spark.read.parquet(summary_path)
            .select("file_name", "table_name", "records", "loaded", "rejected"))


# ------------------------------------------------------------------ sessions

def current_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions not superseded by a later recomputation of their user.

    Each stored session carries the batch that computed it and that batch's
    cut (the time from which it recomputed the user; null if nothing was
    stored before).  A session is superseded when a later batch recomputed
    its user from a cut at or before its start.  A user has at most a few
    sessions per hour, so all of them fit one window.
    """
    later = Window.partitionBy("_u").orderBy(F.col("batch_id").cast("long").desc()).rangeBetween(
        Window.unboundedPreceding, -1)
    return (sessions.withColumn("_later_cut", F.min("cut").over(later))
            .where(F.col("_later_cut").isNull() | (F.col("session_start") < F.col("_later_cut")))
            .drop("_later_cut"))


def number_sessions(sessions: DataFrame) -> DataFrame:
    """session_no 1, 2, .. per user by start."""
    by_start = Window.partitionBy("_u").orderBy("session_start")
    return sessions.withColumn("session_no", F.row_number().over(by_start))


def user_sessions_stream(spark: SparkSession, root: str, warehouse: str, checkpoint: str,
                         gap_seconds: int = 1800) -> DataFrame:
    """Rating sessions kept current as ratings stream in, late rows included.

    Each micro-batch stores its new ratings (once per id).  For every user it
    touched, a new row can only reach sessions ending within the gap before
    its time, so the batch recomputes that user's sessions from the start of
    the earliest such session (or from the new row) onwards, using the
    slice-parallel sessionizer, and stores them with that cut.  How far back
    a batch reaches is bounded by how late rows arrive, not by the user's
    history.  Readers take the sessions no later batch superseded and
    number them.
    """
    events_path = f"{warehouse}/session_events"
    sessions_path = f"{warehouse}/sessions"
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def exists(p: str) -> bool:
        """Whether any batch has stored rows; a batch without rows leaves no partition."""
        path = jpath(f"{p}/batch_id=*")
        return bool(path.getFileSystem(hconf).globStatus(path))

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("rated_at").isNotNull()).dropDuplicates(["id"])
        if exists(events_path):
            stored = spark.read.parquet(events_path).select("id")
            rows = rows.join(stored, "id", "left_anti")
        (rows.select(*RATING_COLUMNS, F.struct(F.col("user_id").alias("k")).alias("_u"),
                     F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(events_path))
        if not exists(events_path):
            return
        events = spark.read.parquet(events_path)
        cuts = None
        if exists(sessions_path):
            touched = (events.where(F.col("batch_id") == batch_id).groupBy("_u")
                       .agg(F.min("rated_at").alias("_first_new")))
            reach = (current_sessions(spark.read.parquet(sessions_path))
                     .join(touched, "_u")
                     .where(F.col("session_end") >= F.col("_first_new") - gap)
                     .groupBy("_u").agg(F.min("session_start").alias("_reach")))
            cuts = touched.join(reach, "_u", "left").select(
                "_u", F.least("_first_new", F.coalesce("_reach", "_first_new")).alias("cut"))
            events = events.join(cuts, "_u").where(F.col("rated_at") >= F.col("cut"))
        sessions = (session_summary(sessionize(events.select(*RATING_COLUMNS), "user_id", "rated_at", "id",
                                               gap_seconds), "user_id", "rated_at", "movie_id")
                    .select(F.struct(F.col("user_id").alias("k")).alias("_u"), "session_start",
                            "session_end", "ratings", "distinct_movies"))
        # Without stored sessions all events are new, and there is nothing to supersede.
        sessions = sessions.join(cuts, "_u") if cuts else sessions.withColumn(
            "cut", F.lit(None).cast("timestamp_ntz"))
        (sessions.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(sessions_path))

    _run(stream_table(spark, root, "ratings").writeStream.foreachBatch(process), checkpoint)
    current = number_sessions(current_sessions(spark.read.parquet(sessions_path)))
    return current.select(F.col("_u.k").alias("user_id"), "session_no", "session_start",
                          "session_end", "ratings", "distinct_movies")


# ------------------------------------------------------- (spark, root) queries

def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    from starmart.session import scratch_path
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def q_streaming_ratings_ingest(spark: SparkSession, root: str) -> DataFrame:
    out, cp = _folders(spark, "streaming_ratings_ingest")
    return ratings_ingest(spark, root, out, cp)


def q_streaming_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    out, cp = _folders(spark, "streaming_hourly_counts")
    return hourly_counts(spark, root, out, cp)


def q_streaming_movie_running_stats(spark: SparkSession, root: str) -> DataFrame:
    out, cp = _folders(spark, "streaming_movie_running_stats")
    return movie_running_stats(spark, root, out, cp)


def q_streaming_rating_enrichment(spark: SparkSession, root: str) -> DataFrame:
    out, cp = _folders(spark, "streaming_rating_enrichment")
    return rating_enrichment(spark, root, out, cp)


def q_streaming_landing_load(spark: SparkSession, root: str) -> DataFrame:
    out, cp = _folders(spark, "streaming_landing_load")
    return landing_load(spark, root, out, cp)


def q_streaming_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    out, cp = _folders(spark, "streaming_user_sessions")
    return user_sessions_stream(spark, root, out, cp)


# ------------------------------------------------------------ reference SQL

STREAMING_HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', rated_at) AS window_start,
       date_trunc('hour', rated_at) + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS ratings, avg(rating)::DOUBLE AS avg_rating
FROM (SELECT DISTINCT * FROM ratings) WHERE rated_at IS NOT NULL GROUP BY 1, 2
"""

STREAMING_RATING_ENRICHMENT_SQL = """
SELECT r.id, r.rated_at, r.rating, r.user_id, ag.name AS age_group, u.gender,
       o.name AS occupation, r.movie_id, m.title
FROM (SELECT DISTINCT * FROM ratings) r
JOIN users u ON u.id = r.user_id JOIN age_group ag ON ag.id = u.age
JOIN occupations o ON o.id = u.occupation_id JOIN movies m ON m.id = r.movie_id
"""

# The stream's final tables equal these batch computations over the whole table.
STREAMING_RATINGS_INGEST_SQL = RATINGS_DEDUP_SQL
STREAMING_MOVIE_RUNNING_STATS_SQL = MOVIE_RATING_STATS_SQL
STREAMING_USER_SESSIONS_SQL = USER_SESSIONS_SQL
