"""Mixing sources to token targets by entropy balancing.

Every document gets a rate, the expected number of times the mix takes it.
Among all rates that meet the token target of each source, entropy balancing
picks those nearest to one, and they have a closed form: an exponential tilt
of the document's size, bounded by the ceiling.  The tilts solve a convex
problem, by Newton steps that read only counts per source and size.  Rates are
then rounded to whole copies so that the totals stay on target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.text import read_documents, stored, word_counts
from starmart.operators.keys import assign_dense_keys

WEIGHTS = (3, 1, 2)
SHARE = 1.5
CEILING = 2
TOLERANCE = 1e-6
ROUNDING_BINS = 4096
MAX_STEPS = 60
_WIDEST_TILT = 1e4


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   ceiling: int = CEILING) -> DataFrame:
    """(source, source_size, docs, target) from (source, size) rows.

    Sources in order of their names, null last, take the ``weights`` in turn
    and split ``share`` times all tokens accordingly.  No target exceeds
    ``ceiling`` times its source's size; the excess goes to the others by
    weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    turn = F.array(*[F.lit(w) for w in weights])
    ranked = assign_dense_keys(sources, "source", "rank")
    ranked = stored(ranked.withColumn("weight", F.element_at(turn, ((F.col("rank") - 1) % len(weights) + 1)
                                                             .cast("int"))), "sources")
    total = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:  # the level only rises, and each round stops at least one more source
        full = F.col("weight") * F.lit(level) >= ceiling * F.col("source_size")
        stopped, free = ranked.agg(F.sum(F.when(full, F.col("source_size"))),
                                   F.sum(F.when(~full, F.col("weight")))).first()
        raised = (total - ceiling * (stopped or 0)) / free if free else level
        if raised <= level:
            break
        level = raised
    return ranked.select("source", "source_size", "docs",
                         F.least(F.lit(float(ceiling)) * F.col("source_size"), F.col("weight") * F.lit(level))
                         .alias("target"))


def _rate(tilt: Column, size: Column, mean: Column, ceiling: int) -> Column:
    """Rate of a document: 1 without tilt, up to the ceiling; a null tilt means the ceiling."""
    return F.coalesce(ceiling / (1 + (ceiling - 1) * F.exp(-tilt * size / mean)), F.lit(float(ceiling)))


def solve_tilts(counts: DataFrame, targets: DataFrame, ceiling: int = CEILING) -> DataFrame:
    """(of, target, mean, tilt) per source, from (of, size, n) counts and (of, target, ...) targets.

    Newton's method on the dual, kept inside a bracket that each step narrows.
    """
    reachable = F.col("target") < ceiling * F.col("source_size") * (1 - 1e-9)
    state = stored(targets.select(
        "of", "target", F.greatest(F.col("source_size") / F.col("docs"), F.lit(1e-9)).alias("mean"),
        F.when(reachable, 0.0).alias("tilt"), F.lit(-_WIDEST_TILT).alias("low"),
        F.lit(_WIDEST_TILT).alias("high"), F.lit(1.0).alias("error")), "tilts")
    for _ in range(MAX_STEPS):
        rate = _rate(F.col("tilt"), F.col("size"), F.col("mean"), ceiling)
        tokens = F.col("n") * F.col("size") * rate
        reached = (counts.join(state, "of").groupBy("of", "target", "mean", "tilt", "low", "high")
                   .agg(F.sum(tokens).alias("tokens"),
                        F.sum(tokens * F.col("size") / F.col("mean") * (1 - rate / ceiling)).alias("slope")))
        short = F.col("target") - F.col("tokens")
        step = F.col("tilt") + F.try_divide(short, "slope")
        low = F.when(short > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(short > 0, F.col("high")).otherwise(F.col("tilt"))
        error = F.when(F.col("tilt").isNull() | (F.col("target") <= 0), 0.0).otherwise(
            F.abs(short) / F.col("target"))
        state = stored(reached.select(
            "of", "target", "mean",
            F.when((error <= TOLERANCE) | F.col("tilt").isNull(), F.col("tilt"))
            .when((step > low) & (step < high), step).otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"), high.alias("high"), error.alias("error")), "tilts")
        if (state.agg(F.max("error")).first()[0] or 0) <= TOLERANCE:
            break
    return state.select("of", "target", "mean", "tilt")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, ceiling: int = CEILING,
                seed: int = 42) -> DataFrame:
    """One row per document: (id, size, source_size, target, taken, copies).

    ``copies`` is how often the mix takes the document and ``taken`` the words
    this gives.  Whether a rate rounds up depends on a hash of the id, against
    a limit per source that brings its total to the target.  Null texts have
    size 0, rows without a source form one, and reruns agree.
    """
    sizes = stored(word_counts(docs, id_col, text_col, F.col(source_col).cast("string").alias("source")),
                   "document-sizes")
    # A struct is a key that plain equality also matches when its field is null.
    of = F.struct("source").alias("of")
    targets = stored(source_targets(sizes, weights, share, ceiling).select(of, "source_size", "docs", "target"),
                     "targets")
    counts = stored(sizes.groupBy("source", "size").agg(F.count("*").alias("n")).select(of, "size", "n"),
                    "size-counts")
    tilts = solve_tilts(counts, targets, ceiling)

    rate = _rate(F.col("tilt"), F.col("size"), F.col("mean"), ceiling)
    draw = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    bin_of = F.floor((draw - (F.col("rate") - F.floor("rate")) + 1) / 2 * ROUNDING_BINS)
    rated = (sizes.select("id", of, "size").join(tilts, "of").withColumn("rate", rate)
             .select("id", "of", "size", "target", F.floor("rate").alias("whole"), bin_of.alias("bin")))
    bins = rated.groupBy("of", "target", "bin").agg(F.sum("size").alias("gain"),
                                                    F.sum(F.col("whole") * F.col("size")).alias("sure"))
    # At most ROUNDING_BINS rows per source.
    upto = Window.partitionBy("of").orderBy("bin")
    after = F.sum("sure").over(Window.partitionBy("of")) + F.sum("gain").over(upto) - F.col("gain") / 2
    limits = (bins.withColumn("after", after).groupBy("of")
              .agg(F.max(F.when(F.col("after") <= F.col("target"), F.col("bin"))).alias("limit")))
    extra = F.coalesce((F.col("bin") <= F.col("limit")).cast("int"), F.lit(0))
    copies = F.least(F.col("whole") + extra, F.lit(ceiling))
    return (rated.drop("target").join(targets.join(limits, "of", "left"), "of").withColumn("copies", copies)
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), F.col("copies").cast("int").alias("copies")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", **options) -> DataFrame:
    """``docs`` as the mix takes them: each row repeated by its number of copies, or left out.

    Rows without an id stay once; rows that repeat an id share its copies.
    """
    rows = docs.select(F.col(id_col).alias("id"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    copies = (mix_sources(docs, id_col, text_col, source_col, **options)
              .where("copies > 0").groupBy(F.col(id_col).alias("id")).agg(F.max("copies").alias("copies")))
    taken = (rows.join(copies, "id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
             .select("doc.*"))
    return taken.unionByName(docs.where(F.col(id_col).isNull()))


def q_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a training mix with set shares per source."""
    return mix_sources(read_documents(spark, folder))
