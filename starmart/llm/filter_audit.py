"""How much each of several filters removes, in every order they could run in.

Filters overlap: a document that fails two of them is removed by whichever runs first, so a count per filter says
little.  Only the set of filters that a document fails matters.  Documents are therefore counted by that set, and
from these counts follows how many documents each coalition of filters removes together.  With five filters there
are 32 coalitions, whatever the data volume, and they answer everything else:

* a filter that runs after others removes what the larger coalition removes beyond the smaller one;
* its fair share (Shapley value) is the solution of a least-squares problem over all coalitions, whose kernel
  weights favour the smallest and largest ones, under the constraint that the shares sum to what all filters
  remove.  The normal equations are solved once in rational numbers, so every share is exact.
"""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.text import map_texts, read_documents, stored, utf8_texts

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"


def text_failures(docs: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """(id, part, digest, A, B, C, D): which of four text filters each document fails.

    A: under 200 words; B: fewer than half of the words are distinct; C: more than 2% capitals A-Z; D: a symbol of
    ``#$%&*|``.  Words are split at ASCII white space.  A null text counts as empty, which fails only A.
    """
    def judge(texts: pa.Array) -> list[pa.Array]:
        lengths = pc.utf8_length(pc.fill_null(texts, "")).to_pylist()
        found = []
        for text, length in zip(utf8_texts(texts), lengths):
            words = text.split()
            capitals = len(text) - len(text.translate(None, CAPITALS))
            found.append((hashlib.blake2b(text, digest_size=16).digest(), len(words) < 200,
                          100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * length,
                          len(text.translate(None, SYMBOLS)) < len(text)))
        digests, *flags = zip(*found) if found else [()] * 5
        return [pa.array(digests, pa.binary()), *[pa.array(f, pa.bool_()) for f in flags]]

    return map_texts(docs, text_col, [F.col(id_col).cast("long").alias("id"),
                                      F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part")], judge,
                     [T.StructField("digest", T.BinaryType()), *[T.StructField(f, T.BooleanType()) for f in "ABCD"]])


def document_failures(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      part_col: str = "source") -> DataFrame:
    """(part, A, B, C, D, E, good, toxic, n): documents counted by the filters they fail and by their labels.

    E: a document with a smaller id has the same text, anywhere in the table.  Documents that share the smallest id
    of a text all pass E, and so do those without an id, which are smaller than none.  ``good`` and ``toxic`` tell
    whether a row of ``labels`` gives the id quality 1 or toxic 1.  Documents without a part form the part ''.
    """
    # Rows repeated in full become one row with a count, so no text, id or part is a hot key further on.
    flags = ["A", "B", "C", "D"]
    rows = stored(text_failures(docs, id_col, text_col, part_col).groupBy("id", "part", "digest", *flags)
                  .agg(F.count("*").alias("n")), "text-failures")
    firsts = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    known = (labels.groupBy(F.col(id_col).cast("long").alias("id"))
             .agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                  F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic")))
    # The copies of a text differ in id, so this join spreads them.  Rows without an id match nothing and stay out.
    judged = (rows.where("id is not null").join(firsts, ["digest", "id"], "left").join(known, "id", "left")
              .withColumn("E", F.col("first").isNull())
              .unionByName(rows.where("id is null").withColumn("E", F.lit(False)), allowMissingColumns=True))
    return (judged.groupBy("part", *flags, "E", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
            .agg(F.sum("n").alias("n")))


def share_coefficients(filters: int) -> list[list[int]]:
    """For each filter and coalition (a bit mask), the factor that turns removal counts into ``filters!`` x its share.

    Minimises the squared gap between what a coalition removes and the sum of its members' shares, weighted by
    (m - 1) / (C(m, s) s (m - s)) for s of m filters, while all shares sum to what all filters remove.
    """
    m, everything = filters, 2 ** filters - 1
    # One row per unknown share and one for the constraint's multiplier; right of them a column per coalition.
    rows = [[Fraction(0)] * (m + 1 + everything + 1) for _ in range(m + 1)]
    for coalition in range(1, everything):
        size = coalition.bit_count()
        weight = Fraction(m - 1, math.comb(m, size) * size * (m - size))
        members = [i for i in range(m) if coalition >> i & 1]
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][m + 1 + coalition] += weight
            rows[i][m + 1] -= weight
    for i in range(m):
        rows[i][m] = rows[m][i] = Fraction(1)
    rows[m][m + 1 + everything], rows[m][m + 1] = Fraction(1), Fraction(-1)
    for i in range(m + 1):
        pivot = next(r for r in range(i, m + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [v / rows[i][i] for v in rows[i]]
        for r in range(m + 1):
            if r != i and rows[r][i]:
                rows[r] = [a - rows[r][i] * b for a, b in zip(rows[r], rows[i])]
    return [[int(v * math.factorial(m)) for v in row[m + 1:]] for row in rows[:m]]


def audit_orders(counts: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step, from documents counted by the filters they fail.

    ``counts`` has ``part``, a boolean column per filter, ``good``, ``toxic`` and ``n``.  Per step: ``kept`` after it,
    ``removed`` by it, ``redundant`` (fail its filter, but were removed earlier), ``unique_fails`` (fail only its
    filter), ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``, the filter's removals summed over
    all orders.  An empty table has no parts and gives no rows.
    """
    spark, m = counts.sparkSession, len(filters)
    everything = 2 ** m - 1
    failed = sum((F.col(f).cast("int") * (1 << i) for i, f in enumerate(filters)), F.lit(0))
    by_set = counts.groupBy("part", failed.alias("failed")).agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")])
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    removals = (by_set.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(everything))))
                .groupBy("part", "coalition")
                .agg(F.sum("n").alias("docs"), *[F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c)
                                                 for c in ("n", "good", "toxic")]))
    in_order = F.array_sort(F.collect_list(F.struct("coalition", "n", "good", "toxic")))
    parts = removals.groupBy("part").agg(F.max("docs").alias("docs"), in_order.alias("by"))

    factors = share_coefficients(m)
    steps = []
    for number, order in enumerate(permutations(range(m))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append((number, "".join(filters[j] for j in order), step, before, 1 << i, factors[i]))
            before |= 1 << i
    plan = spark.createDataFrame(steps, "number int, filter_order string, step int, before int, own int, "
                                        "factors array<long>")

    def removed(coalition, what: str = "n"):
        return F.element_at(F.col("by"), coalition + 1)[what]

    before, own = F.col("before"), F.col("own")
    after = before + own
    here = removed(after) - removed(before)
    share = F.aggregate(F.zip_with("by", "factors", lambda v, f: v["n"] * f), F.lit(0).cast("long"), lambda a, b: a + b)
    # The plan has m x m! rows, whatever the data.
    return (parts.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(math.factorial(m) - 1))))
            .join(F.broadcast(plan), "number")
            .select("part", "filter_order", "step", (F.col("docs") - removed(after)).alias("kept"),
                    here.alias("removed"), (removed(own) - here).alias("redundant"),
                    (removed(F.lit(everything)) - removed(F.lit(everything) - own)).alias("unique_fails"),
                    *[(removed(after, c) - removed(before, c)).alias(f"{c}_lost") for c in ("good", "toxic")],
                    share.alias("shapley")))


def q_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, for every order of applying them."""
    return audit_orders(document_failures(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")))
