"""Filtering web addresses by rules, and by boosted trees where no rule applies.

Addresses that a rule allows or blocks are the labels.  Gradient-boosted trees
learn from their form alone - length, depth, digits, entropy, parameters and
how common and how often allowed their domain suffix is - and judge the rest.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.matches import ascii_lower
from starmart.llm.text import stored

ALLOW, BLOCK = "allow", "block"
RULES = (("org/", ALLOW), ("example.org/es/", BLOCK), ("example.org/en/1", BLOCK), ("com/fr/", ALLOW),
         ("com/de/", BLOCK))
FEATURES = ["url_length", "depth", "digit_ratio", "entropy", "parameters", "suffix_count", "suffix_allowed"]
TRAINING_ROWS = 20_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for null or without ``://``."""
    form = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, form, 1)), F.regexp_extract(url, form, 2)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest of ``rules`` (host and start of path) that fits the host or a domain above it."""
    found = []
    for rule, _ in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = (host == domain) | host.endswith(f".{domain}")
        found.append(F.when(fits & path.startswith(slash + rest), rule))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _features(url: Column, host: Column, path: Column) -> list[Column]:
    url = F.coalesce(url, F.lit(""))
    length = F.greatest(F.length(url), F.lit(1)).cast("double")

    def share(symbol: Column) -> Column:
        return (F.length(url) - F.length(F.replace(url, symbol, F.lit("")))) / length

    return [F.length(url).cast("double").alias("url_length"),
            F.regexp_count(path, F.lit("/[^/]")).cast("double").alias("depth"),
            (F.regexp_count(url, F.lit("[0-9]")) / length).alias("digit_ratio"),
            F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, s: total - F.when(
                s != "", share(s) * F.log2(share(s))).otherwise(0.0)).alias("entropy"),
            F.regexp_count(url, F.lit(r"[?&][^=&#]+=")).cast("double").alias("parameters"),
            F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix")]


def judge_addresses(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, id_col: str = "page_id",
                    url_col: str = "url", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per page: (id, host, path, rule, verdict, allowed).

    The rule's verdict holds where one fits.  Elsewhere the trees decide;
    ``allowed`` is their probability.  They are fitted on at most
    ``training_rows`` of the addresses that rules judge, those with the
    smallest hashes.  Suffix statistics cover all pages.  If the rules give
    labels of one kind only, that kind is the verdict; without labels, all is
    allowed.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"))
    rows = rows.select("id", "url", host.alias("host"), path.alias("path"))
    verdicts = F.create_map(*[F.lit(v) for rule in rules for v in rule])
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    rows = stored(rows.select("id", "host", "path", "rule", F.xxhash64("url").alias("draw"),
                              F.when(F.col("rule").isNotNull(), (verdicts[F.col("rule")] == ALLOW).cast("double"))
                              .alias("label"), *_features(F.col("url"), F.col("host"), F.col("path"))), "addresses")
    suffixes = rows.groupBy("suffix").agg(
        F.log1p(F.count("*").cast("double")).alias("suffix_count"),
        ((F.coalesce(F.sum("label"), F.lit(0.0)) + 1) / (F.count("label") + 2)).alias("suffix_allowed"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.join(suffixes, "suffix"))
    training = rows.where("label is not null").orderBy("draw", "id").limit(training_rows).select("label", "features")
    kinds = [r.label for r in training.select("label").distinct().collect()]
    if len(kinds) == 2:
        trees = GBTClassifier(maxIter=12, maxDepth=4, seed=42).fit(training)
        rows = trees.transform(rows).withColumn("allowed", vector_to_array("probability")[1])
    else:
        rows = rows.withColumn("allowed", F.lit(kinds[0] if kinds else 1.0))
    learned = F.when(F.col("allowed") >= 0.5, ALLOW).otherwise(BLOCK)
    return rows.select(F.col("id").alias(id_col), "host", "path", "rule",
                       F.coalesce(verdicts[F.col("rule")], learned).alias("verdict"), "allowed")


def q_address_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages may be used, judged by their addresses."""
    return judge_addresses(spark.read.parquet(f"{folder}/pages.parquet"))
