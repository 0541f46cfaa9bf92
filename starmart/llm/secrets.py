"""Secrets in texts: known forms, and strings that pass for random.

Known forms are found by pattern.  Any other long string of letters and digits,
except words of lower-case letters only, gets the smallest usual encoding that fits it, and a battery of tests for that
alphabet: chi-squared for even use of symbols, runs above and below the middle
of the alphabet, and correlation of neighbouring symbols.  Strings without a
digit must also mix their cases like random ones and use rarer letters than
words do, and strings of digits must not count up or down.  A string is a
secret if the battery does not rule out randomness and an ordinary string of
its length would hardly score so evenly; the second chance is held to a false
discovery rate over all strings of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.matches import LOWER, UPPER, let, places, running
from starmart.llm.text import read_documents

KINDS = ("assign", "access", "hex", "random")
ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX_STRING = "[0-9a-f]{32,}"
CANDIDATE = "[A-Za-z0-9+/_-]{20,}"
DIGITS = "0123456789"
HEX, BASE_36 = DIGITS + "abcdef", DIGITS + LOWER
COMMON_LETTERS, COMMON_SHARE = "[acdehilnorstuACDEHILNORSTU]", 0.84  # of the letters in words
FALSE_DISCOVERIES = 0.01
LEAST_RANDOMNESS = 0.001
_FAR = (1 << 31) - 1  # beyond the end of any text
_NO_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _below(z: Column) -> Column:
    """Chance that a standard normal value lies below ``z`` (error under 0.0002)."""
    return 1 / (1 + F.exp(-(0.07056 * z * z * z + 1.5976 * z)))


def _battery(token: Column) -> Column:
    """(random, ordinary): chances that a random string is less even, and an ordinary one as even."""
    lower, upper = F.lower(token), F.upper(token)
    one_case = (token == lower) | (token == upper)
    alphabet = (F.when(token.rlike("^[0-9]+$"), DIGITS)
                .when(one_case & lower.rlike("^[0-9a-f]+$"), HEX)
                .when(token.rlike("^[A-Z]+$"), UPPER)
                .when(token.rlike("^[A-Z2-7]+$"), UPPER + "234567")
                .when(one_case & lower.rlike("^[0-9a-z]+$"), BASE_36)
                .when(token.rlike("^[A-Za-z]+$"), UPPER + LOWER).otherwise(UPPER + LOWER + DIGITS + "+/"))

    def written(alphabet: Column) -> Column:
        return F.struct(F.when(alphabet.isin(HEX, BASE_36), lower).otherwise(F.translate(token, "-_", "+/"))
                        .alias("text"), alphabet.alias("alphabet"))

    def measure(chosen: Column) -> Column:
        text, alphabet = chosen["text"], chosen["alphabet"]
        symbols = F.split(text, "")
        return F.struct(
            F.length(text).cast("double").alias("n"), F.length(alphabet).cast("double").alias("k"),
            text.rlike("[0-9]").alias("digits"), F.regexp_count(text, F.lit("[A-Z]")).alias("upper"),
            F.regexp_count(text, F.lit("[a-z]")).alias("lower"),
            F.regexp_count(text, F.lit(COMMON_LETTERS)).alias("common"),
            # A symbol that occurs c times adds c squared.
            F.aggregate(F.array_distinct(symbols), F.lit(0.0), lambda total, s: total + F.pow(
                F.length(text) - F.length(F.replace(text, s, F.lit(""))), F.lit(2.0))).alias("squares"),
            # Centred on the middle of the alphabet.
            F.transform(symbols, lambda s: F.position(s, alphabet) - 0.5 - F.length(alphabet) / 2).alias("codes"))

    def compare(p: Column) -> Column:
        codes, rest = p["codes"], F.size(p["codes"]) - 1
        neighbours = F.zip_with(F.slice(codes, F.lit(1), rest), F.slice(codes, F.lit(2), rest), lambda a, b: a * b)
        steps = F.zip_with(F.slice(codes, F.lit(1), rest), F.slice(codes, F.lit(2), rest), lambda a, b: F.abs(a - b))
        return F.struct(
            *[p[name].alias(name) for name in ("n", "k", "squares", "digits", "upper", "lower", "common")],
            F.size(F.filter(steps, lambda s: s <= 1)).alias("steps"),
            F.size(F.filter(codes, lambda c: c > 0)).cast("double").alias("high"),
            F.size(F.filter(neighbours, lambda x: x < 0)).cast("double").alias("changes"),
            F.aggregate(neighbours, F.lit(0.0), lambda total, x: total + x).alias("products"))

    def score(p: Column) -> Column:
        n, k = p["n"], p["k"]
        uneven = (k * p["squares"] / n - n - (k - 1)) / F.sqrt(2 * (k - 1))
        both = 2 * p["high"] * (n - p["high"])
        runs = F.coalesce(F.try_divide(p["changes"] - both / n, F.sqrt(F.greatest(both * (both - n), F.lit(0.0))
                                                                      / (n * n * (n - 1)))), F.lit(9.0))
        correlation = p["products"] * 12 / (k * k) / F.sqrt(n - 1)  # codes have variance k*k/12
        least = F.least(1 - _below(uneven), 2 * _below(-F.abs(runs)), 2 * _below(-F.abs(correlation)))
        # Two symbols of an ordinary string agree this often; the excess grows with its length.
        agree = F.greatest(F.lit(0.07), 3 / k)
        even = _below(uneven - n * (k * agree - 1) / F.sqrt(2 * (k - 1)))
        letters = p["upper"] + p["lower"]
        cases = F.when((p["upper"] > 0) & (p["lower"] > 0) & ~p["digits"],
                       2 * _below(-F.abs(p["upper"] - p["lower"]) / F.sqrt(letters)))
        # Of two random digits, 28% are equal or neighbours; roots even out the spread of counts.
        counting = F.when(k == len(DIGITS), _below(2 * (F.sqrt((n - 1) * 0.28 + 0.375) - F.sqrt(p["steps"] + 0.375))))
        rare = F.when(~p["digits"], _below((p["common"] - COMMON_SHARE * letters) / F.sqrt(
            F.greatest(letters, F.lit(1)) * COMMON_SHARE * (1 - COMMON_SHARE))))
        return F.struct(F.least(3 * least, F.lit(1.0), cases, counting).alias("random"),
                        F.greatest(even, rare).alias("ordinary"))

    return let(let(let(let(alphabet, written), measure), compare), score)


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda p: F.struct(p["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                                                 p["end"].alias("end")))


def _without_known(spans: Column) -> Column:
    """``spans``, by start, without the random ones that overlap a known form."""
    random = KINDS.index("random")
    reach = running(F.transform(spans, lambda s: F.when(s["kind"] == random, 0).otherwise(s["end"])), F.greatest)
    # Seen from the end of the text, the nearest known form that starts later.
    later = F.reverse(running(F.reverse(F.transform(spans, lambda s: F.when(
        s["kind"] == random, _FAR).otherwise(s["start"]))), F.least))
    return let(F.struct(reach.alias("reach"), later.alias("later")), lambda known: F.filter(spans, lambda s, i: (
        s["kind"] != random) | ((known["reach"][i] <= s["start"]) & (known["later"][i] >= s["end"]))))


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, secrets) per document: arrays of (start, kind, end) in code points, end exclusive.

    ``base`` holds the known forms, ``secrets`` those and the strings that
    pass for random; ``kind`` indexes :data:`KINDS`.  Strings without a digit
    or an upper-case letter are taken for words and not tested.  A null text
    has none.
    One pass over the texts, without a shuffle.
    """
    text = F.col("text")

    def found(pattern: str, group: int = 0) -> Column:
        return F.when(text.rlike(pattern), places(text, F.lit(pattern), group=group))

    none = F.array().cast(_NO_SPANS)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select(
        "id", F.array_sort(F.concat(
            F.coalesce(_spans(F.filter(found(ASSIGNED, 2), lambda p: F.length(p["value"]) >= 8), "assign"), none),
            F.coalesce(_spans(found(ACCESS_KEY), "access"), none),
            F.coalesce(_spans(found(HEX_STRING), "hex"), none))).alias("base"),
        F.filter(found(CANDIDATE), lambda p: p["value"].rlike("[0-9A-Z]")).alias("candidates"))
    rows = rows.withColumn("tested", F.transform("candidates", lambda p: F.struct(
        p["start"].alias("start"), p["end"].alias("end"), _battery(p["value"]).alias("chance"))))
    # Benjamini-Hochberg: the largest chance not above its share of the allowed rate.
    ordered = F.array_sort(F.transform("tested", lambda t: t["chance"]["ordinary"]))
    limit = F.array_max(F.transform(ordered, lambda p, i: F.when(
        p <= FALSE_DISCOVERIES * (i + 1) / F.size("tested"), p)))
    passed = let(F.coalesce(limit, F.lit(-1.0)), lambda most: F.filter("tested", lambda t: (
        t["chance"]["ordinary"] <= most) & (t["chance"]["random"] >= LEAST_RANDOMNESS)))
    every = let(F.array_sort(F.concat("base", _spans(passed, "random"))), _without_known)
    return rows.select(F.col("id").alias(id_col), "base", F.coalesce(every, F.col("base")).alias("secrets"))


def q_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold credentials."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return find_secrets(read_documents(spark, folder)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))
