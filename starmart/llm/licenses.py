"""Licence scan: ordered signatures, gated by words, with contained matches suppressed.

One search for a few key words passes over every text.  Only texts with a hit
are normalised, and only the signatures whose required word occurs are tried.
A match inside a longer one is dropped, and of equal matches the signature
with the better priority stays, so ``cc by nc`` is not also reported as
``cc by`` by the signatures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.license_rules import license_rules
from starmart.llm.matches import ascii_lower, let, places, running
from starmart.llm.text import read_documents

PHRASES = (("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"),
           ("mit license", "mit"))
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CONFIDENCE = {1: 1.0, 2: 1.0, 3: 0.8, 4: 0.9, 5: 0.6}
_DETECTIONS = "array<struct<start:int,before_end:int,priority:int,label:string>>"


def _gate(rules: list[tuple[int, str, str, str]], phrases) -> str:
    """Finds every text in which a phrase or the required word of a rule can occur."""
    needed = sorted({word for _, _, word, _ in rules} | {phrase.split()[-1] for phrase, _ in phrases})
    return rf"(?i)(?<![0-9a-z])(?:{'|'.join(needed)})(?![0-9a-z])"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: tuple[tuple[str, str], ...] = PHRASES) -> DataFrame:
    """One row per document: words, phrase places and licence detections.

    Returns (id, n_words, phrases, detections).  Words are runs of letters,
    digits and characters beyond ASCII, with A-Z lower-cased, counted from 0.
    ``phrases`` has (start, label) for every place of a phrase; ``detections``
    has (start, end, priority, label) for the signatures that remain.  A null
    text has no words.  One pass over the texts, without a shuffle.
    """
    rules = license_rules()
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(ascii_lower(text), BREAK, " ")), F.lit(" "))
    rows = docs.select(F.col(id_col).alias("id"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                       F.when(text.rlike(_gate(rules, phrases)), plain).alias("plain"))

    def starts(phrase: str, label: str) -> Column:
        # Only the first word is consumed, so places that overlap are all found.
        first, _, rest = phrase.partition(" ")
        pattern = f"(?<= ){first}(?= {rest}{' ' if rest else ''})"
        return F.when(F.contains("plain", F.lit(f" {phrase} ")), F.transform(
            places(F.col("plain"), F.lit(pattern), _spaces),
            # Each place is preceded by one space more than words.
            lambda p: F.struct((p["start"] - 1).alias("start"), F.lit(label).alias("label"))))

    none = F.array().cast("array<struct<start:int,label:string>>")
    table = F.array(*[F.struct(F.lit(p).alias("priority"), F.lit(label).alias("label"), F.lit(word).alias("word"),
                               F.lit(f"(?<= ){pattern}(?= )").alias("pattern")) for p, label, word, pattern in rules])
    known = F.array(*[F.lit(w) for w in sorted({word for _, _, word, _ in rules})])
    rows = rows.select("id", "n_words", "plain", F.array_sort(F.concat(*[
        F.coalesce(starts(*p), none) for p in phrases])).alias("phrases"),
        F.array_intersect(known, F.split("plain", " ")).alias("present"))

    def detect(rule: Column) -> Column:
        return F.transform(places(F.col("plain"), rule["pattern"], _spaces), lambda p: F.struct(
            (p["start"] - 1).alias("start"), (-p["end"]).alias("before_end"), rule["priority"].alias("priority"),
            rule["label"].alias("label")))

    tried = F.filter(table, lambda rule: F.array_contains("present", rule["word"]))
    # By start, then longest, then priority: a match is contained if an earlier one reaches as far.
    found = F.array_sort(F.flatten(F.transform(tried, detect)))

    def outermost(found: Column) -> Column:
        reach = running(F.transform(found, lambda d: -d["before_end"]), F.greatest)
        return let(reach, lambda reach: F.filter(found, lambda d, i: -d["before_end"] > F.coalesce(
            F.get(reach, i - 1), F.lit(-1))))

    kept = let(found, outermost)
    return rows.select(F.col("id").alias(id_col), "n_words", "phrases", F.transform(
        F.coalesce(F.when(F.size("present") > 0, kept), F.array().cast(_DETECTIONS)),
        lambda d: F.struct(d["start"].alias("start"), (-d["before_end"]).alias("end"),
                           d["priority"].alias("priority"), d["label"].alias("label"))).alias("detections"))


def q_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents name or grant."""
    places_of = F.transform("phrases", lambda p: p["start"]).cast("array<long>")
    base = F.array_distinct(F.transform("phrases", lambda p: p["label"]))
    all_labels = F.array_union(base, F.transform("detections", lambda d: d["label"]))
    levels = F.create_map(*[F.lit(v) for pair in CONFIDENCE.items() for v in pair])
    score = F.array_max(F.transform("detections", lambda d: levels[d["priority"]]))
    return scan_licenses(read_documents(spark, folder)).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places_of).alias("first_word"), F.array_max(places_of).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(all_labels), ",").alias("labels"),
        F.coalesce(score, F.when(F.size("phrases") > 0, 0.8), F.lit(0.0)).alias("score"))
