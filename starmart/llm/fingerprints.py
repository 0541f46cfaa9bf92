"""Document fingerprints that can be subtracted: invertible Bloom lookup tables.

A text is cut into passages at line and sentence ends, and long ones without such
an end at places that their own characters set, so that an edit changes only the
passages it touches.  Each passage's digest is added to three cells of a small table.  Subtracting the tables of two versions cancels what they
share.  Cells left with a single digest give it up, which frees other cells,
until all differing digests are recovered.  Where a table is too small for
that, the comparison is retried with its digests dealt over four tables.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.matches import let
from starmart.llm.text import read_documents

PASSAGE_END = r"\n+|(?<=[.!?।؟۔]) +|(?<=[。！？｡]) *"
LONG_PASSAGE = 512
_WINDOW = 8  # characters that decide whether a long passage is cut after them
_MEAN_PIECE = 128
_LONGEST_PIECE = 1024
_SIDE_BITS = 4  # choose a digest's cell in each of three parts of a table
_LENGTH_BITS = 16
_ROUNDS = 10
_RETRY_BITS = 2
_MOST_RETRIES = 8
_SLICE_CHARS = 1 << 26
_LEAST_SLICES = 256  # so that small tables keep many tasks busy too


def _pieces(symbols: Column) -> Column:
    """A long passage, given as its characters, cut where the hash of the last few characters says so.

    Stretches without such a place, as in repeated characters, are cut at a
    fixed length from the last one.
    """
    n = F.size(symbols)

    def ends_piece(i: Column) -> Column:
        return F.xxhash64(*[symbols[i - k] for k in range(1, _WINDOW + 1)]).bitwiseAND(F.lit(_MEAN_PIECE - 1)) == 0

    def pairs(bounds: Column, use: Callable[[Column, Column], Column]) -> Column:
        rest = F.size(bounds) - 1
        return F.zip_with(F.slice(bounds, F.lit(1), rest), F.slice(bounds, F.lit(2), rest), use)

    cuts = F.concat(F.array(F.lit(0)), F.filter(F.sequence(F.lit(_WINDOW), n - 1), ends_piece), F.array(n))
    bounds = let(cuts, lambda cuts: F.concat(F.flatten(pairs(cuts, lambda a, b: F.sequence(
        a, b - 1, F.lit(_LONGEST_PIECE)))), F.array(n)))
    return let(bounds, lambda bounds: pairs(bounds, lambda a, b: F.array_join(F.slice(symbols, a + 1, b - a), "")))


def passages(text: Column) -> Column:
    """The passages of a text in order, without what separates them."""
    return F.flatten(F.transform(F.filter(F.split(text, PASSAGE_END, -1), lambda p: p != ""), lambda p: F.when(
        F.length(p) > LONG_PASSAGE, let(F.split(p, ""), _pieces)).otherwise(F.array(p))))


def passage_digests(text: Column) -> Column:
    """Distinct 64-bit digests of the passages of a text; the low bits hold a passage's length."""
    longest = (1 << _LENGTH_BITS) - 1
    return F.array_distinct(F.transform(
        passages(text),
        lambda p: F.xxhash64(p).bitwiseAND(F.lit(~longest)).bitwiseOR(F.least(F.length(p), F.lit(longest)))))


def _length(digest: Column) -> Column:
    return digest.bitwiseAND(F.lit((1 << _LENGTH_BITS) - 1))


def _as_cells(digests: Column, n: int = 1) -> Column:
    """Each digest as a cell that holds it alone, added (n = 1) or taken away (n = -1)."""
    return F.transform(digests, lambda d: F.struct(F.lit(n).alias("n"), d.alias("digests"),
                                                   F.xxhash64(d).alias("checks")))


def sketch(digests: Column) -> Column:
    """A document's digests with their table, which all its comparisons share."""
    return F.struct(digests.alias("digests"), table(_as_cells(digests)).alias("cells"))


def table(singles: Column) -> Column:
    """A table of cells that hold one digest each, added (n = 1) or taken away (n = -1).

    A cell of the table has the sum of their numbers, the exclusive or of
    their digests, and that of the digests' hashes.
    """
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("digests"), F.lit(0).cast("long").alias("checks"))

    def alike(held: Column, low: int, value: Column) -> Column:
        return F.filter(held, lambda c: F.shiftrightunsigned(c["digests"], low).bitwiseAND(F.lit(3)) == value)

    def add(cell: Column, c: Column) -> Column:
        return F.struct((cell["n"] + c["n"]).alias("n"), cell["digests"].bitwiseXOR(c["digests"]).alias("digests"),
                        cell["checks"].bitwiseXOR(c["checks"]).alias("checks"))

    def cells(held: Column, part: int) -> Column:
        low = _LENGTH_BITS + part * _SIDE_BITS
        values = F.sequence(F.lit(0), F.lit(3))
        # Dealing by two bits, then by the other two, looks at each digest 8 times, not 16.
        return F.flatten(F.transform(F.transform(values, lambda high: alike(held, low + 2, high)), lambda some:
                                     F.transform(values, lambda v: F.aggregate(alike(some, low, v), empty, add))))

    return let(singles, lambda held: F.concat(*[cells(held, part) for part in range(3)]))


def _subtract(cells: Column, other: Column) -> Column:
    return F.zip_with(cells, other, lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["digests"].bitwiseXOR(b["digests"]).alias("digests"),
        a["checks"].bitwiseXOR(b["checks"]).alias("checks")))


def differing_length(cells: Column) -> Column:
    """Total length of the passages that a subtracted table holds; null if they can't all be recovered."""
    def peel(state: Column, _: Column) -> Column:
        single = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["digests"]) == c["checks"]))

        def remove(found: Column) -> Column:
            return F.struct(
                F.when(F.size(found) > 0, _subtract(state["cells"], table(found))).otherwise(state["cells"])
                .alias("cells"),
                (state["length"] + F.aggregate(found, F.lit(0).cast("long"), lambda total, c: total + _length(
                    c["digests"]))).alias("length"), (F.size(found) > 0).alias("moving"))

        return F.when(state["moving"], let(F.array_distinct(single), remove)).otherwise(state)

    start = F.struct(cells.alias("cells"), F.lit(0).cast("long").alias("length"), F.lit(True).alias("moving"))
    return let(F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, peel), lambda end: F.when(
        F.forall(end["cells"], lambda c: (c["n"] == 0) & (c["digests"] == 0)), end["length"]))


def likeness(a: Column, b: Column) -> Column:
    """Share of two texts' length, from 0 to 1, that lies in common passages, from their sketches.

    Texts without passages are alike.  Where a pair of tables can't be
    resolved, only its own digests are dealt over four pairs of tables and
    tried again.  What the last retry leaves is compared digest by digest.
    """
    zero = F.lit(0).cast("long")

    def total(digests: Column) -> Column:
        return F.aggregate(digests, zero, lambda t, d: t + _length(d))

    def dealt(pair: Column, retry: Column) -> Column:
        low = _LENGTH_BITS + 3 * _SIDE_BITS + retry * _RETRY_BITS

        def part(digests: Column, k: Column) -> Column:
            return F.filter(digests, lambda d: F.call_function("shiftrightunsigned", d, low).bitwiseAND(
                F.lit((1 << _RETRY_BITS) - 1)) == k)

        return F.transform(F.sequence(F.lit(0), F.lit((1 << _RETRY_BITS) - 1)), lambda k: F.struct(
            part(pair["a"], k).alias("a"), part(pair["b"], k).alias("b")))

    def attempt(state: Column, retry: Column) -> Column:
        tried = F.transform(F.flatten(F.transform(state["open"], lambda p: dealt(p, retry))), lambda p: F.struct(
            p["a"].alias("a"), p["b"].alias("b"),
            # One table with b taken away is the difference of two tables, at half the work.
            differing_length(table(F.concat(_as_cells(p["a"]), _as_cells(p["b"], -1)))).alias("length")))
        return let(tried, lambda pairs: F.struct(
            (state["length"] + F.aggregate(pairs, zero, lambda t, p: t + F.coalesce(p["length"], zero)))
            .alias("length"), F.filter(pairs, lambda p: p["length"].isNull()).alias("open")))

    def retried(a: Column, b: Column) -> Column:
        start = F.struct(zero.alias("length"), F.array(F.struct(
            a.alias("a"), b.alias("b"), F.lit(None).cast("long").alias("length"))).alias("open"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(_MOST_RETRIES - 1)), start, attempt, lambda state: F.aggregate(
            state["open"], state["length"], lambda t, p: t + total(F.array_except(p["a"], p["b"]))
            + total(F.array_except(p["b"], p["a"]))))

    both = total(a["digests"]) + total(b["digests"])
    differing = F.coalesce(differing_length(_subtract(a["cells"], b["cells"])), retried(a["digests"], b["digests"]))
    return let(both, lambda both: F.when(both == 0, 1.0).otherwise(1 - differing / both))


def fingerprint(sketched: Column) -> Column:
    """A table as text: each cell's count and digests in hexadecimal."""
    return F.array_join(F.transform(sketched["cells"], lambda c: F.concat_ws(
        ":", F.hex(c["n"]), F.hex(c["digests"]))), " ")


def _slice_of(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are not above the value, looking at few of them per row."""
    width = math.isqrt(len(bounds)) + 1

    def passed(some: Column) -> Column:
        return F.size(F.filter(some, lambda b: b <= value))

    held = F.lit(bounds).cast("array<long>")
    return let(F.greatest(passed(F.lit(bounds[::width]).cast("array<long>")) - 1, F.lit(0)) * width,
               lambda start: start + passed(F.slice(held, start + 1, F.lit(width))))


def with_next_document(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, digests, next_text, next_digests): each document with the one that follows by id.

    The last document is followed by the first.  Rows that share an id follow each other, in an order that their
    texts set.  A row without an id is followed by an empty text.

    Whole texts are shuffled once: ids are cut into slices of bounded size, each slice is sorted, and the first row
    of a slice is repeated at the end of the slice before.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.length("text")).alias("chars")).first().chars or 0
    slices = max(_LEAST_SLICES, math.ceil(size / _SLICE_CHARS))
    bounds = texts.agg(F.percentile_approx("id", [i / slices for i in range(1, slices)], 10 * slices)).first()[0] or []
    # Rows without an id have slices of their own, below all others.
    apart = -1 - F.pmod(F.xxhash64("text"), F.lit(slices))
    dealt = texts.select("id", "text", F.xxhash64("text").alias("tie"), F.lit(False).alias("again"), F.when(
        F.col("id").isNull(), apart).otherwise(_slice_of(F.col("id"), sorted(set(bounds)))).alias("slice"))
    # One row per slice.
    firsts = (dealt.where("id is not null").groupBy("slice").agg(F.min(F.struct("id", "tie")).alias("first"))
              .orderBy("slice").collect())
    ends = docs.sparkSession.createDataFrame([(f.first.id, f.first.tie, firsts[i - 1].slice) for i, f in enumerate(
        firsts)], "id long, tie long, before int")
    repeated = (dealt.join(F.broadcast(ends), ["id", "tie"])
                .select("id", "text", "tie", F.lit(True).alias("again"), F.col("before").cast("long").alias("slice")))
    rows = dealt.withColumn("slice", F.col("slice").cast("long")).unionByName(repeated)
    in_order = Window.partitionBy("slice").orderBy("again", "id", "tie")

    def following(column: str) -> Column:
        return F.when(F.col("id").isNotNull(), F.lead(column).over(in_order))

    return (rows.withColumn("digests", passage_digests(F.col("text")))
            .withColumns({"next_text": following("text"), "next_digests": following("digests")}).where("not again")
            .select("id", "text", "digests", F.coalesce("next_text", F.lit("")).alias("next_text"),
                    F.coalesce("next_digests", F.array().cast("array<long>")).alias("next_digests")))


def q_edited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How far fingerprints tell an edited document from another one.

    The edit replaces the last quarter of a text by the start of the next
    document.
    """
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    rows = with_next_document(read_documents(spark, folder)).withColumn("edited", edited)
    rows = rows.select("id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       F.col("digests").alias("own"), passage_digests(F.col("edited")).alias("edited"),
                       "next_digests")
    rows = rows.select("id", "n_chars", "edited_sha256", sketch(F.col("own")).alias("own"),
                       sketch(F.col("edited")).alias("edited"), sketch(F.col("next_digests")).alias("following"))
    return rows.select(F.col("id").alias("doc_id"), "n_chars", "edited_sha256",
                       fingerprint(F.col("own")).alias("fingerprint"),
                       fingerprint(F.col("edited")).alias("edited_fingerprint"),
                       likeness(F.col("own"), F.col("edited")).alias("near_edited"),
                       likeness(F.col("own"), F.col("following")).alias("near_next"))
