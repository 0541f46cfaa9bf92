"""Places of regular expression matches, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK = 128


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each item of an array combined with all items before it, such as running totals; no item may be null.

    Appending to an array copies it.  Blocks are therefore filled on their own
    and then raised by what the blocks before them come to, so that an array
    of a million items takes seconds.
    """
    def both(before: Column, item: Column) -> Column:
        return F.coalesce(combine(before, item), item)

    def fill(items: Column) -> Column:
        return F.aggregate(items, F.slice(items, 1, 0), lambda done, item: F.concat(
            done, F.array(both(F.get(done, F.size(done) - 1), item))))

    def raise_blocks(blocks: Column) -> Column:
        ends = fill(F.transform(blocks, lambda block: F.get(block, F.size(block) - 1)))
        return let(ends, lambda ends: F.flatten(F.transform(blocks, lambda block, i: let(
            F.get(ends, i - 1), lambda before: F.transform(block, lambda item: both(before, item))))))

    return let(values, lambda values: let(
        F.transform(F.sequence(F.lit(0), (F.size(values) / BLOCK).cast("int")),
                    lambda i: fill(F.slice(values, i * BLOCK + 1, F.lit(BLOCK)))), raise_blocks))


def places(text: Column, pattern: Column, measure: Callable[[Column], Column] = F.length,
           group: int = 0) -> Column:
    """Array of (start, end, value) for the leftmost non-overlapping matches of ``pattern``.

    ``measure`` sizes a stretch of text, by default in code points; ``value``
    is the text of ``group``.  The pattern must not match the empty string.
    """
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(hits)).alias("gap"), hits.alias("hit"),
                         F.regexp_extract_all(text, pattern, F.lit(group)).alias("value"))
    sized = F.transform(parts, lambda part: F.struct(
        (measure(part["gap"]) + measure(part["hit"])).alias("step"), measure(part["hit"]).alias("size"),
        part["value"].alias("value")))

    def place(part: Column, end: Column) -> Column:
        return F.struct((end - part["size"]).alias("start"), end.alias("end"), part["value"].alias("value"))

    return let(sized, lambda parts: F.zip_with(
        parts, running(F.transform(parts, lambda part: part["step"]), lambda a, b: a + b), place))
