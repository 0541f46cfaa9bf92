"""Near duplicates by SimHash, found through signatures with one bit left out.

A fingerprint of 64 bits is cut into few segments, so few that two linked
fingerprints differ by at most one bit in at least one segment.  For each bit,
a fingerprint is indexed under its segment with that bit left out: linked
fingerprints then share a signature, and an equality shuffle brings them
together for verification.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.components import component_labels
from starmart.llm.text import map_texts, read_documents, stored, utf8_texts

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
GROUP_ROWS = 4096  # signatures with more fingerprints are compared block against block
_SHINGLES_AT_ONCE = 1 << 16
_SMALL_GROUP = 8


def simhash(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text: bit i is set if it is in over half the shingle hashes.

    A-Z are lower-cased, words end at white space, repeated shingles count
    each time.  A text with fewer words is one shingle; one with none gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    width = min(width, len(words))
    starts = np.concatenate([[0], gaps + 1])[:len(words) - width + 1]
    ends = np.concatenate([gaps, [len(joined)]])[width - 1:]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        part = slice(at, at + _SHINGLES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts[part].tolist(), ends[part].tolist())], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int,
                 carried: Sequence[Column] = ()) -> DataFrame:
    """(id, *carried, bits): each document's fingerprint as a signed 64-bit number."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        values = np.array([simhash(t, width) for t in utf8_texts(texts)], dtype=np.uint64)
        return [pa.array(values.view(np.int64))]

    return map_texts(docs, text_col, [F.col(id_col).cast("long").alias("id"), *carried], compute,
                     [T.StructField("bits", T.LongType())])


def signatures(nodes: DataFrame, max_bits: int) -> DataFrame:
    """(signature, node, bits): 64 rows per fingerprint, one for each bit left out."""
    segments = max_bits // 2 + 1  # then one of them differs by at most one bit
    edges = [64 * k // segments for k in range(segments + 1)]
    keys = []
    for low, high in zip(edges, edges[1:]):
        segment = F.shiftrightunsigned("bits", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        for bit in range(low, high):
            rest = segment.bitwiseAND(F.lit(~(1 << (bit - low))))
            keys.append(rest.bitwiseXOR(F.shiftleft(F.lit(bit).cast("long"), 58)))
    return nodes.select(F.explode(F.array(*keys)).alias("signature"), "node", "bits")


def _spanning_links(nodes: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Enough links to connect what is linked: each node is reached once, from a node near it."""
    left, right, waiting = [], [], np.arange(len(nodes))
    while len(waiting) > 1:
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            at = frontier.pop()
            near = np.bitwise_count(bits[waiting] ^ bits[at]) <= max_bits
            reached, waiting = waiting[near], waiting[~near]
            left.append(np.full(len(reached), nodes[at]))
            right.append(nodes[reached])
            frontier.extend(reached)
    return left, right


def _links_in_groups(max_bits: int):
    """Streams rows sorted by group and emits verified links inside each group."""
    def links(nodes: np.ndarray, bits: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        sizes = np.diff(np.concatenate([starts, [len(group)]]))
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        small = np.repeat(sizes <= _SMALL_GROUP, sizes)
        for lag in range(1, _SMALL_GROUP):
            at = np.flatnonzero((group[lag:] == group[:-lag]) & small[lag:])
            at = at[np.bitwise_count(bits[at] ^ bits[at + lag]) <= max_bits]
            left.append(nodes[at])
            right.append(nodes[at + lag])
        for k in np.flatnonzero(sizes > _SMALL_GROUP):
            part = slice(starts[k], starts[k] + sizes[k])
            a, b = _spanning_links(nodes[part], bits[part], max_bits)
            left += a
            right += b
        pairs = np.unique(np.stack([np.concatenate(left), np.concatenate(right)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in ("node", "bits", "group")])
            held = np.concatenate([held, rows], axis=1)
            whole = np.flatnonzero(held[2] != held[2, -1]) if held.shape[1] else []
            if len(whole):  # the last group may go on in the next batch
                cut = whole[-1] + 1
                yield links(held[0, :cut], held[1, :cut].view(np.uint64), held[2, :cut])
                held = held[:, cut:]
        if held.shape[1]:
            yield links(held[0], held[1].view(np.uint64), held[2])

    return run


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(a, b): verified links that connect all fingerprints at most ``max_bits`` apart.

    ``nodes`` has one row per distinct fingerprint (node, bits).  Fingerprints
    that share a signature form a group.  A group of over ``group_rows`` is
    dealt into blocks and every pair of blocks is compared in a task of its
    own, so no task holds more than two blocks and no link is lost.
    """
    keyed = signatures(nodes, max_bits)
    large = (keyed.groupBy("signature").agg(F.count("node").alias("n")).where(F.col("n") > group_rows)
             .select("signature", F.ceil(2 * F.col("n") / group_rows).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (keyed.join(large, "signature", "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("signature", F.least("block", "other"), F.greatest("block", "other"))
                     .alias("group"), "node", "bits"))
    # Two signatures whose hashes collide only meet in one group; links are verified either way.
    return (dealt.repartition("group").sortWithinPartitions("group", "node")
            .mapInArrow(_links_in_groups(max_bits), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    carried: Sequence[Column] = ()) -> DataFrame:
    """One row per document: (id, *carried, fingerprint, component_id).

    Documents whose fingerprints differ by at most ``max_bits`` are linked;
    the component is the smallest id reachable over links.  A null text is
    empty, and all texts without words are linked.  Rows without an id get
    the component of their fingerprint, which is null if no row of that
    fingerprint has an id.  Repeated rows repeat their result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, width, carried), "fingerprints")
    nodes = stored(prints.groupBy("bits").agg(F.min("id").alias("node")).where("node is not null"),
                   "distinct-fingerprints")
    labels = component_labels(near_links(nodes, max_bits))
    placed = nodes.join(labels, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(placed, "bits", "left").select(
        F.col("id").alias(id_col), *prints.columns[1:-1], F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id")


def q_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are nearly the same."""
    return near_duplicates(read_documents(spark, folder))
