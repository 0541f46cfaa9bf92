"""Links between two kinds of things, packed into cells, for jobs that pass values along all links again and again.

Both kinds are dealt into as many blocks; a cell holds the links between one
block of each, as positions in the cell's own lists of ids.  A round then moves
one value per thing and cell instead of one row per link.  A frequent id has its
links in a whole row of cells, so no task holds all of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CELL = ("cell long, a_ids array<long>, b_ids array<long>, a_at binary, b_at binary, "
         "a_total binary, b_total binary")


def _pack(links: pa.Table) -> pa.Table:
    """One row: the distinct ids of both sides, and for each link where its ends stand among them."""
    value = links["value"].to_numpy()
    row = {"cell": pa.array([links["cell"][0].as_py()])}
    for side in "ab":
        column = links[side].combine_chunks()
        ids = column.unique()
        at = pc.index_in(column, value_set=ids).to_numpy(zero_copy_only=False).astype(np.int32)
        row[f"{side}_ids"] = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
        row[f"{side}_at"] = pa.array([at.tobytes()], pa.binary())
        row[f"{side}_total"] = pa.array([np.bincount(at, value, len(ids)).tobytes()], pa.binary())
    return pa.table({name: row[name] for name in ("cell", "a_ids", "b_ids", "a_at", "b_at", "a_total", "b_total")})


class LinkCells:
    """The links of ``links`` (columns ``a``, ``b`` and ``value``), packed and kept by the executors until :meth:`close`.

    Ids are longs; a missing id is an id like any other.
    """

    def __init__(self, links: DataFrame, a: str, b: str, value: str):
        self.names = {"a": a, "b": b}
        # About as many cells as shuffle partitions.
        self.blocks = math.ceil(math.sqrt(int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
        cell = self._block(a) * self.blocks + self._block(b)
        self.cells = (links.select(cell.alias("cell"), F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"),
                                   F.col(value).cast("double").alias("value"))
                      .groupBy("cell").applyInArrow(_pack, _CELL)
                      .repartition(self.blocks ** 2, "cell").persist(StorageLevel.MEMORY_AND_DISK))

    def _block(self, key: str) -> Column:
        return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(self.blocks))

    def totals(self, to: str, given: DataFrame | None = None) -> DataFrame:
        """For each id of side ``to`` ("a" or "b"): n, its links, and total, the sum of their values.

        ``given`` has an id column, named as the other side's, and ``offset``; each link's value is lessened by the
        offset of its other end.
        """
        other = "b" if to == "a" else "a"
        key = self.names[to]

        def sums(cell: pa.Table, offsets: pa.Table | None = None) -> pa.Table:
            parts = []
            for row in range(cell.num_rows):
                ids = cell[f"{to}_ids"][row].values
                at = np.frombuffer(cell[f"{to}_at"][row].as_py(), np.int32)
                total = np.frombuffer(cell[f"{to}_total"][row].as_py())
                if offsets is not None:
                    place = pc.index_in(cell[f"{other}_ids"][row].values, value_set=offsets["id"].combine_chunks())
                    offset = offsets["offset"].to_numpy()[place.to_numpy(zero_copy_only=False)]
                    ends = np.frombuffer(cell[f"{other}_at"][row].as_py(), np.int32)
                    total = total - np.bincount(at, offset[ends], len(ids))
                parts.append(pa.table({key: ids, "n": np.bincount(at, minlength=len(ids)), "total": total}))
            return pa.concat_tables(parts) if parts else pa.table(
                {key: pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "total": pa.array([], pa.float64())})

        schema = f"`{key}` long, n long, total double"
        if given is None:
            found = self.cells.mapInArrow(
                lambda batches: (b for x in batches for b in sums(pa.Table.from_batches([x])).to_batches()), schema)
        else:
            end = self.names[other]
            across = F.explode(F.sequence(F.lit(0), F.lit(self.blocks - 1)))
            step, own = (self.blocks, 1) if to == "a" else (1, self.blocks)
            sent = (given.select(F.col(end).alias("id"), "offset", self._block(end).alias("_own"), across.alias("_across"))
                    .select((F.col("_across") * step + F.col("_own") * own).cast("long").alias("cell"), "id", "offset"))
            found = self.cells.groupBy("cell").cogroup(sent.groupBy("cell")).applyInArrow(sums, schema)
        return found.groupBy(key).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    def close(self) -> None:
        self.cells.unpersist()
