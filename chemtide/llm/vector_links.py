"""Near-duplicate vectors by collision counting on one-dimensional projections.

Vectors of unit length are projected on many random directions. Two passes use
the sorted projections:

* Ends. On each of many directions only the vectors at the upper end of the sort
  order meet; close vectors tend to lie there together, others rarely do. The
  number of directions follows from the chance that two vectors at the cosine
  threshold share an end, so that all but ``miss`` of them do. The length of an
  end follows from the number of vectors, so groups stay small as tables grow.
* Windows. Among vectors that meet, each is the centre of a window on
  ``WINDOWS`` further sorted directions. Pairs whose number of window collisions
  reaches a threshold, set for the same chance at the cosine threshold, are
  compared exactly in double precision.

Equal vectors count once, with their number. A pair that meets at several ends
is counted at the first only, so no list of pairs is ever shuffled: tasks return
link counts and a spanning forest.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtide.llm.components import components
from chemtide.llm.groups import Unions, whole_groups
from chemtide.llm.store import saved
from chemtide.sources.tables import read_table

WINDOWS = 24
END_ROWS = 400
BLOCK_ROWS = 1000
_normal = NormalDist()


def shared_end_chance(cut: float, cosine: float) -> float:
    """Chance that two unit vectors at ``cosine`` both project beyond ``cut`` on a random direction."""
    x = np.linspace(cut, cut + 8, 2001)
    spread = np.sqrt(1 - cosine**2)
    beyond = np.array([1 - _normal.cdf((cut - cosine * v) / spread) for v in x])
    density = np.exp(-x**2 / 2) / np.sqrt(2 * np.pi)
    return float(np.sum(beyond * density) * (x[1] - x[0]))


def end_plan(rows: int, cosine: float, miss: float) -> tuple[float, int]:
    """``(cut, directions)``: where ends begin, and how many directions are needed."""
    share = min(0.25, END_ROWS / max(rows, 1))
    cut = _normal.inv_cdf(1 - share)
    return cut, int(np.ceil(np.log(miss) / np.log1p(-shared_end_chance(cut, cosine))))


def window_plan(cosine: float, miss: float) -> tuple[float, int]:
    """``(half width, least collisions)`` of the window count."""
    half = 2 * np.sqrt(2 - 2 * cosine)
    hit, total, chance = 2 * _normal.cdf(2) - 1, 0.0, 1.0
    from math import comb

    for least in range(WINDOWS + 1):
        total += comb(WINDOWS, least) * hit**least * (1 - hit) ** (WINDOWS - least)
        if total > miss:
            return float(half), least
    return float(half), int(chance)


def directions(dim: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dim]).standard_normal((dim, count)).astype(np.float32)


def _unit(column: pa.Array) -> np.ndarray:
    raw = np.frombuffer(b"".join(x.as_buffer() for x in column), np.float64)
    return raw.reshape(len(column), -1)


def _ends(cut: float, count: int):
    """Emit each vector at each end where it lies, with all its ends."""
    def run(batches):
        for batch in batches:
            sizes = np.array([len(x.as_buffer()) // 8 for x in batch.column("unit")])
            for dim in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == dim)))
                values = _unit(part.column("unit")).astype(np.float32)
                at, ends = [], []
                for lo in range(0, count, 1024):
                    high = values @ directions(int(dim), min(1024, count - lo), lo) > cut
                    r, c = np.nonzero(high)
                    at.append(r)
                    ends.append(c + lo)
                at, ends = np.concatenate(at), np.concatenate(ends)
                order = np.lexsort((ends, at))
                at, ends = at[order], ends[order]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(at, np.arange(len(values) + 1)), pa.int32()), pa.array(ends, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), pa.array(np.full(len(values), dim), pa.int32()), lists],
                    ["node", "dim", "ends"])
    return run


def _earlier_end(ends: list[np.ndarray], i: np.ndarray, j: np.ndarray, here: int) -> np.ndarray:
    """Which pairs also share an end before ``here``."""
    width = max(1, max(int(np.searchsorted(e, here)) for e in ends))
    a = np.full((len(ends), width), -1)
    for k, e in enumerate(ends):
        n = int(np.searchsorted(e, here))
        a[k, :n] = e[:n]
    out = np.zeros(len(i), bool)
    for x in range(width):
        mine = a[i, x]
        out |= (mine >= 0) & (a[j] == mine[:, None]).any(axis=1)
    return out


def _linked(cosine: float, half: float, least: int):
    def run(batches):
        for table, bounds in whole_groups(batches, "cell"):
            table = table.to_batches()[0]
            nodes, copies = table.column("node"), table.column("copies").to_numpy()
            sides, here = table.column("side").to_numpy(), table.column("end").to_numpy()
            more, a, b = np.zeros(len(copies), np.int64), [], []
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                if hi - lo < 2:
                    continue
                units = _unit(table.column("unit").slice(lo, hi - lo))
                left = np.flatnonzero(sides[lo:hi] == 0)
                right = np.flatnonzero(sides[lo:hi] == 1)
                own = not len(right)
                right = left if own else right
                if not len(left):
                    continue
                turned = (units.astype(np.float32) @ directions(units.shape[1], WINDOWS, -1 % 2**31)).T
                hits = np.zeros((len(left), len(right)), np.uint8)
                for line in turned:
                    hits += np.abs(line[left][:, None] - line[right]) <= half
                i, j = np.nonzero(np.triu(hits >= least, 1) if own else hits >= least)
                i, j = left[i], right[j]
                for k in range(0, len(i), 1 << 16):
                    x, y = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
                    close = np.einsum("ij,ij->i", units[x], units[y]) >= cosine
                    x, y = x[close], y[close]
                    if not len(x):
                        continue
                    ends = [e.values.to_numpy() for e in table.column("ends").slice(lo, hi - lo)]
                    first = ~_earlier_end(ends, x, y, int(here[lo]))
                    x, y = x[first], y[first]
                    np.add.at(more, lo + x, copies[lo + y])
                    np.add.at(more, lo + y, copies[lo + x])
                    known = Unions(np.arange(hi - lo))
                    for p, q in zip(x.tolist(), y.tolist()):
                        if known.join(p, q):
                            a.append(lo + p)
                            b.append(lo + q)
            some = np.flatnonzero(more)
            none = pa.nulls(len(some), pa.binary())
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(some)), pa.array(more[some]), none],
                                             ["a", "links", "b"])
            yield pa.RecordBatch.from_arrays(
                [nodes.take(pa.array(a, pa.int64())), pa.nulls(len(a), pa.int64()), nodes.take(pa.array(b, pa.int64()))],
                ["a", "links", "b"])
    return run


def _units(batches):
    """Unit vectors in double precision as bytes; null for vectors that cannot be compared."""
    for batch in batches:
        out = []
        for vector in batch.column(1):
            v = None
            if vector.is_valid and len(vector) and not vector.values.null_count:
                v = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                top = np.abs(v).max()
                v = v / top if np.isfinite(top) and top > 0 else None
            out.append(None if v is None else (v / np.sqrt(v @ v)).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["vec_id", "unit"])


def vector_links(vectors: DataFrame, cosine: float = 0.9, miss: float = 0.002,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors``.

    ``n_links`` counts the other rows found at a cosine of ``cosine`` or more,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    the rows that carry it. Null, empty and zero vectors, and those with null or
    non-finite components, link with nothing; vectors of different lengths never
    link. Rows without an id are linked and counted but name no component. About
    ``2 * miss`` of the pairs at the threshold itself are not found, and fewer
    of the closer ones.
    """
    vectors = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("embedding"))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    rows = saved(vectors.mapInArrow(_units, f"vec_id {kind}, unit binary").withColumn(
        "node", F.unhex(F.sha2("unit", 256))), "vector-rows")
    nodes = saved(rows.where("unit is not null").groupBy("node").agg(
        F.first("unit").alias("unit"), F.count("*").alias("copies"), F.min("vec_id").alias("least")), "vector-nodes")
    cut, count = end_plan(nodes.count(), cosine, miss)
    half, least = window_plan(cosine, miss)
    ends = saved(nodes.select("node", "unit").repartition("node").mapInArrow(
        _ends(cut, count), "node binary, dim int, ends array<int>"), "vector-ends")
    spread = ends.select("node", "dim", F.explode("ends").alias("end"))
    blocks = spread.groupBy("dim", "end").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    placed = spread.join(blocks, ["dim", "end"]).withColumn("block", F.expr("pmod(xxhash64(node, end), blocks)"))
    # a block meets itself and every other block of its end once
    met = placed.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).select(
        "node", "end", F.when(F.col("block") <= F.col("other"), 0).otherwise(1).alias("side"),
        F.xxhash64("dim", "end", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))
    cells = (met.join(nodes.select("node", "unit", "copies").join(ends.select("node", "ends"), "node"), "node")
             .repartition("cell").sortWithinPartitions("cell"))
    found = saved(cells.mapInArrow(_linked(cosine, half, least), "a binary, links long, b binary"), "vector-links")
    roots = components(found.where("b is not null").select("a", "b"))
    links = found.where("links is not null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = (nodes.select("node", "copies", "least").join(links, "node", "left").join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    lowest = named.groupBy("root").agg(F.min("least").alias("component_id"))
    named = named.join(lowest, "root").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(named, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id")).withColumn(
            "kept", F.coalesce(F.expr("vec_id = component_id"), F.lit(False)))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of the whole ``embeddings`` table."""
    return vector_links(read_table(spark, data_dir, "embeddings"))
