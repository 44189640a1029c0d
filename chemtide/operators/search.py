"""Exact top-k fingerprint search: one probe, many probes, and the catalog against itself.

Scores:

- Hamming distance (the default; squared Euclidean distance on 0/1 vectors),
  lower is nearer, ties by id ascending;
- Tanimoto similarity ``|A and B| / |A or B|`` (0 for an empty union), higher is
  nearer, ties by id ascending.

One probe is a scan with an unrolled popcount expression and a
``TakeOrderedAndProject``: each partition keeps its own best k and only those
reach the single final merge.

Many probes are a block-nested-loop join laid out as a grid that skips most
pairs. Equal fingerprints are compared once, whatever number of probes or index rows
share them. Index rows are kept by the nearest of some centres. A probe's k-th best row
near its own centre bounds its answer, and the triangle inequality then tells
which rows cannot be within that bound. Probes meet the index in cells of bounded
size, one task each. A cell first compares the bits that vary most, which
rules out nearly all remaining rows, and emits at most k rows per probe, so no pair
ever becomes a row. A window on the probe id merges the per-cell lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chemtide.functions import fingerprints as FP
from chemtide.session import run_folder
from chemtide.sources.tables import work_partitions, write_table

HAMMING = "hamming"
TANIMOTO = "tanimoto"

# Bounds of the grid: probe rows and index rows that one task holds.
PROBE_CELL_ROWS = 262_144
INDEX_CELL_ROWS = 262_144
# Index rows of one neighbourhood that give a probe its first bound.
HOME_ROWS = 2048
# The bound comes from this many neighbourhoods at least, and from more until they hold so many rows.
_HOMES = 3
_LEAST_HOME_ROWS = 1024
# Index rows compared together, and probes scored at once against them.
_STRIP = 64
_CHUNK = 256
# Bits compared before all others.
_FIRST_BITS = 256
# Candidates kept before they are cut to the best k of each probe.
_CANDIDATES = 4_000_000
_TANIMOTO_SCALE = float(1 << 38)
_POS_BITS = 24
# Copies of one fingerprint that are counted for a bound, one less than a power of two.
_MOST_COPIES = (1 << 16) - 1


def _words(table: pa.Table | pa.RecordBatch, column: str = "words") -> np.ndarray:
    """The word arrays of a column as one matrix."""
    values = table.column(column)
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.zeros((0, 0), dtype=np.uint64)
    return values.flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(len(values), -1)


def _numbers(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return table.column(column).to_numpy().astype(np.int64)


def _unpacked(words: np.ndarray) -> np.ndarray:
    """One column of 0 or 1 for each bit."""
    return np.unpackbits(np.ascontiguousarray(words).view(np.uint8), axis=1)


def _common_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bits set in both, for every row of ``a`` with every row of ``b``."""
    out = np.empty((len(a), len(b)), dtype=np.int32)
    right = _unpacked(b).astype(np.float32).T
    for lo in range(0, len(a), _CHUNK):
        out[lo:lo + _CHUNK] = _unpacked(a[lo:lo + _CHUNK]).astype(np.float32) @ right
    return out


def _score_keys(metric: str, common: np.ndarray, a_bits: np.ndarray, b_bits: np.ndarray) -> np.ndarray:
    """Scores as whole numbers, lower is nearer."""
    if metric == HAMMING:
        return (a_bits + b_bits - 2 * common).astype(np.int64)
    union = a_bits + b_bits - common
    similarity = np.where(union > 0, common / np.maximum(union, 1), 0.0)
    return np.floor((1.0 - similarity) * _TANIMOTO_SCALE).astype(np.int64)


def _keys(metric: str, a: np.ndarray, a_bits: np.ndarray, b: np.ndarray, b_bits: np.ndarray) -> np.ndarray:
    """The score keys of all pairs."""
    return _score_keys(metric, _common_bits(a, b), a_bits[:, None], b_bits[None, :])


def _reach(metric: str, bound: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``u, v``: all rows that score up to ``bound`` lie within a Hamming distance of ``u + v * (their bits)``.

    A Tanimoto distance t of fingerprints with a and b bits is a Hamming distance of t (a + b) / (2 - t).
    """
    if metric == HAMMING:
        return bound.astype(np.float64), np.zeros(len(bound))
    t = np.minimum((bound + 1) / _TANIMOTO_SCALE, 1.0)
    return t * bits / (2.0 - t), t / (2.0 - t)


def _nearest_centre(centres: np.ndarray):
    """Add the nearest of ``centres`` to each row, as ``cell`` and the distance ``radius``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = _unpacked(centres).astype(np.float32).T
        centre_bits = columns.sum(axis=0)
        for batch in batches:
            words = _words(batch)
            cell, radius = np.empty(len(words), np.int32), np.empty(len(words), np.int32)
            for lo in range(0, len(words), _CHUNK):
                bits = _unpacked(words[lo:lo + _CHUNK]).astype(np.float32)
                distance = centre_bits - 2 * (bits @ columns)
                cell[lo:lo + _CHUNK] = distance.argmin(axis=1)
                radius[lo:lo + _CHUNK] = distance.min(axis=1) + bits.sum(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(radius)],
                                             names=[*batch.schema.names, "cell", "radius"])

    return run


def _first_bound(metric: str):
    """Each probe's k-th best score among the given rows, which its k-th best of all rows cannot exceed.

    A row with ``copies`` counts as often as these say.
    """

    def run(probes: pa.Table, rows: pa.Table) -> pa.Table:
        words, bits, k = _words(probes), _numbers(probes, "popcount"), _numbers(probes, "k")
        bound = np.full(len(k), _NO_BOUND[metric], dtype=np.int64)
        if len(rows):
            x, x_bits = _words(rows), _numbers(rows, "popcount")
            copies = _numbers(rows, "copies") if "copies" in rows.column_names else np.ones(len(x), np.int64)
            copies = np.minimum(copies, _MOST_COPIES)
            for lo in range(0, len(k), _CHUNK):
                keys = _keys(metric, words[lo:lo + _CHUNK], bits[lo:lo + _CHUNK], x, x_bits)
                keys = np.sort(keys * (_MOST_COPIES + 1) + copies, axis=1)
                at = (np.cumsum(keys & _MOST_COPIES, axis=1) < k[lo:lo + _CHUNK, None]).sum(axis=1)
                some = np.flatnonzero(at < len(x))
                bound[lo + some] = keys[some, at[some]] // (_MOST_COPIES + 1)
        return probes.select(["probe_id", "words", "popcount", "k"]).append_column("bound", pa.array(bound))

    return run


def _best(probe: np.ndarray, key: np.ndarray, k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The k lowest keys of each probe, ordered by probe and key."""
    order = np.lexsort((key, probe))
    probe, key = probe[order], key[order]
    starts = np.flatnonzero(np.r_[True, probe[1:] != probe[:-1]]) if len(probe) else np.zeros(0, np.int64)
    rank = np.arange(len(probe)) - np.repeat(starts, np.diff(np.r_[starts, len(probe)]))
    keep = rank < k[probe]
    return probe[keep], key[keep]


def _cell_topk(metric: str, centres: np.ndarray):
    """The scorer of one grid cell: its best rows for each probe, skipping rows that are provably too far.

    By the triangle inequality a row at distance r from its centre is at least ``|d - r|`` away from a probe
    at distance d from that centre. Rows within reach are first compared by the bits that vary most, whose
    differences alone may exceed the bound.
    """

    def run(probes: pa.Table, index: pa.Table) -> pa.Table:
        words, bits, k, bound = (_words(probes), _numbers(probes, "popcount"), _numbers(probes, "k"),
                                 _numbers(probes, "bound").copy())
        ids = index.column("id").to_numpy()
        if len(ids) >= 1 << _POS_BITS:
            raise ValueError("index cell too large")
        place = np.empty(len(ids), np.int64)
        place[pd.Series(ids).sort_values(kind="stable").index.to_numpy()] = np.arange(len(ids))
        cell, radius = _numbers(index, "cell"), _numbers(index, "radius")
        order = np.lexsort((radius, cell))
        x, x_bits, cell, radius, place = (
            _words(index)[order], _numbers(index, "popcount")[order], cell[order], radius[order], place[order])
        found_p, found_k, waiting = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        if len(ids) and len(words):
            edges = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1], True])
            here = centres[cell[edges[:-1]]]
            away = np.empty((len(here), len(words)), np.int32)
            for lo in range(0, len(words), 16 * _CHUNK):
                some = slice(lo, lo + 16 * _CHUNK)
                away[:, some] = (bits[some, None] + np.bitwise_count(here).sum(axis=1, dtype=np.int64)
                                 - 2 * _common_bits(words[some], here)).T
            common = _unpacked(x[::len(x) // 4096 + 1]).mean(axis=0)
            first = np.argsort(-common * (1 - common), kind="stable")[:_FIRST_BITS]
            asked_bits = np.concatenate([_unpacked(words[lo:lo + 16 * _CHUNK])[:, first]
                                         for lo in range(0, len(words), 16 * _CHUNK)])
            asked_sum = asked_bits.sum(axis=1, dtype=np.int64)
        else:
            edges = [0]
        for at, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
            fixed, by_bits = _reach(metric, bound, bits)
            reach = np.ceil(fixed + by_bits * x_bits[start:end].max())
            near = np.flatnonzero((away[at] - reach <= radius[end - 1]) & (away[at] + reach >= radius[start]))
            low, high = away[at][near] - reach[near], away[at][near] + reach[near]
            row_bits = _unpacked(x[start:end])[:, first]
            # The product of a probe's and a row's columns is what the bound leaves after the first bits; half a bit
            # makes up for rounding.
            rows_side = np.column_stack([2 * row_bits, np.ones(end - start), x_bits[start:end],
                                         -row_bits.sum(axis=1, dtype=np.int64)]).astype(np.float32)
            asked_side = np.column_stack([fixed - asked_sum + 0.5, by_bits, np.ones(len(words))]).astype(np.float32)
            for lo in range(start, end, _STRIP):
                hi = min(lo + _STRIP, end)
                asked = near[(low <= radius[hi - 1]) & (high >= radius[lo])]
                for piece in range(0, len(asked), 16 * _CHUNK):
                    some = asked[piece:piece + 16 * _CHUNK]
                    left = np.empty((len(some), rows_side.shape[1]), np.float32)
                    left[:, :-3], left[:, -3:] = asked_bits[some], asked_side[some]
                    rows, columns = np.divmod(np.flatnonzero(left @ rows_side[lo - start:hi - start].T >= 0), hi - lo)
                    p, columns = some[rows], columns + lo
                    keys = _score_keys(metric, _common_of_pairs(words, p, x, columns), bits[p], x_bits[columns])
                    keep = keys <= bound[p]
                    found_p.append(p[keep])
                    found_k.append((keys[keep] << _POS_BITS) + place[columns[keep]])
                    waiting += len(found_p[-1])
                    if waiting > _CANDIDATES:
                        p, best = _best(np.concatenate(found_p), np.concatenate(found_k), k)
                        last = np.flatnonzero(np.r_[p[1:] != p[:-1], True])
                        full = last[np.bincount(p, minlength=len(k))[p[last]] == k[p[last]]]
                        bound[p[full]] = np.minimum(bound[p[full]], best[full] >> _POS_BITS)
                        found_p, found_k, waiting = [p], [best], 0
        p, best = _best(np.concatenate(found_p), np.concatenate(found_k), k)
        at = np.empty(len(ids), np.int64)
        at[place] = np.arange(len(ids))
        row = at[best & ((1 << _POS_BITS) - 1)]
        if metric == HAMMING:
            score = (best >> _POS_BITS).astype(np.float64)
        else:
            common = _common_of_pairs(words, p, x, row)
            union = bits[p] + x_bits[row] - common
            score = np.where(union > 0, common / np.maximum(union, 1), 0.0)
        return pa.table({"probe_id": pa.array(_numbers(probes, "probe_id")[p]),
                         "id": pa.array(ids[order[row]], pa.string()), "score": pa.array(score, pa.float64()),
                         "k": pa.array(k[p].astype(np.int32))})

    return run


def _common_of_pairs(a: np.ndarray, rows: np.ndarray, b: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Bits set in both, for each row of ``a`` with its other row of ``b``."""
    if not len(rows):
        return np.zeros(0, np.int64)
    return np.bitwise_count(a[rows] & b[others]).sum(axis=1, dtype=np.int64)


_NO_BOUND = {HAMMING: 1 << 30, TANIMOTO: int(_TANIMOTO_SCALE)}


@dataclass(frozen=True)
class Neighbourhoods:
    """The distinct fingerprints of an index, kept by the nearest of some centres, in blocks of bounded size.

    ``rows`` holds ``id, words, popcount, copies, cell, radius, home, block``, with the first id that has the
    fingerprint; ``members`` holds ``first, id`` for all ids; ``homes`` names the cells near each ``cell``.
    """

    rows: DataFrame
    members: DataFrame
    homes: DataFrame
    centres: np.ndarray
    blocks: int


def _near_cells(centres: np.ndarray, counts: dict[int, int]) -> Iterator[tuple[int, int]]:
    """``cell, near``: for each centre the cells, nearest first, that give its probes their first bound."""
    cells = np.array(sorted(counts))
    rows = np.array([min(counts[c], HOME_ROWS) for c in cells.tolist()])
    bits = np.bitwise_count(centres).sum(axis=1, dtype=np.int64)
    for lo in range(0, len(centres), _CHUNK):
        distance = bits[cells] - 2 * _common_bits(centres[lo:lo + _CHUNK], centres[cells])
        for cell, order in enumerate(np.argsort(distance, axis=1, kind="stable"), lo):
            n = max(_HOMES, int(np.searchsorted(np.cumsum(rows[order]), _LEAST_HOME_ROWS)) + 1)
            yield from ((cell, near) for near in cells[order[:n]].tolist())


def neighbourhoods(index: DataFrame, index_cell: int = INDEX_CELL_ROWS) -> Neighbourhoods | None:
    """Lay out ``index`` (``id, words, popcount``) for many searches; None if it is empty.

    The centres are about ``2 sqrt(n)`` of the n distinct fingerprints, chosen by a hash. They only decide what a
    search can skip, never what it finds.
    """
    spark = index.sparkSession
    folder = run_folder(spark, "neighbourhoods")
    distinct = spark.read.parquet(write_table(
        index.groupBy("words", "popcount").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
        f"{folder}/distinct"))
    n = distinct.count()
    if n == 0:
        return None
    members = spark.read.parquet(write_table(
        index.select("id", "words").join(distinct.select("words", F.col("id").alias("first")), "words").select("first", "id"),
        f"{folder}/members"))
    chosen = distinct.filter(F.pmod(F.xxhash64("id", "words"), F.lit(n)) < 2 * math.isqrt(n)).select("words")
    centres = np.unique(np.array([r["words"] for r in chosen.collect() or distinct.select("words").take(1)],
                                 dtype=np.int64).view(np.uint64), axis=0)
    rows = distinct.select("id", "words", "popcount", "copies").repartition(work_partitions(spark), "id")
    schema = "id string, words array<bigint>, popcount int, copies bigint, cell int, radius int"
    placed = spark.read.parquet(write_table(rows.mapInArrow(_nearest_centre(centres), schema), f"{folder}/placed"))
    counts = sorted((r["cell"], r["count"]) for r in placed.groupBy("cell").count().collect())
    starts = np.cumsum([0, *(c for _, c in counts)]).tolist()
    size = max(1, min(index_cell, max(math.ceil(n / (4 * spark.sparkContext.defaultParallelism)), 4096)))
    layout = spark.createDataFrame([(cell, start, count) for (cell, count), start in zip(counts, starts)],
                                   "cell int, _start bigint, _count bigint")
    # A row's place within its neighbourhood is drawn by a hash, so that a large one spreads over several blocks.
    home = F.pmod(F.xxhash64("id"), F.col("_count"))
    laid = placed.join(F.broadcast(layout), "cell").withColumn("home", home).withColumn(
        "block", F.floor((F.col("_start") + F.col("home")) / size).cast("int"))
    homes = spark.createDataFrame(list(_near_cells(centres, dict(counts))), "cell int, near int")
    return Neighbourhoods(laid.drop("_start", "_count"), members, homes, centres, math.ceil(n / size))


def topk_join(probes: DataFrame, index: DataFrame | Neighbourhoods | None, metric: str = HAMMING,
              probe_cell: int = PROBE_CELL_ROWS, index_cell: int = INDEX_CELL_ROWS) -> DataFrame:
    """Exact top-k index rows for every probe.

    ``probes``: ``probe_id bigint, words array<bigint>, popcount int, k int``
    (k >= 1; each probe gets min(k, index size) rows).
    ``index``: ``id string, words array<bigint>, popcount int``, one row per id, or its ``neighbourhoods``.
    Returns ``probe_id, rank, id, score`` (score is the distance or similarity).
    """
    if metric not in (HAMMING, TANIMOTO):
        raise ValueError(f"unknown metric {metric}")
    spark = probes.sparkSession
    near = neighbourhoods(index, index_cell) if isinstance(index, DataFrame) else index
    if near is None:
        return spark.createDataFrame([], "probe_id bigint, rank int, id string, score double")
    folder = run_folder(spark, "probes")
    given = spark.read.parquet(write_table(probes.select(
        "probe_id", "words", F.col("popcount").cast("int").alias("popcount"), F.col("k").cast("int").alias("k")),
        f"{folder}/given"))
    # Equal questions are searched once, under a number of their own.
    asked = spark.read.parquet(write_table(
        given.select("words", "popcount", "k").distinct().withColumn("probe_id", F.monotonically_increasing_id()),
        f"{folder}/asked")).select("probe_id", "words", "popcount", "k")
    schema = "probe_id bigint, words array<bigint>, popcount int, k int"
    placed = asked.repartition(work_partitions(spark), "probe_id").mapInArrow(
        _nearest_centre(near.centres), f"{schema}, cell int, radius int")
    homes = (near.rows.filter(F.col("home") < HOME_ROWS).select(F.col("cell").alias("near"), "words", "popcount", "copies")
             .join(F.broadcast(near.homes), "near").drop("near"))
    bounded = spark.read.parquet(write_table(
        placed.groupBy("cell").cogroup(homes.groupBy("cell")).applyInArrow(_first_bound(metric), f"{schema}, bound bigint"),
        f"{folder}/bounded"))
    n, most = bounded.agg(F.count(F.lit(1)), F.coalesce(F.max("k"), F.lit(1))).first()
    pb = max(1, math.ceil(n / probe_cell))
    p = (bounded.withColumn("pb", F.pmod(F.xxhash64("probe_id"), F.lit(pb)).cast("int"))
         .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(near.blocks - 1)))))
    x = near.rows.withColumn("pb", F.explode(F.sequence(F.lit(0), F.lit(pb - 1)))).drop("home", "copies")
    cells, keys = pb * near.blocks, ["pb", "block"]
    local = p.repartition(cells, *keys).groupBy(*keys).cogroup(x.repartition(cells, *keys).groupBy(*keys)).applyInArrow(
        _cell_topk(metric, near.centres), "probe_id bigint, id string, score double, k int")
    # A fingerprint whose first id is not among the k best has no id among them.
    firsts = _ranked(local, metric).select(F.col("probe_id").alias("asked"), F.col("id").alias("first"), "score")
    members = (near.members.withColumn("place", F.row_number().over(Window.partitionBy("first").orderBy("id")))
               .filter(F.col("place") <= most))
    askers = given.join(asked.select("words", "k", F.col("probe_id").alias("asked")), ["words", "k"]).select(
        "probe_id", "asked", "k")
    found = firsts.join(members, "first").join(askers, "asked").filter(F.col("place") <= F.col("k"))
    return _ranked(found, metric).select("probe_id", F.col("rank").cast("int").alias("rank"), "id", "score")


def _ranked(hits: DataFrame, metric: str) -> DataFrame:
    """The k best hits of each probe with their ``rank``."""
    primary = F.col("score").asc() if metric == HAMMING else F.col("score").desc()
    w = Window.partitionBy("probe_id").orderBy(primary, F.col("id").asc())
    return hits.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.col("k"))


def topk_join_banded(probes: DataFrame, index: DataFrame, band_width: int = 8, radius: int = 16,
                     probe_cell: int = PROBE_CELL_ROWS, index_cell: int = INDEX_CELL_ROWS) -> DataFrame:
    """Top-k by Hamming distance through a popcount-banded index, exact by construction.

    Index rows are bucketed by ``popcount div band_width``; a band holding many
    rows is split into hash sub-blocks of at most ``index_cell`` rows, so a hot
    band never becomes one task. Each probe is scored only against the bands
    covering popcounts within ``radius`` of its own. Since Hamming distance is at
    least the popcount difference, a probe whose k-th hit lies within
    ``radius`` has its exact answer; the others are answered by the full grid.
    Same input and output as ``topk_join``.
    """
    spark = probes.sparkSession
    n_index = index.count()
    if n_index == 0 or probes.limit(1).count() == 0:
        return topk_join(probes, index)
    bands = index.withColumn("band", F.floor(F.col("popcount") / band_width).cast("int"))
    counts = {r["band"]: r["count"] for r in bands.groupBy("band").count().collect()}
    subs = {b: max(1, math.ceil(c / index_cell)) for b, c in counts.items()}
    sub_map = F.create_map(*[x for b, n in subs.items() for x in (F.lit(b), F.lit(n))])
    n_probes = probes.count()
    pb = max(1, math.ceil(n_probes / probe_cell))
    lo = F.floor((F.col("popcount") - radius) / band_width).cast("int")
    hi = F.floor((F.col("popcount") + radius) / band_width).cast("int")
    # Distances from the fingerprint without set bits are popcounts, so that one is the centre of all bands.
    centre = np.zeros((1, len(index.select("words").first()["words"])), dtype=np.uint64)
    p = (probes.select("probe_id", "words", "popcount", F.col("k").cast("int").alias("k"),
                       F.lit(radius).cast("long").alias("bound"))
         .withColumn("band", F.explode(F.sequence(lo, hi)))
         .withColumn("_subs", F.element_at(sub_map, F.col("band")))
         .filter(F.col("_subs").isNotNull())
         .withColumn("sub", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_subs").cast("long") - 1)))
         .withColumn("pb", F.pmod(F.xxhash64("probe_id"), F.lit(pb)))
         .drop("_subs"))
    x = (bands.withColumn("sub", F.pmod(F.xxhash64("id"), F.element_at(sub_map, F.col("band")).cast("long")))
         .withColumn("pb", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pb - 1).cast("long")))))
    cells = max(1, sum(subs.values()) * pb)
    keys = ["band", "sub", "pb"]
    local = (p.repartition(cells, *keys).groupBy(*keys)
             .cogroup(x.select("id", "words", "popcount", F.lit(0).alias("cell"), F.col("popcount").alias("radius"), *keys)
                      .repartition(cells, *keys).groupBy(*keys))
             .applyInArrow(_cell_topk(HAMMING, centre), "probe_id bigint, id string, score double, k int"))
    w = Window.partitionBy("probe_id").orderBy(F.col("score").asc(), F.col("id").asc())
    ranked = local.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.col("k"))
    summary = ranked.groupBy("probe_id").agg(F.count(F.lit(1)).alias("_found"), F.max("score").alias("_kth"),
                                             F.first("k").alias("_k"))
    complete = summary.filter((F.col("_found") == F.least(F.col("_k"), F.lit(n_index)))
                              & (F.col("_kth") <= radius)).select("probe_id")
    banded = ranked.join(complete, "probe_id", "left_semi").select(
        "probe_id", F.col("rank").cast("int").alias("rank"), "id", "score")
    rest = probes.join(complete, "probe_id", "left_anti")
    return banded.unionByName(topk_join(rest, index))


def search_one(packed_index: DataFrame, bitstring: str, k: int = 5) -> DataFrame:
    """Exact top-k of one probe: ``rank, id, distance``, ties by id.

    The probe is a literal, so the distance is an unrolled popcount over the
    index's words and the top-k is a ``TakeOrderedAndProject``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    words = FP.words_from_bits(bitstring)
    scored = packed_index.select("id", FP.hamming_to_literal(F.col("words"), words).alias("distance"))
    order = [F.col("distance").asc(), F.col("id").asc()]
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", "distance")


def probe_table(probes: DataFrame, default_k: int = 5, col: str = "bitstring",
                n_bits: int = FP.N_BITS) -> tuple[DataFrame, DataFrame]:
    """Split probes into packed valid ones (``probe_id, words, popcount, k``) and error rows.

    Valid probes with k < 1 are dropped; invalid bitstrings give one error row each.
    """
    k = F.coalesce(F.col("num_results"), F.lit(default_k)) if "num_results" in probes.columns \
        else F.lit(default_k)
    valid = FP.bitstring_is_valid(F.col(col), n_bits)
    good = probes.filter(valid).withColumn("k", k.cast("int")).filter(F.col("k") >= 1)
    good = FP.with_words(good.select("probe_id", col, "k"), col, n_bits=n_bits, is_bitstring=True)
    good = good.select("probe_id", "words", "k",
                       FP.words_popcount(F.col("words"), n_bits // 64).alias("popcount"))
    bad = probes.filter(~valid).select("probe_id", FP.bitstring_error(F.col(col), n_bits).alias("error"))
    return good, bad


def hits_with_details(hits: DataFrame, index_rows: DataFrame, errors: DataFrame | None = None) -> DataFrame:
    """Project top-k hits onto the tool's five fields, with the error rows added."""
    details = index_rows.select(F.col("zinc_id").alias("id"), "smiles", "mwt", "logp", "purchasable")
    out = hits.join(details, "id").select(
        "probe_id", "rank", F.col("id").alias("zinc_id"), "smiles", "mwt", "logp", "purchasable",
        F.col("score").cast("int").alias("distance"), F.lit(None).cast("string").alias("error"))
    if errors is not None:
        err = errors.select(
            "probe_id", F.lit(0).alias("rank"), F.lit(None).cast("string").alias("zinc_id"),
            F.lit(None).cast("string").alias("smiles"), F.lit(None).cast("double").alias("mwt"),
            F.lit(None).cast("double").alias("logp"), F.lit(None).cast("string").alias("purchasable"),
            F.lit(None).cast("int").alias("distance"), "error")
        out = out.unionByName(err)
    return out


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Hamming, common bits, Tanimoto and cosine for rows holding ``a_words`` and ``b_words``."""
    common = FP.words_and_count(F.col("a_words"), F.col("b_words"))
    na = FP.words_popcount(F.col("a_words"))
    nb = FP.words_popcount(F.col("b_words"))
    out = pairs.withColumn("hamming", FP.words_xor_count(F.col("a_words"), F.col("b_words"))) \
        .withColumn("common", common).withColumn("_na", na).withColumn("_nb", nb)
    union = F.col("_na") + F.col("_nb") - F.col("common")
    return (out.withColumn("tanimoto", F.when(union > 0, F.col("common") / union).otherwise(F.lit(0.0)))
            .withColumn("cosine", F.when((F.col("_na") > 0) & (F.col("_nb") > 0),
                                         F.col("common") / F.sqrt(F.col("_na") * F.col("_nb")))
                        .otherwise(F.lit(0.0)))
            .drop("_na", "_nb", "a_words", "b_words"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): brute force over every probe and index pair.
# ---------------------------------------------------------------------------

_INDEX_SQL = """
idx AS (SELECT DISTINCT * FROM compounds
        WHERE ecfp IS NOT NULL AND len(ecfp) = 1024
          AND list_bool_and(list_transform(ecfp, lambda x: x = 0.0 OR x = 1.0))),
pv AS (SELECT probe_id, smiles AS probe_smiles, coalesce(num_results, 5) AS k,
              list_transform(string_split(bitstring, ''), lambda c: CAST(c AS FLOAT)) AS v
       FROM probes WHERE (length(bitstring) = 1024 AND regexp_full_match(bitstring, '[01]*'))),
pairs AS (SELECT pv.probe_id, pv.k, pv.probe_smiles, idx.*,
                 CAST(list_inner_product(pv.v, idx.ecfp) AS INTEGER) AS common,
                 CAST(list_inner_product(pv.v, pv.v) AS INTEGER) AS na,
                 CAST(list_inner_product(idx.ecfp, idx.ecfp) AS INTEGER) AS nb
          FROM pv, idx)
"""

PROBE_SIMILARITY_JOIN_SQL = f"""
WITH {_INDEX_SQL},
ranked AS (SELECT *, na + nb - 2 * common AS distance,
                  row_number() OVER (PARTITION BY probe_id ORDER BY na + nb - 2 * common, zinc_id) AS rank
           FROM pairs)
SELECT probe_id, CAST(rank AS INTEGER) AS rank, zinc_id, smiles, mwt, logp, purchasable,
       CAST(distance AS INTEGER) AS distance, CAST(NULL AS VARCHAR) AS error
FROM ranked WHERE rank <= k AND k >= 1
UNION ALL
SELECT probe_id, 0, NULL, NULL, NULL, NULL, NULL, NULL,
       'Invalid bitstring: expected 1024 chars of 0/1, got ' || coalesce(length(bitstring), 0) || ' chars'
FROM probes WHERE NOT coalesce((length(bitstring) = 1024 AND regexp_full_match(bitstring, '[01]*')), false)
"""

APPROX_PROBE_SIMILARITY_JOIN_SQL = f"""
WITH {_INDEX_SQL},
ranked AS (SELECT *, na + nb - 2 * common AS distance,
                  row_number() OVER (PARTITION BY probe_id ORDER BY na + nb - 2 * common, zinc_id) AS rank
           FROM pairs)
SELECT probe_id, CAST(rank AS INTEGER) AS rank, zinc_id, CAST(distance AS INTEGER) AS distance
FROM ranked WHERE rank <= k AND k >= 1
"""

TANIMOTO_SIMILARITY_JOIN_SQL = f"""
WITH {_INDEX_SQL},
scored AS (SELECT *, CASE WHEN na + nb - common > 0 THEN common / (na + nb - common) ELSE 0.0 END
                     AS tanimoto FROM pairs),
ranked AS (SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY tanimoto DESC, zinc_id) AS rank
           FROM scored)
SELECT probe_id, CAST(rank AS INTEGER) AS rank, zinc_id, tanimoto FROM ranked WHERE rank <= k AND k >= 1
"""

COMPARE_FINGERPRINT_PAIRS_SQL = f"""
WITH {_INDEX_SQL}
SELECT probe_id, zinc_id, na + nb - 2 * common AS hamming, common,
       CASE WHEN na + nb - common > 0 THEN common / (na + nb - common) ELSE 0.0 END AS tanimoto,
       CASE WHEN na > 0 AND nb > 0 THEN common / sqrt(na * nb) ELSE 0.0 END AS cosine
FROM pairs WHERE probe_smiles IS NOT NULL AND probe_smiles = smiles
"""

CATALOG_NEAREST_NEIGHBORS_SQL = """
WITH idx AS (SELECT DISTINCT zinc_id, ecfp FROM compounds
             WHERE ecfp IS NOT NULL AND len(ecfp) = 1024
               AND list_bool_and(list_transform(ecfp, lambda x: x = 0.0 OR x = 1.0))),
pairs AS (SELECT a.zinc_id, b.zinc_id AS neighbor_id,
                 CAST(list_inner_product(a.ecfp, a.ecfp) + list_inner_product(b.ecfp, b.ecfp)
                      - 2 * list_inner_product(a.ecfp, b.ecfp) AS INTEGER) AS distance
          FROM idx a, idx b),
ranked AS (SELECT *, row_number() OVER (PARTITION BY zinc_id ORDER BY distance, neighbor_id) AS rank
           FROM pairs)
SELECT zinc_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM ranked WHERE rank <= 5
"""


def search_one_sql(bitstring: str, k: int = 5) -> str:
    """Reference SQL for one probe."""
    return f"""
WITH idx AS (SELECT DISTINCT * FROM compounds
             WHERE ecfp IS NOT NULL AND len(ecfp) = 1024
               AND list_bool_and(list_transform(ecfp, lambda x: x = 0.0 OR x = 1.0))),
pv AS (SELECT list_transform(string_split('{bitstring}', ''), lambda c: CAST(c AS FLOAT)) AS v),
d AS (SELECT idx.*, CAST(list_inner_product(v, v) + list_inner_product(ecfp, ecfp)
                    - 2 * list_inner_product(v, ecfp) AS INTEGER) AS distance FROM pv, idx)
SELECT CAST(row_number() OVER (ORDER BY distance, zinc_id) AS INTEGER) AS rank, zinc_id, smiles,
       mwt, logp, purchasable, distance, CAST(NULL AS VARCHAR) AS error
FROM d ORDER BY distance, zinc_id LIMIT {int(k)}
"""
