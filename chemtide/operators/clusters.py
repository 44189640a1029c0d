"""Families of similar fingerprints around leaders, the same as one pass in id order would give.

In that pass a compound leads when no earlier leader is similar to it. Here the table is taken in a few
blocks in id order, each twice as large as the one before. Compounds similar to a leader of earlier blocks
drop out first. Of the others in the block, those without a similar compound before them must lead, and
what is similar to them drops out; this repeats until none is left. So most compounds are compared with
leaders only, and similar pairs never become rows.

Comparisons run in cells of bounded size. At a similarity of t or more, one fingerprint has at least t
times as many bits as the other, so only neighbouring bands of bit counts meet.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemtide.session import run_folder
from chemtide.sources.tables import write_table

SIMILARITY = 0.6
FIRST_BLOCK = 50_000
CELL_ROWS = 16_384
_STEP = 512


def _kept(df: DataFrame, job: str) -> DataFrame:
    return df.sparkSession.read.parquet(write_table(df, run_folder(df.sparkSession, job)))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids in ascending order with their bits and bit counts."""
    table = table.take(pc.sort_indices(table.column("id"))).combine_chunks()
    words = table.column("words").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    words = words.view(np.uint64).reshape(table.num_rows, -1)
    return np.array(table.column("id").to_pylist()), words, np.bitwise_count(words).sum(1, dtype=np.int64)


def earliest_matches(points: pa.Table, others: pa.Table, similarity: float) -> pa.Table:
    """``id, leader, tanimoto``: for each point the smallest smaller id in ``others`` that is similar enough."""
    ids, bits, counts = _matrix(points)
    names, against, sizes = _matrix(others)
    before = np.searchsorted(names, ids)
    left, found = np.arange(len(ids)), []
    for lo in range(0, len(names), _STEP):
        left = left[before[left] > lo]
        unmatched = []
        for at in range(0, len(left), _STEP):
            rows = left[at:at + _STEP]
            shared = np.zeros((len(rows), len(names[lo:lo + _STEP])), np.int64)
            for word in range(bits.shape[1]):
                shared += np.bitwise_count(bits[rows, word, None] & against[None, lo:lo + _STEP, word])
            ratio = shared / (counts[rows, None] + sizes[None, lo:lo + _STEP] - shared)
            similar = (ratio >= similarity) & (np.arange(lo, lo + shared.shape[1]) < before[rows, None])
            first, hit = similar.argmax(1), similar.any(1)
            found += zip(ids[rows[hit]].tolist(), names[lo + first[hit]].tolist(), ratio[hit, first[hit]].tolist())
            unmatched.append(rows[~hit])
        left = np.concatenate(unmatched) if unmatched else left[:0]
    return pa.table({"id": pa.array([f[0] for f in found], pa.string()),
                     "leader": pa.array([f[1] for f in found], pa.string()),
                     "tanimoto": pa.array([f[2] for f in found], pa.float64())})


def _by_band(values: dict[int, int], band: Column) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[band]


def _part(parts: dict[int, int], band: Column) -> Column:
    return F.pmod(F.xxhash64("id"), _by_band(parts, band)).cast("int")


def nearest_before(points: DataFrame, others: DataFrame, similarity: float) -> DataFrame:
    """``id, leader, tanimoto`` of all ``points (id, words, band)`` with a match in ``others``, see above."""
    here = {r["band"]: r["count"] for r in points.groupBy("band").count().collect()}
    there = {r["band"]: r["count"] for r in others.groupBy("band").count().collect()}
    near = {b: sum(there.get(b + step, 0) for step in (-1, 0, 1)) for b in here}
    rows = {b: math.ceil(n / CELL_ROWS) for b, n in here.items()} or {0: 1}
    columns = {b: max(1, math.ceil(n / CELL_ROWS)) for b, n in near.items()} or {0: 1}
    cell, own = ["band", "row", "column"], F.col("band")
    left = points.withColumn("row", _part(rows, own)).withColumn(
        "column", F.explode(F.sequence(F.lit(0), _by_band(columns, own) - 1)))
    right = others.withColumn("band", F.explode(F.array(own - 1, own, own + 1))).where(own.isin(*rows)).withColumn(
        "column", _part(columns, own)).withColumn("row", F.explode(F.sequence(F.lit(0), _by_band(rows, own) - 1)))

    def match(a, b):
        if a.num_rows and b.num_rows:
            return earliest_matches(a, b, similarity)
        return pa.table({"id": pa.array([], pa.string()), "leader": pa.array([], pa.string()),
                         "tanimoto": pa.array([], pa.float64())})

    # New names for equal columns keep the two sides apart when a table meets itself.
    found = left.select("id", "words", *cell).groupBy(*cell).cogroup(
        right.select(F.col("id").alias("id"), F.col("words").alias("words"), *cell).groupBy(*cell)).applyInArrow(match, "id string, leader string, tanimoto double")
    return found.groupBy("id").agg(F.min(F.struct("leader", "tanimoto")).alias("m")).select("id", "m.*")


def cluster_leaders(points: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The leaders among ``points (id, words, band, block)``."""
    leaders = None
    for block in range(points.agg(F.max("block")).first()[0] + 1):
        left = points.where(F.col("block") == block)
        if leaders is not None:
            left = _kept(left.join(nearest_before(left, leaders, similarity), "id", "left_anti"), "cluster_left")
        while not left.isEmpty():
            first = _kept(left.join(nearest_before(left, left, similarity), "id", "left_anti"), "cluster_leaders")
            leaders = first if leaders is None else leaders.unionByName(first)
            left = left.join(first, "id", "left_anti")
            left = _kept(left.join(nearest_before(left, first, similarity), "id", "left_anti"), "cluster_left")
    return leaders


def cluster_fingerprints(index: DataFrame, similarity: float = SIMILARITY, first_block: int = FIRST_BLOCK) -> DataFrame:
    """``id, leader_id, tanimoto`` of each row of ``index (id, words)``; ids are unique.

    A leader has its own id as ``leader_id``. Another row has the smallest leader whose Tanimoto similarity
    with it is ``similarity`` or more, which must be above 0 and below 1. Equal fingerprints are compared
    once, by their smallest id. Fingerprints without bits are similar to nothing and lead themselves.
    """
    bits = F.aggregate("words", F.lit(0), lambda n, word: n + F.bit_count(word))
    index = index.select("id", "words", bits.alias("bits"))
    band = F.floor(F.log("bits") / -math.log(similarity) + 1e-9).cast("int")
    points = _kept(index.where("bits > 0").groupBy("words", "bits").agg(F.min("id").alias("id")).select(
        "id", "words", band.alias("band")), "cluster_points")
    own = F.when(F.col("bits") > 0, 1.0).otherwise(0.0)
    if points.isEmpty():
        return index.select("id", F.col("id").alias("leader_id"), own.alias("tanimoto"))
    ranges = math.ceil(points.count() / first_block)
    points = _kept(points.repartitionByRange(ranges, "id").withColumn(
        "block", F.floor(F.log2(F.spark_partition_id() + 1)).cast("int")), "cluster_points")
    leaders = cluster_leaders(points, similarity)
    others = points.join(leaders, "id", "left_anti")
    joined = _kept(points.select("id", "words").join(nearest_before(others, leaders, similarity), "id", "left").select(
        "words", F.coalesce("leader", "id").alias("leader_id"), F.coalesce("tanimoto", F.lit(1.0)).alias("tanimoto")),
        "cluster_families")
    return index.join(joined, "words", "left").select(
        "id", F.coalesce("leader_id", "id").alias("leader_id"), F.coalesce("tanimoto", own).alias("tanimoto"))
