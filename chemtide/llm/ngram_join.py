"""Jaccard join of documents on word n-grams with signature trees.

Two documents link when their sets of distinct word shingles have a Jaccard
similarity of ``percent`` / 100 or more. The join has two parts:

* Routing. Equal sets count once. Each distinct set gets ``BANDS`` keys of
  three min-hashes, and only sets that share a key meet. A pair at a similarity
  of 0.8 shares none with a probability below 1e-9; at lower similarities keys
  are rarely shared, so a passage that many documents hold makes no large group.
* Signature trees. The sets of a group are the leaves of a tree whose nodes
  hold the union of their token bitmaps and their size range. Two trees are
  walked together, and a pair of nodes goes when the largest overlap that any
  of their documents can have is too small. Pairs that remain are compared
  exactly.

A large group is cut into blocks of bounded size. A first pass joins within
blocks on a few keys; later passes only visit pairs of blocks that do not yet
lie in one component, so a group of near copies costs about its own size.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtide.llm.components import components
from chemtide.llm.groups import Unions, whole_groups
from chemtide.llm.store import saved
from chemtide.llm.words import mixed, run_hashes, text_slices, words_of
from chemtide.sources.tables import read_table

BANDS = 32
FIRST_BANDS = 4
BLOCK_SETS = 1000
BLOCK_SHINGLES = 1_000_000
FANOUT = 8
_ROWS = 3
_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**31, (BANDS * _ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, (BANDS * _ROWS, 1), dtype=np.uint32)


def shingle_sets(texts: pa.Array, width: int):
    """Sorted distinct shingle hashes of each text, in order."""
    for lo, hi in text_slices(texts):
        words = words_of(texts.slice(lo, hi - lo))
        runs = run_hashes(words.hash, width)
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b - a >= width:
                yield np.unique(runs[a:b - width + 1])
            else:
                yield run_hashes(words.hash[a:b], b - a) if b > a else np.empty(0, np.uint64)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """``BANDS`` 64-bit keys of a set, each from three min-hashes."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * _ROWS, 2**32 - 1, np.uint32)
    for k in range(0, len(short), 4096):
        np.minimum(least, (short[k:k + 4096] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for part in least.reshape(BANDS, _ROWS).T.astype(np.uint64):
        keys = mixed(keys + part)
    return keys.view(np.int64)


def _signed(width: int):
    def run(batches):
        for batch in batches:
            nodes, sizes, keys = [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                sizes.append(len(shingles))
                nodes.append(hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None)
                keys.append(band_keys(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "node", "keys"])
    return run


def _sets(width: int):
    def run(batches):
        for batch in batches:
            for lo, hi in text_slices(batch.column(0), 1 << 22):
                sets = [s.tobytes() for s in shingle_sets(batch.column(0).slice(lo, hi - lo), width)]
                nodes = [hashlib.blake2b(s, digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes, pa.binary()), pa.array(sets, pa.binary())], ["node", "shingles"])
    return run


class Level(NamedTuple):
    """One level of a signature tree: unions of bitmaps, size ranges, and what the bitmaps can hide."""

    bits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    hidden: np.ndarray
    part: np.ndarray


def signature_tree(sets: list[np.ndarray], parts: np.ndarray, width: int) -> list[Level]:
    """Levels from the leaves to the top; ``parts`` are component numbers, -1 in nodes that mix them.

    A set of n shingles sets at most n bits; ``hidden`` is the largest difference
    below a node, so two nodes' documents share at most the common bits plus it.
    """
    bits = np.empty((len(sets), width // 64), np.uint64)
    for k, s in enumerate(sets):
        flags = np.zeros(width, bool)
        flags[(s & np.uint64(width - 1)).astype(np.int64)] = True
        bits[k] = np.packbits(flags).view(np.uint64)
    size = np.array([len(s) for s in sets])
    levels = [Level(bits, size, size, size - np.bitwise_count(bits).sum(1, dtype=np.int64), parts)]
    while len(levels[-1].low) > FANOUT:
        below = levels[-1]
        at = np.arange(0, len(below.low), FANOUT)
        one = np.minimum.reduceat(below.part, at)
        levels.append(Level(
            np.bitwise_or.reduceat(below.bits, at), np.minimum.reduceat(below.low, at),
            np.maximum.reduceat(below.high, at), np.maximum.reduceat(below.hidden, at),
            np.where(one == np.maximum.reduceat(below.part, at), one, -1)))
    return levels


def _possible(a: Level, i: np.ndarray, b: Level, j: np.ndarray, percent: int) -> np.ndarray:
    """Which node pairs can hold a link between different components."""
    keep = np.empty(len(i), bool)
    step = max(1, (1 << 20) // a.bits.shape[1])
    for k in range(0, len(i), step):
        x, y = i[k:k + step], j[k:k + step]
        most = np.bitwise_count(a.bits[x] & b.bits[y]).sum(1, dtype=np.int64)
        most = np.minimum(most + np.minimum(a.hidden[x], b.hidden[y]), np.minimum(a.high[x], b.high[y]))
        keep[k:k + step] = ((100 + percent) * most >= percent * (a.low[x] + b.low[y])) & (
            (a.part[x] < 0) | (a.part[x] != b.part[y]))
    return keep


def candidate_pairs(left: list[Level], right: list[Level] | None, percent: int):
    """Leaf pairs that survive the walk down both trees (down one, against itself, without ``right``)."""
    own, right = right is None, right or left
    up, over = len(left) - 1, len(right) - 1
    i, j = (x.ravel() for x in np.meshgrid(np.arange(len(left[up].low)), np.arange(len(right[over].low)),
                                           indexing="ij"))
    while True:
        if own:
            ordered = i < j if up == 0 else i <= j
            i, j = i[ordered], j[ordered]
        keep = _possible(left[up], i, right[over], j, percent)
        i, j = i[keep], j[keep]
        if not (up or over) or not len(i):
            return i, j
        if up:
            i, j = _children(i, j, len(left[up - 1].low))
        if over:
            j, i = _children(j, i, len(right[over - 1].low))
        up, over = max(0, up - 1), max(0, over - 1)


def _children(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    i = (i[:, None] * FANOUT + np.arange(FANOUT)).ravel()
    return i[i < n], np.repeat(j, FANOUT)[i < n]


def _overlap(x: np.ndarray, y: np.ndarray) -> int:
    if len(x) > len(y):
        x, y = y, x
    at = np.searchsorted(y, x)
    at[at == len(y)] = 0
    return int(np.count_nonzero(y[at] == x))


def _joined(percent: int):
    def run(batches):
        for table, bounds in whole_groups(batches, "cell"):
            nodes, parts = table.column("node").chunk(0), table.column("part").to_numpy()
            sides, raw = table.column("side").to_numpy(), table.column("shingles").chunk(0)
            found: list[tuple[int, int]] = []
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                if hi - lo < 2:
                    continue
                sets = [np.frombuffer(raw[k].as_buffer(), np.uint64) for k in range(lo, hi)]
                found += [(lo + x, lo + y) for x, y in
                          group_links(sets, parts[lo:hi], sides[lo:hi], percent)]
            ends = [nodes.take(pa.array([p[k] for p in found], pa.int64())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(ends, ["a", "b"])
    return run


def group_links(sets, parts, sides, percent: int) -> list[tuple[int, int]]:
    """Links that connect all linked sets of one group: a spanning forest, not every pair.

    With two ``sides``, only pairs across them are compared.
    """
    size = np.array([len(s) for s in sets])
    _, parts = np.unique(parts, return_inverse=True)
    width = 1 << int(np.clip(np.ceil(np.log2(4 * size.max())), 6, 17))
    order = np.lexsort((size, parts))
    halves = [order[sides[order] == k] for k in (0, 1)]
    halves = [h for h in halves if len(h)]
    trees = [signature_tree([sets[k] for k in h], parts[h], width) for h in halves]
    i, j = candidate_pairs(trees[0], trees[1] if len(trees) > 1 else None, percent)
    i, j, known, out = halves[0][i], halves[-1][j], Unions(parts), []
    while len(i):
        roots = known.roots()
        apart = roots[i] != roots[j]
        i, j = i[apart], j[apart]
        for x, y in zip(i[:500].tolist(), j[:500].tolist()):
            if known.find(x) != known.find(y) and (100 + percent) * _overlap(sets[x], sets[y]) >= percent * (
                    size[x] + size[y]):
                known.join(x, y)
                out.append((x, y))
        i, j = i[500:], j[500:]
    return out


def _cells(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``node, cell, side, part``: the blocks, or pairs of blocks, in which sets are to be compared."""
    if roots is None:
        members = members.withColumn("root", F.col("node"))
    else:
        members = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    per_root = members.groupBy("key", "root").agg(F.count("*").alias("sets"), F.sum("n").alias("total"))
    large = (F.col("sets") * 2 > BLOCK_SETS) | (F.col("total") * 2 > BLOCK_SHINGLES)
    blocks_for = F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("total") / BLOCK_SHINGLES))
    groups = per_root.groupBy("key").agg(
        F.count("*").alias("kinds"), F.sum(F.when(~large, F.col("sets"))).alias("sets"),
        F.sum(F.when(~large, F.col("total"))).alias("total")).where("kinds > 1").select(
            "key", blocks_for.alias("mixed_blocks"))
    own = per_root.where(large).select("key", "root", blocks_for.alias("own_blocks"))
    placed = (members.join(groups, "key").join(own, ["key", "root"], "left")
              .withColumn("pure", F.when(F.col("own_blocks").isNotNull(), F.xxhash64("root")))
              .withColumn("slot", F.expr("pmod(xxhash64(node, key), coalesce(own_blocks, mixed_blocks))"))
              .withColumn("block", F.xxhash64("pure", "slot", F.lit(1)))
              .select("key", "node", "n", "pure", "block", F.xxhash64("root").alias("part")))
    if roots is None:
        return placed.select("node", F.xxhash64("key", "block").alias("cell"), F.lit(0).alias("side"), "part")
    placed = saved(placed, "ngram-blocks")
    blocks = placed.groupBy("key", "block").agg(
        F.first("pure").alias("pure"), F.min("n").alias("low"), F.max("n").alias("high"))
    other = blocks.select("key", *(F.col(c).alias(f"{c}2") for c in ("block", "pure", "low", "high")))
    pairs = blocks.join(other, "key").where(
        "block <= block2 and not (pure <=> pure2 and pure is not null)").withColumn(
            "cell", F.xxhash64("key", "block", "block2"))
    sides = pairs.select("key", "block", "cell", F.lit(0).alias("side")).unionByName(
        pairs.where("block <> block2").select("key", F.col("block2").alias("block"), "cell", F.lit(1).alias("side")))
    return placed.join(sides, ["key", "block"]).select("node", "cell", "side", "part")


def ngram_components(docs: DataFrame, width: int = 5, percent: int = 80,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id that links reach from the row. Words are
    separated by ASCII white space, and A-Z count as a-z. A text with fewer words
    than ``width`` is one shingle; an empty or null text has none and links with
    nothing. Rows without an id get no component and connect nothing. Rows that
    repeat an id each count with their own text. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = saved(docs.mapInArrow(
        _signed(width), f"doc_id {kind}, n_shingles long, node binary, keys array<long>"), "ngram-keys")
    named = signed.where("doc_id is not null and node is not null")
    distinct = named.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    # one row of each equal set carries the keys on
    firsts = saved(named.join(distinct, ["node", "doc_id"], "left_semi").select(
        "node", F.col("n_shingles").alias("n"), F.posexplode("keys").alias("band", "key")), "ngram-bands")
    shared = firsts.groupBy("key").agg(F.count("*").alias("times")).where("times > 1").select("key")
    members = saved(firsts.join(shared, "key"), "ngram-members")
    wanted = members.select("node").distinct().join(distinct, "node").select("doc_id")
    sets = saved(docs.join(wanted, "doc_id", "left_semi").select("text").mapInArrow(
        _sets(width), "node binary, shingles binary"), "ngram-sets")

    def links(cells: DataFrame) -> DataFrame:
        rows = cells.join(sets, "node").repartition("cell").sortWithinPartitions("cell")
        return saved(rows.select("cell", "side", "part", "node", "shingles").mapInArrow(
            _joined(percent), "a binary, b binary"), "ngram-links")

    near = links(_cells(members.where(F.col("band") < FIRST_BANDS), None))
    rest = links(_cells(members, components(near)))
    roots = components(near.unionByName(rest))
    by_root = distinct.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = by_root.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named_roots = by_root.join(least, "root").select("node", "component_id")
    return signed.join(named_roots, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group of near copies: that with the smallest id.

    Exactly repeated rows stay once. Rows without an id all stay, and so do
    documents without words.
    """
    found = ngram_components(docs, **options)
    kept = found.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi")
    return named.dropDuplicates(["doc_id", "text"]).select(docs.columns).unionByName(
        docs.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return ngram_components(read_table(spark, data_dir, "documents"))
