"""Benchmark passages inside documents by Wu-Manber search over words.

A pattern is a window of consecutive words of a benchmark item. Words take the
place of characters: a block is two words, the shift table says how far a search
can move when a block ends nowhere near the end of a pattern, and where it cannot
move, the bucket of that suffix lists the patterns to compare word by word.

Many stretches of text are searched side by side, each at a position of its own,
so a step costs a few array operations for all of them.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtide.llm.words import ALNUM, mixed, text_slices, words_of
from chemtide.sources.tables import read_table

STRETCH = 512
PATTERN_BYTES = 32 << 20
_TURN = np.uint64(0x9E3779B97F4A7C15)


def _blocks(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the block that ends at each word (0 where none does)."""
    if size == 1:
        return words
    out = np.zeros(len(words), np.uint64)
    out[1:] = mixed(words[:-1] * _TURN + words[1:])
    return out


class PatternSet:
    """Shift table and suffix buckets for patterns of ``length`` words."""

    def __init__(self, length: int, patterns: dict[bytes, tuple[np.ndarray, set]]):
        self.length, self.size = length, min(2, length)
        self.owners = [items for _, items in patterns.values()]
        self.texts = list(patterns)
        words = np.array([w for w, _ in patterns.values()], np.uint64).reshape(len(patterns), length)
        nearest: dict[int, int] = {}
        self.buckets: dict[int, list[int]] = defaultdict(list)
        for k, pattern in enumerate(words):
            blocks = _blocks(pattern, self.size).tolist()
            for at in range(self.size - 1, length):
                nearest[blocks[at]] = min(nearest.get(blocks[at], length), length - 1 - at)
            self.buckets[blocks[-1]].append(k)
        self.known = np.array(sorted(nearest), np.uint64)
        self.shift = np.array([nearest[b] for b in sorted(nearest)], np.int64)
        self.furthest = length - self.size + 1

    def search(self, words, first: np.ndarray):
        """``(first word, pattern)`` of every occurrence; no occurrence crosses rows."""
        blocks = _blocks(words.hash, self.size)
        starts, stops = [], []
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= self.length:
                cuts = np.arange(a, b - self.length + 1, STRETCH)
                starts.append(cuts)
                stops.append(np.minimum(cuts + STRETCH + self.length - 1, b))
        if not starts:
            return
        at, stop = np.concatenate(starts) + self.length - 1, np.concatenate(stops)
        while len(at):
            here = blocks[at]
            found = np.searchsorted(self.known, here)
            found[found == len(self.known)] = 0
            shift = np.where(self.known[found] == here, self.shift[found], self.furthest)
            for end in at[shift == 0].tolist():
                begin = end - self.length + 1
                text = b" ".join(words.data[words.start[k]:words.end[k]].tobytes() for k in range(begin, end + 1))
                for k in self.buckets[int(blocks[end])]:
                    if self.texts[k] == text:
                        yield begin, k
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]


def pattern_sets(items: list[tuple], window: int) -> list[PatternSet]:
    """Patterns of ``(item id, text)`` rows, one set for each length; items without words give none."""
    by_length: dict[int, dict] = defaultdict(dict)
    words = words_of(pa.array([text for _, text in items], pa.string()), ALNUM)
    for (item, _), a, b in zip(items, words.first[:-1], words.first[1:]):
        length = min(window, b - a)
        for k in range(a, b - length + 1) if length else ():
            text = b" ".join(words.data[words.start[x]:words.end[x]].tobytes() for x in range(k, k + length))
            by_length[int(length)].setdefault(text, (words.hash[k:k + length], set()))[1].add(str(item))
    return [PatternSet(length, found) for length, found in sorted(by_length.items())]


def _scan(shared, text_at: int):
    """Add to each row the positions of its hit words and the items found."""
    def run(batches):
        sets = shared.value
        for batch in batches:
            texts = batch.column(text_at)
            counts, hits, items = [], [], []
            for lo, hi in text_slices(texts, 1 << 21):
                words = words_of(texts.slice(lo, hi - lo), ALNUM)
                edges, owners = np.zeros(len(words.hash) + 1, np.int64), defaultdict(set)
                for patterns in sets:
                    for begin, k in patterns.search(words, words.first):
                        edges[begin] += 1
                        edges[begin + patterns.length] -= 1
                        owners[int(np.searchsorted(words.first, begin, "right")) - 1] |= patterns.owners[k]
                hit = np.cumsum(edges[:-1]) > 0
                counts += np.diff(words.first).tolist()
                for row, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                    some = row in owners
                    hits.append(np.flatnonzero(hit[a:b]).tolist() if some else [])
                    items.append(sorted(owners[row]) if some else [])
            old_hits, old_items = batch.column("hit_words").to_pylist(), batch.column("item_ids").to_pylist()
            columns = dict(zip(batch.schema.names, batch.columns)) | {
                "n_words": pa.array(counts, pa.int64()),
                "hit_words": pa.array([sorted({*a, *b}) if a else b for a, b in zip(old_hits, hits)], pa.list_(pa.int32())),
                "item_ids": pa.array([sorted({*a, *b}) if a else b for a, b in zip(old_items, items)], pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) of each row, with ``n_words``, ``hit_words`` and ``item_ids``.

    ``hit_words`` are the positions of words inside any occurrence of a window of
    ``window`` benchmark words; a shorter item is one window. Words are runs of
    ASCII letters, digits and characters beyond ASCII, with A-Z as a-z. Null and
    empty texts have no words. The benchmark is sent to the tasks in parts of at
    most ``PATTERN_BYTES`` of text, one after the other, so its size is no limit.
    Columns of ``docs`` with the names of the three results are replaced.
    """
    added = {"n_words": F.lit(0).cast("long"), "hit_words": F.expr("cast(array() as array<int>)"),
             "item_ids": F.expr("cast(array() as array<string>)")}
    keep = [c for c in (keep or docs.columns) if c not in added]
    docs = docs.select(*keep, F.col(text_col).alias("_searched"), *(v.alias(k) for k, v in added.items()))
    benchmark = benchmark.select(F.col(item_col).cast("string").alias("item"),
                                 F.col(item_text_col).alias("text")).where("item is not null")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + int(size) // PATTERN_BYTES
    spark = docs.sparkSession
    for part in range(parts):
        rows = benchmark.where(F.expr(f"pmod(xxhash64(item), {parts}) = {part}")).collect()
        shared = spark.sparkContext.broadcast(pattern_sets([tuple(r) for r in rows], window))
        docs = docs.mapInArrow(_scan(shared, len(keep)), docs.schema)
    return docs.drop("_searched")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that hold a benchmark window."""
    return benchmark_hits(docs, benchmark, **options).where("size(hit_words) = 0").select(docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the whole ``documents`` table holds of the whole ``benchmark`` table."""
    found = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                           keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("item_ids")), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))
