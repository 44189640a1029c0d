"""Removes bytes of texts that lie in long strings found more than once in the whole corpus.

A string of ``match`` bytes counts as repeated if it starts at two places, in one text or in two. Suffix
arrays find such strings, and equal strings have to meet in one of them. So each window of ``match``
bytes goes where its anchor goes, the stretch of ``ANCHOR`` bytes in it with the smallest hash, the first
of equals. Neighbouring windows mostly share their anchor and travel as one segment. Anchors with a single
segment drop out, equal segments are counted and sent once, and only different segments around the same
anchor are sorted. Stretches that a sample of texts finds in many of them are taken as anchors last, so
that segments around a common line spread over the anchors beside it; this decides where windows meet and
never the result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtide.llm.groups import whole_groups
from chemtide.llm.store import saved
from chemtide.llm.suffix_sort import common_prefixes, suffix_array
from chemtide.llm.words import mixed, text_slices
from chemtide.sources.tables import read_table, work_partitions

MATCH = 200
ANCHOR = 64
SAMPLED_TEXTS = 2000
COMMON_SHARE = 0.01
BLOCK_BYTES = 8 << 20
_PART = 1 << 20
_PLACE_BITS = 21
_COMMON_BITS = 22
_FACTOR = 0x9E3779B97F4A7C15
_ODD = np.uint64(_FACTOR)
_BYTES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)


def _text_data(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one row, and where each begins (one more at the end); null texts have none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    first = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[first[0]:first[-1]] if raw else np.empty(0, np.uint8)
    return data, first - first[0]


def _stretch_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes from each position on."""
    out, size = _BYTES[data], 1
    while size < ANCHOR:
        out = out[:-size] * np.uint64(pow(_FACTOR, size, 2**64)) + out[size:]
        size *= 2
    return mixed(out)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each position on."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - width + size], values[width - size:]) if width > size else values


def _cut(data: np.ndarray, first: np.ndarray, match: int, common: np.ndarray):
    """Segments of some texts in a row: ``text, start in it, size, anchor, content``."""
    if len(data) < match:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    hashes = _stretch_hashes(data)
    ranks = (hashes >> np.uint64(_PLACE_BITS + 1)) | (
        common[hashes >> np.uint64(64 - _COMMON_BITS)].astype(np.uint64) << np.uint64(63 - _PLACE_BITS))
    places = np.arange(len(ranks), dtype=np.uint64)
    chosen = _smallest((ranks << np.uint64(_PLACE_BITS)) | places, match - ANCHOR + 1)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(chosen)]
    inside = np.arange(len(chosen)) + match <= first[row + 1]
    new = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1]]) & inside
    start = np.flatnonzero(new)
    windows = np.diff(np.concatenate([[0], np.cumsum(inside)])[np.append(start, len(inside))])
    size = windows + match - 1
    content, at = hashes[start], ANCHOR
    left = np.arange(len(start))
    while len(left):
        content[left] = content[left] * _ODD + hashes[start[left] + np.minimum(at, size[left] - ANCHOR)]
        at += ANCHOR
        left = left[at < size[left]]
    anchor = (chosen[start] >> np.uint64(_PLACE_BITS)).astype(np.int64)
    return row[start], start - first[row[start]], size, anchor, mixed(content + size.astype(np.uint64)).view(np.int64)


def _segments(match: int, common):
    def run(batches):
        for batch in batches:
            for lo, hi in text_slices(batch.column("text"), _PART):
                data, first = _text_data(batch.column("text").slice(lo, hi - lo))
                # A long text is cut into parts that share match - 1 bytes, so each window lies in one of them.
                for at in range(0, max(len(data) - match + 1, 1), _PART) if hi == lo + 1 else [0]:
                    part = slice(at, at + _PART + match - 1) if hi == lo + 1 else slice(None)
                    piece = data[part]
                    row, start, size, anchor, content = _cut(
                        piece, np.array([0, len(piece)]) if hi == lo + 1 else first, match, common.value)
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(name).take(pa.array(row + lo)) for name in ("doc_id", "version")),
                         pa.array(start + at), pa.array(size.astype(np.int32)), pa.array(anchor), pa.array(content)],
                        ["doc_id", "version", "start", "size", "anchor", "content"])
    return run


def _stretches(batches):
    for batch in batches:
        for text in batch.column(0):
            data, _ = _text_data(pa.array([text.as_py()], pa.string()))
            if len(data) >= ANCHOR:
                found = np.unique(_stretch_hashes(data) >> np.uint64(64 - _COMMON_BITS))
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32))], ["stretch"])


def common_stretches(docs: DataFrame) -> np.ndarray:
    """Flags, by the first bits of their hashes, of stretches in many texts of a sample."""
    flags, texts = np.zeros(2**_COMMON_BITS, bool), docs.count()
    if texts:
        sample = docs.select("text").sample(min(1.0, SAMPLED_TEXTS / texts), 1)
        least = max(3, COMMON_SHARE * min(texts, SAMPLED_TEXTS))
        found = sample.mapInArrow(_stretches, "stretch int").groupBy("stretch").count().where(F.col("count") >= least)
        flags[found.select("stretch").toArrow().column(0).to_numpy()] = True
    return flags


def _pieces(batches):
    """Bytes of the wanted segments of each text."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for text, wanted in zip(texts, batch.column("wanted")):
            data = text.as_buffer()
            wanted = wanted.values
            start, size = wanted.field("start").to_numpy(), wanted.field("size").to_numpy()
            pieces = [data.slice(lo, n).to_pybytes() for lo, n in zip(start.tolist(), size.tolist())]
            yield pa.RecordBatch.from_arrays(
                [wanted.field("anchor"), wanted.field("content"), pa.array(pieces, pa.binary())],
                ["anchor", "content", "piece"])


def repeated_windows(pieces: list[bytes], match: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``piece, lo, hi`` of the bytes of ``pieces`` in strings of ``match`` bytes that start more than once."""
    size = np.array([len(p) for p in pieces], np.int64)
    start = np.concatenate([[0], np.cumsum(size + 1)])
    text = np.frombuffer(b"\0".join(pieces) + b"\0\0", np.uint8).astype(np.int64) + 2
    text[start[1:] - 1] = 1
    text[-1] = 0
    windows = np.maximum(size - match + 1, 0)
    order = suffix_array(text)
    shared = common_prefixes(text, order, start[:-1], windows, match) >= match
    ranked = shared[order]
    again = np.zeros(len(text) + 2, bool)
    again[1 + order] = ranked | np.append(ranked[1:], False)
    lo, hi = np.flatnonzero(again[1:] & ~again[:-1]), np.flatnonzero(again[:-1] & ~again[1:])
    piece = np.searchsorted(start, lo, "right") - 1
    return piece, lo - start[piece], hi - start[piece] + match - 1


def _compared(match: int):
    def result(tables: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(tables)
        piece, lo, hi = repeated_windows(table.column("piece").to_pylist(), match)
        rows = table.select(["anchor", "content"]).take(pa.array(piece)).combine_chunks()
        return pa.RecordBatch.from_arrays(
            [*(c.combine_chunks() for c in rows.columns), pa.array(lo.astype(np.int32)), pa.array(hi.astype(np.int32))],
            ["anchor", "content", "lo", "hi"])

    def run(batches):
        held, size = [], 0
        for table, _ in whole_groups(batches, "anchor"):
            held.append(table)
            size += table.nbytes
            if size >= BLOCK_BYTES:
                yield result(held)
                held, size = [], 0
        if held:
            yield result(held)
    return run


def repeated_spans(docs: DataFrame, match: int = MATCH) -> DataFrame:
    """``doc_id, version, lo, hi``: byte ranges of the rows of ``docs (doc_id, version, text)`` that are repeated.

    Ranges may overlap. They cover exactly the bytes in strings of ``match`` bytes that start more than once.
    """
    context, kind = docs.sparkSession.sparkContext, docs.schema["doc_id"].dataType.simpleString()
    segments = saved(docs.mapInArrow(
        _segments(match, context.broadcast(common_stretches(docs))),
        f"doc_id {kind}, version int, start long, size int, anchor long, content long"), "segments")
    # Written, as adaptive execution splits a hot key of a join only between tables, not beside a grouping.
    met = saved(segments.groupBy("anchor").count().where("count > 1").select("anchor"), "segment-anchors")
    segments = saved(segments.join(met, "anchor"), "segments")
    kinds = saved(segments.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "version", "start", "size")).alias("at")), "segment-kinds")
    several = saved(kinds.groupBy("anchor").count().where("count > 1").select("anchor"), "segment-anchors")
    wanted = kinds.join(several, "anchor").groupBy("at.doc_id", "at.version").agg(
        F.collect_list(F.struct("at.start", "at.size", "anchor", "content")).alias("wanted"))
    pieces = docs.alias("d").join(wanted.alias("w"), _same_row("d", "w")).select("text", "wanted").mapInArrow(
        _pieces, "anchor long, content long, piece binary")
    inner = pieces.repartition(work_partitions(docs.sparkSession), "anchor").dropDuplicates(
        ["anchor", "content"]).sortWithinPartitions("anchor").mapInArrow(
        _compared(match), "anchor long, content long, lo int, hi int")
    whole = kinds.where("n > 1").select("anchor", "content", F.lit(0).alias("lo"), F.col("at.size").alias("hi"))
    spans = saved(whole.unionByName(inner), "segment-spans")
    return segments.join(spans, ["anchor", "content"]).select(
        "doc_id", "version", (F.col("start") + F.col("lo")).alias("lo"), (F.col("start") + F.col("hi")).alias("hi"))


def _same_row(a: str, b: str) -> Column:
    return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.version") == F.col(f"{b}.version"))


def _kept(batches):
    for batch in batches:
        for low, high in text_slices(batch.column("text"), _PART):
            data, first = _text_data(batch.column("text").slice(low, high - low))
            spans = batch.column("spans").slice(low, high - low)
            offset = np.repeat(first[:-1], pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
            ranges, change = spans.flatten(), np.zeros(len(data) + 1, np.int64)
            np.add.at(change, ranges.field("lo").to_numpy() + offset, 1)
            np.add.at(change, ranges.field("hi").to_numpy() + offset, -1)
            gone = np.cumsum(change[:-1]) > 0
            begins = gone & ~np.concatenate([[False], gone[:-1]])
            begins[first[:-1][np.diff(first) > 0]] = gone[first[:-1][np.diff(first) > 0]]
            removed, runs = (np.diff(np.concatenate([[0], np.cumsum(x)])[first]) for x in (gone, begins))
            left, at = data[~gone].tobytes(), (first - np.concatenate([[0], np.cumsum(removed)])).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(low, high - low), pa.array(np.diff(first)), pa.array(removed),
                 pa.array(runs), pa.array([left[lo:hi] for lo, hi in zip(at, at[1:])], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, match: int = MATCH) -> DataFrame:
    """Each row of ``docs (doc_id, text)`` without the bytes that are repeated anywhere.

    Returned are ``doc_id``, ``n_bytes`` of the text in UTF-8, ``n_removed`` bytes in ``n_spans`` runs, and
    the bytes ``kept``; a cut may fall inside a character. All places of a repeated string lose it, the
    first included. Null texts count as empty. Rows that repeat are texts of their own, so long ones are
    removed whole. Other columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.hash("text").alias("version"), "text")
    spans = repeated_spans(docs, match).groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("lo", "hi")).alias("spans"))
    return docs.alias("d").join(spans.alias("s"), _same_row("d", "s"), "left").select("d.doc_id", "text", "spans").mapInArrow(
        _kept, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of the whole ``documents`` table, with a digest in place of the bytes."""
    out = without_repeats(read_table(spark, data_dir, "documents"))
    return out.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
