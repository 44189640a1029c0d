"""Removal of passages that documents share, by hashes of sentence runs.

Of the runs of consecutive sentences that are long enough, the shortest one that
starts at each sentence and the shortest one that ends there are hashed; together
they cover every longer run. Runs are joined across all documents; the first
occurrence of a run, by document id and position, stays, and every sentence under
a later one goes. Where rows share an id, a hash of the text tells them apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtide.llm.store import saved
from chemtide.llm.words import SAME, SPACED, mixed, text_slices, words_of
from chemtide.sources.tables import read_table

RUN_SENTENCES = 2
#: Two stock lines in a row, such as a greeting and a license line, reach 21 words in texts that share nothing else.
RUN_WORDS = 22
SENTENCE_WORDS = 50
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?")] = True
_TURN = 0x9E3779B97F4A7C15


def sentences(words) -> tuple[np.ndarray, np.ndarray]:
    """First word of each sentence, and each row's first sentence (one more at the end).

    A sentence ends with a word that ends in ``.``, ``!`` or ``?``, or at a line end.
    """
    lines = np.concatenate([[0], np.cumsum(words.data == 10)])
    starts = np.zeros(len(words.hash) + 1, bool)
    starts[words.first] = True
    if len(words.hash):
        starts[1:-1] |= _STOPS[words.data[words.end[:-1] - 1]] | (lines[words.start[1:]] > lines[words.end[:-1]])
    at = np.flatnonzero(starts[:-1])
    return at, np.searchsorted(at, words.first)


def sentence_runs(words, at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first sentence, sentence after the last, hash)`` of the shortest runs from and up to each sentence.

    A run has ``RUN_WORDS`` words and ``RUN_SENTENCES`` sentences at least; one
    sentence of ``SENTENCE_WORDS`` words is a run by itself.
    """
    n = len(at)
    if not n:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    bounds = np.append(at, len(words.hash))
    first = np.arange(n)
    stop = np.searchsorted(bounds, at + RUN_WORDS)
    stop = np.maximum(stop, first + RUN_SENTENCES)
    alone = np.diff(bounds) >= SENTENCE_WORDS
    stop = np.where(alone, first + 1, stop)
    end = first + 1
    begin = np.searchsorted(bounds, bounds[end] - RUN_WORDS, "right") - 1
    begin = np.where(alone, first, np.minimum(begin, end - RUN_SENTENCES))
    row = np.searchsorted(rows, first, "right")
    whole = stop <= rows[row]
    ends = (begin >= rows[row - 1]) & (stop[begin] != end)  # others are there already
    first, stop = np.concatenate([first[whole], begin[ends]]), np.concatenate([stop[whole], end[ends]])
    # a hash of the words in order, from running sums, as for the letters of a word
    powers = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(len(words.hash), _TURN, np.uint64), dtype=np.uint64)])
    back = np.concatenate([np.ones(1, np.uint64), np.cumprod(
        np.full(len(words.hash), pow(_TURN, -1, 2**64), np.uint64), dtype=np.uint64)])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hash * powers[:-1], dtype=np.uint64)])
    a, b = bounds[first], bounds[stop]
    return first, stop, mixed((sums[b] - sums[a]) * back[a] + (b - a).astype(np.uint64))


def _hashed(batches):
    for batch in batches:
        texts = batch.column(2)
        for lo, hi in text_slices(texts):
            words = words_of(texts.slice(lo, hi - lo), SPACED, SAME)
            at, rows = sentences(words)
            first, stop, run = sentence_runs(words, at, rows)
            row = np.searchsorted(rows, first, "right") - 1
            place = pa.array(lo + row)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(place), batch.column(1).take(place), pa.array((first - rows[row]).astype(np.int32)),
                 pa.array((stop - first).astype(np.int32)), pa.array(run.view(np.int64))],
                ["doc_id", "version", "sentence", "length", "run"])


def _cut(text_at: int, runs_at: int):
    """Remove the sentences under the listed runs; a text without any stays as it is."""
    def run(batches):
        for batch in batches:
            out, counts, removed = [], [], []
            texts, listed = batch.column(text_at), batch.column(runs_at).to_pylist()
            for lo, hi in text_slices(texts):
                words = words_of(texts.slice(lo, hi - lo), SPACED, SAME)
                at, rows = sentences(words)
                begins = np.append(words.start, len(words.data))[at]
                for k in range(hi - lo):
                    n, runs = int(rows[k + 1] - rows[k]), listed[lo + k]
                    counts.append(n)
                    if not runs:
                        out.append(texts[lo + k].as_py())
                        removed.append(0)
                        continue
                    gone = np.zeros(n, bool)
                    for run in runs:
                        gone[run["sentence"]:run["sentence"] + run["length"]] = True
                    bounds = np.append(begins[rows[k]:rows[k + 1]], words.offsets[k + 1])
                    left = [words.data[bounds[s]:bounds[s + 1]].tobytes() for s in np.flatnonzero(~gone)]
                    out.append(b"".join(left).decode())
                    removed.append(int(gone.sum()))
            columns = [c for k, c in enumerate(batch.columns) if k != runs_at]
            columns[text_at] = pa.array(out, pa.string())
            names = [n for k, n in enumerate(batch.schema.names) if k != runs_at]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(counts, pa.int32()), pa.array(removed, pa.int32())],
                [*names, "n_sentences", "n_removed"])
    return run


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with cleaned ``text``, and ``n_sentences`` and ``n_removed`` of each document.

    Every row stays, also when all its text is a repetition. Rows that repeat an
    id and its text are one document. Null texts stay null; rows without an id are left alone.
    Columns named like the two counts are replaced.
    """
    docs = docs.drop("n_sentences", "n_removed")
    version = F.xxhash64("text")
    runs = saved(docs.where("doc_id is not null").select("doc_id", version.alias("version"), "text").mapInArrow(
        _hashed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, version long, sentence int, length int, run long"),
        "sentence-runs")
    firsts = saved(runs.groupBy("run").agg(
        F.min(F.struct("doc_id", "version", "sentence")).alias("first"), F.count("*").alias("times")).where("times > 1"),
        "repeated-runs")
    later = runs.join(firsts, "run").where(
        "doc_id <> first.doc_id or version <> first.version or sentence <> first.sentence")
    marked = later.groupBy("doc_id", F.col("version").alias("_runs_version")).agg(
        F.collect_set(F.struct("sentence", "length")).alias("_runs"))
    rows = docs.withColumn("_runs_version", version).join(marked, ["doc_id", "_runs_version"], "left").select(
        *docs.columns, "_runs")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return rows.mapInArrow(_cut(docs.columns.index("text"), len(docs.columns)),
                           f"{schema}, n_sentences int, n_removed int")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table without repeated passages."""
    return without_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
