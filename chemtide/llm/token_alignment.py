"""Where two tokenizers cut the same texts, and which of their ids go together over a whole corpus.

Both tokenizers read each text with a space before it. Two tokens are linked where they end at the
same byte, and the bytes between two such ends form a group. A link's count is the number of links
in the whole corpus between the same two ids.

Of two tokens that end together the shorter one is a suffix of the longer. So there are never more
distinct pairs than the two vocabularies have bytes, however large the corpus is: a minimal perfect
hash of all pairs, and one dense vector of counts in its order, fit into every task. Tasks count into
such vectors, and a tree of sums adds them up.
"""

from __future__ import annotations

import hashlib
import os
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtide.llm.store import saved
from chemtide.llm.token_files import Encoder
from chemtide.llm.word_pieces import byte_symbols
from chemtide.llm.words import mixed, text_slices
from chemtide.sources.tables import read_table

CACHED_RUNS = 300_000
FAN_IN = 16
_RUN = re.compile(" +[^ ]*")


class BytePieces(Encoder):
    """Byte-level ids of texts; the names of special tokens are plain text."""

    def __init__(self, path: str):
        super().__init__(path)
        self.tokenizer.encode_special_tokens = True
        self.special = []

    def lengths(self) -> np.ndarray:
        """Bytes of each id."""
        symbols, vocabulary = byte_symbols(), self.tokenizer.get_vocab()
        out = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for piece, token in vocabulary.items():
            out[token] = len(piece) if all(c in symbols for c in piece) else len(piece.encode())
        return out


class SpacedPieces(dict):
    """Ids of texts by a piece model that marks spaces, kept by word.

    Pieces never go on from another character to a space, so words with the spaces before them can be
    encoded one by one.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        self.bytes = [self._bytes(i) for i in range(self.model.get_piece_size())]
        self.kind = np.dtype(np.uint16 if len(self.bytes) <= 2**16 else np.uint32)
        self.space = self.model.piece_to_id("▁")
        self.lost: set[str] = set()

    def _bytes(self, token: int) -> bytes:
        piece = self.model.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(token) else piece.replace("▁", " ").encode()

    def lengths(self) -> np.ndarray:
        """Bytes of each id."""
        return np.array([len(b) for b in self.bytes], np.int64)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of a space and each text; none for empty texts and those that the pieces do not spell."""
        if len(self) > CACHED_RUNS:
            self.clear()
            self.lost.clear()
        runs = [_RUN.findall(" " + text) if text else [] for text in texts]
        new = list(set().union(*runs).difference(self))
        for run, ids in zip(new, self.model.encode([run[1:] for run in new], num_threads=1)):
            ids = ids or [self.space]
            self[run] = np.array(ids, self.kind).tobytes()
            if b"".join([self.bytes[i] for i in ids]) != run.encode():
                self.lost.add(run)
        return [b"".join(map(self.__getitem__, found)) if self.lost.isdisjoint(found) else b"" for found in runs]


def _encoded(first: str, second: str):
    def run(batches):
        a, b = BytePieces(first), SpacedPieces(second)
        for batch in batches:
            for lo, hi in text_slices(batch.column(1)):
                texts = batch.column(1).slice(lo, hi - lo).to_pylist()
                right = b.encode(texts)
                left = [a.ids(" " + text) if ids else b"" for text, ids in zip(texts, right)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(left, pa.binary()), pa.array(right, pa.binary())],
                    ["doc_id", "a", "b"])
    return run


class Cuts(NamedTuple):
    """Tokens of some texts by both tokenizers; the k-th link joins ``a[end_a[k]]`` and ``b[end_b[k]]``."""

    a: np.ndarray
    b: np.ndarray
    first_a: np.ndarray
    first_b: np.ndarray
    end_a: np.ndarray
    end_b: np.ndarray


class Aligner:
    """Links the tokens of encoded texts."""

    def __init__(self, first: str, second: str):
        a, b = BytePieces(first), SpacedPieces(second)
        self.kinds, self.sizes = (a.kind, b.kind), (a.lengths(), b.lengths())

    def slices(self, batch: pa.RecordBatch):
        """``row range, cuts`` of slices of the encoded texts of a batch."""
        for lo, hi in text_slices(batch.column("a")):
            (a, first_a), (b, first_b) = (
                self._ids(batch.column(name).slice(lo, hi - lo), kind) for name, kind in zip("ab", self.kinds))
            at_a, at_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
            if len(a):
                ends = np.zeros((2, max(at_a[-1], at_b[-1]) + 1), bool)
                ends[0, at_a] = ends[1, at_b] = True
                both = ends[0] & ends[1]
                at_a, at_b = np.flatnonzero(both[at_a]), np.flatnonzero(both[at_b])
            yield lo, hi, Cuts(a, b, first_a, first_b, at_a, at_b)

    @staticmethod
    def _ids(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        texts = column.to_pylist()
        first = np.cumsum([0, *(len(t) // kind.itemsize for t in texts)])
        return np.frombuffer(b"".join(texts), kind).astype(np.int64), first

    def pairs(self, cuts: Cuts) -> np.ndarray:
        """Each link's two ids as one number."""
        return cuts.a[cuts.end_a] * len(self.sizes[1]) + cuts.b[cuts.end_b]


class PairIndex:
    """A minimal perfect hash: numbers each of ``keys`` from 0 on, without gaps.

    In each level the keys that have a slot for themselves keep it, and the others go on to the next
    level. The keys are kept in the order of their numbers to tell strangers apart.
    """

    def __init__(self, keys: np.ndarray):
        self.keys, self.levels, done = np.zeros(len(keys), np.int64), [], 0
        while len(keys):
            slots = self._slots(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(slots, minlength=2 * len(keys)) == 1
            numbers = np.where(alone, done + np.cumsum(alone) - 1, -1).astype(np.int32)
            self.levels.append(numbers)
            kept = alone[slots]
            self.keys[numbers[slots[kept]]] = keys[kept]
            keys, done = keys[~kept], done + int(alone.sum())

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))
                % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each of ``keys``, -1 for those that the index does not hold."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, table in enumerate(self.levels):
            out[left] = table[self._slots(keys[left], level, len(table))]
            left = left[out[left] < 0]
        known = out >= 0
        known[known] = self.keys[out[known]] == keys[known]
        return np.where(known, out, -1)


def _distinct_pairs(make):
    def run(batches):
        aligner, seen = make(), np.empty(0, np.int64)
        for batch in batches:
            for _, _, cuts in aligner.slices(batch):
                seen = np.union1d(seen, aligner.pairs(cuts))
        yield pa.RecordBatch.from_arrays([pa.array(seen)], ["pair"])
    return run


def _counted(make, index):
    def run(batches):
        aligner, total = make(), np.zeros(len(index.value.keys), np.int64)
        for batch in batches:
            for _, _, cuts in aligner.slices(batch):
                total += np.bincount(index.value.numbers(aligner.pairs(cuts)), minlength=len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([total.tobytes()])], ["node", "counts"])
    return run


def _added(key, table):
    total = sum(np.frombuffer(c.as_py(), np.int64) for c in table.column("counts"))
    return pa.table({"node": pa.array([key[0].as_py()], pa.int64()), "counts": pa.array([total.tobytes()])})


def tree_sum(parts: DataFrame) -> np.ndarray:
    """The sum of the vectors of ``parts (node, counts)``, ``FAN_IN`` neighbouring nodes at a time."""
    parts = saved(parts, "pair-counts")
    top = parts.agg(F.max("node")).first()[0]
    while top:
        top //= FAN_IN
        parts = saved(parts.withColumn("node", F.expr(f"node div {FAN_IN}")).groupBy("node")
                      .applyInArrow(_added, "node long, counts binary"), "pair-counts")
    return np.frombuffer(parts.first()["counts"], np.int64)


def _digests(cuts: Cuts, names: list[str]) -> list[str]:
    """Digest of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    a, b, end_a, end_b = cuts.a, cuts.b, cuts.end_a, cuts.end_b
    last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    last_a[end_a] = last_b[end_b] = True
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    # Marks after a token: 0 a comma, 1 a bar, 2 a semicolon, 3 nothing.
    mark_b = np.where(last_b, 2, 0)
    mark_b[cuts.first_b[1:][np.diff(cuts.first_b) > 0] - 1] = 3
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.concatenate([[0], end_b + 1])[group_a]] = a * 4 + last_a
    order[np.arange(len(b)) + (end_a + 1)[group_b]] = b * 4 + mark_b
    words, first = list(map(names.__getitem__, order.tolist())), (cuts.first_a + cuts.first_b).tolist()
    return [hashlib.sha256("".join(words[lo:hi]).encode()).hexdigest() if hi > lo else ""
            for lo, hi in zip(first, first[1:])]


def _looked_up(make, index, counts, best):
    def run(batches):
        aligner = make()
        names = [f"{i}{mark}" for i in range(max(map(len, aligner.sizes))) for mark in (",", "|", ";", "")]
        for batch in batches:
            for lo, hi, cuts in aligner.slices(batch):
                count = counts.value[index.value.numbers(aligner.pairs(cuts))]
                first = np.searchsorted(cuts.end_a, cuts.first_a)
                top = np.concatenate([[0], np.cumsum(count == best.value[cuts.b[cuts.end_b]])])
                total = np.concatenate([[0], np.cumsum(count)])
                links = np.diff(first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo),
                     *map(pa.array, (np.diff(cuts.first_a), np.diff(cuts.first_b), links, links,
                                     np.diff(top[first]), np.diff(total[first]))),
                     pa.array(_digests(cuts, names), pa.string())],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
    return run


def aligned_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Tokens, groups and links of each row of ``docs (doc_id, text)``.

    ``byte_file`` is a byte-level tokenizer file (A) and ``piece_file`` a piece model (B). Returned are
    ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups`` and ``n_links``; ``n_best``, the links whose
    count is the highest of all with the same B id; ``count_sum``, the sum of the links' counts; and
    ``groups_sha256`` of the ids by group. Texts that are null or empty, or that the pieces of B do not
    spell byte by byte, have no tokens: all zeros and an empty digest. Rows that repeat count each time,
    and columns beside ``doc_id`` and ``text`` are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = saved(docs.select("doc_id", "text").mapInArrow(
        _encoded(byte_file, piece_file), f"doc_id {kind}, a binary, b binary"), "encoded")

    def make():
        return Aligner(byte_file, piece_file)

    context = docs.sparkSession.sparkContext
    pairs = texts.select("a", "b").mapInArrow(_distinct_pairs(make), "pair long").distinct().toArrow()
    index = PairIndex(np.sort(pairs.column("pair").to_numpy()))
    if len(index.keys):
        shared = context.broadcast(index)
        counts = tree_sum(texts.select("a", "b").mapInArrow(_counted(make, shared), "node long, counts binary"))
    else:
        shared, counts = context.broadcast(index), np.zeros(0, np.int64)
    seconds = len(SpacedPieces(piece_file).bytes)
    best = np.zeros(seconds, np.int64)
    np.maximum.at(best, index.keys % seconds, counts)
    return texts.mapInArrow(
        _looked_up(make, shared, context.broadcast(counts), context.broadcast(best)),
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long,"
        " groups_sha256 string")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table by the two tokenizers in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return aligned_tokens(read_table(spark, data_dir, "documents"),
                          os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
