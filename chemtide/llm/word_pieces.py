"""Token counts by greedy longest match, in one pass over a word's bytes.

The vocabulary is a trie. Where a word leaves it, the failure link of the node
leads to the place that greedy matching would reach after emitting its pieces,
and the link carries how many pieces those are. So the count of a word follows
from its bytes alone, without going back and without building any piece.
"""

from __future__ import annotations

import json
import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chemtide.sources.tables import read_table

CACHED_WORDS = 300_000
WORD_END = 256
#: Runs of letters, single digits, and runs of other visible characters.
_WORD = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")


def byte_symbols() -> dict[str, int]:
    """Bytes by the characters that stand for them in byte-level vocabulary files.

    Visible Latin-1 characters stand for themselves, the others in order for the
    characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def read_vocabulary(path: str, end: str = "</w>") -> list[tuple[int, ...]]:
    """Pieces of a tokenizer file as bytes; ``WORD_END`` closes those that end a word."""
    with open(path, encoding="utf-8") as source:
        pieces = json.load(source)["model"]["vocab"]
    symbols = byte_symbols()
    out = []
    for piece in pieces:
        body = piece.removesuffix(end)
        if all(c in symbols for c in body):
            out.append((*(symbols[c] for c in body), *([WORD_END] if piece != body else [])))
    return [p for p in out if p]


class PieceCounter:
    """The automaton: ``next`` edges, ``link`` on failure (-1: no match), and ``popped`` pieces of each link."""

    def __init__(self, pieces: list[tuple[int, ...]]):
        self.next: list[dict[int, int]] = [{}]
        whole = {0: False}
        for piece in pieces:
            node = 0
            for symbol in piece:
                node = self.next[node].setdefault(symbol, len(self.next))
                if node == len(self.next):
                    self.next.append({})
                    whole[node] = False
            whole[node] = True
        self.link, self.popped = [-1] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for node in level:
                for symbol, child in self.next[node].items():
                    below.append(child)
                    if whole[child]:
                        self.link[child], self.popped[child] = 0, 1
                    else:
                        at, popped = self._follow(self.link[node], self.popped[node], symbol)
                        self.link[child], self.popped[child] = at, popped
            level = below

    def _follow(self, at: int, popped: int, symbol: int) -> tuple[int, int]:
        while at >= 0 and symbol not in self.next[at]:
            at, popped = self.link[at], popped + self.popped[at]
        return (self.next[at][symbol], popped) if at >= 0 else (-1, 0)

    def count(self, word: bytes) -> int:
        """Pieces of ``word``; 1 (the unknown piece) where greedy matching gets stuck."""
        node, total = 0, 0
        for symbol in (*word, WORD_END):
            node, total = self._follow(node, total, symbol)
            if node < 0:
                return 1
        while node:
            total += self.popped[node]
            node = self.link[node]
            if node < 0:
                return 1
        return total


class _Counts(dict):
    def __init__(self, counter: PieceCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = self.counter.count(word.encode("utf-8", "replace"))
        return found


def _counted(vocabulary: str):
    def run(batches):
        counts = _Counts(PieceCounter(read_vocabulary(vocabulary)))
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                found = _WORD.findall((text.as_py() or "").lower())
                words.append(len(found))
                tokens.append(sum(map(counts.__getitem__, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"])
    return run


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of each row of ``docs (doc_id, text)``; null and empty texts count 0."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _counted(vocabulary), f"doc_id {kind}, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table with the vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(read_table(spark, data_dir, "documents"), vocabulary)
