"""Token ids of documents as Arrow files of equal-length sequences.

Each file holds record batches with two fixed-size list columns, ``input_ids``
and ``attention_mask``, and a fixed-size ``ends`` mask that marks the last id of
each document. A memory-mapped file gives any sequence without copying. Ids of
consecutive documents follow one another; only the last sequence of a file is
padded. The column ``doc_ids`` names the documents that end in a sequence.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chemtide.llm.store import open_folder, saved, shared_folder
from chemtide.llm.word_pieces import byte_symbols
from chemtide.sources.tables import read_table

SEQUENCE = 2048
BATCH_SEQUENCES = 512
CACHED_PIECES = 300_000
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
#: Letters up to another ASCII character or the end, a word, or white space that no word takes: byte-level BPE
#: never merges across these. Letters and words take the space before them.
_PIECE = re.compile(f" ?[{_LETTERS}]++(?![\\x80-\\U0010ffff])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
_ONLY_LETTERS = re.compile(f" ?[{_LETTERS}]+")


class Encoder(dict):
    """Encodes whole texts with a tokenizer file, keeping the ids of pieces that come again."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.symbols = {byte: symbol for symbol, byte in byte_symbols().items()}
        self.kind = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 2**16 else np.uint32)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        found = self[piece] = self._merged(piece) if _ONLY_LETTERS.fullmatch(piece) else self._encode(piece)
        return found

    def _merged(self, word: str) -> bytes:
        """Ids of letters that need no further split, straight from the merges."""
        symbols = word.encode().decode("latin-1").translate(self.symbols)
        return array(self.kind.char, [t.id for t in self.model.tokenize(symbols)]).tobytes()

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def ids(self, text: str | None) -> bytes:
        text = text or ""
        if any(s in text for s in self.special):
            return self._encode(text)
        return b"".join(map(self.__getitem__, _PIECE.findall(text)))


def _schema(id_type: pa.DataType, kind: np.dtype, length: int) -> pa.Schema:
    mask = pa.list_(pa.bool_(), length)
    return pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("attention_mask", mask),
                      ("ends", mask), ("doc_ids", pa.list_(id_type))])


class SequenceWriter:
    """Cuts a stream of documents into sequences and writes them in batches."""

    def __init__(self, out, id_type: pa.DataType, kind: np.dtype, length: int):
        self.length, self.kind, self.schema = length, kind, _schema(id_type, kind, length)
        self.file = pa.ipc.new_file(out, self.schema)
        self.ids, self.size, self.stops, self.docs = [], 0, [], []

    def add(self, doc_id, ids: bytes) -> None:
        self.ids.append(ids)
        self.size += len(ids) // self.kind.itemsize
        self.stops.append(self.size - 1)
        self.docs.append(doc_id)
        if self.size >= self.length * BATCH_SEQUENCES:
            self._write(self.size // self.length)

    def _write(self, rows: int) -> None:
        """Write ``rows`` sequences and keep the rest."""
        if not rows:
            return
        length, ids = self.length, np.frombuffer(b"".join(self.ids), self.kind)
        full, used = rows * length, min(len(ids), rows * length)
        values, mask, ends = np.zeros(full, self.kind), np.arange(full) < used, np.zeros(full, bool)
        values[:used] = ids[:used]
        stops = np.array(self.stops, np.int64)
        done = int(np.searchsorted(stops, full))
        ends[stops[:done]] = True
        at = np.searchsorted(stops[:done], np.arange(rows + 1) * length)
        self.file.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(values), length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            pa.FixedSizeListArray.from_arrays(pa.array(ends), length),
            pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(self.docs[:done], self.schema[3].type.value_type)),
        ], schema=self.schema))
        self.ids, self.size = [ids[used:].tobytes()], len(ids) - used
        self.stops, self.docs = (stops[done:] - full).tolist(), self.docs[done:]

    def close(self) -> None:
        self._write(-(-self.size // self.length))
        self.file.close()


def _written(tokenizer: str, folder: str, end_id: int, length: int):
    def run(batches):
        files, base = open_folder(folder)
        name, writer, encoder = f"{uuid.uuid4().hex}.arrow", None, Encoder(tokenizer)
        end, low, count, tokens = np.array([end_id], encoder.kind).tobytes(), None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                files.create_dir(base, recursive=True)
                out = files.open_output_stream(posixpath.join(base, name))
                writer, low = SequenceWriter(out, batch.schema[0].type, encoder.kind, length), batch.column(0)[0]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.ids(text.as_py()) + end
                writer.add(doc_id, ids)
                tokens += len(ids) // encoder.kind.itemsize
                count += 1
        if writer:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([low.as_py()], low.type), pa.array([count], pa.int64()),
                 pa.array([tokens], pa.int64())], ["file", "first_id", "docs", "tokens"])
    return run


def write_sequences(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                    length: int = SEQUENCE) -> DataFrame:
    """Encode ``docs (doc_id, text)`` in order of ``doc_id`` into files of ``folder``.

    Returns ``file, first_id, docs, tokens``, one row per file. Each document is
    followed by ``end_id``; a null text is an empty one. Null ids come first, and
    rows with equal ids follow each other in order of their text. Files that a
    lost task left behind are not named in the result, so readers pass them by.
    """
    spark = docs.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return saved(rows.mapInArrow(_written(tokenizer, folder, end_id, length),
                                 f"file string, first_id {kind}, docs long, tokens long"), "token-files")


def sequences(folder: str, file: str):
    """The record batches of one file, memory-mapped where it is local."""
    files, base = open_folder(folder)
    path = posixpath.join(base, file)
    local = files.type_name == "local"
    with (pa.memory_map(path) if local else files.open_input_file(path)) as source:
        reader = pa.ipc.open_file(source)
        for k in range(reader.num_record_batches):
            yield reader.get_batch(k)


def _read(folder: str):
    def run(batches):
        for batch in batches:
            for file, before in zip(*(c.to_pylist() for c in batch.columns)):
                crc, size = 0, 0
                for part in sequences(folder, file):
                    mask = part.column("attention_mask").flatten().to_numpy(zero_copy_only=False)
                    ids = part.column("input_ids").flatten().to_numpy()[:np.count_nonzero(mask)].astype("<u4")
                    stops = np.flatnonzero(part.column("ends").flatten().to_numpy(zero_copy_only=False)) + 1
                    starts, sizes, sums, at = [], [], [], 0
                    for stop in stops.tolist():
                        crc, size = zlib.crc32(ids[at:stop], crc), size + stop - at
                        starts.append(before)
                        sizes.append(size)
                        sums.append(crc)
                        before, at, crc, size = before + size, stop, 0, 0
                    crc, size = zlib.crc32(ids[at:], crc), size + len(ids) - at
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_ids").flatten(), *(pa.array(x, pa.int64()) for x in (starts, sizes, sums))],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])
    return run


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read back from the files.

    ``start`` counts the ids of all earlier documents, ``ids_crc32`` is the
    checksum of the document's ids as little-endian 32-bit numbers.
    """
    kind = files.schema["first_id"].dataType.simpleString()
    # one row per file: the window is over names, never over documents
    order = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("before"))
    return placed.repartition(max(1, files.sparkSession.sparkContext.defaultParallelism * 4), "file").mapInArrow(
        _read(folder), f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and list the documents found there."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = shared_folder(docs.sparkSession, "token-sequences")
    return read_documents(write_sequences(docs, folder, tokenizer), folder)


def token_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table as token files, listed from those files."""
    return encode_documents(read_table(spark, data_dir, "documents"))
