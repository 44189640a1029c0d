"""WARC archives of pages with a two-level capture index.

Pages are written in the order of their index key, the URL with its host name
reversed. Each archive part has three files: gzipped records, index lines in
compressed blocks, and a sparse directory with the first key of each block. A
lookup searches the directory, reads one block by its range, searches that, and
reads only the ranges of the records it wants.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
import zlib
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtide.llm.store import open_folder, saved, shared_folder
from chemtide.sources.tables import read_table

BLOCK_LINES = 256
LEAST_REVISIT_BYTES = 100
CAPTURED_AT = "2026-01-01T00:00:00Z"


def index_key(url: Column) -> Column:
    """``com,example,www)/path?query`` of a URL: hosts of one domain sort together. Null gives ``)``."""
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rest = F.regexp_replace(F.regexp_replace(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*", ""), r"#.*|[\t\r\n]", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(")"))


def record(page_id: int, url: str, payload: bytes, digest: str, original: int | None) -> bytes:
    """One gzipped WARC record; ``original`` is the page that holds the payload of a revisit."""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {CAPTURED_AT}",
             f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha256:{digest}",
             f"X-Payload-Length: {len(payload)}"]
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if original is None:
        body += payload
    else:
        lines += [f"WARC-Refers-To: <urn:page:{original}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + body + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one gzipped record."""
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, block[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def _page(urn: str | None) -> int | None:
    return int(urn.removeprefix("<urn:page:").removesuffix(">")) if urn else None


def _written(folder: str):
    def run(batches):
        files, base = open_folder(folder)
        name, first, last, count = uuid.uuid4().hex, None, None, 0
        records = index = None
        directory, lines, at, block_at = [], [], 0, 0

        def end_block():
            nonlocal block_at
            packed = zlib.compress("\n".join("\t".join(map(str, line)) for line in lines).encode())
            index.write(packed)
            directory.append(f"{lines[0][0]}\t{block_at}\t{len(packed)}")
            block_at += len(packed)
            lines.clear()

        for batch in batches:
            if batch.num_rows and records is None:
                files.create_dir(base, recursive=True)
                records = files.open_output_stream(posixpath.join(base, f"{name}.warc.gz"), compression=None)
                index = files.open_output_stream(posixpath.join(base, f"{name}.index"))
                first = batch.column("key")[0].as_py()
            for key, page_id, url, html, digest, original in zip(*(batch.column(c) for c in (
                    "key", "page_id", "url", "html", "digest", "original"))):
                data = record(page_id.as_py(), url.as_py(), html.as_buffer().to_pybytes(), digest.as_py(), original.as_py())
                records.write(data)
                last = key.as_py()
                lines.append((last, at, len(data)))
                at += len(data)
                count += 1
                if len(lines) == BLOCK_LINES:
                    end_block()
        if records:
            if lines:
                end_block()
            records.close()
            index.close()
            with files.open_output_stream(posixpath.join(base, f"{name}.directory")) as out:
                out.write(zlib.compress("\n".join(directory).encode()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x]) for x in (name, first, last, count)], ["part", "first_key", "last_key", "records"])
    return run


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages (page_id, url, html)`` to ``folder``; returns ``part, first_key, last_key, records``.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes the one
    with the smallest id holds the payload, and the others refer to it. A null
    page is an empty one. Rows without an id cannot be named and are left out.
    Parts that a lost task left behind are not in the result and never read.
    """
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256)).withColumn("key", index_key(F.col("url")))
    shared = pages.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("times")).where("times > 1").drop("times")
    spark = pages.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = (pages.join(saved(shared, "shared-payloads"), "digest", "left")
            .withColumn("original", F.expr("if(first_id <> page_id, first_id, null)"))
            .repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id"))
    return saved(rows.select("key", "page_id", "url", "html", "digest", "original").mapInArrow(
        _written(folder), "part string, first_key string, last_key string, records long"), "archive-parts")


class ArchivePart:
    """Lookups in one part."""

    def __init__(self, folder: str, part: str):
        files, base = open_folder(folder)
        path = posixpath.join(base, part)
        with files.open_input_stream(f"{path}.directory") as source:
            rows = [line.split("\t") for line in zlib.decompress(source.read()).decode().split("\n")]
        self.keys = [r[0] for r in rows]
        self.ranges = [(int(r[1]), int(r[2])) for r in rows]
        self.index, self.records = files.open_input_file(f"{path}.index"), files.open_input_file(f"{path}.warc.gz")
        self.held: tuple[int, list] = (-1, [])

    def _block(self, k: int) -> list[tuple[str, int, int]]:
        if self.held[0] != k:
            at, size = self.ranges[k]
            lines = zlib.decompress(self.index.read_at(size, at)).decode().split("\n")
            self.held = k, [(key, int(a), int(n)) for key, a, n in (line.split("\t") for line in lines)]
        return self.held[1]

    def find(self, key: str):
        """Records of ``key``; its captures may go on over several blocks."""
        for k in range(max(0, bisect_left(self.keys, key) - 1), bisect_right(self.keys, key)):
            lines = self._block(k)
            for _, at, size in lines[bisect_left(lines, (key,)):bisect_left(lines, (key + "\0",))]:
                yield parse_record(self.records.read_at(size, at))


def _looked_up(folder: str):
    def run(batches):
        open_part, name = None, None
        for batch in batches:
            rows = []
            for part, key in zip(*(batch.column(c).to_pylist() for c in ("part", "key"))):
                if part != name:
                    open_part, name = ArchivePart(folder, part), part
                for headers, payload in open_part.find(key):
                    response = headers["WARC-Type"] == "response"
                    rows.append((
                        _page(headers["WARC-Record-ID"]), headers["WARC-Target-URI"],
                        len(payload) if response else int(headers["X-Payload-Length"]),
                        hashlib.sha256(payload).hexdigest() if response else headers["WARC-Payload-Digest"][7:],
                        headers["WARC-Type"], _page(headers.get("WARC-Refers-To"))))
            names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            columns = list(zip(*rows)) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
    return run


def captures(parts: DataFrame, folder: str, urls: DataFrame) -> DataFrame:
    """Every capture of each of ``urls (url)``, found through the index.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type, refers_to``.
    """
    keys = urls.select(index_key(F.col("url")).alias("key")).distinct()
    # parts hold disjoint key ranges apart from their ends, so a key lies in few of them
    spans = [(r.first_key.encode(), r.last_key.encode(), r.part) for r in parts.orderBy("first_key", "last_key").collect()]
    firsts, lasts, names = ([s[k] for s in spans] for k in range(3))

    def placed(batches):
        for batch in batches:
            found = [(name, key) for key in batch.column(0).to_pylist()
                     for name in names[bisect_left(lasts, key.encode()):bisect_right(firsts, key.encode())]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], pa.string()) for k in range(2)], ["part", "key"])

    wanted = keys.mapInArrow(placed, "part string, key string")
    return wanted.repartition("part").sortWithinPartitions("part", "key").mapInArrow(
        _looked_up(folder), "page_id long, url string, payload_bytes long, payload_digest string, "
                            "record_type string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``pages`` table written as an archive and read back through its index."""
    pages = read_table(spark, data_dir, "pages")
    folder = shared_folder(spark, "web-archive")
    found = captures(write_archive(pages, folder), folder, pages.where("page_id is not null"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
