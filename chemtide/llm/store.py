"""Written intermediate tables and files in the folder that the whole cluster shares."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job``, below ``spark.checkpoint.dir``.

    Where that setting is missing (local runs), the warehouse folder takes its place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The rows are computed once, later steps do not repeat the work, and they
    survive the loss of an executor.
    """
    path = shared_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(path: str):
    """``(file system, path in it)`` of a folder URI, for use inside tasks."""
    from pyarrow import fs

    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_file(folder: str, name: str, data) -> None:
    """Create one file of ``folder`` from bytes or a buffer."""
    files, base = open_folder(folder)
    files.create_dir(base, recursive=True)
    with files.open_output_stream(posixpath.join(base, name)) as out:
        out.write(data)
