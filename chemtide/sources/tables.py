"""Table access: one Parquet file or folder per table below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows counted once.

    Columns of map type cannot be compared, so ``dropDuplicates`` is asked
    for the comparable columns only when a map column is present.
    """
    from pyspark.sql.types import MapType

    comparable = [f.name for f in df.schema.fields if not isinstance(f.dataType, MapType)]
    if len(comparable) == len(df.columns):
        return df.dropDuplicates()
    return df.dropDuplicates(comparable)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path`` and return the path; the schema is replaced on overwrite."""
    writer = df.write.format(fmt).mode(mode)
    if mode == "overwrite":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def table_exists(spark: SparkSession, name_or_path: str) -> bool:
    """True when a catalog table or a readable path of that name exists."""
    try:
        if spark.catalog.tableExists(name_or_path):
            return True
    except Exception:
        pass
    from chemtide.session import path_exists

    try:
        return path_exists(spark, name_or_path)
    except Exception:
        return False


def load_table(spark: SparkSession, name_or_path: str, fmt: str = "parquet") -> DataFrame:
    """A catalog table by name, else a path read in ``fmt``."""
    try:
        if spark.catalog.tableExists(name_or_path):
            return spark.table(name_or_path)
    except Exception:
        pass
    return spark.read.format(fmt).load(name_or_path)


def work_partitions(spark: SparkSession) -> int:
    """Partitions for CPU-heavy per-row work: the shuffle setting, at least one per core."""
    return max(spark.sparkContext.defaultParallelism,
               int(spark.conf.get("spark.sql.shuffle.partitions")))


def dedup_spread(df: DataFrame, keys: list[str], spread: list[str] | None = None) -> DataFrame:
    """Drop rows repeating ``keys`` and leave the rows spread over ``work_partitions``.

    The explicit hash repartition on ``spread`` (default ``keys``) also
    satisfies the de-duplication, so it is the only shuffle; unlike the
    de-duplication's own shuffle it is not coalesced away by adaptive
    execution, so heavy per-row work after it keeps every core busy. Spread
    on a key finer than any hot group (for example request and seq) so a hot
    group does not land in one partition.
    """
    n = work_partitions(df.sparkSession)
    return df.repartition(n, *(spread or keys)).dropDuplicates(keys)
