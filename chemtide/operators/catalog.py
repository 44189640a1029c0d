"""Compound catalog: the similarity index, its change feed and its sync.

The catalog holds one row per ``zinc_id`` with ten scalar columns and the
``ecfp`` fingerprint (``array<float>``). The searchable index keeps the rows
whose fingerprint is usable (1024 values of 0.0/1.0) and adds packed 64-bit
words and the popcount, so searches never touch the float arrays again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemtide.functions import fingerprints as FP
from chemtide.sources.tables import work_partitions

COMPOUND_COLUMNS = ["zinc_id", "smiles", "mwt", "logp", "reactive", "purchasable",
                    "tranche_name", "SPS", "FractionCSP3", "RingCount", "ecfp"]
SEARCH_COLUMNS = ["zinc_id", "smiles", "mwt", "logp", "purchasable"]
# Rows that one task holds while it removes repeats; with their fingerprints about 300 MB.
ROWS_PER_TASK = 65_536
CHANGE_TYPES = ("insert", "update_preimage", "update_postimage", "delete")


class DuplicateKeyError(ValueError):
    """One key carries two different rows."""


def _row_hash(columns: list[str]) -> Column:
    """A hash of whole rows. It skips nulls, so where they stand is hashed as well."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def one_row_per_key(df: DataFrame, key: str = "zinc_id", columns: list[str] | None = None,
                    with_conflicts: bool = False) -> DataFrame:
    """Collapse exact repeats to one row per ``key``.

    With ``with_conflicts`` a boolean ``_conflict`` column tells whether the
    key carried more than one distinct row. Both come from one aggregation
    keyed by ``key``, so the table is shuffled once.
    """
    columns = columns or df.columns
    # Hash-partition on the key first: the map side only reads and hashes the
    # key, and the aggregation (with its per-row hashing) runs in parallel after
    # the shuffle, reusing that partitioning.
    # A large table gets more partitions, so that the rows of one task fit its memory.
    df = df.repartition(max(work_partitions(df.sparkSession), math.ceil(df.count() / ROWS_PER_TASK)), key)
    fp = _row_hash(columns)
    agg = [F.first(F.struct(*[F.col(c) for c in columns])).alias("_r")]
    if with_conflicts:
        agg += [F.min(fp).alias("_lo"), F.max(fp).alias("_hi")]
    out = df.groupBy(key).agg(*agg)
    cols = [F.col(f"_r.{c}").alias(c) for c in columns]
    if with_conflicts:
        cols.append((F.col("_lo") != F.col("_hi")).alias("_conflict"))
    return out.select(*cols)


def usable_fingerprint(col: str = "ecfp", n_bits: int = FP.N_BITS) -> Column:
    return FP.vector_is_usable(F.col(col), n_bits)


def index_exclusion_reason(col: str = "ecfp", n_bits: int = FP.N_BITS) -> Column:
    c = F.col(col)
    return (F.when(c.isNull(), F.lit("null fingerprint"))
            .when(F.size(c) != n_bits, F.lit("wrong length"))
            .when(~usable_fingerprint(col, n_bits), F.lit("non-binary values")))


def index_rows(compounds: DataFrame, n_bits: int = FP.N_BITS) -> DataFrame:
    """The index's eleven synced columns: usable rows, one per ``zinc_id``."""
    rows = one_row_per_key(compounds.select(*COMPOUND_COLUMNS))
    return rows.filter(usable_fingerprint("ecfp", n_bits))


def index_candidates(compounds: DataFrame, n_bits: int = FP.N_BITS) -> DataFrame:
    """One row per ``zinc_id`` with all columns, packed words, ``reason`` and ``_conflict``.

    ``reason`` says why a row cannot be searched (null: it can), ``_conflict``
    whether its id carries two different rows, usable or not.
    """
    rows = one_row_per_key(compounds.select(*COMPOUND_COLUMNS), with_conflicts=True)
    packed = FP.with_words(rows.withColumn("reason", index_exclusion_reason("ecfp", n_bits)), "ecfp", n_bits=n_bits)
    return packed.withColumn("popcount", FP.words_popcount(F.col("words")))


def search_candidates(compounds: DataFrame, n_bits: int = FP.N_BITS) -> DataFrame:
    """As ``index_candidates``, with only the columns that a search returns.

    Fingerprints are packed while the catalog is read, so 128 bytes of each are
    shuffled and not 4 KB.
    """
    reason = (F.when(F.col("_size").isNull(), F.lit("null fingerprint")).when(F.col("_size") != n_bits, F.lit("wrong length"))
              .when(F.col("words").isNull(), F.lit("non-binary values")))
    slim = compounds.select(
        *SEARCH_COLUMNS, _row_hash(COMPOUND_COLUMNS).alias("_row"), FP.vector_length(F.col("ecfp")).alias("_size"),
        FP.vector_words(F.col("ecfp"), n_bits).alias("words")).withColumn("reason", reason)
    kept = [*SEARCH_COLUMNS, "reason", "words"]
    rows = slim.groupBy("zinc_id").agg(
        F.first(F.struct(*kept)).alias("r"), (F.min("_row") != F.max("_row")).alias("_conflict"))
    return rows.select("r.*", "_conflict").withColumn("popcount", FP.words_popcount(F.col("words")))


# ---------------------------------------------------------------------------
# Change feed and sync
# ---------------------------------------------------------------------------

def compound_changes(old: DataFrame, new: DataFrame, key: str = "zinc_id") -> DataFrame:
    """Diff two snapshots by key into ``insert``, ``update`` and ``delete``.

    A full outer join on the key; a pair is an update when any column differs
    with null equal to null (``<=>``, which compares arrays element-wise).
    """
    cols = [c for c in old.columns if c != key]
    o = old.select(F.col(key), F.struct(*cols).alias("o"))
    n = new.select(F.col(key), F.struct(*cols).alias("n"))
    j = o.join(n, key, "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    change = (F.when(F.col("o").isNull(), F.lit("insert"))
              .when(F.col("n").isNull(), F.lit("delete"))
              .when(~same, F.lit("update")))
    return j.select(key, change.alias("change_type")).filter(F.col("change_type").isNotNull())


def latest_changes(changes: DataFrame, key: str = "zinc_id",
                   version: str = "_commit_version") -> DataFrame:
    """Per key, the change with the highest commit version; pre-images ignored.

    Exact repeats and file order do not matter: ``max_by`` keeps the highest
    version, and within one version a delete outranks a post-image, which
    outranks an insert.
    """
    rank = (F.when(F.col("_change_type") == "delete", 3)
            .when(F.col("_change_type") == "update_postimage", 2).otherwise(1))
    payload = [c for c in changes.columns]
    kept = changes.filter(F.col("_change_type") != "update_preimage")
    return (kept.groupBy(key)
            .agg(F.max_by(F.struct(*payload), F.struct(F.col(version), rank)).alias("c"))
            .select("c.*"))


def compound_history(compounds: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state of each compound: its columns, ``valid_from`` and ``valid_to`` (null while it holds).

    The rows of ``compounds`` hold from version 0. An insert or post-image starts a state at its
    version, a delete ends one. If a version has several changes of a compound, its post-image counts
    before an insert and that before a delete. Only the changes are ordered by version; the catalog's wide rows
    are joined once with the first change of each compound.
    """
    rank = F.array_position(F.array(*map(F.lit, ("update_postimage", "insert", "delete"))), F.col("_change_type"))
    kept = changes.filter(F.col("_change_type") != "update_preimage")
    one = kept.groupBy("zinc_id", F.col("_commit_version").alias("valid_from")).agg(
        F.min_by(F.struct("_change_type", *COMPOUND_COLUMNS), rank).alias("c"))
    following = F.lead("valid_from").over(Window.partitionBy("zinc_id").orderBy("valid_from"))
    changed = one.withColumn("valid_to", following).filter("c._change_type <> 'delete'").select(
        "valid_from", "valid_to", *[f"c.{c}" for c in COMPOUND_COLUMNS])
    first = kept.groupBy("zinc_id").agg(F.min("_commit_version").alias("valid_to"))
    base = one_row_per_key(compounds.select(*COMPOUND_COLUMNS)).join(first, "zinc_id", "left").withColumn(
        "valid_from", F.lit(0).cast("long")).filter("valid_to IS NULL OR valid_to > valid_from")
    return base.unionByName(changed).select(
        "zinc_id", "valid_from", "valid_to", *[c for c in COMPOUND_COLUMNS if c != "zinc_id"])


def as_of(history: DataFrame, version: int) -> DataFrame:
    """The catalog as it was at ``version``."""
    holds = (F.col("valid_from") <= version) & (F.col("valid_to").isNull() | (F.col("valid_to") > version))
    return history.filter(holds).select(*COMPOUND_COLUMNS)


def apply_changes(index: DataFrame, changes: DataFrame, key: str = "zinc_id",
                  n_bits: int = FP.N_BITS) -> DataFrame:
    """Apply a change feed to index rows by primary key.

    The latest change of a key decides: insert or post-image replaces the
    row, delete removes it. Untouched keys keep their row. Only usable rows
    remain. Both sides are keyed by ``key``, so the anti join and the union
    need no other shuffle than the one on ``key``.
    """
    latest = latest_changes(changes, key)
    kept = index.select(*COMPOUND_COLUMNS).join(latest.select(key), key, "left_anti")
    upserts = latest.filter(F.col("_change_type") != "delete").select(*COMPOUND_COLUMNS)
    return kept.unionByName(upserts).filter(usable_fingerprint("ecfp", n_bits))


def backfill_column(df: DataFrame, column: str, compute) -> tuple[DataFrame, bool]:
    """Add ``column`` with ``compute(df)`` only when the table lacks it.

    Returns ``(table, changed)``. Existing values, nulls included, are never
    recomputed: when the column exists the table is returned as it is.
    """
    if column in df.columns:
        return df, False
    return compute(df), True


# ---------------------------------------------------------------------------
# Per-row fingerprint views
# ---------------------------------------------------------------------------

def fingerprint_bitstrings(compounds: DataFrame) -> DataFrame:
    """One row per zinc_id: the fingerprint as ``0``/``1`` text and its length."""
    rows = one_row_per_key(compounds.select("zinc_id", "ecfp"))
    return rows.select("zinc_id", FP.vector_to_bitstring(F.col("ecfp")).alias("bitstring"),
                       FP.vector_length(F.col("ecfp")).alias("n_bits"))


def fingerprint_stats(compounds: DataFrame) -> DataFrame:
    """One row per zinc_id: number of elements and number of set bits."""
    rows = one_row_per_key(compounds.select("zinc_id", "ecfp"))
    return rows.select("zinc_id", FP.vector_length(F.col("ecfp")).alias("n_bits"),
                       FP.vector_set_bits(F.col("ecfp")).alias("set_bits"))


def validate_bitstrings(probes: DataFrame, col: str = "bitstring",
                        n_bits: int = FP.N_BITS) -> DataFrame:
    """``valid`` flag and the tool's error text for every probe."""
    return probes.select("probe_id", FP.bitstring_is_valid(F.col(col), n_bits).alias("valid"),
                         FP.bitstring_error(F.col(col), n_bits).alias("error"))


def probe_vectors(probes: DataFrame, col: str = "bitstring", n_bits: int = FP.N_BITS) -> DataFrame:
    """The float vectors of the valid probe bitstrings."""
    return (probes.filter(FP.bitstring_is_valid(F.col(col), n_bits))
            .select("probe_id", FP.bitstring_to_vector(F.col(col)).alias("vector")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

USABLE_SQL = ("ecfp IS NOT NULL AND len(ecfp) = 1024 "
              "AND list_bool_and(list_transform(ecfp, lambda x: x = 0.0 OR x = 1.0))")

BUILD_SIMILARITY_INDEX_SQL = f"""
SELECT DISTINCT * FROM compounds WHERE {USABLE_SQL}
"""

BACKFILL_FINGERPRINTS_SQL = "SELECT * FROM compounds"

FINGERPRINT_BITSTRINGS_SQL = """
SELECT DISTINCT zinc_id,
       CASE WHEN ecfp IS NOT NULL
            THEN array_to_string(list_transform(ecfp, lambda x: CASE WHEN x = 1.0 THEN '1' ELSE '0' END), '')
       END AS bitstring,
       CAST(len(ecfp) AS INTEGER) AS n_bits
FROM compounds
"""

FINGERPRINT_STATS_SQL = """
SELECT DISTINCT zinc_id, CAST(len(ecfp) AS INTEGER) AS n_bits,
       CAST(coalesce(len(list_filter(ecfp, lambda x: x = 1.0)), 0) AS INTEGER) AS set_bits
FROM compounds
"""

VALIDATE_PROBE_BITSTRINGS_SQL = r"""
SELECT probe_id, coalesce((length(bitstring) = 1024 AND regexp_full_match(bitstring, '[01]*')), false) AS valid,
       CASE WHEN NOT coalesce((length(bitstring) = 1024 AND regexp_full_match(bitstring, '[01]*')), false)
            THEN 'Invalid bitstring: expected 1024 chars of 0/1, got '
                 || coalesce(length(bitstring), 0) || ' chars' END AS error
FROM probes
"""

PROBE_VECTORS_SQL = r"""
SELECT probe_id, list_transform(string_split(bitstring, ''), lambda c: CAST(c AS FLOAT)) AS vector
FROM probes WHERE (length(bitstring) = 1024 AND regexp_full_match(bitstring, '[01]*'))
"""

SYNC_SIMILARITY_INDEX_SQL = f"""
WITH base AS (SELECT DISTINCT * FROM compounds),
ch AS (
  SELECT * FROM (SELECT DISTINCT * FROM catalog_changes WHERE _change_type <> 'update_preimage')
  QUALIFY row_number() OVER (PARTITION BY zinc_id ORDER BY _commit_version DESC,
          CASE _change_type WHEN 'delete' THEN 3 WHEN 'update_postimage' THEN 2 ELSE 1 END DESC) = 1
),
merged AS (
  SELECT b.* FROM base b WHERE b.zinc_id NOT IN (SELECT zinc_id FROM ch)
  UNION ALL
  SELECT zinc_id, smiles, mwt, logp, reactive, purchasable, tranche_name, SPS, FractionCSP3,
         RingCount, ecfp FROM ch WHERE _change_type <> 'delete'
)
SELECT * FROM merged WHERE {USABLE_SQL}
"""
