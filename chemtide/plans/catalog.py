"""Catalog and similarity-search jobs over ``compounds``, ``catalog_changes`` and ``probes``.

Each function takes ``(spark, data_dir)``. Jobs that build tables write them
below the session's checkpoint folder and read them back, which also cuts
the lineage before the search grid reuses the index. Searches take the folder
of an existing index as ``index_dir``, so it is built once and used often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtide.functions import fingerprints as FP
from chemtide.operators import catalog as CAT
from chemtide.operators import clusters as C
from chemtide.operators import search as S
from chemtide.session import path_exists, run_folder
from chemtide.sources.tables import read_table, write_table

DEFAULT_K = 5


def _compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "compounds")


def build_index_table(spark: SparkSession, compounds: DataFrame, out_dir: str,
                      full: bool = True) -> DataFrame:
    """Write the index to ``out_dir``; fail when one zinc_id carries two different rows.

    ``full`` keeps the eleven synced columns next to the packed words; without
    it only what a search reads is written, about a thirtieth of the size. Rows
    that cannot be searched stay in the table with their ``reason``.
    """
    rows = CAT.index_candidates(compounds) if full else CAT.search_candidates(compounds)
    written = spark.read.parquet(write_table(rows, f"{out_dir}/index"))
    bad = [r["zinc_id"] for r in written.filter("_conflict").select("zinc_id").limit(5).collect()]
    if bad:
        raise CAT.DuplicateKeyError(f"zinc_id with two different rows: {bad}")
    write_table(written.groupBy("reason").count(), f"{out_dir}/index_summary")
    return _searchable(written)


def _searchable(written: DataFrame) -> DataFrame:
    return written.filter("reason IS NULL").drop("reason", "_conflict")


def search_index(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """The search index in ``index_dir``, built there from the catalog only if it is not there yet."""
    if index_dir and path_exists(spark, f"{index_dir}/index_summary/_SUCCESS"):
        return _searchable(spark.read.parquet(f"{index_dir}/index"))
    return build_index_table(spark, _compounds(spark, data_dir), index_dir or run_folder(spark, "index"), full=False)


def build_similarity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The searchable index: usable fingerprints, one row per zinc_id, eleven columns."""
    index = build_index_table(spark, _compounds(spark, data_dir), run_folder(spark, "index"))
    return index.select(*CAT.COMPOUND_COLUMNS)


def backfill_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``ecfp`` to the catalog only when it is missing; otherwise write nothing."""
    from chemtide.operators.molecules import add_fingerprints

    compounds = _compounds(spark, data_dir)
    table, changed = CAT.backfill_column(compounds, "ecfp", add_fingerprints)
    if changed:
        out = run_folder(spark, "backfill")
        write_table(table, out)
        return spark.read.parquet(out)
    return table


def fingerprint_bitstrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog fingerprints as ``0``/``1`` text."""
    return CAT.fingerprint_bitstrings(_compounds(spark, data_dir))


def fingerprint_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and set bits of every catalog fingerprint."""
    return CAT.fingerprint_stats(_compounds(spark, data_dir))


def validate_probe_bitstrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity flag and error record of every probe."""
    return CAT.validate_bitstrings(read_table(spark, data_dir, "probes"))


def probe_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Float vectors of the valid probes."""
    return CAT.probe_vectors(read_table(spark, data_dir, "probes"))


def _read_state(spark: SparkSession, state_dir: str) -> tuple[dict, int]:
    """The latest state and the number of syncs so far."""
    if not path_exists(spark, state_dir):
        return {}, 0
    rows = spark.read.json(state_dir)
    return rows.orderBy(F.desc("last_version"), F.desc("index")).first().asDict(), rows.count()


def sync_index(spark: SparkSession, index_path: str, changes: DataFrame,
               out_dir: str) -> tuple[DataFrame, int | None]:
    """Apply the changes newer than what each compound has seen and write a new index version.

    ``<out_dir>/_state`` records the last applied commit version and the
    current index folder; beside the index lies the last version of each
    changed compound, so a commit that arrives late still counts. A re-run with
    no newer change returns the current index untouched. Returns the index and
    the last applied version.
    """
    state_dir = f"{out_dir}/_state"
    state, syncs = _read_state(spark, state_dir)
    last = state.get("last_version")
    current_path = state.get("index") or index_path
    seen, pending = changes.select("zinc_id", F.col("_commit_version").alias("_seen")), changes
    if state:
        applied = spark.read.parquet(f"{current_path}_applied")
        seen = seen.unionByName(applied)
        known = applied.withColumnRenamed("zinc_id", "_id")
        pending = changes.join(known, F.col("zinc_id").eqNullSafe(F.col("_id")), "left").filter(
            "_seen is null or _commit_version > _seen").select(changes.columns)
    newest = pending.agg(F.max("_commit_version")).first()[0]
    if newest is None:
        return spark.read.parquet(current_path), last
    newest = int(max(newest, last or newest))
    version_dir = f"{out_dir}/index_v{newest}_{syncs:06d}"
    write_table(CAT.apply_changes(spark.read.parquet(current_path), pending), version_dir)
    write_table(seen.groupBy("zinc_id").agg(F.max("_seen").alias("_seen")), f"{version_dir}_applied")
    spark.createDataFrame([(newest, version_dir)], "last_version bigint, index string") \
        .coalesce(1).write.mode("append").json(state_dir)
    return spark.read.parquet(version_dir), newest


def sync_similarity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the index up to date from the catalog's change feed by zinc_id."""
    out = run_folder(spark, "index_sync")
    base = CAT.one_row_per_key(_compounds(spark, data_dir).select(*CAT.COMPOUND_COLUMNS))
    write_table(base.filter(CAT.usable_fingerprint()), f"{out}/base")
    index, _ = sync_index(spark, f"{out}/base", read_table(spark, data_dir, "catalog_changes"), out)
    return index


def _first_valid_probe(spark: SparkSession, data_dir: str) -> str:
    probes = read_table(spark, data_dir, "probes")
    row = (probes.filter(FP.bitstring_is_valid(F.col("bitstring")))
           .orderBy("probe_id").select("bitstring").first())
    return row["bitstring"] if row else ""


def search_one_fingerprint(spark: SparkSession, data_dir: str, bitstring: str | None = None,
                           k: int = DEFAULT_K, index_dir: str | None = None) -> DataFrame:
    """Top-k catalog compounds for one bitstring (by default, the first logged valid probe)."""
    b = bitstring if bitstring is not None else _first_valid_probe(spark, data_dir)
    cols = ["rank", "zinc_id", "smiles", "mwt", "logp", "purchasable", "distance", "error"]
    if not FP.bitstring_is_valid_py(b):
        err = f"Invalid bitstring: expected {FP.N_BITS} chars of 0/1, got {len(b)} chars"
        return spark.createDataFrame(
            [(0, None, None, None, None, None, None, err)],
            "rank int, zinc_id string, smiles string, mwt double, logp double, purchasable string,"
            " distance int, error string")
    index = search_index(spark, data_dir, index_dir)
    top = S.search_one(index.select(F.col("zinc_id").alias("id"), "words"), b, k)
    details = index.select(F.col("zinc_id").alias("id"), "smiles", "mwt", "logp", "purchasable")
    return top.join(details, "id").select(
        "rank", F.col("id").alias("zinc_id"), "smiles", "mwt", "logp", "purchasable",
        "distance", F.lit(None).cast("string").alias("error")).select(*cols)


def probe_similarity_join(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """Every logged probe answered: k nearest compounds by Hamming distance, or its error row."""
    index = search_index(spark, data_dir, index_dir)
    good, bad = S.probe_table(read_table(spark, data_dir, "probes"), DEFAULT_K)
    hits = S.topk_join(good, index.select(F.col("zinc_id").alias("id"), "words", "popcount"))
    return S.hits_with_details(hits, index, bad)


def tanimoto_similarity_join(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """Top-k compounds per valid probe by Tanimoto similarity."""
    index = search_index(spark, data_dir, index_dir)
    good, _ = S.probe_table(read_table(spark, data_dir, "probes"), DEFAULT_K)
    hits = S.topk_join(good, index.select(F.col("zinc_id").alias("id"), "words", "popcount"),
                       metric=S.TANIMOTO)
    return hits.select("probe_id", "rank", F.col("id").alias("zinc_id"),
                       F.col("score").alias("tanimoto"))


def approx_probe_similarity_join(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """Nearest compounds of every valid probe as the vector index serves them.

    Served by the exact grid (recall 1). ``search.topk_join_banded`` is the
    popcount-banded alternative; on catalogs whose k-th neighbours lie far
    away it falls back to the grid for most probes and is slower.
    """
    index = search_index(spark, data_dir, index_dir)
    good, _ = S.probe_table(read_table(spark, data_dir, "probes"), DEFAULT_K)
    hits = S.topk_join(good, index.select(F.col("zinc_id").alias("id"), "words", "popcount"))
    return hits.select("probe_id", "rank", F.col("id").alias("zinc_id"),
                       F.col("score").cast("int").alias("distance"))


def catalog_nearest_neighbors(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                              index_dir: str | None = None) -> DataFrame:
    """The k nearest index compounds of every index compound (itself included)."""
    index = search_index(spark, data_dir, index_dir)
    probes = index.select(F.col("zinc_id").alias("_zid"), "words", "popcount")
    # Probe ids are bigint in the kernel: number the index rows and map back.
    numbered = probes.withColumn("probe_id", F.xxhash64("_zid"))
    if numbered.groupBy("probe_id").count().filter(F.col("count") > 1).limit(1).count():
        raise RuntimeError("zinc_id hash collision; cannot number probes")
    hits = S.topk_join(numbered.withColumn("k", F.lit(k)).select("probe_id", "words", "popcount", "k"),
                       index.select(F.col("zinc_id").alias("id"), "words", "popcount"))
    return hits.join(numbered.select("probe_id", "_zid"), "probe_id").select(
        F.col("_zid").alias("zinc_id"), "rank", F.col("id").alias("neighbor_id"),
        F.col("score").cast("int").alias("distance"))


def catalog_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All past and present states of the catalog, written as a table that ``catalog.as_of`` reads."""
    history = CAT.compound_history(_compounds(spark, data_dir), read_table(spark, data_dir, "catalog_changes"))
    return spark.read.parquet(write_table(history, out_dir or run_folder(spark, "catalog_history")))


def cluster_compounds(spark: SparkSession, data_dir: str, similarity: float = C.SIMILARITY,
                      index_dir: str | None = None) -> DataFrame:
    """The catalog in families of similar fingerprints, each led by one compound."""
    index = search_index(spark, data_dir, index_dir)
    families = C.cluster_fingerprints(index.select(F.col("zinc_id").alias("id"), "words"), similarity)
    return families.withColumnRenamed("id", "zinc_id")


def compare_fingerprint_pairs(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """Each probe's relayed bitstring against the stored fingerprints of the same SMILES."""
    index = search_index(spark, data_dir, index_dir)
    probes = read_table(spark, data_dir, "probes")
    p = FP.with_words(
        probes.filter(F.col("smiles").isNotNull() & FP.bitstring_is_valid(F.col("bitstring")))
        .select("probe_id", "smiles", "bitstring"), "bitstring", "a_words", is_bitstring=True
    ).drop("bitstring")
    pairs = p.join(index.select("zinc_id", "smiles", F.col("words").alias("b_words")), "smiles")
    return S.compare_pairs(pairs).select("probe_id", "zinc_id", "hamming", "common", "tanimoto", "cosine")
