import os

import pytest

from chemtide.operators import catalog as CAT
from chemtide.plans import catalog as P
from tests.oracle import assert_same_rows

CATALOG = ("zinc_id string, smiles string, mwt double, logp double, reactive string, purchasable string,"
           " tranche_name string, SPS double, FractionCSP3 double, RingCount long, ecfp array<float>")

@pytest.mark.parametrize("name,sql", [
    ("build_similarity_index", CAT.BUILD_SIMILARITY_INDEX_SQL),
    ("backfill_fingerprints", CAT.BACKFILL_FINGERPRINTS_SQL),
    ("fingerprint_bitstrings", CAT.FINGERPRINT_BITSTRINGS_SQL),
    ("fingerprint_stats", CAT.FINGERPRINT_STATS_SQL),
    ("validate_probe_bitstrings", CAT.VALIDATE_PROBE_BITSTRINGS_SQL),
    ("probe_vectors", CAT.PROBE_VECTORS_SQL),
    ("sync_similarity_index", CAT.SYNC_SIMILARITY_INDEX_SQL),
])
def test_catalog_views_match_reference_sql(spark, sf_small, name, sql):
    assert_same_rows(getattr(P, name)(spark, sf_small), sql, sf_small)


def test_sync_rerun_changes_nothing(spark, sf_tiny, tmp_path):
    from chemtide.sources.tables import read_table, write_table

    base = CAT.index_rows(read_table(spark, sf_tiny, "compounds"))
    write_table(base, str(tmp_path / "base"))
    changes = read_table(spark, sf_tiny, "catalog_changes")
    first, v1 = P.sync_index(spark, str(tmp_path / "base"), changes, str(tmp_path / "sync"))
    second, v2 = P.sync_index(spark, str(tmp_path / "base"), changes, str(tmp_path / "sync"))
    assert v1 == v2
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))


def test_sync_applies_commits_that_arrive_late(spark, sf_tiny, tmp_path):
    from chemtide.sources.tables import read_table, write_table

    base = str(tmp_path / "base")
    write_table(CAT.index_rows(read_table(spark, sf_tiny, "compounds")), base)
    changes = read_table(spark, sf_tiny, "catalog_changes")
    # a third of the compounds has all its changes delayed, and those of the others are in first
    early = changes.where("pmod(hash(zinc_id), 3) > 0")
    before, _ = P.sync_index(spark, base, early, str(tmp_path / "late"))
    late, _ = P.sync_index(spark, base, changes, str(tmp_path / "late"))
    once, _ = P.sync_index(spark, base, changes, str(tmp_path / "once"))
    rows = sorted(map(str, once.collect()))
    assert sorted(map(str, late.collect())) == rows != sorted(map(str, before.collect()))


@pytest.mark.parametrize("full", [True, False])
@pytest.mark.parametrize("second", [[0.0] * 1024, None])
def test_duplicate_key_fails(spark, tmp_path, full, second):
    # Made-up catalog rows: one id with two different rows, of which one may be of no use to a search.
    rows = [("Z1", "C", 1.0, 0.0, "clean", "x", "t", 0.1, 0.1, 0, [0.0] * 1024),
            ("Z1", "CC", 1.0, 0.0, "clean", "x", "t", 0.1, 0.1, 0, second)]
    df = spark.createDataFrame(rows, "zinc_id string, smiles string, mwt double, logp double,"
                                     " reactive string, purchasable string, tranche_name string,"
                                     " SPS double, FractionCSP3 double, RingCount bigint,"
                                     " ecfp array<float>")
    with pytest.raises(CAT.DuplicateKeyError):
        P.build_index_table(spark, df, str(tmp_path / "idx"), full=full)


def test_searches_use_an_existing_index(spark, sf_tiny, tmp_path):
    folder = str(tmp_path / "index")
    built = P.search_index(spark, sf_tiny, folder).count()
    assert P.search_index(spark, str(tmp_path / "no catalog"), folder).count() == built > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_replaying_the_changes(spark, data_root, folder):
    d, state, want = os.path.join(data_root, folder), {}, set()
    columns = [c for c in CAT.COMPOUND_COLUMNS if c not in ("zinc_id", "ecfp")]
    changes = {(r["_commit_version"], r["zinc_id"], r["_change_type"]): r
               for r in spark.read.parquet(f"{d}/catalog_changes.parquet").drop("ecfp").collect()}
    for r in spark.read.parquet(f"{d}/compounds.parquet").drop("ecfp").collect():
        state[r["zinc_id"]] = (0, r)
    ranks, done = ["update_postimage", "insert", "delete"], set()
    kept = [(v, z, ranks.index(t), r) for (v, z, t), r in changes.items() if t in ranks]
    for version, name, rank, r in sorted(kept, key=lambda c: c[:3]):
        if (version, name) in done:
            continue
        done.add((version, name))
        if name in state:
            since, old = state.pop(name)
            want |= {(name, since, version, *(old[c] for c in columns))} if since < version else set()
        if rank < 2:
            state[name] = (version, r)
    want |= {(name, since, None, *(r[c] for c in columns)) for name, (since, r) in state.items()}
    history = P.catalog_history(spark, d)
    rows = history.select("zinc_id", "valid_from", "valid_to", *columns).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)
    assert CAT.as_of(history, 100).groupBy("zinc_id").count().where("count > 1").isEmpty()


def test_nulls_in_different_columns_are_different_rows(spark):
    row = {f.name: None for f in spark.createDataFrame([], CATALOG).schema} | {"zinc_id": "Z1", "smiles": "C"}
    rows = spark.createDataFrame([row | {"mwt": 1.0}, row | {"logp": 1.0}], CATALOG)
    assert [r["_conflict"] for r in CAT.index_candidates(rows).collect()] == [True]
    assert [r["_conflict"] for r in CAT.search_candidates(rows).collect()] == [True]


def test_large_tables_get_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(CAT, "ROWS_PER_TASK", 5)
    rows = spark.range(200).selectExpr("cast(id % 100 as string) as zinc_id", "1 as n")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        one = CAT.one_row_per_key(rows)
        assert one.count() == 100 and one.rdd.getNumPartitions() == 40
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
