import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chemtide.functions import fingerprints as FP
from chemtide.operators import catalog as CAT
from chemtide.operators import search as S
from chemtide.plans import catalog as P
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name,sql", [
    ("probe_similarity_join", S.PROBE_SIMILARITY_JOIN_SQL),
    ("tanimoto_similarity_join", S.TANIMOTO_SIMILARITY_JOIN_SQL),
    ("compare_fingerprint_pairs", S.COMPARE_FINGERPRINT_PAIRS_SQL),
    ("catalog_nearest_neighbors", S.CATALOG_NEAREST_NEIGHBORS_SQL),
    ("approx_probe_similarity_join", S.APPROX_PROBE_SIMILARITY_JOIN_SQL),
])
def test_joins_match_brute_force(spark, sf_tiny, name, sql):
    assert_same_rows(getattr(P, name)(spark, sf_tiny), sql, sf_tiny)


def test_probe_join_sf001(spark, sf_small):
    assert_same_rows(P.probe_similarity_join(spark, sf_small), S.PROBE_SIMILARITY_JOIN_SQL, sf_small)


def test_search_one_matches_brute_force(spark, sf_small):
    b = P._first_valid_probe(spark, sf_small)
    assert_same_rows(P.search_one_fingerprint(spark, sf_small, b, 7), S.search_one_sql(b, 7), sf_small)


def test_search_one_error_record(spark, sf_tiny):
    rows = P.search_one_fingerprint(spark, sf_tiny, "01" * 511 + "2\n").collect()
    assert len(rows) == 1 and rows[0]["rank"] == 0
    assert rows[0]["error"] == "Invalid bitstring: expected 1024 chars of 0/1, got 1024 chars"


def test_grid_results_do_not_depend_on_cell_size(spark):
    import random

    rng = random.Random(7)
    # Made-up fingerprints for the test, with duplicates to exercise ties.
    bits = ["".join(rng.choice("0001") for _ in range(128)) for _ in range(60)]
    bits += bits[:10]
    idx = spark.createDataFrame([(f"id{i:03d}", b) for i, b in enumerate(bits)], "id string, b string")
    idx = FP.with_words(idx, "b", n_bits=128, is_bitstring=True)
    idx = idx.select("id", "words", FP.words_popcount(F.col("words"), 2).alias("popcount"))
    probes = spark.createDataFrame([(i, bits[i * 3], 1 + i % 9) for i in range(15)],
                                   "probe_id bigint, b string, k int")
    probes = FP.with_words(probes, "b", n_bits=128, is_bitstring=True)
    probes = probes.select("probe_id", "words", "k", FP.words_popcount(F.col("words"), 2).alias("popcount"))
    for metric in (S.HAMMING, S.TANIMOTO):
        a = sorted(S.topk_join(probes, idx, metric).collect())
        b = sorted(S.topk_join(probes, idx, metric, probe_cell=4, index_cell=7).collect())
        assert a == b
        if metric == S.HAMMING:
            for width, radius in ((4, 0), (4, 6), (2, 40)):
                banded = S.topk_join_banded(probes, idx, band_width=width, radius=radius, index_cell=5)
                assert sorted(banded.collect()) == a
        # brute force
        want = []
        for p in range(15):
            pb = bits[p * 3]
            scored = []
            for i, x in enumerate(bits):
                common = sum(1 for u, v in zip(pb, x) if u == v == "1")
                ham = sum(1 for u, v in zip(pb, x) if u != v)
                union = pb.count("1") + x.count("1") - common
                s = float(ham) if metric == S.HAMMING else (common / union if union else 0.0)
                scored.append(((s if metric == S.HAMMING else -s), f"id{i:03d}", s))
            scored.sort()
            for r, (_, i, s) in enumerate(scored[:1 + p % 9]):
                want.append((p, r + 1, i, s))
        assert sorted((r["probe_id"], r["rank"], r["id"], r["score"]) for r in a) == sorted(want)


def test_bitstring_round_trip(spark):
    # Made-up bit patterns, one with the top bit of a word set.
    texts = ["1" + "0" * 1023, "01" * 512, "1" * 1024]
    df = spark.createDataFrame([(t,) for t in texts], "b string")
    out = FP.with_words(df, "b", is_bitstring=True).select(
        "b", FP.vector_to_bitstring(FP.bitstring_to_vector(F.col("b"))).alias("back"),
        FP.words_popcount(F.col("words")).alias("pop")).collect()
    for r in out:
        assert r["back"] == r["b"] and r["pop"] == r["b"].count("1")
    assert FP.words_from_bits("1" + "0" * 63) == [-(1 << 63)]


@pytest.mark.parametrize("metric", [S.HAMMING, S.TANIMOTO])
def test_far_rows_are_skipped(monkeypatch, metric):
    # Made-up fingerprints in eight groups that share most of their bits.
    rng = np.random.default_rng(3)
    roots = rng.random((8, 1024)) < 0.05
    bits = np.repeat(roots, 100, axis=0) ^ (rng.random((800, 1024)) < 0.003)
    words = np.packbits(bits, axis=1).view(">u8").astype(np.int64)
    centres = np.packbits(roots, axis=1).view(">u8").astype(np.uint64)
    rows = pa.table({"id": [f"id{i:03d}" for i in range(800)], "words": words.tolist(),
                     "popcount": pa.array(bits.sum(axis=1), pa.int32())})
    placed = pa.Table.from_batches(S._nearest_centre(centres)(rows.to_batches()))
    scored, keys = [], S._keys
    monkeypatch.setattr(S, "_keys", lambda m, a, *rest: scored.append(len(a) * len(rest[1])) or keys(m, a, *rest))
    probes = rows.slice(0, 800).select(["words", "popcount"]).append_column(
        "probe_id", pa.array(range(800))).append_column("k", pa.array([5] * 800))
    bounded = S._first_bound(metric)(probes.slice(0, 100), rows.slice(0, 100))
    scored.clear()
    found = S._cell_topk(metric, centres)(bounded, placed).to_pandas()
    assert sum(scored) < 100 * 800 / 4
    common = bits[:100].astype(int) @ bits.astype(int).T
    total = bits[:100].sum(axis=1)[:, None] + bits.sum(axis=1)
    distance = total - 2 * common if metric == S.HAMMING else -common / (total - common)
    want = np.argsort(distance, axis=1, kind="stable")[:, :5]
    assert found["id"].tolist() == [f"id{i:03d}" for i in want.ravel()]


def test_equal_fingerprints_are_compared_once(spark):
    # Made-up fingerprints: three patterns shared by 300 rows, each asked twice.
    words = [[0b1011, 0], [0b1111, 1], [1 << 40, 7]]
    counts = [sum(w.bit_count() for w in ws) for ws in words]
    index = spark.createDataFrame([(f"id{i:03d}", words[i % 3], counts[i % 3]) for i in range(300)],
                                  "id string, words array<bigint>, popcount int")
    laid = S.neighbourhoods(index)
    assert laid.rows.count() == 3 and {r.copies for r in laid.rows.collect()} == {100}
    probes = spark.createDataFrame([(i, words[i % 3], counts[i % 3], 150) for i in range(6)],
                                   "probe_id bigint, words array<bigint>, popcount int, k int")
    for metric in (S.HAMMING, S.TANIMOTO):
        found = {}
        for r in S.topk_join(probes, laid, metric).orderBy("probe_id", "rank").collect():
            found.setdefault(r.probe_id, []).append(r.id)
        assert [len(found[i]) for i in range(6)] == [150] * 6
        assert found[0] == found[3] == [f"id{i:03d}" for i in [*range(0, 300, 3), *range(1, 150, 3)]]


def test_first_bound_covers_probes_that_ask_for_more_than_their_own_neighbourhood():
    centres = np.array([[1 << i] for i in range(40)], dtype=np.uint64)
    near = {}
    for cell, other in S._near_cells(centres, dict.fromkeys(range(40), 100)):
        near.setdefault(cell, []).append(other)
    assert all(len(v) * 100 >= S._LEAST_HOME_ROWS and v[0] == cell for cell, v in near.items()) and len(near) == 40


def test_vectors_are_packed_as_their_texts_are(spark):
    # Made-up vectors, some of them unusable.
    good = [[float(i % 7 == j) for i in range(128)] for j in range(3)]
    odd = [None, [1.0] * 127, [0.5] * 128, [None] + [0.0] * 127, [float("nan")] * 128]
    df = spark.createDataFrame([(v,) for v in good + odd], "v array<float>")
    usable = FP.vector_is_usable(F.col("v"), 128)
    rows = FP.with_words(df, "v", n_bits=128).select(
        F.when(usable, F.col("words")).alias("want"), FP.vector_words(F.col("v"), 128).alias("got")).collect()
    assert [r.got for r in rows] == [r.want for r in rows] and sum(r.got is None for r in rows) == len(odd)
