import numpy as np
import pytest

from chemtide.llm import vector_links
from tests.llm.helpers import components

SCHEMA = "vec_id long, embedding array<double>"


def expected(rows):
    units = {}
    for i, v in rows:
        v = None if v is None or None in v else np.array(v, float)
        units[i] = v / np.sqrt(v @ v) if v is not None and len(v) and np.isfinite(v).all() and v.any() else None
    good = [i for i in units if units[i] is not None]
    links = [(a, b) for a in good for b in good if a < b and len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.9]
    roots = components(units, links)
    count = dict.fromkeys(units, 0)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    return {(i, count[i], roots[i], roots[i] == i) for i in units}


def found(df):
    return {tuple(r) for r in df.select("vec_id", "n_links", "component_id", "kept").collect()}


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(11)
    out = []
    for _ in range(60):
        centre = rng.standard_normal(32)
        for _ in range(rng.integers(1, 8)):
            out.append((len(out), (centre + rng.standard_normal(32) * rng.choice([0.0, 0.1, 0.25, 0.4])).tolist()))
    return out


def test_links_equal_brute_force(spark, rows):
    assert found(vector_links.vector_links(spark.createDataFrame(rows, SCHEMA), miss=1e-9)) == expected(rows)


def test_blocks_of_a_large_end_lose_no_link(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", 7)
    assert found(vector_links.vector_links(spark.createDataFrame(rows, SCHEMA), miss=1e-9)) == expected(rows)


def test_recall_at_the_default_miss_rate(spark, rows):
    out = found(vector_links.vector_links(spark.createDataFrame(rows, SCHEMA)))
    assert sum(r[1] for r in out) >= 0.98 * sum(r[1] for r in expected(rows))


def test_odd_vectors(spark):
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
            (7, [1.0, 0.0]), (8, [1e300, 1e290]), (9, [1e-300, 0.0]), (10, [1.0]), (11, [-1.0, 0.0]), (12, [1.0, 0.0])]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as node", "2 as unit", "3 as n_links")
    scaled = [(i, [x / 1e300 for x in v] if i == 8 else [x * 1e300 for x in v] if i == 9 else v) for i, v in rows]
    assert found(vector_links.vector_links(df, miss=1e-9)) == expected(scaled)


def test_empty_table(spark):
    assert vector_links.vector_links(spark.createDataFrame([], SCHEMA)).count() == 0
