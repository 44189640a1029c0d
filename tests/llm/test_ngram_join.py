import random
import re

import pytest

from chemtide.llm import ngram_join
from tests.llm.helpers import components

SCHEMA = "doc_id long, text string"


def shingles(text):
    words = [w for w in re.split("[ \t\n\x0b\x0c\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    roots = components(sets, links)
    return {(i, len(s), roots[i]) for i, s in sets.items()}


def found(df):
    return {tuple(r) for r in df.select("doc_id", "n_shingles", "component_id").collect()}


@pytest.fixture(scope="module")
def copied_rows():
    """Texts made up of random words, most with copies at all degrees of change."""
    rng, rows = random.Random(5), []
    for _ in range(40):
        base = [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(50)) for _ in range(rng.randrange(4, 150))]
        for _ in range(rng.randrange(1, 8)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(9)}"
            rows.append((len(rows), " ".join(copy)))
    return rows


def test_components_equal_brute_force(spark, copied_rows):
    assert found(ngram_join.ngram_components(spark.createDataFrame(copied_rows, SCHEMA))) == expected(copied_rows)


def test_groups_cut_into_small_blocks_lose_no_link(spark, copied_rows, monkeypatch):
    chain = [f"w{k}" for k in range(100)]
    rows = copied_rows + [(1000 + k, " ".join([*chain[:k], *(f"x{j}" for j in range(k)), *chain[k:]])) for k in range(30)]
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 4)
    assert found(ngram_join.ngram_components(spark.createDataFrame(rows, SCHEMA))) == expected(rows)


def test_odd_texts_and_clashing_columns(spark):
    rows = [(1, None), (2, ""), (3, " \t\n "), (4, "one two"), (5, "ONE\ttwo"), (6, "one two three"),
            (7, "é " * 9), (8, "é " * 30), (9, "long " * 200_000), (10, "long " * 5)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as node", "2 as keys", "3 as n_shingles", "4 as cell")
    assert found(ngram_join.ngram_components(df)) == expected(rows)


def test_repeated_and_missing_ids(spark):
    text = "a b c d e f g h"
    rows = [(1, text), (1, text), (2, text), (None, text), (3, "something else altogether"), (3, text)]
    out = ngram_join.ngram_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str(r.component_id) for r in out) == ["1", "1", "1", "1", "3", "None"]


def test_one_of_each_keeps_the_smallest_id(spark):
    text = " ".join(map(str, range(60)))
    rows = [(5, text + " end"), (3, text), (4, text), (4, text), (9, "alone here"), (10, None), (11, None), (None, text)]
    kept = ngram_join.one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert sorted((str(r.doc_id) for r in kept.collect())) == ["10", "11", "3", "9", "None"]


def test_empty_table(spark):
    assert ngram_join.ngram_components(spark.createDataFrame([], SCHEMA)).count() == 0


def test_walk_down_the_trees_keeps_every_link():
    import numpy as np

    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 2**63, 40, dtype=np.uint64)) for _ in range(20)]
    sets += [np.unique(np.append(s[3:], rng.integers(0, 2**63, 2, dtype=np.uint64))) for s in sets for _ in range(4)]
    tree = ngram_join.signature_tree(sets, np.arange(len(sets)), 256)
    kept = set(zip(*(x.tolist() for x in ngram_join.candidate_pairs(tree, None, 80))))
    links = {(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets))
             if 1.8 * len(np.intersect1d(sets[a], sets[b])) >= 0.8 * (len(sets[a]) + len(sets[b]))}
    assert links and links <= kept
    assert len(kept) < len(sets) * (len(sets) - 1) / 4
