"""Recall by meaning, on made-up notes."""

import random

import pytest
from pyspark.sql import functions as F

from chemtide.functions.text import word_tokens
from chemtide.operators import meaning as ME
from chemtide.plans import memory as P

STATE = "ns string, memory_key string, value_json string"
QUERIES = "query_id bigint, user_id string, query string"


def test_links_hold_pairs_beyond_chance(spark):
    texts = [("tea cup",)] * 4 + [("Tea pot",)] + [("road car",)] * 50 + [(None,), ("",), ("tea road",)]
    links = {(r.word, r.other): r.weight for r in ME.word_links(spark.createDataFrame(texts, "t string")).collect()}
    assert links["tea", "cup"] == links["cup", "tea"] == round(1e6 * 4 / (6 * 4) ** 0.5)
    assert links["pot", "pot"] == 1_000_000 and ("tea", "road") not in links


def test_odd_questions(spark):
    state = spark.createDataFrame([("a-b", f"k{i}", v) for i, v in enumerate(["{}", '{"n": "tea"}', None])] +
                                  [("c", "k", "tea")], STATE)
    queries = spark.createDataFrame([(1, "a.b", "TEA"), (2, "a-b", "tea"), (3, "a.b", None), (4, None, "tea"), (5, "", "tea"),
                                     (6, "d", "tea"), (7, "c", "unknown")], QUERIES)
    rows = ME.recall(state, queries, ME.word_links(state.select("value_json"))).orderBy("query_id", "rank").collect()
    found = {}
    for r in rows:
        found.setdefault(r.query_id, []).append((r.memory_key, r.score))
    assert found[1] == found[2] and [k for k, _ in found[1]] == ["k1", "k0", "k2"] and found[1][0][1] > 0
    assert found[3] == [("k0", 0), ("k1", 0), ("k2", 0)] and found[7] == [("k", 0)] and set(found) == {1, 2, 3, 7}


def test_blocks_of_questions_and_memories_give_the_best_of_all(spark, monkeypatch):
    # Made-up notes of one user, many more than a block holds.
    rng = random.Random(5)
    notes = [" ".join(rng.choices("abcdefghijkl", k=rng.randint(1, 6))) for _ in range(300)]
    state = spark.createDataFrame([("u", f"k{i:03d}", note) for i, note in enumerate(notes)], STATE)
    asked = [" ".join(rng.sample("abcdefghijkl", 2)) for _ in range(40)]
    weights = {(w, o): rng.randint(1, 10 ** 6) for w in "abcdefghijkl" for o in "abcdefghijkl" if rng.random() < 0.4}
    links = spark.createDataFrame([(*pair, w) for pair, w in weights.items()], "word string, other string, weight bigint")
    monkeypatch.setattr(ME, "QUESTION_ROWS", 7)
    monkeypatch.setattr(ME, "MEMORY_ROWS", 40)
    found = {}
    for r in ME.recall(state, spark.createDataFrame([(i, "u", q) for i, q in enumerate(asked)], QUERIES), links).orderBy(
            "query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.memory_key, r.score))
    for i, question in enumerate(asked):
        scores = []
        for n, note in enumerate(notes):
            words = set(note.split())
            x = sum(weights.get((w, o), 0) for w in question.split() for o in words) / (1e6 * (2 * len(words)) ** 0.5)
            scores.append((-x / (1 + x), f"k{n:03d}"))
        assert found[i] == [(key, -score) for score, key in sorted(scores)[:5]]


@pytest.fixture(scope="module")
def renamed(spark, data_root):
    """Live memories in which half of the uses of some words carry a made-up word instead."""
    state = P.memory_state(spark, f"{data_root}/sf0.1").select("ns", "memory_key", "value_json")
    notes = [(r.ns, r.memory_key, r.value_json, set(r.words)) for r in
             state.withColumn("words", word_tokens(F.col("value_json"))).orderBy("ns", "memory_key").collect()]
    rng, holders = random.Random(3), {}
    for i, note in enumerate(notes):
        for word in note[3]:
            holders.setdefault(word, []).append(i)
    words = rng.sample(sorted(w for w, at in holders.items() if 20 <= len(at) <= len(notes) / 100 and len(w) > 3), 40)
    texts, added, questions = [n[2] for n in notes], [], []
    for word in words:
        half = rng.sample(holders[word], len(holders[word]) // 2)
        for i in half:
            texts[i] = texts[i].lower().replace(word, f"zq{word}")
        others = rng.sample([i for i in range(len(notes)) if word not in notes[i][3]], 9)
        questions.append((len(questions), f"new-{word}", word))
        added.append((f"new-{word}", "z", half[0]))
        added += [(f"new-{word}", f"k{n}", i) for n, i in enumerate(others)]
    rows = [(ns, key, text) for (ns, key, *_), text in zip(notes, texts)] + [(ns, key, texts[i]) for ns, key, i in added]
    return spark.createDataFrame(rows, STATE), spark.createDataFrame(questions, QUERIES)


def test_a_made_up_synonym_is_recalled(renamed):
    state, queries = renamed
    links = ME.word_links(state.select("value_json"))
    first = ME.recall(state, queries, links).where("rank = 1").collect()
    assert len(first) == 40
    assert sum(r.memory_key == "z" for r in first) >= 20
