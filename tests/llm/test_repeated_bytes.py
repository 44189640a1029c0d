import random
from collections import Counter

import numpy as np
import pytest

from chemtide.llm import suffix_sort
from chemtide.llm.repeated_bytes import MATCH, without_repeats


def brute_force(texts):
    """Rows by counting all strings of ``MATCH`` bytes."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + MATCH] for d in data for i in range(len(d) - MATCH + 1))
    rows = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - MATCH + 1):
            if seen[d[i:i + MATCH]] > 1:
                gone[i:i + MATCH] = True
        runs = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if d else 0
        rows.append((len(d), int(gone.sum()), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return rows


def kept(spark, texts, parts=3):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    return [tuple(r)[1:] for r in without_repeats(docs.repartition(parts)).orderBy("doc_id").collect()]


def test_shared_passages_match_counting_all_strings(spark):
    rng = random.Random(8)

    def prose(n):
        return "".join(rng.choices("abcdefghé ", k=n))

    passages = [prose(n) for n in (150, 199, 200, 201, 260, 900)]
    texts = [prose(rng.randint(0, 300)) + rng.choice(passages) + prose(rng.randint(0, 500)) + rng.choice(passages)
             for _ in range(80)]
    edited = texts[3][:400] + "#" + texts[3][401:]
    texts += [None, "", "a" * 199, "ab" * 100, "z" * 201, "xyz" * 400, "漢" * 80, texts[0], texts[0], edited,
              passages[2][1:] + "!", prose(40_000), prose(5000) * 2]
    assert kept(spark, texts) == brute_force(texts)


def test_texts_longer_than_a_part_and_rows_with_one_id(spark, monkeypatch):
    rng = np.random.default_rng(2)
    long = bytes(rng.integers(97, 123, 2_500_000, np.uint8)).decode()
    copied = long[1_048_300:1_049_000]
    docs = spark.createDataFrame([(1, long), (1, "-" + copied), (None, copied[:250]), (2, "short")],
                                 "doc_id long, text string")
    rows = {r["n_bytes"]: (r["doc_id"], r["n_removed"], r["n_spans"]) for r in without_repeats(docs).collect()}
    assert rows == {2_500_000: (1, 700, 1), 701: (1, 700, 1), 250: (None, 250, 1), 5: (2, 0, 0)}


def test_empty_table(spark):
    assert kept(spark, []) == []


@pytest.mark.parametrize("in_memory", [0, suffix_sort.IN_MEMORY])
def test_suffixes_of_random_texts_are_in_order(monkeypatch, in_memory):
    monkeypatch.setattr(suffix_sort, "IN_MEMORY", in_memory)
    rng = np.random.default_rng(1)
    for _ in range(300):
        text = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(0, 60)), 0)
        order, plain = suffix_sort.suffix_array(text).tolist(), text.tolist()
        assert order == sorted(range(len(plain)), key=lambda i: plain[i:])
