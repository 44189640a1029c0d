import random
import re
from collections import Counter

import pytest

from chemtide.llm.spelling_variants import near_words, spelling_groups, word_counts


def edits(word, letters):
    """All texts one edit away from ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def brute_force(counts):
    """Rows by listing all edits of each word."""
    letters = sorted(set("".join(counts)))
    near = {w: edits(w, letters) & set(counts) for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * n else None
    rows = {}
    for w, n in counts.items():
        root = w
        while form[root] is not None:
            root = form[root]
        rows[w] = (n, len(near[w]), form[w], counts.get(form[w]), root)
    return rows


def groups(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    rows = spelling_groups(words.repartition(3)).collect()
    assert len(rows) == len(counts)
    return {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in rows}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_words_match_listing_all_edits(spark, seed):
    rng = random.Random(seed)
    counts = {"".join(rng.choices("abé", k=rng.randint(1, 7))): rng.choice([3, 4, 6, 8, 20, 50]) for _ in range(400)}
    assert groups(spark, counts) == brute_force(counts)


def test_chains_long_words_and_lone_words(spark):
    # Made-up misspellings; the long words part at their first, a middle and their last letter.
    long = "".join(random.Random(4).choices("abcdef", k=3000))
    counts = {"receive": 100, "recieve": 3, "receve": 20, "recevé": 5, "lonely": 7, "aaaaa": 9, "aaaaaa": 4,
              long: 50, long[1:]: 3, long[:1500] + "x" + long[1501:]: 4, long[:-1]: 5, long + "b": 6}
    assert groups(spark, counts) == brute_force(counts)


def test_empty_vocabulary(spark):
    assert spelling_groups(spark.createDataFrame([], "word string, n long")).collect() == []
    assert near_words(spark.createDataFrame([(None,), ("ab",), ("ab",)], "word string")).collect() == []


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Straße straße STRAßE, Éclair éclair éclair éclair", "word-word's abcde1abcde_abcde", None, "",
             "ABCDE ĀBCDEF ABCDEF×ABCDEF"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            found["".join(c.lower() if c.isascii() else c for c in run)] += 1
    expected = {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}
    assert {r["word"]: r["n"] for r in word_counts(docs).collect()} == expected
