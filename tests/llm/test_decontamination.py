import random
import re

from chemtide.llm import decontamination

DOCS, ITEMS = "doc_id long, text string", "item_id string, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window=10):
    out = set()
    for doc_id, text in docs:
        own, hit, names = words(text), set(), set()
        for item, passage in items:
            pattern = words(passage)
            n = min(window, len(pattern))
            windows = {tuple(pattern[k:k + n]) for k in range(len(pattern) - n + 1)} if n else set()
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    names.add(item)
        out.add((doc_id, len(own), tuple(sorted(hit)), tuple(sorted(names))))
    return out


def found(df):
    return {(r.doc_id, r.n_words, tuple(r.hit_words), tuple(r.item_ids)) for r in df.collect()}


def random_tables():
    """Random texts over few words, so windows come again often."""
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    items = [(f"i{k}", text(rng.choice([1, 4, 10, 11, 25]))) for k in range(12)] + [("none", "!!"), ("null", None)]
    docs = [(k, text(rng.randrange(0, 60)) + " " + (items[k % 12][1] if k % 3 else "")) for k in range(60)]
    return docs, items


def test_equals_brute_force(spark):
    docs, items = random_tables()
    out = decontamination.benchmark_hits(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert found(out) == expected(docs, items)


def test_a_large_benchmark_goes_in_parts(spark, monkeypatch):
    docs, items = random_tables()
    monkeypatch.setattr(decontamination, "PATTERN_BYTES", 60)
    out = decontamination.benchmark_hits(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert found(out) == expected(docs, items)


def test_odd_texts_and_clashing_columns(spark):
    item = "Ein Satz, der in Tests steht: größer 7 als 12 andere Sätze."
    long = "x " * 100_000 + item + " y" * 5
    docs = [(1, None), (2, ""), (3, "..."), (4, item.upper()), (5, item.replace(" ", "\n--")), (6, long), (6, long), (None, item)]
    df = spark.createDataFrame(docs, DOCS).selectExpr("*", "'a' as item_id", "1 as n_words", "2 as item")
    out = decontamination.benchmark_hits(df, spark.createDataFrame([("q", item), ("q", item), (None, "x")], ITEMS))
    assert found(out) == expected(docs, [("q", item)])
    kept = decontamination.without_benchmark(df, spark.createDataFrame([("q", item)], ITEMS))
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4]  # Ö and ö differ, only A-Z are lowered


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b")], DOCS)
    items = spark.createDataFrame([("q", "a")], ITEMS)
    assert decontamination.benchmark_hits(none, items).count() == 0
    assert found(decontamination.benchmark_hits(one, items.limit(0))) == {(1, 2, (), ())}
