from pyspark.sql import functions as F

from chemtide.llm import mixing as M

SCHEMA = "doc_id long, text string, lang string, source string"


def test_fitted_cells_meet_all_targets(spark):
    cells = spark.createDataFrame([("a", "x", 700), ("a", "y", 300), ("b", "x", 400), ("b", "y", 600)],
                                  "source string, lang string, tokens long")
    shares = {"source": [("a", 0.6), ("b", 0.4)], "lang": [("x", 0.45), ("y", 0.55)]}
    targets = {c: spark.createDataFrame(rows, f"{c} string, share double") for c, rows in shares.items()}
    out = M.fitted_cells(cells, targets, 0.5).collect()
    for column, rows in shares.items():
        for value, share in rows:
            assert abs(sum(r.fitted for r in out if r[column] == value) - share * 1000) < 1
    assert all(0 <= r.probability <= 1 for r in out)


def test_a_small_group_is_kept_whole(spark):
    cells = spark.createDataFrame([("a", 990), ("b", 10)], "source string, tokens long")
    target = {"source": spark.createDataFrame([("a", 0.5), ("b", 0.5)], "source string, share double")}
    assert {r.source: round(r.fitted) for r in M.fitted_cells(cells, target, 0.5).collect()} == {"a": 250, "b": 10}


def corpus(spark, n=6000):
    """Two thirds of the made-up rows come from one source."""
    return spark.range(n).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("some words of text "), F.col("id").cast("string")).alias("text"),
        F.when(F.col("id") % 2 == 0, "en").otherwise("de").alias("lang"),
        F.when(F.col("id") % 3 > 0, "web").otherwise("books").alias("source"))


def test_sample_follows_the_probabilities(spark):
    out = M.mixed_documents(corpus(spark)).groupBy("source").agg(
        F.count("*").alias("n"), F.first("probability").alias("p")).collect()
    share = {r.source: (r.n, r.p) for r in out}
    assert share["books"][1] > share["web"][1]
    for source, rows in (("web", 4000), ("books", 2000)):
        n, p = share[source]
        assert abs(n - rows * p) < 5 * (rows * p * (1 - p)) ** 0.5 + 1


def test_same_sample_in_every_run(spark):
    one, two = ({r.doc_id for r in M.mixed_documents(corpus(spark).repartition(n)).collect()} for n in (2, 5))
    assert one == two


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, None, None, None), (2, "", "en", "web"), (None, "text without id", "en", None), (3, "a " * 100_000, "en", "web"),
            (4, "mail me@example.org", "", ""), (4, "mail me@example.org", "", "")]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as topic", "2 as tokens", "3 as _source_share")
    out = M.mixed_documents(df, keep=1.0, power=1.0).collect()
    assert sorted(str(r.doc_id) for r in out) == ["2", "3", "4", "4", "None"]
    assert {r.topic for r in out if r.doc_id == 4} == {"contact"}


def test_empty_table(spark):
    assert M.mixed_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tokens_are_runs_between_white_space(spark):
    texts = [None, "", "  \n ", "one", "  one\ttwo \n\n three. ", "a" * 50_000 + "  b"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(M.count_tokens(F.col("text")).alias("n"))
    assert [r.n for r in rows.collect()] == [0, 0, 0, 1, 3, 2]
