"""Sampling of documents to target shares of source, language and topic.

Tokens are counted by cell (source, language, topic). Iterative proportional
fitting scales the cells to one set of target shares after the other, never above
what a cell has, until they fit all. The fitted part of a cell is the probability
with which each of its documents stays. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chemtide.llm.store import saved
from chemtide.sources.tables import read_table

#: Topics by the first pattern that a text holds. Each starts with a test of one character, as whole texts are searched.
TOPICS = {
    "licence": r"(?i)(?=[lc])\b(licen[cs]ed?|copyright)\b",
    "contact": r"[\w.+-]@[\w-]+\.[\w.]",
    "technical": r"https?://|[{}<>=]",
}
SWEEPS = 12
ONE_TASK_CELLS = 1_000_000


def topic_of(text: Column) -> Column:
    """The first topic of ``TOPICS`` whose pattern the whole text matches somewhere, else ``prose``."""
    return F.coalesce(*(F.when(text.rlike(pattern), name) for name, pattern in TOPICS.items()), F.lit("prose"))


def count_tokens(text: Column) -> Column:
    """Runs of characters other than white space; 0 for null."""
    # each run becomes one letter, and only white space before the first one is left
    marks = F.length(F.regexp_replace(text, r"\S+\s*", "x")) - F.length(F.regexp_extract(text, r"^\s*", 0))
    return F.coalesce(marks, F.lit(0))


def tempered_shares(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target shares of ``column``: its token shares raised to ``power``, which lifts small groups."""
    totals = cells.groupBy(column).agg(F.sum("tokens").alias("total")).where("total > 0").withColumn(
        "share", F.pow(F.col("total").cast("double"), F.lit(power)))
    return totals.crossJoin(totals.agg(F.sum("share").alias("all"))).select(
        column, (F.col("share") / F.col("all")).alias("share"))


def fitted_cells(cells: DataFrame, targets: dict[str, DataFrame], keep: float) -> DataFrame:
    """``cells`` with ``probability``: the part of each that fits ``targets`` at ``keep`` of all tokens.

    A value without a target share gets none. Where a group has fewer tokens than
    its target, all of it stays and the others keep their proportions.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    for column, shares in targets.items():
        cells = cells.join(shares.withColumnRenamed("share", f"{column}_share"), column, "left")
    cells = saved(cells.withColumn("fitted", F.col("tokens").cast("double")), "mixing-cells")
    # cells are sums over documents, few enough for one task unless there are very many sources
    cells = cells.coalesce(1) if cells.count() <= ONE_TASK_CELLS else cells
    for _ in range(SWEEPS):
        for column in targets:
            aim = F.coalesce(F.col(f"{column}_share"), F.lit(0.0)) * F.lit(float(total) * keep)
            has = F.sum("fitted").over(Window.partitionBy(column))
            cells = cells.withColumn("fitted", F.least(
                F.col("tokens").cast("double"), F.when(has > 0, F.col("fitted") * aim / has).otherwise(0.0)))
    return cells.withColumn("probability", F.when(F.col("tokens") > 0, F.col("fitted") / F.col("tokens")).otherwise(0.0))


def mixed_documents(docs: DataFrame, keep: float = 0.7, power: float = 0.7, seed: int = 17,
                    columns: list[str] | None = None) -> DataFrame:
    """Sampled rows of ``docs``, with their ``columns`` (all by default), ``topic``, ``tokens`` and ``probability``.

    A token is a run of characters other than white space. The draw follows a hash
    of ``seed`` and the id (the text, without an id), so it is the same in every
    run, and repeated rows stay or go together. Null sources and languages are
    groups of their own. Texts without tokens carry no weight; they are drawn like
    the others of their cell, and a cell that holds nothing else goes. Columns
    named like the three results are replaced.
    """
    names = [c for c in columns or docs.columns if c not in ("topic", "tokens", "probability")]
    kinds = {c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_{c}") for c in ("source", "lang")}
    draw = F.pmod(F.when(F.col("doc_id").isNotNull(), F.xxhash64(F.lit(seed), "doc_id")).otherwise(
        F.xxhash64(F.lit(seed), "text")), F.lit(2**40)) / F.lit(float(2**40))
    # written once, so that no text is searched again for the draw
    rows = saved(docs.select(*names, *kinds.values(), topic_of(F.coalesce("text", F.lit(""))).alias("topic"),
                             count_tokens(F.col("text")).alias("tokens"), draw.alias("_draw")), "mixing-rows")
    keys = ["_source", "_lang", "topic"]
    cells = saved(rows.groupBy(*keys).agg(F.sum("tokens").alias("tokens")), "mixing-counts")
    targets = {c: saved(tempered_shares(cells, c, power), "mixing-targets") for c in keys}
    fitted = saved(fitted_cells(cells, targets, keep).select(*keys, "probability"), "mixing-fitted")
    return rows.join(fitted, keys).where("_draw < probability").select(
        *names, "topic", "tokens", "probability")


def sampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that the mixture keeps of the whole ``documents`` table."""
    return mixed_documents(read_table(spark, data_dir, "documents"), columns=["doc_id", "source", "lang"])
