"""Recall by meaning: words are related when memories hold them together more often than chance.

A word's vector is its row of the table of links: the words that it occurs with, weighted by how closely the
two keep together. A memory is close to a question when its words are linked to the question's words, so
texts without a common word can match. Learning is joins and sums over words. For a search, questions and memories
of one user meet in blocks of bounded size, which emit only the best memories of each question.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chemtide.functions.text import word_tokens
from chemtide.operators.memory import has_user, namespace_id
from chemtide.sources.tables import work_partitions

# Two words count as occurring together within this many words of a text.
CONTEXT_WORDS = 40
# Log-likelihood ratio above which a link is unlikely to be chance (chi-squared, one degree of freedom, 5 %).
LEAST_EVIDENCE = 3.84
# Weights are whole numbers, so that sums do not depend on the order of rows.
SCALE = 1_000_000
# Questions and memories of one user that meet in one block, and those compared at once.
QUESTION_ROWS = 1024
MEMORY_ROWS = 16_384
_ASKED, _STRIP = 128, 256


def word_links(texts: DataFrame) -> DataFrame:
    """``word, other, weight``: how closely words of the first column of ``texts`` keep together.

    The weight is ``SCALE`` times the texts with both words nearby over the root of the product of the texts
    with each, for pairs found together more often than chance. Every word is linked to itself with ``SCALE``.
    Words are compared in lower case. Null texts hold no words.
    """
    words = texts.select(word_tokens(F.col(texts.columns[0])).alias("words")).where(F.size("words") > 0)
    counts = words.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))
    # Pairs are texts, as distinct values of these are found by hashing and those of structs by comparing all.
    near = F.expr(f"""array_distinct(flatten(transform(words, (w, i) -> transform(
        filter(slice(words, i + 2, {CONTEXT_WORDS}), o -> o != w),
        o -> concat(least(w, o), ' ', greatest(w, o))))))""")
    pairs = words.select(F.explode(near).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("both")).select(
        F.substring_index("pair", " ", 1).alias("word"), F.substring_index("pair", " ", -1).alias("other"), "both")
    expected = F.col("n") * F.col("m") / F.col("texts")
    evidence = 2 * (F.col("both") * F.log(F.col("both") / F.col("expected")) - F.col("both") + F.col("expected"))
    closeness = F.round(SCALE * F.col("both") / F.sqrt(F.col("n").cast("double") * F.col("m"))).cast("bigint")
    linked = (pairs.join(counts, "word").join(counts.select(F.col("word").alias("other"), F.col("n").alias("m")), "other")
              .crossJoin(F.broadcast(words.agg(F.count(F.lit(1)).alias("texts"))))
              .withColumn("expected", expected)
              .where((F.col("both") > F.col("expected")) & (evidence >= LEAST_EVIDENCE))
              .select("word", "other", closeness.alias("weight")))
    both_ways = linked.select(F.inline(F.array(F.struct("word", "other", "weight"),
                                               F.struct(F.col("other").alias("word"), F.col("word").alias("other"), "weight"))))
    return both_ways.unionByName(counts.select("word", F.col("word").alias("other"), F.lit(SCALE).cast("bigint").alias("weight")))


def _closest(k: int):
    """The k closest memories of each question within one block, those without a link left out."""

    def run(questions: pa.Table, memories: pa.Table) -> pa.Table:
        memories = memories.sort_by("memory_key")
        held = memories.column("words").combine_chunks()
        sizes = pc.list_value_length(held).to_numpy(zero_copy_only=False).astype(np.int64)
        words = held.flatten().dictionary_encode()
        codes, ends = words.indices.to_numpy(zero_copy_only=False), np.r_[0, np.cumsum(sizes)]
        linked = questions.column("words").combine_chunks()
        asker = np.repeat(np.arange(len(linked)), pc.list_value_length(linked).to_numpy(zero_copy_only=False))
        place = pc.fill_null(pc.index_in(linked.flatten(), value_set=words.dictionary), -1).to_numpy(zero_copy_only=False)
        weight = questions.column("weights").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        asked_size = pc.list_value_length(questions.column("asked").combine_chunks()).to_numpy(zero_copy_only=False)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for lo in range(0, len(linked) if len(held) else 0, _ASKED):
            n = min(_ASKED, len(linked) - lo)
            here = (asker >= lo) & (asker < lo + n) & (place >= 0)
            weights = np.zeros((len(words.dictionary), n), np.int64)
            np.add.at(weights, (place[here], asker[here] - lo), weight[here])
            total = np.concatenate([
                np.add.reduceat(weights[codes[ends[at]:ends[min(at + _STRIP, len(held))]]],
                                ends[at:min(at + _STRIP, len(held))] - ends[at], axis=0)
                for at in range(0, len(held), _STRIP)])
            x = total / (SCALE * np.sqrt((sizes[:, None] * asked_size[None, lo:lo + n]).astype(np.float64)))
            score = (x / (1 + x)).T
            least = np.partition(score, -k, axis=1)[:, -k, None] if len(held) > k else 0.0
            question, memory = np.nonzero((score >= least) & (score > 0))
            best = score[question, memory]
            order = np.lexsort((memory, -best, question))
            question, memory, best = question[order], memory[order], best[order]
            first = np.arange(len(question)) - np.searchsorted(question, question) < k
            found.append((question[first] + lo, memory[first], best[first]))
        question, memory, best = map(np.concatenate, zip(*found))
        return pa.table({"ns": questions.column("ns").take(pa.array(question)),
                         "asked": questions.column("asked").take(pa.array(question)),
                         "memory_key": memories.column("memory_key").take(pa.array(memory)), "score": pa.array(best)})

    return run


def recall(state: DataFrame, queries: DataFrame, links: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, memory_key, score``: each question's k closest memories of its user's namespace.

    With x the summed weight of links between the distinct words of question and memory, over the root of the
    product of their numbers, the score is x / (1 + x), from 0 up to 1. Ties go by ``memory_key``. Questions of
    a user with the same words are answered once. Those without a user get no rows, and questions with
    fewer than k linked memories are filled up from the first keys of the namespace with score 0.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    asked = queries.where(has_user(F.col("user_id"))).select(
        "query_id", namespace_id(F.col("user_id")).alias("ns"),
        F.array_sort(F.array_distinct(F.coalesce(word_tokens(F.col("query")), F.array().cast("array<string>")))).alias("asked"))
    questions = asked.select("ns", "asked").distinct()
    held = state.select("ns", "memory_key", F.array_distinct(word_tokens(F.col("value_json"))).alias("words")).where(
        F.size("words") > 0)
    parts = work_partitions(state.sparkSession)
    # Only links between words that a user asks for and words that the same user's memories hold are looked up.
    near = (questions.select("ns", F.explode("asked").alias("word")).repartition(parts, "ns").distinct()
            .join(held.select("ns", F.explode("words").alias("other")).repartition(parts, "ns").distinct(), "ns")
            .join(links, ["word", "other"]).groupBy("ns", "word").agg(F.collect_list(F.struct("other", "weight")).alias("l")))
    linked = (questions.select("ns", "asked", F.explode("asked").alias("word")).join(near, ["ns", "word"])
              .groupBy("ns", "asked").agg(F.flatten(F.collect_list("l")).alias("l"))
              .select("ns", "asked", F.col("l.other").alias("words"), F.col("l.weight").alias("weights")))
    blocks = questions.groupBy("ns").agg(F.ceil(F.count(F.lit(1)) / QUESTION_ROWS).alias("qs")).join(
        state.groupBy("ns").agg(F.ceil(F.count(F.lit(1)) / MEMORY_ROWS).alias("ms")), "ns")
    keys = ["ns", "q", "m"]
    asking = (linked.join(blocks, "ns").withColumn("q", F.pmod(F.xxhash64("asked"), "qs"))
              .withColumn("m", F.explode(F.sequence(F.lit(0).cast("long"), F.col("ms") - 1))).drop("qs", "ms"))
    asked_of = (held.join(blocks, "ns").withColumn("m", F.pmod(F.xxhash64("memory_key"), "ms"))
                .withColumn("q", F.explode(F.sequence(F.lit(0).cast("long"), F.col("qs") - 1))).drop("qs", "ms"))
    close = asking.repartition(parts, *keys).groupBy(*keys).cogroup(
        asked_of.repartition(parts, *keys).groupBy(*keys)).applyInArrow(
        _closest(k), "ns string, asked array<string>, memory_key string, score double")
    # At most k - 1 of these have a score of their own where others are missing, so 2k of them suffice.
    first = (state.select("ns", "memory_key")
             .withColumn("at", F.row_number().over(Window.partitionBy("ns").orderBy("memory_key")))
             .where(F.col("at") <= 2 * k).drop("at"))
    filled = close.unionByName(questions.join(first, "ns").withColumn("score", F.lit(0.0)))
    best = (filled.groupBy("ns", "asked", "memory_key").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(
                Window.partitionBy("ns", "asked").orderBy(F.desc("score"), "memory_key")))
            .where(F.col("rank") <= k))
    return asked.join(best, ["ns", "asked"]).select("query_id", "rank", "memory_key", "score")
