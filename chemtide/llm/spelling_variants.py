"""Spelling variants: words one edit apart, each led back to the most common form.

All words lie in one trie, kept as a table of edges. Only nodes where words end or part are in it, so
an edge can carry several letters and long words take few steps. A word's own path gives its states
without an edit: (word, position, node). At each node of the path one edit makes new states: the next
letter is dropped, or another edge replaces it. These are joined with the edges, level by level, as long
as the rest of the word follows them. Where word and path end together, the two words are neighbours.

A pair that differs by a missing letter is found from the longer word, and one that differs by a
replaced letter from the word whose letter is smaller, so each pair comes up once.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtide.llm.store import saved
from chemtide.sources.tables import read_table

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 5
RAREST = 3
DOMINANCE = 2


def word_counts(docs: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST) -> DataFrame:
    """``word, n`` of the words of ``docs (text)`` with ``shortest`` letters and ``rarest`` occurrences or more.

    Words are maximal runs of Latin letters; only A-Z are lower-cased. Null texts have none.
    """
    words = F.regexp_extract_all(F.translate("text", ascii_uppercase, ascii_lowercase),
                                 F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return (docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= rarest))


def _prefix_paths(words: DataFrame) -> DataFrame:
    """``id, path`` of ``words (id, word)``: the nodes of each word, as ``(depth, node)`` in order.

    A node is the hash of a prefix, and a word's id that of the whole word. Nodes with one way on and no
    end of a word are left out. Many words pass the nodes near the root; these joins are left to adaptive
    execution, which splits such keys.
    """
    steps = saved(words.select("id", F.explode(F.expr("sequence(0, length(word))")).alias("depth"), "word").select(
        "id", "depth", F.expr("xxhash64(left(word, depth))").alias("node"),
        F.expr("substring(word, depth + 1, 1)").alias("letter")), "spelling-steps")
    kept = steps.groupBy("node").agg(F.min("letter").alias("low"), F.max("letter").alias("high")).where(
        "low < high or low = ''").select("node")
    root = F.xxhash64(F.lit(""))
    inner = steps.where("depth > 0").join(kept, "node").select("id", "depth", "node")
    return inner.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("depth", "node"))).alias("path")).withColumn(
        "path", F.concat(F.array(F.struct(F.lit(0).alias("depth"), root.alias("node"))), "path"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near`` of all ordered pairs of different ``words (word)`` that are one edit apart.

    An edit inserts, deletes or replaces one character. Null words and repeats are left out.
    """
    words = saved(words.select("word").where("word is not null").distinct().withColumn("id", F.xxhash64("word")),
                  "spelling-words")
    paths = saved(words.join(_prefix_paths(words), "id"), "spelling-paths")
    edges = saved(paths.select("word", F.explode(F.expr("""
        transform(slice(path, 2, size(path)), (to, i) -> struct(path[i].node as node, to.node as child,
            substring(word, path[i].depth + 1, to.depth - path[i].depth) as label))""")).alias("e")).select(
        "e.node", "e.child", "e.label").distinct().withColumn("first", F.expr("left(label, 1)")), "spelling-edges")

    at = paths.select("word", F.explode("path").alias("p")).select("word", "p.*").where("depth < length(word)")
    dropped = at.where("substring(word, depth + 1, 1) <> substring(word, depth + 2, 1)").select(
        "word", (F.col("depth") + 1).alias("position"), "node")
    replaced = at.join(edges, "node").where("""
        first > substring(word, depth + 1, 1)
        and substring(word, depth + 2, length(label) - 1) = substring(label, 2)
        and depth + length(label) <= length(word)""").select(
        "word", (F.col("depth") + F.length("label")).alias("position"), F.col("child").alias("node"))
    states, found = saved(dropped.unionByName(replaced), "spelling-states"), None
    while True:
        ended = states.where("position = length(word)").select("word", "node")
        found = ended if found is None else found.unionByName(ended)
        going = states.where("position < length(word)").withColumn(
            "first", F.expr("substring(word, position + 1, 1)"))
        states = saved(going.join(edges, ["node", "first"]).where(
            "substring(word, position + 1, length(label)) = label").select(
            "word", (F.col("position") + F.length("label")).alias("position"), F.col("child").alias("node")),
            "spelling-states")
        if states.isEmpty():
            break
    pairs = saved(found.join(words.select(F.col("id").alias("node"), F.col("word").alias("near")), "node")
                  .where("levenshtein(word, near, 1) = 1").select("word", "near"), "spelling-pairs")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of the chain from each word of ``forms (word, form)``.

    Each pass doubles the steps that are followed. Counts grow along a chain, so it has no cycles and few steps.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.alias("a").join(roots.alias("b"), F.col("a.root") == F.col("b.word"), "left").select(
            "a.word", F.coalesce("b.root", "a.root").alias("root"), F.col("b.root").isNotNull().alias("moved"))
        further = saved(further, "spelling-roots")
        if further.where("moved").isEmpty():
            return further.drop("moved")
        roots = further.drop("moved")


def spelling_groups(words: DataFrame, dominance: float = DOMINANCE) -> DataFrame:
    """The common form of each of ``words (word, n)``; a word must not occur in two rows.

    Returned are ``word``, ``n``, ``n_near`` (words one edit away), ``form`` (the most frequent of them, the
    smallest of equals, if it is at least ``dominance`` times as frequent as the word), ``form_n`` and
    ``root`` (the last form that the word leads to, or the word itself).
    """
    words = saved(words.select("word", "n").where("word is not null"), "spelling-counts")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    out = words.join(best, "word", "left").withColumn("leads", -F.col("best.rank") >= dominance * F.col("n"))
    out = saved(out.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(F.col("leads"), F.col("best.near")).alias("form"),
                           F.when(F.col("leads"), -F.col("best.rank")).alias("form_n")), "spelling-forms")
    return out.join(_last_forms(out.where("form is not null")), "word", "left").withColumn(
        "root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``spelling_groups`` of the words of ``docs (text)``."""
    return spelling_groups(word_counts(docs))


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants in the whole ``documents`` table."""
    return spelling_variants(read_table(spark, data_dir, "documents"))
