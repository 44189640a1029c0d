"""Per-user memory: validate the operation log, fold it into state, and recall by similarity.

Memories live in namespaces ``("user_memories", user_id with '.' -> '-')``, so
users that differ only by ``.`` versus ``-`` share one namespace, as the
memory store does. The fold keeps, per (namespace, key), the accepted
operation with the highest ``seq``: a save leaves its JSON text, a delete
leaves nothing. ``max_by`` is a partial aggregate, so a hot user's many
operations collapse map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemtide.functions.json_text import OK, canonical_json, json_object_status
from chemtide.functions.text import word_tokens
from chemtide.sources.tables import dedup_spread

NAMESPACE_PREFIX = "user_memories"
NO_USER = "no_user"
NO_USER_TEXT = "Memory not available - no user_id provided."
NO_MEMORY_TEXT = "No memories found for this user."
STATE_COLUMNS = ["ns", "memory_key", "value_json", "updated_seq", "updated_at"]


def namespace_id(user: Column) -> Column:
    """The user part of a namespace: every ``.`` turned into ``-``."""
    return F.translate(user, ".", "-")


def memory_namespace(user: Column) -> Column:
    """``array('user_memories', user_id with '.' -> '-')``."""
    return F.array(F.lit(NAMESPACE_PREFIX), namespace_id(user))


def has_user(user: Column) -> Column:
    return user.isNotNull() & (user != "")


def memory_namespaces(ops: DataFrame) -> DataFrame:
    """One row per distinct non-empty user id with its namespace."""
    users = ops.select("user_id").filter(has_user(F.col("user_id"))).distinct()
    return users.select("user_id", memory_namespace(F.col("user_id")).alias("namespace"))


def op_status(ops: DataFrame) -> DataFrame:
    """Each operation (one per ``seq``) with its outcome under the memory tools' rules.

    In order: no user -> ``no_user``; a delete -> ``ok``; a save whose text is
    not valid JSON -> ``invalid_json``; valid JSON that is not an object ->
    ``not_object``; otherwise ``ok``.
    """
    rows = dedup_spread(ops, ["seq"])
    status = (F.when(~has_user(F.col("user_id")), F.lit(NO_USER))
              .when(F.col("op") == "delete", F.lit(OK))
              .otherwise(json_object_status(F.col("memory_data_json"))))
    return rows.withColumn("status", status)


def fold_memories(accepted: DataFrame) -> DataFrame:
    """Fold accepted operations into live memories: the highest ``seq`` per target decides."""
    last = (accepted.withColumn("ns", namespace_id(F.col("user_id")))
            .groupBy("ns", "memory_key")
            .agg(F.max_by(F.struct("op", "memory_data_json", "seq", "ts"), F.col("seq")).alias("l")))
    return last.filter(F.col("l.op") != "delete").select(
        "ns", "memory_key", F.col("l.memory_data_json").alias("value_json"),
        F.col("l.seq").alias("updated_seq"), F.col("l.ts").alias("updated_at"))


def last_operations(ops: DataFrame) -> DataFrame:
    """The accepted operation with the highest ``seq`` per target, with all its columns.

    Deletes stay, so that a late save with a lower ``seq`` cannot revive what was deleted. The memory state
    of the result equals that of ``ops``, also after the same further operations are added to both.
    """
    accepted = op_status(ops).filter(F.col("status") == OK)
    last = accepted.groupBy(namespace_id(F.col("user_id")), "memory_key").agg(
        F.max_by(F.struct(*ops.columns), F.col("seq")).alias("last"))
    return last.select("last.*")


def memory_state(ops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(state, rejected)``: live memories and the rejected operations with their status."""
    status = op_status(ops)
    accepted = status.filter(F.col("status") == OK)
    rejected = status.filter(F.col("status") != OK)
    return fold_memories(accepted), rejected


def _token_counts(df: DataFrame, keys: list[str], text: str) -> DataFrame:
    tokens = df.select(*keys, F.explode(word_tokens(F.col(text))).alias("token"))
    return tokens.groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("n"))


def search_memories(state: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's k most similar live memories within its own namespace.

    Score: cosine of lower-cased letter-or-digit token counts of the query and
    of ``value_json`` (0 when either has none). Ties by ``memory_key``, found by
    comparing squared scores as exact fractions. Only pairs that share a token
    meet, in a join on (namespace, token); queries with fewer than k such
    memories are filled up from the first keys of their namespace.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    q = (queries.filter(has_user(F.col("user_id")))
         .select("query_id", namespace_id(F.col("user_id")).alias("ns"), "query"))
    qt = _token_counts(q, ["query_id", "ns"], "query")
    mt = _token_counts(state, ["ns", "memory_key"], "value_json")
    qn = qt.groupBy("query_id").agg(F.sum(F.col("n") * F.col("n")).alias("qn"))
    mn = mt.groupBy("ns", "memory_key").agg(F.sum(F.col("n") * F.col("n")).alias("mn"))
    dots = (qt.join(mt.withColumnRenamed("n", "m"), ["ns", "token"])
            .groupBy("query_id", "ns", "memory_key").agg(F.sum(F.col("n") * F.col("m")).alias("dot")))
    closeness = (F.col("dot") * F.col("dot")).cast("decimal(19,0)") / F.col("mn").cast("decimal(19,0)")
    hits = dots.join(mn, ["ns", "memory_key"]).select("query_id", "ns", "memory_key", closeness.alias("closeness"))
    # At most k - 1 of these have a score of their own, so k others are left where there are as many.
    first = (state.select("ns", "memory_key")
             .withColumn("_at", F.row_number().over(Window.partitionBy("ns").orderBy("memory_key")))
             .filter(F.col("_at") < 2 * k).drop("_at"))
    fill = q.select("query_id", "ns").join(first, "ns").select(
        "query_id", "ns", "memory_key", F.lit(0).cast(hits.schema["closeness"].dataType).alias("closeness"))
    cands = hits.unionByName(fill).groupBy("query_id", "ns", "memory_key").agg(F.max("closeness").alias("closeness"))
    w = Window.partitionBy("query_id").orderBy(F.col("closeness").desc(), F.col("memory_key").asc())
    best = cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    score = F.coalesce(F.sqrt(F.col("closeness").cast("double") / F.col("qn")), F.lit(0.0))
    return best.join(qn, "query_id", "left").join(state.select("ns", "memory_key", "value_json"), ["ns", "memory_key"]).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "memory_key", "value_json", score.alias("score"))


def render_recall(queries: DataFrame, hits: DataFrame) -> DataFrame:
    """The memory tool's reply per query: header and one ``- [key]: value`` line per hit."""
    lines = hits.select("query_id", "rank", F.concat(
        F.lit("\n- ["), F.col("memory_key"), F.lit("]: "), canonical_json(F.col("value_json"))
    ).alias("line"))
    per_query = lines.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rank", "line"))),
                                 lambda x: x["line"]), "").alias("body"))
    joined = queries.select("query_id", "user_id").join(per_query, "query_id", "left")
    reply = (F.when(~has_user(F.col("user_id")), F.lit(NO_USER_TEXT))
             .when(F.col("n").isNull(), F.lit(NO_MEMORY_TEXT))
             .otherwise(F.concat(F.lit("Found "), F.col("n").cast("string"),
                                 F.lit(" relevant memories:"), F.col("body"))))
    return joined.select("query_id", reply.alias("reply"))


def embed_texts(df: DataFrame, text_col: str, out_col: str = "embedding", dims: int = 1024,
                encoder=None) -> DataFrame:
    """Attach a ``dims``-dimension unit vector to each text.

    ``encoder`` is an optional function ``Iterator[pd.Series] -> Iterator[pd.Series]``
    (one model load per task) for a real text model. Without one, the vector
    is the L2-normalised hashed count of lower-cased letter-or-digit tokens:
    lexical only, but built from JVM feature transformers.
    """
    if encoder is not None:
        from pyspark.sql.functions import pandas_udf

        udf = pandas_udf(encoder, "array<float>")
        return df.withColumn(out_col, udf(F.col(text_col)))
    from pyspark.ml.feature import HashingTF, Normalizer
    from pyspark.ml.functions import vector_to_array

    tokens = df.withColumn("_tokens", word_tokens(F.col(text_col)))
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dims).transform(tokens)
    normed = Normalizer(inputCol="_tf", outputCol="_vec", p=2.0).transform(tf)
    return (normed.withColumn(out_col, vector_to_array(F.col("_vec"), "float32"))
            .drop("_tokens", "_tf", "_vec"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the parts that do not depend on Python's JSON rules.
# ---------------------------------------------------------------------------

MEMORY_NAMESPACES_SQL = """
SELECT DISTINCT user_id, ['user_memories', replace(user_id, '.', '-')] AS namespace
FROM memory_ops WHERE user_id IS NOT NULL AND user_id <> ''
"""
