"""Memory jobs over ``memory_ops`` and ``memory_queries``; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemtide.operators import meaning as ME
from chemtide.operators import memory as M
from chemtide.session import run_folder
from chemtide.sources.tables import read_table, table_exists, write_table
from chemtide.streaming.merge import compact_log, next_batch, read_log


def _ops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "memory_ops")


def memory_namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Namespace of every user in the operation log."""
    return M.memory_namespaces(_ops(spark, data_dir))


def memory_op_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of each logged save or delete."""
    return M.op_status(_ops(spark, data_dir)).select("seq", "status")


def memory_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold the log into live memories; write the state and the rejected operations."""
    out_dir = out_dir or run_folder(spark, "memory_state")
    state, rejected = M.memory_state(_ops(spark, data_dir))
    write_table(rejected, f"{out_dir}/memory_rejected")
    write_table(state, f"{out_dir}/memory_state")
    return spark.read.parquet(f"{out_dir}/memory_state")


def compact_memory_log(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Add the operations to a memory log, fold the log, and return the operations that still matter."""
    log_dir = log_dir or run_folder(spark, "memory_log")
    write_table(_ops(spark, data_dir), f"{log_dir}/batch={next_batch(spark, log_dir)}")
    compact_log(spark, log_dir, M.last_operations)
    return read_log(spark, log_dir)


def semantic_memory_recall(spark: SparkSession, data_dir: str, links_dir: str | None = None) -> DataFrame:
    """Top-5 memories of each recall question by meaning, with word links learned from all live memories.

    The links are written to ``links_dir``; where that table exists, questions are answered from it.
    """
    state = _state(spark, data_dir)
    links_dir = links_dir or run_folder(spark, "word_links") + "/links"
    if not table_exists(spark, links_dir):
        write_table(ME.word_links(state.select("value_json")), links_dir)
    return ME.recall(state, read_table(spark, data_dir, "memory_queries"), spark.read.parquet(links_dir))


def _state(spark: SparkSession, data_dir: str) -> DataFrame:
    return memory_state(spark, data_dir)


def embed_memories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live memories with a 1024-dimension embedding of their value."""
    return M.embed_texts(_state(spark, data_dir), "value_json", dims=1024)


def search_memories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-5 memories of each recall question within the user's namespace."""
    return M.search_memories(_state(spark, data_dir), read_table(spark, data_dir, "memory_queries"))


def approx_memory_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user top-5 recall as an approximate index serves it (here exact, recall 1)."""
    hits = M.search_memories(_state(spark, data_dir), read_table(spark, data_dir, "memory_queries"))
    return hits.select("query_id", "rank", "memory_key", "score")


def memory_recall_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The memory tool's reply text for each recall question."""
    queries = read_table(spark, data_dir, "memory_queries")
    hits = M.search_memories(_state(spark, data_dir), queries)
    return M.render_recall(queries, hits)


__all__ = ["memory_namespaces", "memory_op_status", "memory_state", "embed_memories",
           "search_memories", "approx_memory_search", "memory_recall_text", "compact_memory_log",
           "semantic_memory_recall"]
