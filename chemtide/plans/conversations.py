"""Conversation jobs over ``requests`` and ``thread_messages``; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemtide.operators import conversations as CV
from chemtide.sources.tables import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def resolve_thread_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread id of every request and where it came from."""
    return CV.resolve_thread_ids(_requests(spark, data_dir))


def resolve_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """User id of every request."""
    return CV.resolve_user_ids(_requests(spark, data_dir))


def request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input items of every request as chat messages."""
    return CV.request_messages(_requests(spark, data_dir))


def request_timestamps(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Every request stamped with the current time (``now``, or the clock)."""
    return CV.stamp(_requests(spark, data_dir), now)


def merge_thread_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored messages merged by id per thread."""
    return CV.merge_thread_messages(read_table(spark, data_dir, "thread_messages"))


def thread_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per thread, its merged messages in order."""
    return CV.thread_state(CV.merge_thread_messages(read_table(spark, data_dir, "thread_messages")))


def prepare_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything that each request sends to the model, in order."""
    return CV.model_inputs(_requests(spark, data_dir), read_table(spark, data_dir, "thread_messages"))


def sanitize_tool_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tool messages with block content cleaned for a model API."""
    return CV.sanitize_tool_messages(read_table(spark, data_dir, "thread_messages"))
