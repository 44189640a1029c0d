"""Agent-log jobs over ``agent_log`` (and ``requests``); each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtide.operators import conversations as CV
from chemtide.operators import events as EV
from chemtide.operators import responses
from chemtide.session import run_folder
from chemtide.sources.tables import read_table, write_table


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.prepared(read_table(spark, data_dir, "agent_log"))


def segment_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model turns of every request."""
    return EV.segment_turns(_rows(spark, data_dir))


def incomplete_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turns that never closed."""
    rows = _rows(spark, data_dir)
    return EV.incomplete_turns(rows, EV.segment_turns(rows))


def assemble_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed tool calls rebuilt from their fragments."""
    return EV.assemble_tool_calls(_rows(spark, data_dir)).drop("epoch", "first_fpos")


def assemble_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed text of every turn."""
    return EV.assemble_text(_rows(spark, data_dir))


def number_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output slots taken by each request."""
    numbers, _ = EV.number_items(_rows(spark, data_dir))
    return numbers


def finalize_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished output items with their output index."""
    return EV.finalize_items(_rows(spark, data_dir))


def tool_call_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished calls paired with their tool outputs."""
    return EV.tool_call_audit(_rows(spark, data_dir))


def request_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trace record of every request."""
    return EV.request_traces(EV.classify(read_table(spark, data_dir, "agent_log")), read_table(spark, data_dir, "requests"))


def collect_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished items and user id of every request, as the non-streaming endpoint returns them."""
    requests = read_table(spark, data_dir, "requests")
    return EV.collect_responses(_rows(spark, data_dir), requests, CV.resolve_user_ids(requests))


def agent_log_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole batch job: write the items and turns tables and a count of skipped chunks."""
    out_dir = out_dir or run_folder(spark, "agent_log_items")
    classified = EV.classify(read_table(spark, data_dir, "agent_log"))
    write_table(classified.groupBy("skipped").count().filter(F.col("skipped")),
                f"{out_dir}/skipped_chunks")
    write_table(EV.with_positions(classified), f"{out_dir}/log_rows")
    rows = spark.read.parquet(f"{out_dir}/log_rows")
    write_table(EV.segment_turns(rows), f"{out_dir}/turns")
    write_table(EV.log_items(rows), f"{out_dir}/items")
    return spark.read.parquet(f"{out_dir}/items")


PLACEHOLDER_LENGTH = 16


def resolve_placeholder_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's finished response as JSON, its placeholder ids replaced by the real response id.

    The response object is written with a placeholder id (the agent does not
    know the id while streaming); the real id is derived from the request id.
    """
    requests = read_table(spark, data_dir, "requests")
    collected = EV.collect_responses(_rows(spark, data_dir), requests, CV.resolve_user_ids(requests))
    placeholder = F.concat(F.lit(CV.PLACEHOLDER_PREFIX),
                           F.substring(F.md5(F.col("request_id")), 1, PLACEHOLDER_LENGTH))
    real_id = F.concat(F.lit("resp_"), F.substring(F.sha2(F.col("request_id"), 256), 1, 24))
    event = F.to_json(F.struct(
        F.lit("response.completed").alias("type"),
        F.struct(placeholder.alias("id"), F.lit("response").alias("object"),
                 F.col("items").alias("output")).alias("response")))
    return collected.select("request_id", real_id.alias("response_id"),
                            CV.replace_placeholder_ids(event, real_id).alias("event_json"))


def response_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming response events of every log row, in order (batch form)."""
    return responses.response_events(read_table(spark, data_dir, "agent_log"))
