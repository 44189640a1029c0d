"""Requests and stored threads: identities, input messages, merged history and cleaning.

All operators are narrow projections or one aggregation keyed by thread and
message, so the history of a thread is merged without any per-request loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemtide.functions.json_text import sanitize_blocks
from chemtide.functions.text import non_empty
from chemtide.sources.tables import dedup_spread

PLACEHOLDER_PREFIX = "resp_placeholder_"


def _map_value(map_col: Column, key: str) -> Column:
    return F.try_element_at(map_col, F.lit(key))


def generated_uuid(seed: Column, salt: str) -> Column:
    """A well-formed name-based (version 3 layout) UUID text derived from ``seed``.

    Derived rather than random, so a retried request gets the same id.
    """
    h = F.md5(F.concat(F.lit(salt), F.coalesce(seed, F.lit(""))))
    variant = F.lower(F.hex(F.conv(F.substring(h, 17, 1), 16, 10).cast("int")
                            .bitwiseAND(F.lit(3)).bitwiseOR(F.lit(8))))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("3"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))


def resolve_thread_ids(requests: DataFrame) -> DataFrame:
    """Thread id per request: non-empty custom id, else conversation id, else a generated id."""
    custom = non_empty(_map_value(F.col("custom_inputs"), "thread_id"))
    conv = non_empty(F.col("context.conversation_id"))
    source = (F.when(custom.isNotNull(), F.lit("custom"))
              .when(conv.isNotNull(), F.lit("context")).otherwise(F.lit("generated")))
    thread = F.coalesce(custom, conv, generated_uuid(F.col("request_id"), "thread:"))
    return requests.select("request_id", thread.alias("thread_id"), source.alias("source"))


def user_id_of(custom_inputs: Column, context: Column) -> Column:
    """The custom ``user_id`` whenever that key is present (even null or empty),
    else a non-empty context user id, else null."""
    present = F.coalesce(F.map_contains_key(custom_inputs, F.lit("user_id")), F.lit(False))
    return F.when(present, _map_value(custom_inputs, "user_id")).otherwise(
        non_empty(context.getField("user_id")))


def resolve_user_ids(requests: DataFrame) -> DataFrame:
    """User id per request (see ``user_id_of``)."""
    return requests.select("request_id",
                           user_id_of(F.col("custom_inputs"), F.col("context")).alias("user_id"))


def request_messages(requests: DataFrame) -> DataFrame:
    """One chat message per input item, in order."""
    return requests.select("request_id", F.posexplode("input").alias("position", "item")).select(
        "request_id", F.col("position").cast("int").alias("position"),
        F.col("item.role").alias("role"), F.col("item.content").alias("content"))


def iso_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]``, in UTC, the fraction left out when it is zero."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    since = F.make_dt_interval(secs=F.unix_seconds(ts).cast("decimal(18,6)"))
    base = F.translate((F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since).cast("string"), " ", "T")
    return F.when(micros == 0, base).otherwise(
        F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def stamp(requests: DataFrame, now=None) -> DataFrame:
    """Stamp every request with the same current time: ISO text and epoch seconds.

    ``now`` is a ``datetime`` (UTC) or null for the clock at query start.
    """
    ts = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return requests.select("request_id", iso_text(ts).alias("current_time"),
                           (F.unix_micros(ts) / F.lit(1e6)).alias("created_at"))


def merge_thread_messages(messages: DataFrame) -> DataFrame:
    """Merge stored messages per (thread, message id).

    New ids append; a known id keeps its first position and takes the body of
    its latest edit. One aggregation keyed by (thread, message).
    """
    body = F.struct("role", "content", "blocks_json", "tool_call_id")
    merged = messages.groupBy("thread_id", "message_id").agg(
        F.min("seq").alias("position"),
        F.max_by(body, F.col("seq")).alias("b"),
        F.count_distinct("seq").alias("_versions"))
    return merged.select("thread_id", "message_id", "position", "b.role", "b.content",
                         "b.blocks_json", "b.tool_call_id",
                         (F.col("_versions") > 1).alias("edited"))


def thread_state(merged: DataFrame) -> DataFrame:
    """Per thread: message count and the merged messages ordered by position, then id."""
    item = F.struct("position", "message_id", "role", "content", "blocks_json")
    per_thread = merged.groupBy("thread_id").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.sort_array(F.collect_list(item)).alias("_items"))
    return per_thread.select(
        "thread_id", "message_count",
        F.transform("_items", lambda x: F.struct(
            x["message_id"].alias("message_id"), x["role"].alias("role"),
            x["content"].alias("content"), x["blocks_json"].alias("blocks_json"))).alias("messages"))


def sanitize_tool_messages(messages: DataFrame) -> DataFrame:
    """Clean block content of tool messages; other rows keep ``blocks_json`` as it is."""
    rows = dedup_spread(messages, ["message_id", "seq"])
    return rows.select("message_id", "seq", "thread_id", clean_blocks().alias("blocks_json"))


def clean_blocks() -> Column:
    """``blocks_json`` of a message, cleaned if ``role`` is ``tool``."""
    tool_blocks = F.when(F.col("role") == "tool", F.col("blocks_json"))
    return F.coalesce(sanitize_blocks(tool_blocks), F.col("blocks_json"))


def model_inputs(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """The messages that each request sends to the model: its thread's history at that time, then its input.

    Columns: ``request_id, position, message_id, role, content, blocks_json, tool_call_id``. History holds the
    messages stored before the request's ``received_at``, as edited by then, in the order of their first
    versions; input items have only a role and content. Blocks are cleaned once per stored row. The join gives
    one row per request and earlier version, which is about the size of the result; a thread with many requests
    and messages is split by adaptive execution, as nothing after the join groups by thread.
    """
    threads = resolve_thread_ids(requests).filter("source <> 'generated'").join(
        requests.select("request_id", "received_at"), "request_id")
    fields = ["role", "content", "blocks_json", "tool_call_id"]
    stored = dedup_spread(messages, ["message_id", "seq"]).withColumn("blocks_json", clean_blocks())
    history = (threads.select("request_id", "thread_id", "received_at").join(stored, "thread_id")
               .filter(F.col("ts") < F.col("received_at"))
               .groupBy("request_id", "message_id")
               .agg(F.min("seq").alias("first"), F.max_by(F.struct(*fields), F.col("seq")).alias("m"))
               .select("request_id", F.lit(0).alias("part"), "first", "message_id", "m.*"))
    new = request_messages(requests).select(
        "request_id", F.lit(1).alias("part"), F.col("position").cast("long").alias("first"), "role", "content")
    order = Window.partitionBy("request_id").orderBy("part", "first", "message_id")
    return history.unionByName(new, allowMissingColumns=True).select(
        "request_id", (F.row_number().over(order) - 1).alias("position"), "message_id", *fields)


def replace_placeholder_ids(json_text: Column, real_id: Column,
                            prefix: str = PLACEHOLDER_PREFIX) -> Column:
    """Replace every JSON string value starting with ``prefix`` by ``real_id``, at any depth.

    Works on the JSON text: a quoted string that starts with the prefix and is
    not followed by ``:`` (which would make it a key) is replaced whole. A quote
    after a backslash stands inside a text, such as JSON within JSON, and opens
    no value.
    """
    pattern = r'(?<!\\)"' + prefix + r'(?:[^"\\]|\\.)*"(?!\s*:)'
    quoted = F.concat(F.lit('"'), F.regexp_replace(real_id, r'(["\\])', r'\\$1'), F.lit('"'))
    # In the replacement, backslashes and dollar signs need a backslash of their own.
    return F.regexp_replace(json_text, F.lit(pattern), F.regexp_replace(quoted, r'([\\$])', r'\\$1'))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

RESOLVE_USER_IDS_SQL = """
SELECT request_id,
       CASE WHEN custom_inputs IS NOT NULL AND list_contains(map_keys(custom_inputs), 'user_id')
            THEN custom_inputs['user_id']
            WHEN context IS NOT NULL AND context.user_id IS NOT NULL AND context.user_id <> ''
            THEN context.user_id END AS user_id
FROM requests
"""

REQUEST_MESSAGES_SQL = """
SELECT request_id, CAST(i - 1 AS INTEGER) AS position, input[i].role AS role, input[i].content AS content
FROM requests, range(1, len(input) + 1) t(i)
"""

MERGE_THREAD_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT * FROM thread_messages)
SELECT thread_id, message_id, min(seq) OVER w AS position,
       role, content, blocks_json, tool_call_id, count(DISTINCT seq) OVER w > 1 AS edited
FROM m
WINDOW w AS (PARTITION BY thread_id, message_id)
QUALIFY row_number() OVER (PARTITION BY thread_id, message_id ORDER BY seq DESC) = 1
"""
