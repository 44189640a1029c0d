"""Rebuild model turns, tool calls, text and finished output items from an agent event log.

The log has one row per emitted event: a chunk (``mode = 'messages'``, the
first message is the streamed fragment) or an update (``mode = 'updates'``,
the finished messages of one node). The streaming state machine of the agent
is re-expressed as running counts over ``seq`` per request:

- ``turn``: closing updates before the row (an update holding a model message
  with calls or non-empty text closes the open turn);
- ``epoch``: updates holding a model message with calls before the row; a
  tool call opened by a fragment stays open for the rest of its epoch;
- output slots: a running count of the events that take a new output index.

Running counts use ``sequence.exclusive_running_sums``, which splits long
requests into blocks, so a very long session is not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemtide.functions.text import non_empty
from chemtide.operators.conversations import resolve_thread_ids, resolve_user_ids
from chemtide.operators.sequence import exclusive_running_sums
from chemtide.sources.tables import dedup_spread

ITEM_FIELDS = ["type", "call_id", "name", "arguments", "output", "text"]
_ITEM_ARRAY = ("array<struct<mi:int,j:int,type:string,call_id:string,name:string,"
               "arguments:string,output:string,text:string>>")


def _calls(m: Column) -> Column:
    return F.coalesce(m["calls"], F.array())


def _is_model_with_calls(m: Column) -> Column:
    return (m["kind"] == "model") & (F.size(_calls(m)) > 0)


def _is_model_text(m: Column) -> Column:
    return (m["kind"] == "model") & (F.size(_calls(m)) == 0) & (F.coalesce(m["content"], F.lit("")) != "")


def classify(log: DataFrame) -> DataFrame:
    """Deduplicate the log and flag each row.

    Flags: ``is_chunk`` (a model chunk), ``is_text_chunk``, ``closes`` (a
    closing update), ``has_calls`` (an update with a model message carrying
    calls), ``n_close_items``, and ``skipped`` (malformed or non-model chunk).
    """
    rows = dedup_spread(log, ["request_id", "seq"])
    first = F.try_element_at(F.col("messages"), F.lit(1))
    is_messages = F.col("mode") == "messages"
    is_updates = F.col("mode") == "updates"
    is_chunk = is_messages & F.coalesce(first["kind"] == "model", F.lit(False))
    text_chunk = is_chunk & (F.size(_calls(first)) == 0) & (F.coalesce(first["content"], F.lit("")) != "")
    closes = is_updates & F.exists("messages", lambda m: _is_model_with_calls(m) | _is_model_text(m))
    has_calls = is_updates & F.exists("messages", _is_model_with_calls)
    n_items = F.aggregate(
        "messages", F.lit(0),
        lambda acc, m: acc + F.when(_is_model_with_calls(m), F.size(_calls(m)))
        .when(_is_model_text(m), F.lit(1)).otherwise(F.lit(0)))
    return rows.select(
        "request_id", "seq", "ts", "mode", "messages",
        is_chunk.alias("is_chunk"), text_chunk.alias("is_text_chunk"),
        F.coalesce(closes, F.lit(False)).alias("closes"),
        F.coalesce(has_calls, F.lit(False)).alias("has_calls"),
        F.when(is_updates, n_items).otherwise(F.lit(0)).alias("n_close_items"),
        (is_messages & ~is_chunk).alias("skipped"))


def with_positions(flagged: DataFrame) -> DataFrame:
    """Add ``turn`` and ``epoch`` (counts of closing and call-carrying updates before each row)."""
    return exclusive_running_sums(
        flagged, "request_id", ["seq"],
        {"turn": F.col("closes").cast("int"), "epoch": F.col("has_calls").cast("int")})


def prepared(log: DataFrame) -> DataFrame:
    return with_positions(classify(log))


# ---------------------------------------------------------------------------
# Turns
# ---------------------------------------------------------------------------

def segment_turns(rows: DataFrame) -> DataFrame:
    """One row per model turn: first and last seq, status and the number of closing items."""
    opener = F.col("is_chunk") | F.col("closes")
    turns = rows.groupBy("request_id", "turn").agg(
        F.min(F.when(opener, F.col("seq"))).alias("first_seq"),
        F.max(F.when(F.col("closes"), F.col("seq"))).alias("close_seq"),
        F.max(F.when(F.col("closes"), F.col("n_close_items"))).alias("close_items"))
    last = rows.groupBy("request_id").agg(F.max("seq").alias("request_last"))
    turns = turns.filter(F.col("first_seq").isNotNull()).join(last, "request_id")
    done = F.col("close_seq").isNotNull()
    return turns.select(
        "request_id", F.col("turn").cast("int").alias("turn"), "first_seq",
        F.coalesce(F.col("close_seq"), F.col("request_last")).alias("last_seq"),
        F.when(done, F.lit("completed")).otherwise(F.lit("incomplete")).alias("status"),
        F.when(done, F.col("close_items")).otherwise(F.lit(0)).cast("int").alias("n_items"))


def incomplete_turns(rows: DataFrame, turns: DataFrame) -> DataFrame:
    """Turns still open after the request's last row, with the rows they span."""
    open_turns = turns.filter(F.col("status") == "incomplete").select(
        "request_id", "turn", "first_seq", "last_seq")
    counted = (rows.select("request_id", F.col("turn").cast("int").alias("turn"), "seq")
               .join(open_turns, ["request_id", "turn"])
               .filter(F.col("seq") >= F.col("first_seq"))
               .groupBy("request_id", "turn", "first_seq", "last_seq")
               .agg(F.count(F.lit(1)).alias("n_rows")))
    return counted


# ---------------------------------------------------------------------------
# Streamed fragments
# ---------------------------------------------------------------------------

def fragments(rows: DataFrame) -> DataFrame:
    """Tool-call fragments of model chunks, one row each."""
    first = F.try_element_at(F.col("messages"), F.lit(1))
    chunks = rows.filter(F.col("is_chunk") & (F.size(_calls(first)) > 0))
    return chunks.select("request_id", "seq", "epoch", "turn",
                         F.posexplode(_calls(first)).alias("fpos", "c")).select(
        "request_id", "seq", "epoch", "turn", "fpos", F.col("c.idx").alias("idx"),
        F.col("c.id").alias("id"), F.col("c.name").alias("name"), F.col("c.args").alias("args"))


def assemble_tool_calls(rows: DataFrame) -> DataFrame:
    """One row per streamed call: first non-empty id and name, arguments in order."""
    f = fragments(rows)
    order = F.struct("seq", "fpos")
    calls = f.groupBy("request_id", "epoch", "idx").agg(
        F.min(order).alias("first"),
        F.min(F.when(non_empty(F.col("id")).isNotNull(), F.struct("seq", "fpos", "id"))).alias("fid"),
        F.min(F.when(non_empty(F.col("name")).isNotNull(), F.struct("seq", "fpos", "name"))).alias("fname"),
        F.sort_array(F.collect_list(F.struct("seq", "fpos", F.coalesce("args", F.lit(""))
                                             .alias("args")))).alias("parts"),
        F.count(F.lit(1)).alias("n_fragments"))
    return calls.select(
        "request_id", "epoch", "idx", F.col("first.seq").alias("first_seq"),
        F.col("first.fpos").alias("first_fpos"),
        F.coalesce(F.col("fid.id"), F.lit("")).alias("call_id"),
        F.coalesce(F.col("fname.name"), F.lit("")).alias("name"),
        F.array_join(F.transform("parts", lambda p: p["args"]), "").alias("arguments"),
        F.col("n_fragments").cast("int").alias("n_fragments"))


def assemble_text(rows: DataFrame) -> DataFrame:
    """Per (request, turn): the streamed text chunks concatenated in seq order."""
    first = F.try_element_at(F.col("messages"), F.lit(1))
    chunks = rows.filter(F.col("is_text_chunk")).select(
        "request_id", "turn", "seq", first["content"].alias("content"))
    per_turn = chunks.groupBy("request_id", "turn").agg(
        F.sort_array(F.collect_list(F.struct("seq", "content"))).alias("parts"),
        F.count(F.lit(1)).alias("n_chunks"))
    return per_turn.select("request_id", F.col("turn").cast("int").alias("turn"),
                           F.array_join(F.transform("parts", lambda p: p["content"]), "").alias("text"),
                           F.col("n_chunks").cast("int").alias("n_chunks"))


# ---------------------------------------------------------------------------
# Finished items and output slots
# ---------------------------------------------------------------------------

def _null(t: str = "string") -> Column:
    return F.lit(None).cast(t)


def update_items(rows: DataFrame) -> DataFrame:
    """Items of every update row, its messages in order, ``pos`` counting from 0.

    Tool messages give ``function_call_output``; model messages with calls one
    ``function_call`` per call; call-free model messages with text a ``message``.
    ``mi``/``j`` locate the message and call; ``first_call_msg`` marks the first
    message with calls (the only one that can continue streamed calls).
    """
    def item(m, mi):
        tool = F.array(F.struct(mi.alias("mi"), F.lit(0).alias("j"),
                                F.lit("function_call_output").alias("type"),
                                m["tool_call_id"].alias("call_id"), _null().alias("name"),
                                _null().alias("arguments"), m["content"].alias("output"),
                                _null().alias("text")))
        calls = F.transform(_calls(m), lambda c, j: F.struct(
            mi.alias("mi"), j.alias("j"), F.lit("function_call").alias("type"),
            c["id"].alias("call_id"), c["name"].alias("name"), c["args"].alias("arguments"),
            _null().alias("output"), _null().alias("text")))
        text = F.array(F.struct(mi.alias("mi"), F.lit(0).alias("j"), F.lit("message").alias("type"),
                                _null().alias("call_id"), _null().alias("name"),
                                _null().alias("arguments"), _null().alias("output"),
                                m["content"].alias("text")))
        return (F.when(m["kind"] == "tool", tool)
                .when(_is_model_with_calls(m), calls)
                .when(_is_model_text(m), text)
                .otherwise(F.array().cast(_ITEM_ARRAY)))

    updates = rows.filter(F.col("mode") == "updates")
    first_calls = F.try_element_at(
        F.filter(F.transform("messages", lambda m, i: F.when(_is_model_with_calls(m), i)),
                 lambda x: x.isNotNull()), F.lit(1))
    items = updates.select("request_id", "seq", "turn", "epoch",
                           first_calls.alias("first_call_msg"),
                           F.flatten(F.transform("messages", item)).alias("items"))
    return items.select("request_id", "seq", "turn", "epoch", "first_call_msg",
                        F.posexplode("items").alias("pos", "it")).select(
        "request_id", "seq", "turn", "epoch", "first_call_msg",
        F.col("pos").cast("int").alias("pos"), "it.*")


def number_items(rows: DataFrame, calls: DataFrame | None = None,
                 items: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Output slots and finished items.

    Returns ``(numbers, finalized)``: ``numbers`` has one row per output index
    taken (``request_id, output_index, seq, sub, kind``, ``sub`` being the place
    within the row); ``finalized`` is
    ``update_items`` with ``output_index`` (null for tool outputs).
    """
    calls = calls if calls is not None else assemble_tool_calls(rows)
    items = items if items is not None else update_items(rows)
    opened = calls.select("request_id", "epoch", F.col("idx").alias("j"),
                          F.col("first_seq").alias("seq"), F.col("first_fpos").alias("sub"))
    # A finished call continues a streamed one when it sits in the update's first
    # message with calls and its position j is an idx opened in the same epoch.
    matched = (items.filter((F.col("type") == "function_call") & (F.col("mi") == F.col("first_call_msg")))
               .select("request_id", "epoch", "j", F.col("seq").alias("u_seq"), F.col("pos").alias("u_pos"))
               .join(opened.select("request_id", "epoch", "j", F.col("seq").alias("open_seq"),
                                   F.col("sub").alias("open_sub")), ["request_id", "epoch", "j"]))
    takers_items = (items.filter(F.col("type").isin("function_call", "message"))
                    .join(matched.select("request_id", F.col("u_seq").alias("seq"),
                                         F.col("u_pos").alias("pos"), F.lit(True).alias("_m")),
                          ["request_id", "seq", "pos"], "left")
                    .filter(F.col("_m").isNull())
                    .select("request_id", "seq", F.col("pos").alias("sub"),
                            F.when(F.col("type") == "message", F.lit("message"))
                            .otherwise(F.lit("function_call")).alias("kind")))
    takers = opened.select("request_id", "seq", "sub", F.lit("function_call").alias("kind")) \
        .unionByName(takers_items)
    numbered = exclusive_running_sums(takers, "request_id", ["seq", "sub"],
                                      {"output_index": F.lit(1)})
    numbers = numbered.select("request_id", F.col("output_index").cast("int").alias("output_index"),
                              "seq", "sub", "kind")
    own = numbered.select("request_id", "seq", F.col("sub").alias("pos"),
                          F.col("output_index").alias("_own"))
    via_open = matched.join(
        numbered.select("request_id", F.col("seq").alias("open_seq"), F.col("sub").alias("open_sub"),
                        F.col("output_index").alias("_cont")),
        ["request_id", "open_seq", "open_sub"]).select(
        "request_id", F.col("u_seq").alias("seq"), F.col("u_pos").alias("pos"), "_cont")
    finalized = (items.join(own, ["request_id", "seq", "pos"], "left")
                 .join(via_open, ["request_id", "seq", "pos"], "left")
                 .withColumn("output_index",
                             F.when(F.col("type") == "function_call_output", _null("int"))
                             .otherwise(F.coalesce("_cont", "_own").cast("int")))
                 .drop("_own", "_cont"))
    return numbers, finalized


def finalize_items(rows: DataFrame) -> DataFrame:
    """Finished output items with their output index (content from the finished messages)."""
    _, finalized = number_items(rows)
    return finalized.select("request_id", "seq", "pos", *ITEM_FIELDS, "output_index")


def log_items(rows: DataFrame) -> DataFrame:
    """Finished items with the turn of their closing update (null for tool outputs)."""
    _, finalized = number_items(rows)
    turn = F.when(F.col("type") == "function_call_output", _null("int")).otherwise(F.col("turn").cast("int"))
    return finalized.select("request_id", "seq", "pos", turn.alias("turn"), *ITEM_FIELDS, "output_index")


def tool_call_audit(rows: DataFrame) -> DataFrame:
    """Every finished call with the first later tool output carrying its call id."""
    items = update_items(rows)
    calls = items.filter(F.col("type") == "function_call").select(
        "request_id", F.col("seq").alias("call_seq"), "mi", "j", "call_id", "name", "arguments")
    outs = items.filter(F.col("type") == "function_call_output").select(
        "request_id", F.col("call_id").alias("out_call_id"), F.col("seq").alias("output_seq"), "output")
    paired = (calls.filter(F.col("call_id") != "")
              .join(outs, (calls["request_id"] == outs["request_id"])
                    & (calls["call_id"] == outs["out_call_id"])
                    & (outs["output_seq"] > calls["call_seq"]))
              .groupBy(calls["request_id"], "call_seq", "mi", "j")
              .agg(F.min_by(F.struct("output", "output_seq"), F.col("output_seq")).alias("o")))
    return calls.join(paired, ["request_id", "call_seq", "mi", "j"], "left").select(
        "request_id", "call_seq", F.col("j").cast("int").alias("j"), "call_id", "name", "arguments",
        F.col("o.output").alias("output"), F.col("o.output_seq").alias("output_seq"))


def request_traces(classified: DataFrame, requests: DataFrame) -> DataFrame:
    """One record per request: session, user, times, turns, tool calls and whether it was answered.

    Takes the rows of ``classify``. A turn is open at the end if a chunk comes after the last closing update, so
    sums and last values are enough, and a very long session is added up before it is shuffled.
    """
    closing, chunk = F.col("closes"), F.col("is_chunk")
    calls = F.aggregate(F.filter("messages", lambda m: m["kind"] == "model"), F.lit(0),
                        lambda n, m: n + F.size(_calls(m)))
    sums = classified.groupBy("request_id").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        F.min(F.when(F.col("is_text_chunk"), F.struct("seq", "ts"))).alias("text"),
        F.count_if(closing).alias("closed"), F.max(F.when(closing, F.struct("seq", "has_calls"))).alias("last"),
        F.max(F.when(chunk, F.col("seq"))).alias("last_chunk"),
        F.sum(F.when(F.col("mode") == "updates", calls).otherwise(0)).alias("n_tool_calls"))
    is_open = F.coalesce(F.col("last_chunk") > F.coalesce(F.col("last.seq"), F.col("last_chunk") - 1), F.lit(False))
    session = resolve_thread_ids(requests).select(
        "request_id", F.when(F.col("source") != "generated", F.col("thread_id")).alias("session_id"))
    users = resolve_user_ids(requests).select("request_id", non_empty(F.col("user_id")).alias("user_id"))
    waited = (F.unix_micros("text.ts") - F.unix_micros("started_at")) / F.lit(1e6)
    return session.join(users, "request_id").join(sums, "request_id", "left").select(
        "request_id", "session_id", "user_id", "started_at", "ended_at", waited.alias("first_text_s"),
        F.coalesce(F.col("closed") + is_open.cast("long"), F.lit(0)).alias("n_turns"),
        F.coalesce("n_tool_calls", F.lit(0)).alias("n_tool_calls"),
        F.coalesce(~is_open & ~F.col("last.has_calls"), F.lit(False)).alias("answered"))


def collect_responses(rows: DataFrame, requests: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Per request: its finished items in order (empty when it has none) and its user id."""
    items = update_items(rows)
    per_request = items.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("seq", "pos", *ITEM_FIELDS))).alias("_items"))
    out = (requests.select("request_id")
           .join(per_request, "request_id", "left")
           .join(user_ids, "request_id", "left"))
    item_type = ("array<struct<type:string,call_id:string,name:string,arguments:string,"
                 "output:string,text:string>>")
    items_col = F.coalesce(
        F.transform("_items", lambda x: F.struct(*[x[f].alias(f) for f in ITEM_FIELDS])),
        F.array().cast(item_type))
    return out.select("request_id", items_col.alias("items"), non_empty(F.col("user_id")).alias("user_id"))
