import os

import pytest
from pyspark.sql import functions as F

from chemtide.operators import events as EV
from chemtide.plans import events as P

SCHEMA = ("request_id string, seq bigint, mode string, messages array<struct<kind:string,content:string,"
          "tool_call_id:string,calls:array<struct<idx:int,id:string,name:string,args:string>>>>")


def chunk(seq, text="", calls=()):
    return ("r", seq, "messages", [("model", text, None, list(calls))])


def finished(seq, *messages):
    return ("r", seq, "updates", list(messages))


def prepared(spark, log):
    return EV.prepared(spark.createDataFrame(log, SCHEMA).withColumn("ts", F.current_timestamp()))


@pytest.fixture(scope="module")
def one_call(spark):
    """Made-up trace: a streamed call, its output, then an answer."""
    return [chunk(0, "Checking"), chunk(1, calls=[(0, "c1", "f", '{"s":')]), chunk(2, calls=[(0, "", None, '"CCO"}')]),
            finished(3, ("model", "Checking", None, [(0, "c1", "f", '{"s": "CCO"}')])),
            finished(4, ("tool", "result", "c1", [])), chunk(5, "Do"), chunk(5, "Do"), chunk(6, "ne."),
            finished(7, ("model", "Done.", None, []))]


def test_items_turns_calls_and_text_of_a_trace(spark, one_call):
    rows = prepared(spark, one_call)
    items = sorted((r.seq, r.type, r.output_index) for r in EV.finalize_items(rows).collect())
    assert items == [(3, "function_call", 0), (4, "function_call_output", None), (7, "message", 1)]
    turns = sorted((r.turn, r.first_seq, r.last_seq, r.status, r.n_items) for r in EV.segment_turns(rows).collect())
    assert turns == [(0, 0, 3, "completed", 1), (1, 5, 7, "completed", 1)]
    call = EV.assemble_tool_calls(rows).first()
    assert (call.call_id, call.name, call.arguments, call.n_fragments) == ("c1", "f", '{"s":"CCO"}', 2)
    assert sorted((r.turn, r.text) for r in EV.assemble_text(rows).collect()) == [(0, "Checking"), (1, "Done.")]
    audit = EV.tool_call_audit(rows).first()
    assert (audit.call_id, audit.output, audit.output_seq) == ("c1", "result", 4)


def test_a_turn_without_its_end_is_incomplete(spark, one_call):
    rows = prepared(spark, one_call[:-1])
    turns = EV.segment_turns(rows)
    assert [r.status for r in turns.orderBy("turn").collect()] == ["completed", "incomplete"]
    left = EV.incomplete_turns(rows, turns).first()
    assert (left.turn, left.first_seq, left.last_seq, left.n_rows) == (1, 5, 6, 2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_laws_of_whole_logs(spark, data_root, folder):
    rows = EV.prepared(spark.read.parquet(os.path.join(data_root, folder, "agent_log.parquet")))
    numbers, items = (df.cache() for df in EV.number_items(rows))
    slots = numbers.groupBy("request_id").agg(
        F.count("*").alias("n"), F.countDistinct("output_index").alias("kinds"), F.max("output_index").alias("last"))
    assert slots.where("n <> kinds or last <> n - 1").count() == 0  # 0 .. n - 1, none twice
    assert items.where("(type = 'function_call_output') <> (output_index is null)").count() == 0
    assert items.groupBy("request_id", "output_index").count().where("count > 1 and output_index is not null").count() == 0
    assert items.join(numbers, ["request_id", "output_index"]).count() == items.where("output_index is not null").count()
    turns = EV.segment_turns(rows).groupBy("request_id").agg(
        F.count("*").alias("n"), F.max("turn").alias("last"), F.count(F.when(F.col("status") != "completed", 1)).alias("open"))
    assert turns.where("last <> n - 1 or open > 1").count() == 0


def test_two_calls_of_one_update_keep_their_own_outputs(spark):
    # Made-up log: one update with two model messages, each with a first call.
    log = [finished(1, ("model", "", None, [(0, "a", "f", "1")]), ("model", "", None, [(0, "b", "g", "2")])),
           finished(2, ("tool", "for b", "b", []), ("tool", "for a", "a", []))]
    rows = EV.tool_call_audit(prepared(spark, log)).collect()
    assert sorted((r.call_id, r.output) for r in rows) == [("a", "for a"), ("b", "for b")]


def traced(rows):
    """Times, turns and items of one request's rows, read one after another."""
    opened, turns, calls, answered, first_text, items = False, 0, 0, False, None, []
    for r in rows:
        first = r["messages"][0] if r["messages"] else None
        if r["mode"] == "messages":
            if first and first["kind"] == "model":
                turns, opened, answered = turns + (not opened), True, False
                if not first["calls"] and first["content"] and first_text is None:
                    first_text = r["ts"]
            continue
        model = [m for m in r["messages"] if m["kind"] == "model"]
        calls += sum(len(m["calls"] or []) for m in model)
        if any(m["calls"] or m["content"] for m in model):
            turns, opened, answered = turns + (not opened), False, not any(m["calls"] for m in model)
        for m in r["messages"]:
            if m["kind"] == "tool":
                items.append(("function_call_output", m["tool_call_id"], None, None, m["content"], None))
            elif m["kind"] == "model" and m["calls"]:
                items += [("function_call", c["id"], c["name"], c["args"], None, None) for c in m["calls"]]
            elif m["kind"] == "model" and m["content"]:
                items.append(("message", None, None, None, None, m["content"]))
    return turns, calls, answered, first_text, items


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_traces_and_responses_match_reading_the_log_in_order(spark, data_root, folder):
    d, log = os.path.join(data_root, folder), {}
    for r in spark.read.parquet(f"{d}/agent_log.parquet").collect():
        log.setdefault(r["request_id"], {})[r["seq"]] = r
    traces = {r["request_id"]: r for r in P.request_traces(spark, d).collect()}
    responses = {r["request_id"]: r for r in P.collect_responses(spark, d).collect()}
    requests = {r["request_id"]: r for r in spark.read.parquet(f"{d}/requests.parquet").collect()}
    assert set(traces) == set(responses) == set(requests)
    for name, request in requests.items():
        rows = [r for _, r in sorted(log.get(name, {}).items())]
        turns, calls, answered, first_text, items = traced(rows)
        times = [r["ts"] for r in rows] or [None]
        t, custom = traces[name], request["custom_inputs"] or {}
        waited = None if first_text is None else (first_text - min(times)).total_seconds()
        assert (t["started_at"], t["ended_at"], t["n_turns"], t["n_tool_calls"], t["answered"]) == (
            min(times), max(times), turns, calls, answered), name
        assert t["first_text_s"] == (None if waited is None else pytest.approx(waited))
        user = custom["user_id"] if "user_id" in custom else (request["context"] or {"user_id": None})["user_id"]
        assert t["user_id"] == responses[name]["user_id"] == (user or None)
        session = custom.get("thread_id") or (request["context"] or {"conversation_id": None})["conversation_id"]
        assert t["session_id"] == (session or None)
        assert [tuple(i) for i in responses[name]["items"]] == items, name
