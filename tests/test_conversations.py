import datetime as dt
import json
import os
import re

import pytest

from chemtide.operators import conversations as CV
from chemtide.plans import conversations as P

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d(request, data_root):
    return os.path.join(data_root, request.param)


def test_thread_and_user_ids(spark, d):
    reqs = {r["request_id"]: r for r in spark.read.parquet(f"{d}/requests.parquet").collect()}
    threads = {r["request_id"]: r for r in P.resolve_thread_ids(spark, d).collect()}
    users = {r["request_id"]: r["user_id"] for r in P.resolve_user_ids(spark, d).collect()}
    generated = set()
    for rid, r in reqs.items():
        custom = r["custom_inputs"] or {}
        ctx = r["context"]
        if custom.get("thread_id"):
            assert (threads[rid]["thread_id"], threads[rid]["source"]) == (custom["thread_id"], "custom")
        elif ctx and ctx["conversation_id"]:
            assert (threads[rid]["thread_id"], threads[rid]["source"]) == (ctx["conversation_id"], "context")
        else:
            assert threads[rid]["source"] == "generated" and UUID.match(threads[rid]["thread_id"])
            generated.add(threads[rid]["thread_id"])
        if "user_id" in custom:
            assert users[rid] == custom["user_id"]
        else:
            assert users[rid] == ((ctx["user_id"] or None) if ctx else None)
    assert len(generated) == sum(1 for t in threads.values() if t["source"] == "generated")


def test_merge_and_state(spark, d):
    rows = {(r["message_id"], r["seq"]): r.asDict() for r in spark.read.parquet(f"{d}/thread_messages.parquet").collect()}
    groups = {}
    for r in rows.values():
        groups.setdefault((r["thread_id"], r["message_id"]), []).append(r)
    merged = {r["thread_id"] + "|" + r["message_id"]: r for r in P.merge_thread_messages(spark, d).collect()}
    assert len(merged) == len(groups)
    for (t, m), rs in groups.items():
        latest = max(rs, key=lambda r: r["seq"])
        got = merged[t + "|" + m]
        assert got["position"] == min(r["seq"] for r in rs)
        assert (got["role"], got["content"], got["blocks_json"]) == (latest["role"], latest["content"], latest["blocks_json"])
        assert got["edited"] == (len({r["seq"] for r in rs}) > 1)
    states = {r["thread_id"]: r for r in P.thread_state(spark, d).collect()}
    for t, s in states.items():
        mine = sorted((g for g in merged.values() if g["thread_id"] == t), key=lambda g: (g["position"], g["message_id"]))
        assert s["message_count"] == len(mine)
        assert [m["message_id"] for m in s["messages"]] == [g["message_id"] for g in mine]


def test_cleaning_touches_tool_arrays_only(spark, d):
    got = {(r["message_id"], r["seq"]): r["blocks_json"] for r in P.sanitize_tool_messages(spark, d).collect()}
    for r in spark.read.parquet(f"{d}/thread_messages.parquet").collect():
        new, old = got[(r["message_id"], r["seq"])], r["blocks_json"]
        if r["role"] != "tool" or not (old or "").startswith("["):
            assert new == old
            continue
        for a, b in zip(json.loads(old), json.loads(new), strict=True):
            if not isinstance(a, dict):
                assert a == b
            elif a.get("type") == "text":
                assert list(b) == ["type", "text"] and b["text"] == a.get("text", "")
            else:
                assert "id" not in b and b | {"id": 0} == a | {"id": 0}


def test_sanitize_fixture(spark):
    # Made-up block content for the test.
    df = spark.createDataFrame([("m", 1, "t", "tool", '[{"type":"text","id":"1"},{"type":"image","id":"2","url":"u"},"raw"]')],
                               "message_id string, seq long, thread_id string, role string, blocks_json string")
    out = CV.sanitize_tool_messages(df).collect()[0]["blocks_json"]
    assert json.loads(out) == [{"type": "text", "text": ""}, {"type": "image", "url": "u"}, "raw"]


def test_timestamps(spark, d):
    now = dt.datetime(2026, 3, 4, 5, 6, 7, 120000, tzinfo=dt.timezone.utc)
    rows = P.request_timestamps(spark, d, now).collect()
    assert {r["current_time"] for r in rows} == {"2026-03-04T05:06:07.120000"}
    assert {r["created_at"] for r in rows} == {now.timestamp()}
    whole = P.request_timestamps(spark, d, now.replace(microsecond=0)).first()
    assert whole["current_time"] == "2026-03-04T05:06:07"


def test_timestamps_are_utc_in_any_session_zone(spark, d):
    now, zone = dt.datetime(2026, 7, 1, 23, 30, tzinfo=dt.timezone.utc), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert P.request_timestamps(spark, d, now).first()["current_time"] == "2026-07-01T23:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_placeholder_in_nested_json_text_stays(spark):
    # made-up event whose text holds JSON
    inner = json.dumps({"id": "resp_placeholder_1", "next": "kept"})
    df = spark.createDataFrame([(json.dumps({"text": inner, "id": "resp_placeholder_1"}), "resp_9")], "j string, real string")
    out = json.loads(df.select(CV.replace_placeholder_ids(df.j, df.real)).first()[0])
    assert out == {"text": inner, "id": "resp_9"}


def test_placeholder_replacement(spark):
    # Made-up event JSON: a key and values starting with the placeholder prefix.
    df = spark.createDataFrame([('{"id": "resp_placeholder_ab", "x": "x resp_placeholder_ab",'
                                 ' "o": [{"resp_placeholder_k": "resp_placeholder_1"}]}', "resp_9")],
                               "j string, real string")
    from pyspark.sql import functions as F

    out = json.loads(df.select(CV.replace_placeholder_ids(F.col("j"), F.col("real"))).first()[0])
    assert out == {"id": "resp_9", "x": "x resp_placeholder_ab", "o": [{"resp_placeholder_k": "resp_9"}]}


def test_model_inputs_hold_the_history_of_their_time(spark, d):
    stored = {}
    for r in spark.read.parquet(f"{d}/thread_messages.parquet").collect():
        stored.setdefault(r["thread_id"], {})[r["message_id"], r["seq"]] = r
    clean = {(r["message_id"], r["seq"]): r["blocks_json"] for r in P.sanitize_tool_messages(spark, d).collect()}
    threads = {r["request_id"]: r for r in P.resolve_thread_ids(spark, d).collect()}
    want = {}
    for q in spark.read.parquet(f"{d}/requests.parquet").collect():
        thread, edits = threads[q["request_id"]], {}
        for r in stored.get(thread["thread_id"], {}).values() if thread["source"] != "generated" else ():
            if r["ts"] < q["received_at"]:
                edits.setdefault(r["message_id"], []).append(r)
        rows = []
        for _, name in sorted((min(r["seq"] for r in rs), name) for name, rs in edits.items()):
            r = max(edits[name], key=lambda r: r["seq"])
            rows.append((name, r["role"], r["content"], clean[name, r["seq"]], r["tool_call_id"]))
        rows += [(None, i["role"], i["content"], None, None) for i in q["input"]]
        want |= {(q["request_id"], k): row for k, row in enumerate(rows)}
    got = {(r["request_id"], r["position"]): tuple(r)[2:] for r in P.prepare_model_inputs(spark, d).collect()}
    assert got == want and any(row[0] for row in want.values())


def test_blocks_keep_the_written_form_of_all_that_stays(spark):
    big = "1" * 50
    cases = {
        '[1e400, %s, 0.10, "x", null]' % big: '[1e400, %s, 0.10, "x", null]' % big,
        '[{"type": "text", "id": "a", "text": "old", "text": "n\\u00e9w"}]': '[{"type": "text", "text": "n\\u00e9w"}]',
        ' [ {"id": 1 , "a" : {"id": 2}, "b": [1.50]} ] ': '[{"a": {"id": 2}, "b": [1.50]}]',
        '[{"type": "image", "type": "text"}]': '[{"type": "text", "text": ""}]',
        "[]": "[]", '{"id": 1}': '{"id": 1}', "[1,": "[1,", "[NaN]": "[NaN]", "": ""}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r[0]: r[1] for r in df.select("t", CV.sanitize_blocks(df["t"])).collect()} == cases


@pytest.mark.parametrize("real", ["resp_$1", 'a"b', "back\\slash", "plain"])
def test_any_real_id_replaces_a_placeholder(spark, real):
    event = json.dumps({"id": CV.PLACEHOLDER_PREFIX + "77", "items": [{"id": CV.PLACEHOLDER_PREFIX + "8"}], "n": 1})
    df = spark.createDataFrame([(event, real)], "e string, r string")
    out = df.select(CV.replace_placeholder_ids(df["e"], df["r"])).first()[0]
    assert json.loads(out) == {"id": real, "items": [{"id": real}], "n": 1}
