import json
import math
import os
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from chemtide.operators import memory as M
from chemtide.plans import memory as P


def _status(r):
    if not r["user_id"]:
        return "no_user"
    if r["op"] == "delete":
        return "ok"
    try:
        v = json.loads(r["memory_data_json"])
    except (TypeError, ValueError):
        return "invalid_json"
    return "ok" if isinstance(v, dict) else "not_object"


def _expected_state(ops):
    last = {}
    for r in sorted({r["seq"]: r for r in ops}.values(), key=lambda r: r["seq"]):
        if _status(r) != "ok":
            continue
        key = (r["user_id"].replace(".", "-"), r["memory_key"])
        last[key] = r
    return {k: (r["memory_data_json"], r["seq"]) for k, r in last.items() if r["op"] != "delete"}


def _tokens(s):
    return Counter(re.findall(r"[^\W_]+", (s or "").lower()))


def _closeness(a, b):
    """The squared cosine without the query's own length, exactly, so that ties are ties."""
    return Fraction(sum(a[t] * b[t] for t in a) ** 2, sum(v * v for v in b.values()) or 1)


def _cos(a, b):
    na = sum(v * v for v in a.values())
    nb = sum(v * v for v in b.values())
    if not na or not nb:
        return 0.0
    return sum(a[t] * b[t] for t in a) / math.sqrt(na * nb)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    ops = [r.asDict() for r in spark.read.parquet(f"{d}/memory_ops.parquet").collect()]
    queries = [r.asDict() for r in spark.read.parquet(f"{d}/memory_queries.parquet").collect()]
    return d, ops, queries


def test_status(spark, data):
    d, ops, _ = data
    got = {r["seq"]: r["status"] for r in P.memory_op_status(spark, d).collect()}
    assert got == {r["seq"]: _status(r) for r in ops}


def test_state(spark, data):
    d, ops, _ = data
    got = {(r["ns"], r["memory_key"]): (r["value_json"], r["updated_seq"])
           for r in P.memory_state(spark, d).collect()}
    assert got == _expected_state(ops)


def test_search_and_reply(spark, data):
    d, ops, queries = data
    state = _expected_state(ops)
    by_ns = {}
    for (ns, key), (value, _) in state.items():
        by_ns.setdefault(ns, []).append((key, value))
    want, replies = {}, {}
    for q in queries:
        if not q["user_id"]:
            replies[q["query_id"]] = M.NO_USER_TEXT
            continue
        cands = by_ns.get(q["user_id"].replace(".", "-"), [])
        qt = _tokens(q["query"])
        scored = sorted(((-_closeness(qt, _tokens(v)), k, v) for k, v in cands))[:5]
        for rank, (_, k, v) in enumerate(scored, 1):
            want[(q["query_id"], rank)] = (k, _cos(qt, _tokens(v)))
        if not scored:
            replies[q["query_id"]] = M.NO_MEMORY_TEXT
        else:
            lines = "".join(f"\n- [{k}]: {json.dumps(json.loads(v))}" for _, k, v in scored)
            replies[q["query_id"]] = f"Found {len(scored)} relevant memories:{lines}"
    got = {(r["query_id"], r["rank"]): (r["memory_key"], r["score"]) for r in P.search_memories(spark, d).collect()}
    assert got.keys() == want.keys()
    for key, (k, s) in want.items():
        assert got[key][0] == k and got[key][1] == pytest.approx(s, abs=1e-9), key
    got_replies = {r["query_id"]: r["reply"] for r in P.memory_recall_text(spark, d).collect()}
    assert got_replies == replies


def test_namespaces_collide_but_keys_stay_raw(spark):
    # Made-up users that differ only by '.' versus '-'.
    ops = spark.createDataFrame([(1, "a.b@x.org", "put", "k", '{"v": 1}'),
                                 (2, "a-b@x-org", "put", "k", '{"v": 2}'),
                                 (3, "a.b@x.org", "put", "k2", "[1]"),
                                 (4, "", "put", "k3", "{}")],
                                "seq long, user_id string, op string, memory_key string,"
                                " memory_data_json string")
    ns = {r["user_id"]: r["namespace"] for r in M.memory_namespaces(ops).collect()}
    assert ns["a.b@x.org"] == ns["a-b@x-org"] == ["user_memories", "a-b@x-org"]
    ops = ops.withColumn("ts", F.current_timestamp())
    state, rejected = M.memory_state(ops)
    assert [(r["memory_key"], r["value_json"]) for r in state.collect()] == [("k", '{"v": 2}')]
    assert sorted(r["status"] for r in rejected.collect()) == ["no_user", "not_object"]


def test_equal_scores_are_ordered_by_key_and_short_lists_are_filled_up(spark):
    # Made-up memories. The cosines 1/sqrt(2) and 3/sqrt(18) are equal, but not as floating-point numbers.
    values = {"b": "red blue", "a": "red red red blue blue blue", "d": "green", "c": "", "e": "red"}
    state = spark.createDataFrame([("u", k, v) for k, v in values.items()] + [("w", "z", "red")],
                                  "ns string, memory_key string, value_json string")
    queries = spark.createDataFrame([(1, "u", "red"), (2, "u", "none"), (3, "", "red")],
                                    "query_id long, user_id string, query string")
    rows = M.search_memories(state, queries, 4).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["memory_key"]) for r in rows] == [
        (1, "e"), (1, "a"), (1, "b"), (1, "c"), (2, "a"), (2, "b"), (2, "c"), (2, "d")]
    assert rows[1]["score"] == rows[2]["score"] == pytest.approx(0.5 ** 0.5) and rows[3]["score"] == 0.0


def test_embeddings_are_unit_vectors_of_words(spark):
    texts = spark.createDataFrame([("red fox",), ("Fox, RED",), ("blue",), ("",)], "t string")
    found = {r["t"]: r["embedding"] for r in M.embed_texts(texts, "t").collect()}
    assert all(len(v) == 1024 for v in found.values()) and found["red fox"] == found["Fox, RED"] != found["blue"]
    assert sum(x * x for x in found["red fox"]) == pytest.approx(1, abs=1e-6) and set(found[""]) == {0.0}
