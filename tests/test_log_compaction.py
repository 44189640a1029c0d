import os
import shutil

import pytest

from chemtide.operators import memory as M
from chemtide.plans import memory as P

SCHEMA = "seq bigint, ts timestamp, user_id string, op string, memory_key string, memory_data_json string, thread_id string"


def _op(seq, op, key, value=None, user="a.b"):
    return (seq, None, user, op, key, value, f"t{seq}")


def _state(ops):
    return sorted(map(tuple, M.memory_state(ops)[0].collect()), key=repr)


@pytest.fixture
def log(tmp_path):
    return str(tmp_path / "log")


def test_the_whole_log_keeps_its_state(spark, sf_small):
    compacted = P.compact_memory_log(spark, sf_small)
    ops = spark.read.parquet(f"{sf_small}/memory_ops.parquet")
    assert _state(compacted) == _state(ops)
    assert compacted.columns == ops.columns and compacted.count() < ops.count()
