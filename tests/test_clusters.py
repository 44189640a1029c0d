import random

import pytest

from chemtide.operators import clusters as C


def one_pass(rows, t):
    """Leaders and members by the plain rule, one compound after another."""
    def tanimoto(a, b):
        return len(a & b) / len(a | b) if a | b else 0.0

    leaders, out = [], {}
    for name, bits in sorted(rows.items()):
        match = next((x for x in leaders if tanimoto(bits, rows[x]) >= t), None)
        if match is None:
            leaders.append(name)
        out[name] = (match or name, tanimoto(bits, rows[match or name]))
    return out


def words(bits):
    value = sum(1 << b for b in bits)
    return [int.from_bytes((value >> 64 * k & 2**64 - 1).to_bytes(8, "little"), "little", signed=True) for k in range(4)]


@pytest.mark.parametrize("t, first_block, cell", [(0.6, 1000, 16_384), (0.6, 40, 50), (0.5, 60, 30)])
def test_families_equal_one_pass_in_id_order(spark, monkeypatch, t, first_block, cell):
    monkeypatch.setattr(C, "CELL_ROWS", cell)
    monkeypatch.setattr(C, "_STEP", 16)
    rng, rows = random.Random(5), {"Z0": frozenset(), "Z00": frozenset(), "Z000": frozenset({3})}
    seeds = [frozenset(rng.sample(range(256), rng.choice([3, 10, 25]))) for _ in range(12)]
    for k in rng.sample(range(1000, 9999), 260):
        rows[f"Z{k}"] = rng.choice(seeds) ^ frozenset(rng.sample(range(256), rng.choice([0, 0, 1, 2, 6])))
    index = spark.createDataFrame([(k, words(b)) for k, b in rows.items()], "id string, words array<long>")
    found = C.cluster_fingerprints(index.repartition(4), t, first_block).collect()
    assert {r["id"]: (r["leader_id"], r["tanimoto"]) for r in found} == one_pass(rows, t)
    assert len(found) == len(rows)


def test_no_fingerprints(spark):
    assert C.cluster_fingerprints(spark.createDataFrame([], "id string, words array<long>")).collect() == []
    empty = spark.createDataFrame([("a", [0, 0])], "id string, words array<long>")
    assert [tuple(r) for r in C.cluster_fingerprints(empty).collect()] == [("a", "a", 0.0)]
