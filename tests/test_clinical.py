import os

import pytest

from chemtide.operators import clinical as C
from chemtide.plans import clinical as P
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name,sql", [
    ("cancer_rates", C.CANCER_RATES_SQL),
    ("survival_summary", C.SURVIVAL_SUMMARY_SQL),
    ("demographic_trends", C.DEMOGRAPHIC_TRENDS_SQL),
    ("efficacy_summary", C.EFFICACY_SUMMARY_SQL),
    ("enrollment_summary", C.ENROLLMENT_SUMMARY_SQL),
    ("adverse_event_summary", C.ADVERSE_EVENT_SUMMARY_SQL),
])
def test_reports_match_reference_sql(spark, sf_small, name, sql):
    assert_same_rows(getattr(P, name)(spark, sf_small), sql, sf_small)


def test_load_jobs_match_reference_sql(spark, sf_small):
    assert_same_rows(P.load_incidence(spark, sf_small), C.LOAD_INCIDENCE_SQL, sf_small)
    assert_same_rows(P.load_trials(spark, sf_small), C.LOAD_TRIALS_SQL, sf_small)


def test_parameterised_reports(spark, sf_small):
    clean = C.clean_incidence(spark.read.parquet(f"{sf_small}/incidence.parquet"))
    assert_same_rows(C.top_countries(clean, " LUNG ", 2020, 3),
                     C.top_countries_sql(" LUNG ", 2020, 3), sf_small)
    assert_same_rows(C.compare_countries(clean, "Kenya", "Chile"),
                     C.compare_countries_sql("Kenya", "Chile"), sf_small)
    cur = C.current_trials(spark.read.parquet(f"{sf_small}/trials.parquet"))
    assert_same_rows(C.latest_trials(cur, 7, cancer_type="lung"),
                     C.latest_trials_sql(7, cancer_type="lung"), sf_small)
    assert_same_rows(C.latest_trials(cur, 4, phase="Phase 2", drug=" PLACEBO"),
                     C.latest_trials_sql(4, phase="Phase 2", drug=" PLACEBO"), sf_small)


def test_rollup_without_type_counts_population_once(spark):
    # Made-up strata for the test: one stratum, two cancer types.
    rows = [("X", "A", 2000, "female", "0-39", 1000, 10, 1, 50.0),
            ("X", "B", 2000, "female", "0-39", 1000, 30, 2, 40.0)]
    df = spark.createDataFrame(rows, C.INCIDENCE_COLUMNS)
    out = C.cancer_rates(df, by=["country", "year"]).collect()[0]
    assert out["population"] == 1000 and out["cases"] == 40
    assert out["incidence_per_100k"] == pytest.approx(4000.0)
    assert out["mortality_per_100k"] == pytest.approx(300.0)


def test_quarantine_reasons(spark):
    # Made-up registry rows: a conflicting pair, an impossible row and a good row.
    rows = [("X", "lung ", 2000, "male", "0-39", 100, 5, 1, None),
            ("X", "Lung", 2000, "male", "0-39", 100, 6, 1, None),
            ("X", "Lung", 2001, "male", "0-39", 100, 5, 9, None),
            ("X", "Lung", 2002, "male", "0-39", 100, 5, None, 1.0)]
    df = spark.createDataFrame(rows, "country string, cancer_type string, year int, sex string,"
                                     " age_group string, population bigint, cases bigint,"
                                     " deaths bigint, survival_5yr_pct double")
    clean, quarantine = C.split_incidence(df)
    assert [r["year"] for r in clean.collect()] == [2002]
    reasons = sorted(r["reason"] for r in quarantine.collect())
    assert reasons == ["conflicting rows for one stratum"] * 2 + ["deaths above cases"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_match_comparing_versions_in_order(spark, data_root, folder):
    d, versions, want = os.path.join(data_root, folder), {}, {}
    for r in spark.read.parquet(f"{d}/trials.parquet").collect():
        row = r.asDict() | {"drug": r["drug"].strip().lower()}
        versions.setdefault(r["trial_id"], {})[r["updated_at"]] = row
    for trial, rows in versions.items():
        times = sorted(rows)
        for before, now in zip(times, times[1:]):
            changed = sorted(c for c in rows[now] if c != "updated_at" and rows[now][c] != rows[before][c])
            if changed:
                want[trial, now] = (changed, rows[before]["status"], rows[now]["status"])
    got = {(r["trial_id"], r["updated_at"]): tuple(r)[2:] for r in P.trial_update_alerts(spark, d).collect()}
    assert got == want and want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_safety_signals_match_comparing_each_trial_with_its_peers(spark, data_root, folder):
    d, sums = os.path.join(data_root, folder), {}
    trials = [t for t in C.current_trials(spark.read.parquet(f"{d}/trials.parquet")).collect()
              if t["adverse_events"] is not None and (t["enrollment"] or 0) > 0]
    for t in trials:
        peers = [p for p in trials if p["drug"] != t["drug"] and (p["cancer_type"], p["phase"]) == (t["cancer_type"], t["phase"])]
        if peers:
            rate = sum(p["adverse_events"] for p in peers) / sum(p["enrollment"] for p in peers)
            n, seen, expected = sums.get((t["drug"], t["cancer_type"]), (0, 0, 0.0))
            sums[t["drug"], t["cancer_type"]] = (n + 1, seen + t["adverse_events"], expected + t["enrollment"] * rate)
    got = {(r["drug"], r["cancer_type"]): tuple(r)[2:] for r in P.safety_signals(spark, d).collect()}
    assert got.keys() == sums.keys() and got
    for key, (n, seen, expected) in sums.items():
        assert got[key] == (n, seen, pytest.approx(expected), pytest.approx(seen / expected) if expected else None)
