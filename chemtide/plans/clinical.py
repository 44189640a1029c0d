"""Clinical jobs over the ``incidence`` and ``trials`` tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; the load
jobs also write their tables below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemtide.operators import clinical as C
from chemtide.session import run_folder
from chemtide.sources.tables import read_table, write_table

# Parameters of the parameterised reports when run as registered jobs.
DEFAULT_CANCER_TYPE = "lung"
DEFAULT_YEAR = 2020
DEFAULT_COUNTRIES = ("Germany", "Japan")
DEFAULT_TRIAL_FILTER = {"phase": "Phase 3", "cancer_type": None, "drug": None}
DEFAULT_TRIAL_COUNT = 10


def load_incidence(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the registry counts: write the clean table and the quarantined rows with reasons."""
    out_dir = out_dir or run_folder(spark, "load_incidence")
    clean, quarantine = C.split_incidence(read_table(spark, data_dir, "incidence"))
    write_table(quarantine, f"{out_dir}/incidence_quarantine")
    write_table(clean, f"{out_dir}/incidence_clean")
    return spark.read.parquet(f"{out_dir}/incidence_clean")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_incidence(read_table(spark, data_dir, "incidence"))


def cancer_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence and mortality per 100,000 by country, cancer type and year."""
    return C.cancer_rates(_clean(spark, data_dir))


def top_countries_by_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five countries by incidence for the default cancer type and year."""
    return C.top_countries(_clean(spark, data_dir), DEFAULT_CANCER_TYPE, DEFAULT_YEAR, 5)


def survival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-weighted five-year survival by country, cancer type and year."""
    return C.survival_summary(_clean(spark, data_dir))


def compare_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence of the two default countries side by side."""
    return C.compare_countries(_clean(spark, data_dir), *DEFAULT_COUNTRIES)


def demographic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year incidence change per demographic stratum."""
    return C.demographic_trends(_clean(spark, data_dir))


def load_trials(spark: SparkSession, data_dir: str, current_path: str | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Upsert the registry export into the current trials table and write a new version.

    ``current_path`` names the table to merge into (absent on a first load).
    Running it again with the same export gives the same table.
    """
    out_dir = out_dir or run_folder(spark, "load_trials")
    current = spark.read.parquet(current_path) if current_path else None
    merged = C.merge_trial_versions(current, read_table(spark, data_dir, "trials"))
    write_table(merged, f"{out_dir}/trials_current")
    return spark.read.parquet(f"{out_dir}/trials_current")


def safety_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drugs with more or fewer adverse events than their peers."""
    return C.safety_signals(C.current_trials(read_table(spark, data_dir, "trials")))


def trial_update_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry version that changes a trial, with what changed."""
    return C.trial_changes(read_table(spark, data_dir, "trials"))


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.current_trials(read_table(spark, data_dir, "trials"))


def latest_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently started trials for the default filter."""
    return C.latest_trials(_current(spark, data_dir), DEFAULT_TRIAL_COUNT, **DEFAULT_TRIAL_FILTER)


def efficacy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate and median PFS and OS by cancer type and phase."""
    return C.efficacy_summary(_current(spark, data_dir))


def enrollment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials, enrollment, sponsors and drugs per phase."""
    return C.enrollment_summary(_current(spark, data_dir))


def adverse_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverse events per enrolled patient for each drug."""
    return C.adverse_event_summary(_current(spark, data_dir))
