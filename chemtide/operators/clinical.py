"""Oncology analytics over registry incidence counts and a clinical-trial registry.

Incidence rows are strata (country, cancer type, year, sex, age group) with the
stratum's population repeated for every cancer type. Trial rows are registry
versions; the current table keeps each trial's newest version.

Every aggregate here is a hash aggregate with a map-side partial step, so the
shuffle carries one partial row per group and partition, never raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemtide.functions.text import trim_ws
from chemtide.sources.tables import distinct_rows

STRATUM = ["country", "cancer_type", "year", "sex", "age_group"]
INCIDENCE_COLUMNS = ["country", "cancer_type", "year", "sex", "age_group", "population",
                     "cases", "deaths", "survival_5yr_pct"]
TRIAL_COLUMNS = ["trial_id", "phase", "cancer_type", "drug", "sponsor", "start_date",
                 "enrollment", "orr_pct", "pfs_months", "os_months", "adverse_events",
                 "status", "updated_at"]


def normalize_cancer_type(col: Column) -> Column:
    """Trim white space, lower-case, then upper-case the first character."""
    low = F.lower(trim_ws(col))
    return F.concat(F.upper(F.substring(low, 1, 1)), F.substring(low, 2, 1 << 30))


def normalize_drug(col: Column) -> Column:
    """Trim white space and lower-case a drug name."""
    return F.lower(trim_ws(col))


# ---------------------------------------------------------------------------
# Incidence
# ---------------------------------------------------------------------------

def incidence_quarantine_reason(df: DataFrame) -> Column:
    """Why a row cannot be used, or null when it can."""
    return (
        F.when(F.col("cases").isNull(), F.lit("null cases"))
        .when(F.col("cases") < 0, F.lit("negative cases"))
        .when(F.col("deaths") < 0, F.lit("negative deaths"))
        .when(F.col("deaths") > F.col("cases"), F.lit("deaths above cases"))
        .when(F.col("population").isNull() | (F.col("population") <= 0),
              F.lit("non-positive population"))
    )


def split_incidence(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean registry rows and the quarantined rest.

    Exact repeats count once and cancer names are normalised first. A row is
    quarantined with a reason when its counts are impossible, or when its
    stratum still holds several different rows after that (every one of them
    is then quarantined as conflicting). Returns ``(clean, quarantine)``.
    """
    rows = distinct_rows(
        raw.select(*INCIDENCE_COLUMNS)
        .withColumn("cancer_type", normalize_cancer_type(F.col("cancer_type")))
    )
    rows = rows.withColumn("reason", incidence_quarantine_reason(rows))
    valid = rows.filter(F.col("reason").isNull())
    per_stratum = Window.partitionBy(*STRATUM)
    valid = valid.withColumn("n_versions", F.count(F.lit(1)).over(per_stratum))
    clean = valid.filter(F.col("n_versions") == 1).select(*INCIDENCE_COLUMNS)
    conflicting = (valid.filter(F.col("n_versions") > 1)
                   .withColumn("reason", F.lit("conflicting rows for one stratum"))
                   .drop("n_versions"))
    quarantine = rows.filter(F.col("reason").isNotNull()).unionByName(conflicting)
    return clean, quarantine


def clean_incidence(raw: DataFrame) -> DataFrame:
    """The clean registry table (see ``split_incidence``)."""
    return split_incidence(raw)[0]


def cancer_rates(clean: DataFrame, by: Sequence[str] = ("country", "cancer_type", "year")) -> DataFrame:
    """Incidence and mortality per 100,000 people for the groups ``by``.

    Population is a property of the stratum (country, year, sex, age group),
    repeated for each cancer type. When ``by`` leaves out ``cancer_type`` the
    population is summed once per stratum, not once per type.
    """
    by = list(by)
    if "cancer_type" not in by:
        strata = dict.fromkeys([*by, "country", "year", "sex", "age_group"])
        clean = clean.groupBy(*strata).agg(
            F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"), F.max("population").alias("population"))
    sums = clean.groupBy(*by).agg(
        F.sum("cases").alias("cases"),
        F.sum("deaths").alias("deaths"),
        F.sum(F.when(F.col("deaths").isNotNull(), F.col("population"))).alias("_pop_d"),
        F.sum("population").alias("population"),
    )
    return sums.select(
        *by,
        F.col("cases").cast("bigint").alias("cases"),
        F.col("deaths").cast("bigint").alias("deaths"),
        F.col("population").cast("bigint").alias("population"),
        (F.lit(100000.0) * F.col("cases") / F.col("population")).alias("incidence_per_100k"),
        (F.lit(100000.0) * F.col("deaths") / F.col("_pop_d")).alias("mortality_per_100k"),
    )


def top_countries(clean: DataFrame, cancer_type: str, year: int, n: int = 5) -> DataFrame:
    """The ``n`` countries with the highest incidence rate for one type and year."""
    if n < 1:
        raise ValueError("n must be at least 1")
    wanted = F.lower(trim_ws(F.lit(cancer_type)))
    rows = clean.filter((F.lower(F.col("cancer_type")) == wanted) & (F.col("year") == year))
    per_country = rows.groupBy("country").agg(
        F.sum("cases").alias("cases"), F.sum("population").alias("population"))
    per_country = per_country.withColumn(
        "incidence_per_100k", F.lit(100000.0) * F.col("cases") / F.col("population"))
    order = [F.col("incidence_per_100k").desc(), F.col("country").asc()]
    top = per_country.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "country", F.col("cases").cast("bigint").alias("cases"),
        F.col("population").cast("bigint").alias("population"), "incidence_per_100k")


def survival_summary(clean: DataFrame, by: Sequence[str] = ("country", "cancer_type", "year")) -> DataFrame:
    """Case-weighted five-year survival per group; strata without survival or cases are left out."""
    used = F.col("survival_5yr_pct").isNotNull() & (F.col("cases") > 0)
    return clean.groupBy(*by).agg(
        (F.sum(F.when(used, F.col("cases") * F.col("survival_5yr_pct")))
         / F.sum(F.when(used, F.col("cases")))).alias("survival_5yr_pct"),
        F.count(F.when(used, F.lit(1))).alias("n_strata"),
    )


def compare_countries(clean: DataFrame, country_a: str, country_b: str) -> DataFrame:
    """Incidence rates of two countries side by side per cancer type and year."""
    rates = (clean.filter(F.col("country").isin(country_a, country_b))
             .groupBy("country", "cancer_type", "year")
             .agg((F.lit(100000.0) * F.sum("cases") / F.sum("population")).alias("rate")))
    wide = (rates.groupBy("cancer_type", "year")
            .pivot("country", [country_a, country_b] if country_a != country_b else [country_a])
            .agg(F.first("rate")))
    rate_a = F.col(f"`{country_a}`")
    rate_b = F.col(f"`{country_b}`")
    return wide.select(
        "cancer_type", "year", rate_a.alias("rate_a"), rate_b.alias("rate_b"),
        F.when(rate_b != 0, rate_a / rate_b).alias("ratio"),
    )


def demographic_trends(clean: DataFrame) -> DataFrame:
    """Year-over-year change of the incidence rate inside each demographic stratum.

    The previous rate is that of exactly ``year - 1``; a gap gives null rather
    than carrying an older year over. The window is partitioned by the whole
    stratum, so each window task holds at most one stratum's years.
    """
    keys = ["country", "cancer_type", "sex", "age_group"]
    w = Window.partitionBy(*keys).orderBy("year")
    rated = clean.select(*keys, "year",
                         (F.lit(100000.0) * F.col("cases") / F.col("population")).alias("rate"))
    prev_year = F.lag("year").over(w)
    prev_rate = F.when(prev_year == F.col("year") - 1, F.lag("rate").over(w))
    out = rated.withColumn("prev_rate", prev_rate)
    return out.withColumn(
        "change_pct",
        F.when(F.col("prev_rate") != 0,
               F.lit(100.0) * (F.col("rate") - F.col("prev_rate")) / F.col("prev_rate")))


# ---------------------------------------------------------------------------
# Trials
# ---------------------------------------------------------------------------

def current_trials(versions: DataFrame) -> DataFrame:
    """One row per trial: its version with the latest ``updated_at``, drug normalised.

    ``max_by`` is a partial aggregate, so only one candidate row per trial and
    map partition crosses the shuffle.
    """
    rows = versions.select(*TRIAL_COLUMNS)
    newest = (rows.groupBy("trial_id")
              .agg(F.max_by(F.struct(*TRIAL_COLUMNS), F.col("updated_at")).alias("r"))
              .select("r.*"))
    return newest.withColumn("drug", normalize_drug(F.col("drug"))).select(*TRIAL_COLUMNS)


def merge_trial_versions(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert registry versions into the current table by ``trial_id``.

    The newest ``updated_at`` wins, so an older version arriving late never
    replaces a newer one, and merging the same export twice changes nothing.
    """
    combined = updates.select(*TRIAL_COLUMNS)
    if current is not None:
        combined = current.select(*TRIAL_COLUMNS).unionByName(combined)
    return current_trials(combined)


def trial_changes(versions: DataFrame) -> DataFrame:
    """What each version of a trial changes in the one before it.

    Columns: ``trial_id, updated_at, changed`` (names in ascending order), ``old_status, new_status``. Versions
    that change nothing but ``updated_at``, or only the case or outer spaces of the drug, give no row.
    """
    compared = sorted(set(TRIAL_COLUMNS) - {"trial_id", "updated_at"})
    rows = versions.select(*TRIAL_COLUMNS).dropDuplicates(["trial_id", "updated_at"]).withColumn(
        "drug", normalize_drug(F.col("drug")))
    before = F.lag(F.struct(*compared)).over(Window.partitionBy("trial_id").orderBy("updated_at"))
    rows = rows.withColumn("before", before).filter(F.col("before").isNotNull())
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in compared]))
    return rows.select("trial_id", "updated_at", changed.alias("changed"), F.col("before.status").alias("old_status"),
                       F.col("status").alias("new_status")).filter(F.size("changed") > 0)


def safety_signals(current: DataFrame) -> DataFrame:
    """Adverse events of each drug and cancer against those expected from other drugs in the same phases.

    Columns: ``drug, cancer_type, n_trials, observed, expected, ratio``. A trial's expected events are its
    enrollment times the events per patient of all trials of other drugs with its cancer and phase; trials
    without such peers, or without both figures, do not count. Sums per drug and phase are enough for this, so
    trials never meet in pairs.
    """
    group = ["cancer_type", "phase"]
    sums = current.filter("adverse_events IS NOT NULL AND enrollment > 0").groupBy("drug", *group).agg(
        F.count("*").alias("n"), F.sum("adverse_events").alias("events"), F.sum("enrollment").alias("patients"))
    others = [(F.sum(c).over(Window.partitionBy(*group)) - F.col(c)).alias(f"other_{c}") for c in ("events", "patients")]
    compared = sums.select("*", *others).filter("other_patients > 0")
    out = compared.groupBy("drug", "cancer_type").agg(
        F.sum("n").alias("n_trials"), F.sum("events").alias("observed"),
        F.sum(F.col("patients") * (F.col("other_events") / F.col("other_patients"))).alias("expected"))
    return out.withColumn("ratio", F.when(F.col("expected") > 0, F.col("observed") / F.col("expected")))


def latest_trials(current: DataFrame, n: int, phase: str | None = None,
                  cancer_type: str | None = None, drug: str | None = None) -> DataFrame:
    """The ``n`` most recently started trials matching the optional filters."""
    if n < 1:
        raise ValueError("n must be at least 1")
    rows = current
    if phase is not None:
        rows = rows.filter(F.col("phase") == phase)
    if cancer_type is not None:
        rows = rows.filter(F.lower(trim_ws(F.col("cancer_type"))) == cancer_type.strip().lower())
    if drug is not None:
        rows = rows.filter(F.lower(trim_ws(F.col("drug"))) == drug.strip().lower())
    order = [F.col("start_date").desc(), F.col("trial_id").asc()]
    top = rows.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "trial_id", "phase", "cancer_type", "drug", "sponsor", "start_date", "enrollment",
        "status")


def efficacy_summary(current: DataFrame, by: Sequence[str] = ("cancer_type", "phase")) -> DataFrame:
    """Enrollment-weighted response rate and median PFS and OS per group.

    Medians are of trial-level values (descriptive, not pooled survival).
    """
    weighted = F.col("orr_pct").isNotNull() & (F.col("enrollment") > 0)
    return current.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_trials"),
        (F.sum(F.when(weighted, F.col("enrollment") * F.col("orr_pct")))
         / F.sum(F.when(weighted, F.col("enrollment")))).alias("orr_pct"),
        F.median("pfs_months").alias("median_pfs_months"),
        F.median("os_months").alias("median_os_months"),
    )


def enrollment_summary(current: DataFrame, by: Sequence[str] = ("phase",)) -> DataFrame:
    """Trials, total enrollment, distinct sponsors and distinct drugs per group."""
    return current.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.sum("enrollment").cast("bigint").alias("total_enrollment"),
        F.count_distinct("sponsor").alias("n_sponsors"),
        F.count_distinct(normalize_drug(F.col("drug"))).alias("n_drugs"),
    )


def adverse_event_summary(current: DataFrame, by: Sequence[str] = ("drug",)) -> DataFrame:
    """Adverse events per enrolled patient, over trials reporting both figures."""
    both = F.col("adverse_events").isNotNull() & F.col("enrollment").isNotNull()
    sums = current.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.sum(F.when(both, F.col("adverse_events"))).cast("bigint").alias("adverse_events"),
        F.sum(F.when(both, F.col("enrollment"))).cast("bigint").alias("enrollment"),
    )
    return sums.withColumn(
        "ae_per_patient",
        F.when(F.col("enrollment") != 0,
               F.col("adverse_events").cast("double") / F.col("enrollment")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named after the raw tables.
# ---------------------------------------------------------------------------

CLEAN_INCIDENCE_SQL = r"""
WITH d AS (
  SELECT DISTINCT country,
         upper(substr(lower(regexp_replace(cancer_type, '^\s+|\s+$', '', 'g')), 1, 1))
           || substr(lower(regexp_replace(cancer_type, '^\s+|\s+$', '', 'g')), 2) AS cancer_type,
         year, sex, age_group, population, cases, deaths, survival_5yr_pct
  FROM incidence
), v AS (
  SELECT * FROM d
  WHERE cases IS NOT NULL AND cases >= 0
    AND NOT coalesce(deaths < 0 OR deaths > cases, false)
    AND population IS NOT NULL AND population > 0
)
SELECT * FROM v
WHERE (country, cancer_type, year, sex, age_group) IN (
  SELECT (country, cancer_type, year, sex, age_group) FROM v
  GROUP BY ALL HAVING count(*) = 1)
"""

LOAD_INCIDENCE_SQL = CLEAN_INCIDENCE_SQL

CANCER_RATES_SQL = f"""
WITH c AS ({CLEAN_INCIDENCE_SQL})
SELECT country, cancer_type, year, sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths,
       sum(population)::BIGINT AS population,
       100000.0 * sum(cases) / sum(population) AS incidence_per_100k,
       100000.0 * sum(deaths) / sum(CASE WHEN deaths IS NOT NULL THEN population END)
         AS mortality_per_100k
FROM c GROUP BY country, cancer_type, year
"""

SURVIVAL_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_INCIDENCE_SQL})
SELECT country, cancer_type, year,
       sum(CASE WHEN survival_5yr_pct IS NOT NULL AND cases > 0 THEN cases * survival_5yr_pct END)
       / sum(CASE WHEN survival_5yr_pct IS NOT NULL AND cases > 0 THEN cases END)
         AS survival_5yr_pct,
       count(CASE WHEN survival_5yr_pct IS NOT NULL AND cases > 0 THEN 1 END) AS n_strata
FROM c GROUP BY country, cancer_type, year
"""

DEMOGRAPHIC_TRENDS_SQL = f"""
WITH c AS ({CLEAN_INCIDENCE_SQL}),
r AS (SELECT country, cancer_type, sex, age_group, year,
             100000.0 * cases / population AS rate FROM c)
SELECT r.*, p.rate AS prev_rate,
       CASE WHEN p.rate <> 0 THEN 100.0 * (r.rate - p.rate) / p.rate END AS change_pct
FROM r LEFT JOIN r p
  ON p.country = r.country AND p.cancer_type = r.cancer_type AND p.sex = r.sex
 AND p.age_group = r.age_group AND p.year = r.year - 1
"""


def top_countries_sql(cancer_type: str, year: int, n: int = 5) -> str:
    """Reference SQL for ``top_countries`` with its parameters filled in."""
    wanted = cancer_type.strip().lower().replace("'", "''")
    return f"""
WITH c AS ({CLEAN_INCIDENCE_SQL}),
g AS (SELECT country, sum(cases)::BIGINT AS cases, sum(population)::BIGINT AS population,
             100000.0 * sum(cases) / sum(population) AS incidence_per_100k
      FROM c WHERE lower(cancer_type) = '{wanted}' AND year = {int(year)} GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY incidence_per_100k DESC, country) AS INTEGER) AS rank, *
FROM g ORDER BY rank LIMIT {int(n)}
"""


def compare_countries_sql(country_a: str, country_b: str) -> str:
    """Reference SQL for ``compare_countries`` with its parameters filled in."""
    a = country_a.replace("'", "''")
    b = country_b.replace("'", "''")
    return f"""
WITH c AS ({CLEAN_INCIDENCE_SQL}),
r AS (SELECT country, cancer_type, year, 100000.0 * sum(cases) / sum(population) AS rate
      FROM c WHERE country IN ('{a}', '{b}') GROUP BY ALL),
k AS (SELECT DISTINCT cancer_type, year FROM r)
SELECT k.cancer_type, k.year, ra.rate AS rate_a, rb.rate AS rate_b,
       CASE WHEN rb.rate <> 0 THEN ra.rate / rb.rate END AS ratio
FROM k LEFT JOIN r ra ON ra.country = '{a}' AND ra.cancer_type = k.cancer_type AND ra.year = k.year
       LEFT JOIN r rb ON rb.country = '{b}' AND rb.cancer_type = k.cancer_type AND rb.year = k.year
"""


CURRENT_TRIALS_SQL = r"""
SELECT trial_id, phase, cancer_type, lower(regexp_replace(drug, '^\s+|\s+$', '', 'g')) AS drug,
       sponsor, start_date, enrollment, orr_pct, pfs_months, os_months, adverse_events, status,
       updated_at
FROM (SELECT DISTINCT * FROM trials)
QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY updated_at DESC) = 1
"""

LOAD_TRIALS_SQL = CURRENT_TRIALS_SQL

EFFICACY_SUMMARY_SQL = f"""
WITH t AS ({CURRENT_TRIALS_SQL})
SELECT cancer_type, phase, count(*) AS n_trials,
       sum(CASE WHEN orr_pct IS NOT NULL AND enrollment > 0 THEN enrollment * orr_pct END)
       / sum(CASE WHEN orr_pct IS NOT NULL AND enrollment > 0 THEN enrollment END) AS orr_pct,
       median(pfs_months) AS median_pfs_months, median(os_months) AS median_os_months
FROM t GROUP BY cancer_type, phase
"""

ENROLLMENT_SUMMARY_SQL = f"""
WITH t AS ({CURRENT_TRIALS_SQL})
SELECT phase, count(*) AS n_trials, sum(enrollment)::BIGINT AS total_enrollment,
       count(DISTINCT sponsor) AS n_sponsors, count(DISTINCT drug) AS n_drugs
FROM t GROUP BY phase
"""

ADVERSE_EVENT_SUMMARY_SQL = f"""
WITH t AS ({CURRENT_TRIALS_SQL})
SELECT drug, count(*) AS n_trials,
       sum(CASE WHEN adverse_events IS NOT NULL AND enrollment IS NOT NULL
                THEN adverse_events END)::BIGINT AS adverse_events,
       sum(CASE WHEN adverse_events IS NOT NULL AND enrollment IS NOT NULL
                THEN enrollment END)::BIGINT AS enrollment,
       CASE WHEN sum(CASE WHEN adverse_events IS NOT NULL AND enrollment IS NOT NULL
                          THEN enrollment END) <> 0
            THEN sum(CASE WHEN adverse_events IS NOT NULL AND enrollment IS NOT NULL
                          THEN adverse_events END)::DOUBLE
                 / sum(CASE WHEN adverse_events IS NOT NULL AND enrollment IS NOT NULL
                            THEN enrollment END) END AS ae_per_patient
FROM t GROUP BY drug
"""


def latest_trials_sql(n: int, phase: str | None = None, cancer_type: str | None = None,
                      drug: str | None = None) -> str:
    """Reference SQL for ``latest_trials`` with its parameters filled in."""
    conds = ["true"]
    if phase is not None:
        conds.append("phase = '" + phase.replace("'", "''") + "'")
    if cancer_type is not None:
        conds.append(r"lower(regexp_replace(cancer_type, '^\s+|\s+$', '', 'g')) = '"
                     + cancer_type.strip().lower().replace("'", "''") + "'")
    if drug is not None:
        conds.append("drug = '" + drug.strip().lower().replace("'", "''") + "'")
    return f"""
WITH t AS ({CURRENT_TRIALS_SQL})
SELECT CAST(row_number() OVER (ORDER BY start_date DESC, trial_id) AS INTEGER) AS rank,
       trial_id, phase, cancer_type, drug, sponsor, start_date, enrollment, status
FROM t WHERE {' AND '.join(conds)} ORDER BY rank LIMIT {int(n)}
"""
