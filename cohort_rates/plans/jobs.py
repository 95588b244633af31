"""Runnable jobs: each reads the input tables from a folder and returns one result.

Every job takes `(spark, tables_dir)` plus keyword parameters with defaults, reads
`outcomes`, `agencies` and `facts` (one Parquet table each) lazily from `tables_dir`
and returns a lazy DataFrame; nothing is collected. Parameters such as the period are
bound as values, never pasted into query text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_rates.operators import agencies as agency_ops
from cohort_rates.operators import breakdown, cohort, directory, profiles, rates, standardize
from cohort_rates.plans import compare, derived, history, report
from cohort_rates.sources.tables import (
    agency_scan as _agency_scan,
    outcomes_scan as _outcomes_scan,
    read_agencies,
    read_facts,
    read_outcomes,
    read_table,
)
from cohort_rates.sources.storage import new_work_dir
from cohort_rates.spec import DEFAULT_PERIOD, DEFAULT_Z, DISTRICT_SPEC, OUTCOME_COLUMNS

# Base period of `expected_rates_base_period` when none is named: the first school year.
DEFAULT_BASE_PERIOD = "2008-09"

# Earlier period of `district_report_compare_years` when none is named: the year
# before the default period.
DEFAULT_FROM_PERIOD = "2011-12"

# Code of `category_filter` when none is named.
DEFAULT_CODE = "CD"


def _cohort(spark: SparkSession, tables_dir: str, period: str, columns=OUTCOME_COLUMNS) -> DataFrame:
    return cohort.select_cohort(read_outcomes(spark, tables_dir), period, DISTRICT_SPEC, columns)


def _report(spark: SparkSession, tables_dir: str, period: str, z: float = DEFAULT_Z, view: bool = False) -> report.Report:
    """The report of one period; `view` for callers that read only some of its columns
    (the cells are then materialized so the outcomes are still read once)."""
    return report.build_report(
        read_outcomes(spark, tables_dir),
        read_agencies(spark, tables_dir),
        read_facts(spark, tables_dir),
        period,
        z=z,
        materialize_cells=view,
    )


# ---- scans and row filters ------------------------------------------------------------


def outcomes_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven report columns of every outcome row."""
    return _outcomes_scan(read_outcomes(spark, tables_dir))


def agency_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and name of every agency row."""
    return _agency_scan(read_agencies(spark, tables_dir))


def period_filter(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """All columns of the outcome rows of one period."""
    return cohort.period_filter(read_outcomes(spark, tables_dir), period)


def status_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All columns of outcome rows not marked excluded."""
    return cohort.status_exclusion(read_outcomes(spark, tables_dir))


def cohort_flags(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The cohort with a unit weight and 0/1 pass flags."""
    return cohort.cohort_flags(read_outcomes(spark, tables_dir), period)


def category_filter(
    spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD, code: str = DEFAULT_CODE
) -> DataFrame:
    """Cohort rows of one exact disability code."""
    return cohort.category_filter(_cohort(spark, tables_dir, period), code)


def category_set_filter(
    spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD, codes: Sequence[str] | None = None
) -> DataFrame:
    """Cohort rows whose code is in a set (the pooled MISC codes by default)."""
    return cohort.category_set_filter(_cohort(spark, tables_dir, period), codes)


# ---- stratum (disability code) level --------------------------------------------------


def stratum_counts(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Cohort rows per exact disability code."""
    return standardize.stratum_counts(_cohort(spark, tables_dir, period, ("disability_code",)))


def stratum_grand_total(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Each code with the size of the whole cohort."""
    return standardize.stratum_grand_total(_cohort(spark, tables_dir, period, ("disability_code",)))


def stratum_rates(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Cohort-wide rows and pass rates per code."""
    return standardize.stratum_rates(_cohort(spark, tables_dir, period))


def stratum_rates_all_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and pass rates per (period, code) for every non-null period."""
    outcomes = read_outcomes(spark, tables_dir).where(F.col("school_year").isNotNull())
    cohort_rows = cohort.select_cohort(outcomes, None)
    return standardize.stratum_rates(cohort_rows, by=("school_year",))


def cohort_with_stratum_rates(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Each cohort row with the cohort-wide pass rates of its code."""
    return standardize.cohort_with_stratum_rates(_cohort(spark, tables_dir, period))


# ---- district level -------------------------------------------------------------------


def district_totals(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Cohort rows per district."""
    return rates.group_totals(_cohort(spark, tables_dir, period, ("district_key",)))


def district_pass_counts(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Passing rows per district and measure."""
    return rates.group_pass_counts(_cohort(spark, tables_dir, period))


def district_rates(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Pass rates per district over all cohort rows."""
    return rates.group_rates(_cohort(spark, tables_dir, period))


def district_stratum_cells(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Rows and passes per (district, code): the cells every report measure follows from."""
    return rates.stratum_cells(_cohort(spark, tables_dir, period))


def expected_rates(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Indirectly standardised (expected) pass rates per district."""
    return standardize.expected_rates(_cohort(spark, tables_dir, period))


def expected_rates_base_period(
    spark: SparkSession,
    tables_dir: str,
    period: str = DEFAULT_PERIOD,
    base_period: str = DEFAULT_BASE_PERIOD,
) -> DataFrame:
    """Expected rates of `period` districts from the code pass rates of `base_period`."""
    both = read_outcomes(spark, tables_dir).where(F.col("school_year").isin(period, base_period))
    return standardize.expected_rates_from_base(cohort.select_cohort(both, None), period, base_period)


def district_student_counts(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Rows, distinct students and their difference per district."""
    return rates.group_student_counts(_cohort(spark, tables_dir, period, ("district_key", "student_key")))


def strict_null_rates(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """District rates under the skip-null and strict null policies."""
    return rates.null_policy_rates(_cohort(spark, tables_dir, period))


def rates_tested_only(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """District rates over rows with a level only."""
    return rates.rates_tested_only(_cohort(spark, tables_dir, period))


def wilson_lower_bounds(
    spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD, z: float = DEFAULT_Z
) -> DataFrame:
    """Rates and Wilson lower bounds per district (null district included)."""
    from cohort_rates.functions.stats import wilson_lower

    r = rates.group_counts_and_rates(_cohort(spark, tables_dir, period))
    return r.select(
        "district_key",
        "total",
        "math_rate",
        "reading_rate",
        wilson_lower("math_rate", "total", z).alias("math_lower"),
        wilson_lower("reading_rate", "total", z).alias("reading_lower"),
    )


# ---- categories -----------------------------------------------------------------------


def category_counts(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Rows per (district, category), long form."""
    return breakdown.category_counts(_cohort(spark, tables_dir, period))


def category_pass_counts(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Passing rows per (district, category), long form."""
    return breakdown.category_pass_counts(_cohort(spark, tables_dir, period))


def category_breakdown(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Wide zero-filled category cross-tab per district."""
    return breakdown.category_breakdown(_cohort(spark, tables_dir, period))


def district_category_rates(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Rows and pass rates per (district, category), long form."""
    return breakdown.category_rates(_cohort(spark, tables_dir, period))


def district_category_gaps(
    spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD, z: float = DEFAULT_Z
) -> DataFrame:
    """Per report district and category: pass rates against the category's rates over
    the whole cohort, with the gaps and Wilson lower bounds."""
    gaps = breakdown.category_gaps(
        _cohort(spark, tables_dir, period, ("district_key", "disability_code", "math_level", "reading_level")), z=z
    )
    named = directory.name_groups(
        directory.directory(read_agencies(spark, tables_dir), read_facts(spark, tables_dir)), gaps
    )
    return named.select("district_key", "agency_name", *gaps.columns[1:]).orderBy(
        F.col("district_key").asc_nulls_first(), "category"
    )


def category_statewide_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and pass rates per (period, category) over the whole cohort; NONE for the rest."""
    outcomes = read_outcomes(spark, tables_dir).where(F.col("school_year").isNotNull())
    return breakdown.category_rates(cohort.select_cohort(outcomes, None), keys=("school_year",), other="NONE")


# ---- directory ------------------------------------------------------------------------


def fact_district_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null district keys of the fact table."""
    return directory.distinct_keys(read_facts(spark, tables_dir))


def district_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agencies that count as districts, sorted by key."""
    return directory.district_directory(read_agencies(spark, tables_dir), read_facts(spark, tables_dir))


def named_district_totals(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Directory rows with their district's cohort total; unmatched districts drop out."""
    totals = rates.group_totals(_cohort(spark, tables_dir, period, ("district_key",)))
    dir_df = directory.directory(read_agencies(spark, tables_dir), read_facts(spark, tables_dir))
    return directory.name_groups(dir_df, totals).select("district_key", "agency_name", "total")


def unmatched_districts(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Cohort districts missing from the directory, directory districts without rows,
    and the null district."""
    totals = rates.group_totals(_cohort(spark, tables_dir, period, ("district_key",)))
    dir_df = directory.directory(read_agencies(spark, tables_dir), read_facts(spark, tables_dir))
    return directory.unmatched_districts(totals, dir_df)


# ---- the report and views of it -------------------------------------------------------


def district_report(
    spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD, z: float = DEFAULT_Z
) -> DataFrame:
    """The 35-column district report of one period, sorted by district key."""
    return _report(spark, tables_dir, period, z).report


def district_report_all_periods(
    spark: SparkSession, tables_dir: str, z: float = DEFAULT_Z, out_path: str | None = None
) -> DataFrame:
    """The district report of every non-null period in one job, school_year first.

    With `out_path`, the result is written there as one table partitioned by period
    and read back from it.
    """
    reports = report.build_report_all_periods(
        read_outcomes(spark, tables_dir), read_agencies(spark, tables_dir), read_facts(spark, tables_dir), z=z
    )
    if out_path is None:
        return reports
    history.write_by_period(reports, out_path, replace_periods_only=False)
    return history.read_by_period(spark, out_path, reports.schema)


def write_district_report(
    spark: SparkSession, tables_dir: str, out_dir: str, period: str = DEFAULT_PERIOD, z: float = DEFAULT_Z
) -> DataFrame:
    """Write the report of one period and the directory beside it under `out_dir`;
    return the written report, sorted by district key."""
    result = _report(spark, tables_dir, period, z)
    history.write_report(result, out_dir)
    written = spark.read.schema(result.report.schema).parquet(f"{out_dir}/report")
    return written.orderBy(F.col("district_key").asc_nulls_first())


def report_history_merge(
    spark: SparkSession,
    tables_dir: str,
    history_path: str | None = None,
    periods: Sequence[str] | None = None,
    z: float = DEFAULT_Z,
) -> DataFrame:
    """Merge the reports of `periods` (every period when None) into a history table
    by period, replacing those periods' rows; return the stored history."""
    path = history_path or new_work_dir(spark, "report-history")
    return history.merge_report_history(
        read_outcomes(spark, tables_dir),
        read_agencies(spark, tables_dir),
        read_facts(spark, tables_dir),
        path,
        periods=periods,
        z=z,
    )


def report_resume_after_stop(
    spark: SparkSession, tables_dir: str, out_path: str | None = None, z: float = DEFAULT_Z
) -> DataFrame:
    """Write every period's report to `out_path`, skipping periods a previous run
    completed; return the completed reports."""
    path = out_path or new_work_dir(spark, "period-reports")
    return history.build_reports_resumably(
        read_outcomes(spark, tables_dir), read_agencies(spark, tables_dir), read_facts(spark, tables_dir), path, z=z
    )


def school_report(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD, z: float = DEFAULT_Z) -> DataFrame:
    """Report measures per school."""
    return report.school_report(read_outcomes(spark, tables_dir), period, z=z)


def school_directory_report(
    spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD, z: float = DEFAULT_Z
) -> DataFrame:
    """Report measures per school with the school's current name and parent district."""
    return compare.named_school_report(read_outcomes(spark, tables_dir), read_table(spark, tables_dir, "agencies"), period, z)


def school_gap_scores(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Per named school: passes against those expected from its code mix, as z-scores."""
    return compare.school_gap_scores(read_outcomes(spark, tables_dir), read_table(spark, tables_dir, "agencies"), period)


def district_report_compare_years(
    spark: SparkSession,
    tables_dir: str,
    from_period: str = DEFAULT_FROM_PERIOD,
    to_period: str = DEFAULT_PERIOD,
    z: float = DEFAULT_Z,
) -> DataFrame:
    """Report measures of two periods per district, side by side, with their change."""
    return compare.compare_periods(
        read_outcomes(spark, tables_dir),
        read_agencies(spark, tables_dir),
        read_facts(spark, tables_dir),
        from_period,
        to_period,
        z=z,
    )


def statewide_summary(spark: SparkSession, tables_dir: str, z: float = DEFAULT_Z) -> DataFrame:
    """One line per period over all districts together."""
    return report.statewide_summary(read_outcomes(spark, tables_dir), z=z)


def cutoff_flags(
    spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD, cutoff: float = 0.01
) -> DataFrame:
    """Report districts with whether their math rate is strictly above the cutoff."""
    return derived.cutoff_flags(_report(spark, tables_dir, period, view=True).report, "math_rate", cutoff)


def rate_histogram(
    spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD, bins: int = 10, measure: str = "math"
) -> DataFrame:
    """Report districts per equal bin of a pass rate."""
    return derived.share_histogram(_report(spark, tables_dir, period, view=True).report, f"{measure}_count", "total", bins)


def category_share_histogram(
    spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD, category: str = "SL", bins: int = 10
) -> DataFrame:
    """Report districts per equal bin of one category's share of enrolment."""
    return derived.share_histogram(
        _report(spark, tables_dir, period, view=True).report, f"{category.lower()}_total", "total", bins
    )


def top_districts_by_lower_bound(
    spark: SparkSession,
    tables_dir: str,
    period: str = DEFAULT_PERIOD,
    k: int = 10,
    measure: str = "math",
    z: float = DEFAULT_Z,
) -> DataFrame:
    """The k report districts with the highest Wilson lower bound."""
    return derived.top_by_lower_bound(_report(spark, tables_dir, period, z, view=True).report, k, measure)


def approx_district_rate_quantiles(
    spark: SparkSession,
    tables_dir: str,
    period: str = DEFAULT_PERIOD,
    probabilities: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9),
) -> DataFrame:
    """Approximate quantiles of report districts' pass rates."""
    return derived.rate_quantiles(_report(spark, tables_dir, period, view=True).report, probabilities)


def observed_to_expected_ratio(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Observed over expected pass rate per report district."""
    return derived.observed_to_expected(_report(spark, tables_dir, period, view=True).report)


def expected_gap_scores(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Per report district: passes against those expected from its code mix, as a z-score."""
    scores = standardize.expected_gap_scores(
        _cohort(spark, tables_dir, period, ("district_key", "disability_code", "math_level", "reading_level"))
    )
    named = directory.name_groups(
        directory.directory(read_agencies(spark, tables_dir), read_facts(spark, tables_dir)), scores
    )
    return named.select("district_key", "agency_name", *scores.columns[1:]).orderBy(
        F.col("district_key").asc_nulls_first()
    )


# ---- profiles of the raw tables -------------------------------------------------------


def available_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored period labels with row and cohort counts."""
    return profiles.available_periods(read_outcomes(spark, tables_dir))


def disability_code_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (period, raw code) with the code's report category."""
    return profiles.disability_code_profile(read_outcomes(spark, tables_dir))


def level_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (period, measure, level value)."""
    return profiles.level_value_profile(read_outcomes(spark, tables_dir))


def repeated_outcome_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome rows delivered more than once, with their copies."""
    return profiles.repeated_outcome_rows(read_table(spark, tables_dir, "outcomes"))


def late_arrivals(spark: SparkSession, tables_dir: str, lag_days: int = 180) -> DataFrame:
    """Rows loaded long after the test, per (period, district)."""
    return profiles.late_arrivals(read_table(spark, tables_dir, "outcomes"), lag_days)


def district_rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in each district's pass rates from one calendar period to the next."""
    return profiles.district_rate_trend(read_outcomes(spark, tables_dir))


def pass_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same students' pass status in consecutive periods, per period pair and measure."""
    return profiles.pass_transitions(read_outcomes(spark, tables_dir))


# ---- the agency register --------------------------------------------------------------


def agency_current_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current agency register folded from all agency versions."""
    return agency_ops.upsert_agencies(None, read_table(spark, tables_dir, "agencies"))


def agency_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later versions of agencies with several versions, with the name before."""
    return agency_ops.agency_name_changes(read_table(spark, tables_dir, "agencies"))


# ---- estimates ------------------------------------------------------------------------


def approx_distinct_students(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Rows and an estimate of distinct students per district (exact for small ones)."""
    from cohort_rates.operators.estimates import approx_distinct_students as estimate

    return estimate(_cohort(spark, tables_dir, period, ("district_key", "student_key")))


def sampled_district_rates(
    spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """District pass rates estimated from a random sample of cohort rows."""
    from cohort_rates.operators.estimates import sampled_group_rates

    return sampled_group_rates(_cohort(spark, tables_dir, period), fraction=fraction, seed=seed)


def bootstrap_rate_intervals(
    spark: SparkSession,
    tables_dir: str,
    period: str = DEFAULT_PERIOD,
    replicates: int = 1000,
    confidence: float = 0.95,
) -> DataFrame:
    """Bootstrap percentile intervals of each district's pass rates."""
    from cohort_rates.operators.estimates import bootstrap_rate_intervals as intervals

    return intervals(_cohort(spark, tables_dir, period), replicates=replicates, confidence=confidence)


def district_rate_shrinkage(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """District pass rates shrunk toward the pooled rate with a fitted Beta prior."""
    from cohort_rates.operators.estimates import shrunk_group_rates

    return shrunk_group_rates(_cohort(spark, tables_dir, period))


# ---- loading ----------------------------------------------------------------------------


def outcomes_file_ingest(
    spark: SparkSession,
    tables_dir: str,
    target_path: str | None = None,
    quarantine_path: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load the outcome files into a table partitioned by period; rows with a null or
    malformed period go to a quarantine table. Loading the same files, or the same
    `load_id`, again replaces their rows. Returns the accepted rows of all loads."""
    from cohort_rates.sources.ingest import ingest_outcomes
    from cohort_rates.sources.tables import table_path

    work = None if target_path and quarantine_path else new_work_dir(spark, "outcomes-ingest")
    target = target_path or f"{work}/outcomes"
    quarantine = quarantine_path or f"{work}/quarantine"
    return ingest_outcomes(spark, table_path(tables_dir, "outcomes"), target, quarantine, load_id=load_id).accepted


def expected_rates_model(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Expected district rates from logistic models of passing on code, test month and
    late loading."""
    from cohort_rates.operators.model import model_expected_rates

    columns = ("district_key", "disability_code", "math_level", "reading_level", "test_date", "loaded_at")
    return model_expected_rates(_cohort(spark, tables_dir, period, columns))


def flags_keep_null(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The cohort with pass flags that stay null where the level is missing."""
    return cohort.with_flags(_cohort(spark, tables_dir, period), keep_null=True)


# ---- steps of the report as queries of their own -----------------------------------------


def named_district_measures(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Directory rows with their district's totals, pass counts, rates and expected rates
    (the report's first nine columns), lined up in one join."""
    measures = report.group_measures(_cohort(spark, tables_dir, period), breakdown=False)
    dir_df = directory.directory(read_agencies(spark, tables_dir), read_facts(spark, tables_dir))
    return directory.name_groups(dir_df, measures).select(
        "district_key",
        "agency_name",
        "total",
        "math_count",
        "reading_count",
        "math_rate",
        "reading_rate",
        "math_expected",
        "reading_expected",
    )


def named_category_breakdown(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Named report districts with the 24 category columns, zero-filled, so a district without rows in a category shows 0."""
    measures = report.group_measures(_cohort(spark, tables_dir, period))
    dir_df = directory.directory(read_agencies(spark, tables_dir), read_facts(spark, tables_dir))
    named = directory.name_groups(dir_df, measures)
    return directory.fill_zero(named.select("district_key", "agency_name", "total", *breakdown.breakdown_columns()))
