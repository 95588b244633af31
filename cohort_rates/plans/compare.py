"""Report views that line rows up against the register or against another period.

* `named_school_report`, `school_gap_scores`: per-school measures or gap scores with
  each school's current name and the district it belongs to, taken from the agency
  register, so school rows can be read without a second lookup.
* `compare_periods`: one row per report district with the measures of two periods side
  by side and their change; both periods come from one scan of the outcomes, with the
  period as one more grouping key, and are folded into columns by a conditional
  aggregation over the (small) per-district measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_rates.operators.agencies import current_agencies
from cohort_rates.operators.cohort import select_cohort
from cohort_rates.operators.directory import directory, name_groups
from cohort_rates.operators.standardize import expected_gap_scores
from cohort_rates.plans.report import group_measures, school_report
from cohort_rates.sources.tables import require_columns
from cohort_rates.spec import DEFAULT_Z, DISTRICT_SPEC, OUTCOME_COLUMNS, ReportSpec

# Measures of a report row that the period comparison puts side by side, in order.
COMPARED_MEASURES = (
    "total",
    "math_count",
    "reading_count",
    "math_rate",
    "reading_rate",
    "math_expected",
    "reading_expected",
    "math_lower",
    "reading_lower",
)


def name_schools(measures: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per-school rows with the school's current name, parent district and its name.

    `measures` has a school_key column. Names come from the current version of each
    agency (latest updated_at), so a renamed school still gives one row; a key that is
    not a school in the register keeps its row with null names. Sorted by school key.
    """
    require_columns(agencies, ("agency_key", "agency_name", "agency_type", "parent_key", "updated_at"), "agencies")
    register = current_agencies(agencies)
    schools = register.where(F.col("agency_type") == F.lit("school")).select(
        F.col("agency_key").alias("school_key"),
        F.col("agency_name").alias("school_name"),
        F.col("parent_key").alias("district_key"),
    )
    districts = register.select(
        F.col("agency_key").alias("_district_key"), F.col("agency_name").alias("district_name")
    )
    named = measures.join(schools, on="school_key", how="left").join(
        districts, F.col("district_key") == F.col("_district_key"), "left"
    )
    metric_cols = [c for c in measures.columns if c != "school_key"]
    return named.select("school_key", "school_name", "district_key", "district_name", *metric_cols).orderBy(
        "school_key"
    )


def named_school_report(outcomes: DataFrame, agencies: DataFrame, period: str, z: float = DEFAULT_Z) -> DataFrame:
    """School measures of one period with the school's name and parent district.

    One row per non-null school with cohort rows, named as in `name_schools`.
    """
    return name_schools(school_report(outcomes, period, z=z), agencies)


def school_gap_scores(outcomes: DataFrame, agencies: DataFrame, period: str) -> DataFrame:
    """Per named school: passes against those expected from its code mix, as z-scores.

    Code rates come from the whole cohort of the period (rows without a school count
    in them); one row per non-null school, named as in `name_schools`.
    """
    spec = DISTRICT_SPEC.with_group("school_key")
    cohort = select_cohort(outcomes, period, spec, columns=(spec.group_col, spec.stratum_col, *spec.level_cols))
    scores = expected_gap_scores(cohort, spec, drop_null_group=True)
    return name_schools(scores, agencies)


def compare_periods(
    outcomes: DataFrame,
    agencies: DataFrame,
    facts: DataFrame,
    from_period: str,
    to_period: str,
    spec: ReportSpec = DISTRICT_SPEC,
    z: float = DEFAULT_Z,
) -> DataFrame:
    """Report measures of two periods per district, side by side, with the change.

    One row per directory row whose district has cohort rows in either period (a
    repeated agency key repeats the row, as in the report). For each compared measure
    M: M_from, M_to and M_change = M_to - M_from, null where the district has no
    cohort rows in one of the periods. Stratum rates for the expected rates are taken
    within each period's own cohort. Sorted by district key.
    """
    require_columns(outcomes, OUTCOME_COLUMNS + (spec.status_col,), "outcomes")
    if from_period == to_period:
        raise ValueError("from_period and to_period must differ")
    p = spec.period_col
    base = outcomes.where(F.col(p).isin(from_period, to_period))
    cohort = select_cohort(base, None, spec, columns=(p, spec.group_col, spec.stratum_col, *spec.level_cols))
    per_period = group_measures(cohort, spec, by=(p,), z=z, breakdown=False)

    def side(label: str, col: str):
        return F.max(F.when(F.col(p) == F.lit(label), F.col(col)))

    aggs = []
    for m in COMPARED_MEASURES:
        aggs += [side(from_period, m).alias(f"{m}_from"), side(to_period, m).alias(f"{m}_to")]
    folded = per_period.groupBy(spec.group_col).agg(*aggs)
    cols = [F.lit(from_period).alias("from_period"), F.lit(to_period).alias("to_period")]
    for m in COMPARED_MEASURES:
        cols += [f"{m}_from", f"{m}_to", (F.col(f"{m}_to") - F.col(f"{m}_from")).alias(f"{m}_change")]
    compared = folded.select(spec.group_col, *cols)
    named = name_groups(directory(agencies, facts), compared, key=spec.group_col)
    return named.select(spec.group_col, "agency_name", *compared.columns[1:]).orderBy(
        F.col(spec.group_col).asc_nulls_first()
    )
