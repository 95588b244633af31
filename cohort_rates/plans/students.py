"""Jobs that count students rather than rows: one record each, reclassified ones, and a drill-down cube."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_rates.functions.flags import count_passes, pass_flag, period_start_year, well_formed_period
from cohort_rates.functions.stats import exact_sum, safe_ratio, wilson_lower
from cohort_rates.operators.cohort import category_of, status_kept
from cohort_rates.sources.tables import read_outcomes
from cohort_rates.spec import DEFAULT_Z

LEVELS = {"math": "math_level", "reading": "reading_level"}
# A task sorts the cells of about so many outcome rows, whatever the size of the table.
ROWS_PER_TASK = 500_000


def _latest(filled: Column, *values: str) -> Column:
    """Aggregate: the values of the latest row that fills them; of rows equal in time the greatest."""
    return F.max(F.when(filled, F.struct("test_date", "loaded_at", *values)))


def student_period_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per student and period, out of all sittings, corrections and resent rows.

    Each field comes from the latest test that fills it, then from the latest delivery; a test
    without a date is older than any other. District and school come together. Values are the
    greatest of structs, which Spark combines before the shuffle, so repeated rows of a
    student cost nothing there.
    """
    rows = read_outcomes(spark, tables_dir).where(status_kept() & well_formed_period("school_year"))
    fields = {"disability_code": _latest(F.col("disability_code").isNotNull(), "disability_code")}
    fields |= {level: _latest(F.col(level).between(1, 4), level) for level in LEVELS.values()}
    found = rows.groupBy("school_year", "student_key").agg(
        _latest(F.col("district_key").isNotNull(), "district_key", "school_key").alias("place"),
        *[latest.alias(name) for name, latest in fields.items()],
        F.count("*").alias("rows"),
        F.size(F.collect_set("district_key")).cast("long").alias("districts"),
        F.size(F.collect_set("disability_code")).cast("long").alias("codes"),
    )
    return found.select(
        "school_year",
        "student_key",
        "place.district_key",
        "place.school_key",
        *[F.col(name)[name].alias(name) for name in fields],
        "rows",
        "districts",
        "codes",
    )


def reclassification_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether students pass more often after their disability code changed.

    Students whose code changed since the period before are compared with those who had the
    same code and levels then and kept the code. Pairs of records are summed by what they have
    to share, so no student is matched with another one by one.
    """
    records = student_period_records(spark, tables_dir).select(
        "school_year", "student_key", "disability_code", *LEVELS.values(), period_start_year("school_year").alias("year")
    )
    before = records.select(
        "student_key",
        (F.col("year") + 1).alias("year"),
        F.col("disability_code").alias("from_code"),
        *[F.col(level).alias(f"{m}_before") for m, level in LEVELS.items()],
    )
    pairs = records.join(before, ["student_key", "year"])
    kept = F.col("disability_code").eqNullSafe(F.col("from_code"))
    alike = pairs.groupBy("school_year", "from_code", "math_before", "reading_before").agg(
        F.count_if(~kept).alias("changed"),
        F.count_if(kept).alias("kept"),
        *[
            F.sum(F.when(side, pass_flag(level)).otherwise(0)).alias(f"{m}_{name}")
            for m, level in LEVELS.items()
            for name, side in (("changed", ~kept), ("kept", kept))
        ],
    )
    matched = F.when(F.col("kept") > 0, F.col("changed")).otherwise(0)
    sums = [F.sum("changed").alias("changed"), F.sum(matched).alias("matched")]
    for m in LEVELS:
        sums.append(F.sum(F.when(F.col("kept") > 0, F.col(f"{m}_changed"))).alias(m))
        sums.append(exact_sum(F.col("changed") * safe_ratio(f"{m}_kept", "kept")).alias(f"{m}_alike"))
    found = alike.groupBy("school_year", "from_code").agg(*sums).where("changed > 0")
    columns = ["school_year", "from_code", "changed", "matched"]
    for m in LEVELS:
        rate, rate_kept = safe_ratio(m, "matched"), safe_ratio(f"{m}_alike", "matched")
        columns += [
            F.round(rate, 9).alias(f"{m}_rate"),
            F.round(rate_kept, 9).alias(f"{m}_rate_kept"),
            F.round(rate - rate_kept, 9).alias(f"{m}_effect"),
        ]
    return found.select(*columns)


def _one_cell(*within: str) -> Column:
    """True on one cell of each student in a period and in each value of `within`."""
    rest = [c for c in ("district_key", "school_key", "category") if c not in within]
    each = Window.partitionBy("school_year", "student_key", *within).orderBy(*rest)
    return F.col("student_key").isNotNull() & (F.row_number().over(each) == 1)


def _student_cells(outcomes: DataFrame) -> DataFrame:
    """Rows and passes by period, place, category and student, with marks for counting students.

    A mark is true on one cell of each student in a group, so that its sum counts students.
    """
    tasks = max(outcomes.sparkSession.sparkContext.defaultParallelism, outcomes.count() // ROWS_PER_TASK)
    rows = outcomes.where(status_kept() & F.col("school_year").isNotNull()).withColumn("category", category_of(other="NONE"))
    cells = rows.groupBy("school_year", "district_key", "school_key", "category", "student_key").agg(
        F.count("*").alias("rows"), *[count_passes(level).alias(m) for m, level in LEVELS.items()]
    )
    cells = cells.repartition(tasks, "school_year", "student_key")
    marks = {  # the first three need the cells in one order, the others in a second one
        "in_state": [],
        "in_district": ["district_key"],
        "in_school": ["district_key", "school_key"],
        "in_state_category": ["category"],
        "in_district_category": ["category", "district_key"],
    }
    for name, within in marks.items():
        cells = cells.withColumn(name, _one_cell(*within))
    return cells.withColumn("in_school_category", F.col("student_key").isNotNull())


def outcomes_cube(spark: SparkSession, tables_dir: str, z: float = DEFAULT_Z) -> DataFrame:
    """Rows, students and pass rates of every period by state, district and school, and by category.

    Each level has a row per category and one for ALL. A null key in the data is a place of its
    own; `level` tells it from a total. Rows are first summed for each student and place. Students
    are then counted by summing marks, which Spark combines before the shuffle, so no task keeps
    the students of a group in memory.
    """
    copies = []
    for depth, level in enumerate(["state", "district", "school"]):
        place = [F.col(c) if i < depth else F.lit(None).cast("long") for i, c in enumerate(["district_key", "school_key"])]
        for category, mark in ((F.lit("ALL"), f"in_{level}"), (F.col("category"), f"in_{level}_category")):
            values = zip((F.lit(level), *place, category, F.col(mark)), ("level", "district_key", "school_key", "category", "counted"))
            copies.append(F.struct(*[value.alias(name) for value, name in values]))
    cells = _student_cells(read_outcomes(spark, tables_dir))
    key = ["level", "school_year", "district_key", "school_key", "category"]
    totals = cells.select("school_year", "rows", *LEVELS, F.inline(F.array(*copies))).groupBy(*key).agg(
        F.sum("rows").alias("rows"), F.count_if("counted").alias("students"), *[F.sum(m).alias(m) for m in LEVELS]
    )
    rates = []
    for m in LEVELS:
        rate = safe_ratio(m, "rows")
        rates += [rate.alias(f"{m}_rate"), wilson_lower(rate, F.col("rows"), z).alias(f"{m}_lower")]
    return totals.select(*key, "rows", "students", *rates)
