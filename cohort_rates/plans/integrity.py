"""Checks of delivered outcomes against the agency register, the code list and each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_rates.functions.flags import period_start_year, well_formed_period
from cohort_rates.operators.busy_keys import has_busy_key
from cohort_rates.operators.small_side import broadcast_if_small, materialize
from cohort_rates.plans.studies import LEVELS
from cohort_rates.sources.ingest import OUTCOME_SCHEMA
from cohort_rates.sources.storage import new_work_dir
from cohort_rates.sources.tables import read_table
from cohort_rates.spec import OUTCOME_ALL_COLUMNS

RULES = ("period", "date", "district", "school", "parent", "code", "level", "moved", "repeat")
COPIES_AT_A_TIME = 100_000


def _distinct_by_student(outcomes: DataFrame) -> DataFrame:
    """The distinct rows with their `copies`, and whether the student `moved`, after one shuffle.

    All rows of a student and period meet in one task, in one order that serves both.
    """
    student = ["student_key", "school_year"]  # the key tells most rows apart, so sorting compares little else
    together = Window.partitionBy(*student)
    equal = Window.partitionBy(*student, *[c for c in OUTCOME_ALL_COLUMNS if c not in student]).orderBy("student_key")
    all_equal = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = outcomes.repartition(*student).select("*", F.count("*").over(all_equal).alias("copies"), F.row_number().over(equal).alias("copy"))
    moved = F.min("district_key").over(together) < F.max("district_key").over(together)
    return rows.where("copy = 1").select(*OUTCOME_ALL_COLUMNS, "copies", moved.alias("moved"))


def _distinct_by_row(outcomes: DataFrame) -> DataFrame:
    """The same for students with very many rows, which are spread over all tasks."""
    rows = outcomes.groupBy(*OUTCOME_ALL_COLUMNS).agg(F.count("*").alias("copies"))
    moved = outcomes.groupBy(F.col("school_year").alias("moved_year"), F.col("student_key").alias("moved_student"))
    moved = moved.agg(F.min("district_key").alias("least"), F.max("district_key").alias("most"))
    moved = moved.where("least < most").select("moved_year", "moved_student", F.lit(True).alias("moved"))
    same = F.col("school_year").eqNullSafe(F.col("moved_year")) & F.col("student_key").eqNullSafe(F.col("moved_student"))
    return rows.join(moved, same, "left").select(*OUTCOME_ALL_COLUMNS, "copies", "moved")


def broken_rules(outcomes: DataFrame, agencies: DataFrame, codes: DataFrame) -> DataFrame:
    """The distinct rows of `outcomes` with their number of `copies` and the `rules` they break.

    - period: the label is missing or malformed
    - date: the test was taken outside the calendar year in which the period ends
    - district, school: the key is missing or not in the register
    - parent: the register never had the school under the district
    - code: the disability code is missing or not listed
    - level: a proficiency level is not 1 to 4 (a missing one is no fault)
    - moved: the student has rows of several districts in the period
    - repeat: an equal row was delivered as well
    """
    busy = has_busy_key(outcomes, "student_key")
    if busy is None:
        rows = _distinct_by_student(outcomes)
    else:
        rows = _distinct_by_student(outcomes.where(~busy)).unionByName(_distinct_by_row(outcomes.where(busy)))

    register = agencies.where("agency_key is not null").groupBy("agency_key")
    register = broadcast_if_small(materialize(register.agg(F.collect_set("parent_key").alias("parents"))))
    for kind in ("district", "school"):
        known = register.select(F.col("agency_key").alias(f"known_{kind}"), F.col("parents").alias(f"{kind}_parents"))
        rows = rows.join(known, F.col(f"{kind}_key") == F.col(f"known_{kind}"), "left")
    listed = materialize(codes.select(F.col("code").alias("known_code")).where("code is not null").distinct())
    rows = rows.join(broadcast_if_small(listed), F.col("disability_code") == F.col("known_code"), "left")

    well_formed = F.coalesce(well_formed_period("school_year"), F.lit(False))
    under_district = F.coalesce(F.array_contains("school_parents", F.col("district_key")), F.lit(False))
    broken = {
        "period": ~well_formed,
        "date": well_formed & (F.year("test_date") != period_start_year("school_year") + 1),
        "district": F.col("known_district").isNull(),
        "school": F.col("known_school").isNull(),
        "parent": F.col("district_key").isNotNull() & F.col("school_key").isNotNull() & ~under_district,
        "code": F.col("known_code").isNull(),
        "level": reduce(lambda a, b: a | b, [F.coalesce(~F.col(c).between(1, 4), F.lit(False)) for c in LEVELS.values()]),
        "moved": F.col("moved"),
        "repeat": F.col("copies") > 1,
    }
    rules = F.array_compact(F.array(*[F.when(broken[name], F.lit(name)) for name in RULES]))
    return rows.select(*OUTCOME_ALL_COLUMNS, "copies", rules.alias("rules"))


def _each_copy(rows: DataFrame) -> DataFrame:
    """`rows` repeated `copies` times; those of a row with very many are made by several tasks."""
    start = F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_AT_A_TIME))).alias("start")
    parts = rows.select("*", start).hint("rebalance")
    n = F.least(F.col("copies") - F.col("start"), F.lit(COPIES_AT_A_TIME)).cast("int")
    return parts.select("*", F.explode(F.sequence(F.lit(1), n)).alias("copy")).drop("copies", "start", "copy")


def outcomes_integrity_check(spark: SparkSession, tables_dir: str, failures_path: str | None = None) -> DataFrame:
    """Per school year and rule, how many rows were delivered and how many break the rule.

    Every row that breaks a rule is written to `failures_path` as delivered, with all the
    rules it breaks; the folder must not exist yet. The counts are read from there.
    """
    path = failures_path or new_work_dir(spark, "outcome-failures")
    outcomes = read_table(spark, tables_dir, "outcomes").select(*OUTCOME_ALL_COLUMNS)
    checked = broken_rules(outcomes, read_table(spark, tables_dir, "agencies"), read_table(spark, tables_dir, "category_codes"))
    _each_copy(checked.where(F.size("rules") > 0)).write.parquet(path)

    schema = T.StructType([*OUTCOME_SCHEMA.fields, T.StructField("rules", T.ArrayType(T.StringType()))])
    failures = spark.read.schema(schema).parquet(path)
    failed = failures.select(F.col("school_year").alias("failed_year"), F.explode("rules").alias("failed_rule"))
    failed = failed.groupBy("failed_year", "failed_rule").count()
    years = outcomes.groupBy("school_year").agg(F.count("*").alias("rows"))
    every = years.select("*", F.explode(F.array(*map(F.lit, RULES))).alias("rule"))
    same = F.col("school_year").eqNullSafe(F.col("failed_year")) & (F.col("rule") == F.col("failed_rule"))
    return every.join(failed, same, "left").select(
        "school_year", "rule", "rows", F.coalesce("count", F.lit(0)).cast("long").alias("failed")
    )
