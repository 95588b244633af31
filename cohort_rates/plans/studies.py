"""Studies beside the report: what moved the rates, what was restated, what may be published."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_rates.functions.flags import count_passes, period_start_year, well_formed_period
from cohort_rates.functions.stats import exact_sum, safe_ratio
from cohort_rates.operators.cohort import category_of, select_cohort, status_kept
from cohort_rates.operators.directory import directory
from cohort_rates.operators.small_side import broadcast_if_small, materialize
from cohort_rates.sources.ingest import OUTCOME_SCHEMA, period_label_problem
from cohort_rates.sources.storage import new_work_dir
from cohort_rates.sources.tables import read_agencies, read_facts, read_outcomes, read_table
from cohort_rates.spec import DEFAULT_PERIOD, DISTRICT_SPEC, OUTCOME_ALL_COLUMNS

LEVELS = {"math": "math_level", "reading": "reading_level"}
PUBLICATION = datetime(2013, 10, 1)
BLANKS = " \t\r\n"


def _yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort rows of all well-formed periods, with the first year of each."""
    rows = read_outcomes(spark, tables_dir).where(status_kept() & well_formed_period("school_year"))
    return rows.withColumn("year", period_start_year("school_year"))


def _label(year: str) -> Column:
    return F.format_string("%04d-%02d", year, F.pmod(F.col(year) + 1, F.lit(100)))


def _report_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keys of districts that can have a report row, each once."""
    listed = directory(read_agencies(spark, tables_dir), read_facts(spark, tables_dir))
    return listed.select("district_key").where("district_key is not null").distinct()


def code_reclassifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students by the disability codes they had in one period and in the next.

    A student with several codes in a period counts once in every pair they form.
    """
    codes = _yearly(spark, tables_dir).select("student_key", "year", F.col("disability_code").alias("to_code")).distinct()
    before = codes.select("student_key", (F.col("year") + 1).alias("year"), F.col("to_code").alias("from_code"))
    pairs = codes.join(before, ["student_key", "year"]).groupBy("year", "from_code", "to_code")
    return pairs.agg(F.count("*").alias("students")).select(_label("year").alias("school_year"), "from_code", "to_code", "students")


def enrolment_cap_check(
    spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD, cap: str = "0.01"
) -> DataFrame:
    """Passes of each district against the share `cap` of its enrolment, and those above it.

    A school reported more than once counts with its greatest enrolment. The comparison is
    made in decimals, so a share equal to the cap is not above it.
    """
    passes = [count_passes(level).alias(f"{m}_count") for m, level in LEVELS.items()]
    cohort = select_cohort(read_outcomes(spark, tables_dir), period).groupBy("district_key").agg(*passes)
    facts = read_table(spark, tables_dir, "facts").where(F.col("school_year") == period)
    schools = facts.groupBy("district_key", "school_key").agg(F.max("enrolled_count").alias("n"))
    enrolled = schools.groupBy("district_key").agg(F.sum("n").cast("long").alias("enrolled"))
    both = cohort.where("district_key is not null").join(enrolled.where("district_key is not null"), "district_key", "full_outer")
    allowed = F.floor(F.col("enrolled").cast("decimal(20,0)") * F.lit(Decimal(str(cap)))).cast("long")
    columns = ["district_key", "enrolled"]
    for m in LEVELS:
        count, known = F.coalesce(f"{m}_count", F.lit(0)), F.col("enrolled") > 0
        columns += [
            count.cast("long").alias(f"{m}_count"),
            F.when(known, count / F.col("enrolled")).alias(f"{m}_share"),
            F.when(known, count > allowed).alias(f"{m}_over"),
            F.when(known, F.greatest(count - allowed, F.lit(0))).cast("long").alias(f"{m}_excess"),
        ]
    return both.select(*columns)


def rate_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each district's yearly change in pass rate, split into the parts of mix and performance.

    Both parts are sums over codes of terms divided by the district's rows of either year,
    so one aggregation of the (district, year, code) cells gives them.
    """
    passes = [count_passes(level).alias(m) for m, level in LEVELS.items()]
    cells = _yearly(spark, tables_dir).where("district_key is not null")
    cells = cells.groupBy("district_key", "year", "disability_code").agg(F.count("*").alias("n"), *passes)
    role = F.explode(F.array(F.lit(0), F.lit(1))).alias("back")
    placed = cells.select("*", role).withColumn("year", F.col("year") + F.col("back"))
    sides = [
        F.sum(F.when(F.col("back") == back, F.col(c)).otherwise(0)).alias(f"{c}{1 - back}")
        for back in (0, 1)
        for c in ("n", *LEVELS)
    ]
    codes, sums = placed.groupBy("district_key", "year", "disability_code").agg(*sides), [F.sum("n0").alias("n0"), F.sum("n1").alias("n1")]
    for m in LEVELS:
        r0 = F.when(F.col("n0") > 0, F.col(f"{m}0") / F.col("n0")).otherwise(F.col(f"{m}1") / F.col("n1"))
        r1 = F.when(F.col("n1") > 0, F.col(f"{m}1") / F.col("n1")).otherwise(F.col(f"{m}0") / F.col("n0"))
        for side in ("0", "1"):
            sums += [
                F.sum(f"{m}{side}").alias(f"{m}{side}"),
                exact_sum(F.col(f"n{side}") * (r1 + r0) / 2).alias(f"{m}_mix{side}"),
                exact_sum(F.col(f"n{side}") * (r1 - r0) / 2).alias(f"{m}_performance{side}"),
            ]
    totals = codes.groupBy("district_key", "year").agg(*sums).where("n0 > 0 AND n1 > 0")
    columns = ["district_key", _label("year").alias("school_year")]
    for m in LEVELS:
        per_row = {s: {p: F.col(f"{m}{p}{s}").cast("double") / F.col(f"n{s}") for p in ("", "_mix", "_performance")} for s in "01"}
        columns += [
            F.round(per_row["1"][""] - per_row["0"][""], 9).alias(f"{m}_change"),
            F.round(per_row["1"]["_mix"] - per_row["0"]["_mix"], 9).alias(f"{m}_mix"),
            F.round(per_row["1"]["_performance"] + per_row["0"]["_performance"], 9).alias(f"{m}_performance"),
        ]
    return totals.select(*columns)


def report_restatement(
    spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD, published: datetime = PUBLICATION
) -> DataFrame:
    """Each report district's figures from the rows loaded before `published`, and from all."""
    columns = ("district_key", "disability_code", *LEVELS.values(), "loaded_at")
    cohort = select_cohort(read_outcomes(spark, tables_dir), period, columns=columns)
    early = F.col("loaded_at") < F.lit(published.isoformat(" ")).cast("timestamp_ntz")
    sums = []
    for version, counted in (("then", early), ("now", F.lit(True))):
        sums.append(F.count(F.when(counted, 1)).alias(f"total_{version}"))
        sums += [F.count(F.when(counted & F.col(c).isin(3, 4), 1)).alias(f"{m}_{version}") for m, c in LEVELS.items()]
    cells = materialize(cohort.groupBy("district_key", "disability_code").agg(*sums))
    names = [c for c in cells.columns if c not in ("district_key", "disability_code")]
    codes = cells.groupBy("disability_code").agg(*[F.sum(c).alias(f"all_{c}") for c in names])
    codes = codes.withColumnRenamed("disability_code", "code")
    rated = cells.join(codes, cells["disability_code"].eqNullSafe(codes["code"]))
    expected = [
        exact_sum(F.col(f"total_{v}") * safe_ratio(f"all_{m}_{v}", f"all_total_{v}")).alias(f"{m}_expected_{v}")
        for m in LEVELS
        for v in ("then", "now")
    ]
    found = rated.groupBy("district_key").agg(*[F.sum(c).cast("long").alias(c) for c in names], *expected)
    columns = ["district_key", "total_then", "total_now"]
    for m in LEVELS:
        columns += [safe_ratio(f"{m}_{v}", f"total_{v}").alias(f"{m}_rate_{v}") for v in ("then", "now")]
        columns += [safe_ratio(f"{m}_expected_{v}", f"total_{v}").alias(f"{m}_expected_{v}") for v in ("then", "now")]
    return found.join(_report_keys(spark, tables_dir), "district_key").select(*columns)


def report_public_release(
    spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD, smallest: int = 10
) -> DataFrame:
    """Counts by disability category, with small ones hidden together with others.

    Of a district's categories, smallest first, as many are hidden as it takes to cover all
    below `smallest`, at least two, and at least `smallest` rows, so that no hidden count
    follows from the district's total.
    """
    names = [*(name for name, _ in DISTRICT_SPEC.categories), "OTHER"]
    passes = [count_passes(level).alias(f"{m}_count") for m, level in LEVELS.items()]
    cohort = select_cohort(read_outcomes(spark, tables_dir), period).withColumn("category", category_of(other="OTHER"))
    counts = cohort.groupBy("district_key", "category").agg(F.count("*").alias("total"), *passes)
    counts = counts.join(_report_keys(spark, tables_dir), "district_key")
    district = Window.partitionBy("district_key")  # at most nine rows
    ordered = district.orderBy("total", "category")
    counts = (
        counts.withColumn("place", F.row_number().over(ordered))
        .withColumn("so_far", F.sum("total").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("small", F.count(F.when(F.col("total") < smallest, 1)).over(district))
        .withColumn("district_total", F.sum("total").over(district))
    )
    enough = (F.col("place") >= F.greatest("small", F.lit(2))) & (F.col("so_far") >= smallest)
    last = F.coalesce(F.min(F.when(enough, F.col("place"))).over(district), F.lit(len(names)))
    counts = counts.withColumn("hidden", (F.col("small") > 0) & (F.col("place") <= last))
    every = counts.groupBy("district_key").agg(F.first("district_total").alias("district_total"))
    every = every.select("*", F.explode(F.array(*map(F.lit, names))).alias("category"))
    shown = [
        F.when(~F.coalesce("hidden", F.lit(False)), F.coalesce(c, F.lit(0))).cast("long").alias(c)
        for c in ("total", "math_count", "reading_count")
    ]
    return every.join(counts.drop("district_total"), ["district_key", "category"], "left").select(
        "district_key",
        "category",
        F.when(F.col("district_total") >= smallest, F.col("district_total")).cast("long").alias("district_total"),
        *shown,
        F.coalesce("hidden", F.lit(False)).alias("hidden"),
    )


def outcomes_names_as_of_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outcome row with the names its district and school had when the test was taken.

    A row tested before the first version takes that one, a row without a date the latest.
    """
    versions = read_table(spark, tables_dir, "agencies").groupBy("agency_key", "updated_at")
    versions = versions.agg(F.max("agency_name").alias("name"))  # by code point; null only if all are
    ordered = Window.partitionBy("agency_key").orderBy("updated_at")
    spans = versions.select(
        F.col("agency_key").alias("key"),
        "name",
        F.when(F.row_number().over(ordered) > 1, F.col("updated_at")).alias("since"),
        F.lead("updated_at").over(ordered).alias("until"),
    )
    spans, rows = broadcast_if_small(materialize(spans)), read_table(spark, tables_dir, "outcomes")
    rows = rows.select("school_year", "student_key", "district_key", "school_key", "test_date")
    for kind in ("district", "school"):
        named = spans.select(*[F.col(c).alias(f"{kind}_{c}_") for c in spans.columns])
        since, until, date = F.col(f"{kind}_since_"), F.col(f"{kind}_until_"), F.col("test_date")
        in_force = F.when(date.isNull(), until.isNull()).otherwise(
            (since.isNull() | (date >= since)) & (until.isNull() | (date < until))
        )
        rows = rows.join(named, (F.col(f"{kind}_key") == F.col(f"{kind}_key_")) & in_force, "left")
    return rows.select(
        "school_year", "student_key", "district_key", "school_key", "test_date",
        F.col("district_name_").alias("district_name"), F.col("school_name_").alias("school_name"),
    )


def _names_both_years(label: Column) -> Column:
    """True for a label `YYYY-ZZZZ` of two years in a row."""
    return label.rlike(r"\A[0-9]{4}-[0-9]{4}\z") & (
        F.substring(label, 1, 4).try_cast("int") + 1 == F.substring(label, 6, 4).try_cast("int")
    )


def usable_label(label: str) -> Column:
    """True for labels that `curated` brings into the form `YYYY-YY`, false for all others.

    Cheaper in a filter than a test of the cleaned label, which Spark cleans anew wherever the test names it.
    """
    text = F.btrim(F.col(label), F.lit(BLANKS))
    return F.coalesce(well_formed_period(text) | _names_both_years(text), F.lit(False))


def curated(outcomes: DataFrame) -> DataFrame:
    """`outcomes` with labels, codes, statuses and levels in their normal form."""

    def stripped(c: str) -> Column:
        text = F.btrim(F.col(c), F.lit(BLANKS))
        return F.when(text != "", text)

    letters = "abcdefghijklmnopqrstuvwxyz"
    label = stripped("school_year")
    short = F.concat(F.substring(label, 1, 5), F.substring(label, 8, 2))
    changes = {"school_year": F.when(_names_both_years(label), short).otherwise(label)}
    changes |= {c: F.translate(stripped(c), letters, letters.upper()) for c in ("disability_code", "status_code")}
    changes |= {c: F.when(F.col(c).between(1, 4), F.col(c)) for c in LEVELS.values()}
    return outcomes.withColumns(changes)


def outcomes_curate(
    spark: SparkSession, tables_dir: str, target_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Write one row per distinct normalised outcome row, with the number of its copies.

    Rows whose label stays unusable go to the quarantine as delivered, with the reason.
    """
    work = None if target_path and quarantine_path else new_work_dir(spark, "outcomes-curated")
    target, quarantine = target_path or f"{work}/outcomes", quarantine_path or f"{work}/quarantine"
    raw = read_table(spark, tables_dir, "outcomes").select(*OUTCOME_ALL_COLUMNS)
    clean = curated(raw.withColumn("delivered", F.struct(*OUTCOME_ALL_COLUMNS)))
    usable = usable_label("delivered.school_year")
    copies = clean.where(usable).groupBy(*OUTCOME_ALL_COLUMNS).agg(F.count("*").alias("copies"))
    copies.hint("rebalance", "school_year").write.mode("overwrite").partitionBy("school_year").parquet(target)
    rejected = clean.where(~usable).select("delivered.*", period_label_problem("school_year").alias("reason"))
    rejected.write.mode("overwrite").parquet(quarantine)
    schema = T.StructType([*OUTCOME_SCHEMA.fields, T.StructField("copies", T.LongType())])
    return spark.read.schema(schema).parquet(target).select(*OUTCOME_ALL_COLUMNS, "copies")
