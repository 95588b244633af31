"""Jobs that hand data on: peers to compare a district with, and rows for researchers."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_rates.functions.flags import count_passes
from cohort_rates.operators.cohort import category_of, select_cohort, status_kept
from cohort_rates.operators.directory import directory
from cohort_rates.operators.small_side import broadcast_if_small, materialize
from cohort_rates.sources.tables import read_agencies, read_facts, read_outcomes
from cohort_rates.spec import DEFAULT_PERIOD, DISTRICT_SPEC

BLOCK = 5_000  # districts on each side of a comparison
FEWEST = 10


def _nearest(k: int):
    """For two blocks of districts, the k nearest of the other block for each: one row per pair."""

    def run(table: pa.Table) -> pa.Table:
        keys, blocks = table.column("district_key").to_numpy(), table.column("own").to_numpy()
        shares = np.array(table.column("shares").to_pylist())
        i, j = (table.column(name)[0].as_py() for name in ("i", "j"))
        found = []
        for here, there in {(i, j), (j, i)}:
            own, other = np.flatnonzero(blocks == here), np.flatnonzero(blocks == there)
            for first in range(0, len(own), 200):
                some = own[first : first + 200]
                distance = np.round(np.sqrt(((shares[some, None, :] - shares[None, other]) ** 2).sum(2)), 6)
                distance[keys[some, None] == keys[None, other]] = np.inf
                order = np.lexsort((np.broadcast_to(keys[other], distance.shape), distance))[:, :k]
                near = np.take_along_axis(distance, order, axis=1)
                row, place = np.nonzero(np.isfinite(near))
                found.append((keys[some][row], keys[other][order[row, place]], near[row, place]))
        return pa.table(list(map(np.concatenate, zip(*found))), names=["district_key", "peer_key", "distance"])

    return run


def peer_districts(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD, k: int = 10) -> DataFrame:
    """The `k` districts whose shares of the eight categories are nearest to each district's.

    Districts are compared with all others: every two blocks of bounded size meet in one
    task. Ties go to the smaller key.
    """
    names = [name for name, _ in DISTRICT_SPEC.categories]
    category = category_of()
    counts = select_cohort(read_outcomes(spark, tables_dir), period).groupBy("district_key").agg(
        F.count("*").alias("n"),
        count_passes("math_level").alias("math"),
        count_passes("reading_level").alias("reading"),
        *[F.count(F.when(category == name, 1)).alias(f"n_{name}") for name in names],
    )
    listed = directory(read_agencies(spark, tables_dir), read_facts(spark, tables_dir)).select("district_key").distinct()
    districts = materialize(
        counts.join(listed, "district_key").select(
            "district_key",
            F.array(*[F.col(f"n_{name}") / F.col("n") for name in names]).alias("shares"),
            (F.col("math") / F.col("n")).alias("math_rate"),
            (F.col("reading") / F.col("n")).alias("reading_rate"),
        )
    )
    blocks = districts.count() // BLOCK + 1
    own, other = F.pmod(F.xxhash64("district_key"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    meetings = districts.select("district_key", "shares", own.cast("int").alias("own"), other.alias("other"))
    meetings = meetings.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
    pairs = meetings.groupBy("i", "j").applyInArrow(_nearest(k), "district_key long, peer_key long, distance double")
    rank = F.row_number().over(Window.partitionBy("district_key").orderBy("distance", "peer_key"))  # k rows a block
    rates = districts.select("district_key", "math_rate", "reading_rate")
    peers = rates.toDF("peer_key", "peer_math_rate", "peer_reading_rate")
    ranked = pairs.withColumn("rank", rank).where(F.col("rank") <= k).join(rates, "district_key").join(peers, "peer_key")
    return ranked.select(
        "district_key", "rank", "peer_key", "distance", "math_rate", "peer_math_rate", "reading_rate", "peer_reading_rate"
    )


def research_extract(
    spark: SparkSession, tables_dir: str, secret: str | None = None, fewest: int = FEWEST
) -> DataFrame:
    """Outcome rows with pseudonyms, in groups of at least `fewest` students.

    Rows of smaller groups of (period, district, category) lose their district; where even
    the group without district is too small, they are left out. The pseudonym is a keyed
    hash of the student key: the same `secret` gives the same pseudonyms, and without one a
    fresh secret is used and forgotten. It travels inside the function that the tasks run,
    never in a query's text, so plans and event logs do not show it.
    """
    key = (secret or secrets.token_hex(32)).encode()

    @F.pandas_udf("string")
    def pseudonym(students: pd.Series) -> pd.Series:
        return students.map(lambda s: hmac.new(key, str(s).encode(), hashlib.sha256).hexdigest())

    rows = read_outcomes(spark, tables_dir).where(status_kept()).select(
        "school_year", "student_key", "district_key", category_of(other="OTHER").alias("category"),
        "reading_level", "math_level",
    )
    group = ["school_year", "district_key", "category"]
    students = materialize(rows.select(*group, "student_key").distinct())
    named = students.groupBy(*group).count().where(F.col("count") >= fewest).select(*group, F.lit(True).alias("large"))
    named = broadcast_if_small(materialize(named))
    kept_district = F.when(F.col("large"), F.col("district_key")).alias("district_key")
    wide = _null_safe(students, named, group).select("school_year", kept_district, "category", "student_key").distinct()
    large = wide.groupBy(*group).agg(F.count("*").alias("n")).where(F.col("n") >= fewest).select(*group)
    large = broadcast_if_small(materialize(large.withColumn("large", F.lit(True))))
    shown = _null_safe(rows, named, group).select(
        "school_year", "student_key", kept_district, "category", "reading_level", "math_level"
    )
    return _null_safe(shown, large, group).where("large").select(
        "school_year", pseudonym("student_key").alias("pseudonym"), "district_key", "category", "reading_level", "math_level"
    )


def _null_safe(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """`rows` with the `large` mark of their group; null keys equal each other."""
    named = groups.select(*[F.col(c).alias(f"{c}_") for c in keys], "large")
    match = F.lit(True)
    for c in keys:
        match = match & F.col(c).eqNullSafe(F.col(f"{c}_"))
    return rows.join(named, match, "left").drop(*[f"{c}_" for c in keys])
