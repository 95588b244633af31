"""Model-based expected rates against the standardised ones they generalise."""

from __future__ import annotations

import pytest

from cohort_rates.operators.cohort import select_cohort
from cohort_rates.operators.model import model_expected_rates
from cohort_rates.plans import jobs
from cohort_rates.sources.tables import read_outcomes


def test_code_only_model_reproduces_standardised_rates(spark, small_dir):
    cohort = select_cohort(
        read_outcomes(spark, small_dir),
        "2012-13",
        columns=("district_key", "disability_code", "math_level", "reading_level", "test_date", "loaded_at"),
    )
    model = {r.district_key: r for r in model_expected_rates(cohort, features=("disability_code",)).collect()}
    exact = {r.district_key: r for r in jobs.expected_rates(spark, small_dir).collect()}
    assert model.keys() == exact.keys()
    for key, row in exact.items():
        assert model[key].math_expected == pytest.approx(row.math_expected, abs=2e-3)
        assert model[key].reading_expected == pytest.approx(row.reading_expected, abs=2e-3)


def test_full_model_is_calibrated_in_the_large(spark, small_dir):
    model = jobs.expected_rates_model(spark, small_dir).collect()
    counts = jobs.district_pass_counts(spark, small_dir).collect()
    predicted = sum(r.rows * r.math_expected for r in model)
    observed = sum(r.math_count for r in counts)
    assert predicted == pytest.approx(observed, rel=0.01)


def test_cell_weighted_fit_matches_a_fit_on_raw_rows(spark, small_dir):
    """The model fitted on weighted cells gives the expected rates of a plain fit on rows."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import functions as F

    from cohort_rates.operators.model import with_model_features

    cohort = select_cohort(
        read_outcomes(spark, small_dir),
        "2012-13",
        columns=("district_key", "disability_code", "math_level", "reading_level", "test_date", "loaded_at"),
    )
    cols = ["_code", "test_month", "late_load"]
    rows = with_model_features(cohort).withColumn(
        "label", F.coalesce(F.col("math_level").isin(3, 4), F.lit(False)).cast("double")
    )
    prep = Pipeline(
        stages=[StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cols]
        + [
            OneHotEncoder(inputCols=[f"{c}_ix" for c in cols], outputCols=[f"{c}_oh" for c in cols]),
            VectorAssembler(inputCols=[f"{c}_oh" for c in cols], outputCol="features"),
        ]
    ).fit(rows)
    data = prep.transform(rows)
    fitted = LogisticRegression(regParam=1e-6, maxIter=100, family="binomial").fit(data)
    brute = {
        r.district_key: r.p
        for r in fitted.transform(data)
        .groupBy("district_key")
        .agg(F.avg(vector_to_array("probability").getItem(1)).alias("p"))
        .collect()
    }
    model = {r.district_key: r.math_expected for r in model_expected_rates(cohort).collect()}
    assert model.keys() == brute.keys()
    for key, p in brute.items():
        assert model[key] == pytest.approx(p, abs=1e-4)


def test_period_without_rows_gives_an_empty_result_with_all_columns(spark, small_dir):
    df = jobs.expected_rates_model(spark, small_dir, period="1999-00")
    assert df.columns == ["district_key", "rows", "math_expected", "reading_expected"]
    assert df.count() == 0
