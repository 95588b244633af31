"""Model-based expected rates: a logistic regression of passing on row attributes.

Indirect standardisation uses one attribute, the disability code. The model version
learns each row's pass probability from the code and other attributes of the row (the
month of the test and whether the row reached the warehouse late, both of which can
shift results) and averages the predicted probability per group. With the code as the
only feature the model reproduces the cohort-wide code rates, so it generalises the
standardised expected rate.

Every feature is categorical, so rows with the same feature values are interchangeable
for the model. The cohort is therefore aggregated once into cells of
(group, feature values) with their row and pass counts, and the cells are written to
the session's checkpoint folder, which ends the lineage: the scan of raw rows runs once
however many iterations the fit takes. Each feature combination then enters Spark
MLlib's logistic regression as two weighted rows (label 1 weighted by passes, label 0
by fails), which has exactly the log-likelihood of the raw rows on a table of a few
thousand rows. Predictions are made per cell and averaged per group with the cell's
row count as weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_rates.functions.flags import count_passes
from cohort_rates.sources.storage import checkpoint_root
from cohort_rates.spec import DISTRICT_SPEC, ReportSpec

# Features the model can use; each is a categorical column derived from the row.
FEATURES = ("disability_code", "test_month", "late_load")


def with_model_features(rows: DataFrame, spec: ReportSpec = DISTRICT_SPEC, late_days: int = 180) -> DataFrame:
    """Add the categorical feature columns as strings (null kept as its own value)."""
    late = F.col("loaded_at") > F.col("test_date") + F.make_dt_interval(F.lit(int(late_days)))
    return rows.withColumns(
        {
            "test_month": F.coalesce(F.month("test_date").cast("string"), F.lit("none")),
            "late_load": F.coalesce(late.cast("string"), F.lit("undated")),
            "_code": F.coalesce(F.col(spec.stratum_col), F.lit("\u0000null")),
        }
    )


def _label_rows(feature_cells: DataFrame, passes_col: str) -> DataFrame:
    """Two weighted rows per feature combination: passes with label 1, fails with label 0."""
    weights = F.array(
        F.struct(F.lit(1.0).alias("label"), F.col(passes_col).cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("rows") - F.col(passes_col)).cast("double").alias("weight")),
    )
    return feature_cells.select("features", F.inline(weights)).where(F.col("weight") > 0)


def model_expected_rates(
    cohort: DataFrame,
    spec: ReportSpec = DISTRICT_SPEC,
    features: Sequence[str] = FEATURES,
    reg_param: float = 1e-6,
    max_iter: int = 100,
) -> DataFrame:
    """rows and <m>_expected per group from one logistic model per measure.

    `cohort` needs the group, code, level, test_date and loaded_at columns.
    """
    g = spec.group_col
    rows = with_model_features(cohort, spec)
    cat_cols = ["_code" if f == spec.stratum_col else f for f in features]
    cells = (
        rows.groupBy(g, *cat_cols)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[count_passes(m.level_col, spec.passing_levels).alias(f"_{m.name}_k") for m in spec.measures],
        )
    )
    checkpoint_root(cohort.sparkSession)
    cells = cells.checkpoint(eager=True)
    if cells.isEmpty():
        # A period without cohort rows has nothing to fit: an empty result, full schema.
        return cells.select(
            g,
            F.col("rows").cast("long").alias("rows"),
            *[F.lit(None).cast("double").alias(f"{m.name}_expected") for m in spec.measures],
        )
    feature_cells = cells.groupBy(*cat_cols).agg(
        F.sum("rows").alias("rows"), *[F.sum(f"_{m.name}_k").alias(f"_{m.name}_k") for m in spec.measures]
    )
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in cat_cols
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in cat_cols], outputCols=[f"{c}_oh" for c in cat_cols], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in cat_cols], outputCol="features")
    prep = Pipeline(stages=[*indexers, encoder, assembler]).fit(feature_cells)
    encoded_features = prep.transform(feature_cells)
    scored = prep.transform(cells)
    for m in spec.measures:
        lr = LogisticRegression(
            featuresCol="features",
            labelCol="label",
            weightCol="weight",
            predictionCol=f"_{m.name}_pred",
            probabilityCol=f"_{m.name}_prob",
            rawPredictionCol=f"_{m.name}_raw",
            regParam=float(reg_param),
            maxIter=int(max_iter),
            family="binomial",
        )
        model = lr.fit(_label_rows(encoded_features, f"_{m.name}_k"))
        scored = model.transform(scored).withColumn(
            f"_{m.name}_p", vector_to_array(F.col(f"_{m.name}_prob")).getItem(1)
        )
    return scored.groupBy(g).agg(
        F.sum("rows").cast("long").alias("rows"),
        *[
            (F.sum(F.col("rows") * F.col(f"_{m.name}_p")) / F.sum("rows")).alias(f"{m.name}_expected")
            for m in spec.measures
        ],
    )
