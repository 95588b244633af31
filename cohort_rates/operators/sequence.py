"""The previous row within a key, for keys that may hold a large share of all rows.

A window partitioned by the key puts all rows of one key into one task. Here the rows
are instead sorted globally by (key, order...): Spark's range partitioning samples the
sort columns, so even the rows of a single key are spread over many tasks. Each row is
then given its position (increasing in sort order) and the table is materialized so
the positions are fixed. Inside a task the previous row is simply the position before;
the first row of a task takes the last row of the nearest earlier non-empty task, found
in a table of one row per task. The previous row's values are fetched by an equi-join
on the unique position, which shuffles evenly whatever the keys look like.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohort_rates.operators.small_side import broadcast_if_small, materialize


def with_previous(
    df: DataFrame, key: str, order: Sequence[Column], carry: Sequence[str], prefix: str = "previous_"
) -> DataFrame:
    """Every row of `df` with the `carry` columns of the row before it in the same key.

    Rows are ordered by `order` within a key; ties keep an arbitrary but fixed order.
    For the first row of a key the carried columns are null and `_has_previous` is
    false. Output: the columns of `df`, `<prefix><c>` for each carried column and
    `_has_previous`.
    """
    cols = df.columns
    ordered = df.orderBy(F.col(key).asc_nulls_first(), *order)
    numbered = materialize(
        ordered.withColumns({"_pos": F.monotonically_increasing_id(), "_task": F.spark_partition_id()})
    )
    # One row per non-empty task: its first position and the last position before it.
    bounds = numbered.groupBy("_task").agg(F.min("_pos").alias("_first"), F.max("_pos").alias("_last"))
    starts = broadcast_if_small(
        materialize(
            bounds.select(
                F.col("_first").alias("_start_pos"),
                F.lag("_last").over(Window.orderBy("_task")).alias("_start_prev"),
            )
        )
    )
    located = numbered.join(starts, numbered["_pos"] == starts["_start_pos"], "left").select(
        *cols,
        "_pos",
        F.when(F.col("_start_pos").isNotNull(), F.col("_start_prev"))
        .otherwise(F.col("_pos") - F.lit(1))
        .alias("_prev_pos"),
    )
    earlier = numbered.select(
        F.col("_pos").alias("_earlier_pos"),
        F.col(key).alias("_earlier_key"),
        *[F.col(c).alias(f"_earlier_{c}") for c in carry],
    )
    joined = located.join(earlier, located["_prev_pos"] == earlier["_earlier_pos"], "left")
    same = F.coalesce(joined["_earlier_key"].eqNullSafe(joined[key]) & joined["_earlier_pos"].isNotNull(), F.lit(False))
    return joined.select(
        *cols,
        *[F.when(same, F.col(f"_earlier_{c}")).alias(f"{prefix}{c}") for c in carry],
        same.alias("_has_previous"),
    )
