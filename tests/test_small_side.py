"""Size-checked broadcast of derived tables: same rows either way, hint only within bound."""

from __future__ import annotations

from cohort_rates.operators.small_side import broadcast_if_small, materialize
from tests.frames import assert_same_rows


def test_broadcast_only_within_bound_and_same_join(spark):
    rows = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "zz")], "id bigint, code string"
    )
    small = materialize(spark.createDataFrame([("a", 0.5), ("b", 0.25), (None, 0.0)], "code string, rate double"))
    assert broadcast_if_small(small, max_rows=2) is small
    hinted = broadcast_if_small(small, max_rows=3)
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()

    def joined(side):
        return rows.join(side, rows["code"].eqNullSafe(side["code"]), "inner").select(rows["id"], "rate")

    assert_same_rows(joined(hinted).toPandas(), joined(small).toPandas())
    assert sorted(r.id for r in joined(hinted).collect()) == [1, 2, 3, 4]
