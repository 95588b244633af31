"""Keys with so many rows that one task should not get all of them.

Where rows that share a key meet in one task, a single shuffle can serve several steps. That
only holds up while no key has a large part of the table, as a placeholder for unknown
students may. Such keys are found first, so that their rows can go another way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A task takes this many rows of one key without trouble, whatever the size of the table.
MAX_ROWS_PER_KEY = 100_000


def has_busy_key(rows: DataFrame, key: str) -> Column | None:
    """True on rows whose integer `key` has more than about `MAX_ROWS_PER_KEY` rows; None if no key has.

    Rows are counted by a sketch of fixed size. It may miss a key with less than a ten-thousandth
    of the table, and never tells rows of one key apart. Null counts as 0.
    """
    value = F.coalesce(F.col(key), F.lit(0))
    [most] = rows.select(value.alias("value")).agg(F.expr("approx_top_k(value, 1000, 10000)")).first()
    busy = [found["item"] for found in most or [] if found["count"] > MAX_ROWS_PER_KEY]
    return value.isin(*busy) if busy else None
