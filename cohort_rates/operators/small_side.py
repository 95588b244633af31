"""Joining row-level data with a table derived from it that is small in practice.

Some results pair every cohort row (or every row of a large group) with a summary of
the cohort itself: the pass rates of its disability code, or whether its district is
small. Planned naively, such a join is a sort-merge join whose large side is the raw
cohort, hashed on a key (the code, the district) that one value may dominate. Adaptive
execution can still switch it to a broadcast once the summary has been computed, but
only after the raw rows have been shuffled.

Instead the summary is computed first and written to the session's checkpoint folder,
which ends its lineage (later jobs read it back rather than recompute it, and a lost
executor does not send them back to the raw rows). Its row count is then known for
the price of reading a small table, and it is broadcast only when that count is within
a fixed bound; above the bound the join stays a shuffle join, with adaptive execution
splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_rates.sources.storage import checkpoint_root

# Most rows a derived table may have to be broadcast to every task. The tables sent this
# way have a handful of narrow columns, so this bound keeps each copy to tens of MB.
MAX_BROADCAST_ROWS = 1_000_000


def materialize(df: DataFrame) -> DataFrame:
    """`df` computed once and written under the checkpoint folder; its lineage ends there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """`df` marked for broadcast when it has at most `max_rows` rows, else unchanged.

    Counts the rows, so `df` should be materialized (or otherwise cheap to count).
    """
    return F.broadcast(df) if df.count() <= max_rows else df
