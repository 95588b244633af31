"""Exact duplicates, with frequent texts settled apart from the shuffle.

Texts are compared by SHA-256. A Misra-Gries summary of each task's digests, merged over
all tasks, names every digest that may hold more than one in `counters` of all rows.
Their exact counts and winners are then computed (partial aggregation sends one row per
task and digest) and broadcast, so their copies are settled where they are read. The
remaining digests have bounded groups and go through an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_rates.llm.work import text_of, written
from cohort_rates.operators.small_side import broadcast_if_small

COUNTERS = 1000


def summarise(counts: dict[bytes, int], digests: list[bytes], added: list[int], counters: int) -> dict[bytes, int]:
    """A Misra-Gries summary with `digests` counted in: at most `counters` entries.

    Subtracts the first count that has no room from all; a count is never too high and
    at most 1/(counters+1) of all rows too low.
    """
    for digest, n in zip(digests, added):
        counts[digest] = counts.get(digest, 0) + n
    if len(counts) > counters:
        over = sorted(counts.values(), reverse=True)[counters]
        counts = {d: n - over for d, n in counts.items() if n > over}
    return counts


def _summaries(counters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}
        for batch in batches:
            digests, added = batch.column("digest").to_pylist(), batch.column("n").to_pylist()
            counts = summarise(counts, digests, added, counters)
        yield pa.RecordBatch.from_pydict(
            {"digest": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())}
        )

    return run


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most `counters` digests, among them all with over 1/(counters+1) of the rows.

    Summaries merge in two steps, so no task reads those of all others at once.
    """
    counted = digests.select("digest", F.lit(1).cast("long").alias("n"))
    merge, schema = _summaries(counters), "digest binary, n long"
    width = max(1, int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8)
    first = counted.mapInArrow(merge, schema)
    if width > 1:
        first = first.repartition(width).mapInArrow(merge, schema)
    return first.coalesce(1).mapInArrow(merge, schema).where("n > 0")


def _text_digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    digest = F.unhex(F.sha2(text_of(docs, text_column), 256)).alias("digest")
    return written(docs.select(docs[id_column].alias("doc_id"), digest), "text-digests")


def _winners(digests: DataFrame, counters: int) -> tuple[DataFrame, DataFrame]:
    """(digest, keep_id, group_size) of the frequent digests, to be broadcast, and of the others."""
    winner = [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    heavy = F.broadcast(frequent_digests(digests, counters).select("digest"))  # at most `counters` rows
    settled = written(digests.join(heavy, "digest").groupBy("digest").agg(*winner), "frequent-digests")
    rest = digests.join(F.broadcast(settled.select("digest")), "digest", "left_anti")
    return F.broadcast(settled), rest.groupBy("digest").agg(*winner)


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", counters: int = COUNTERS
) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical; null counts as the empty text. Of equal texts the row
    with the largest id stays. Rows without an id lose to any row with one; where rows
    repeat the winning id, or no row of the group has an id, every one of them is marked
    kept, since nothing tells them apart. An empty table gives an empty result; other
    columns are ignored.
    """
    digests = _text_digests(docs, id_column, text_column)
    settled, others = _winners(digests, counters)
    rest = digests.join(settled.select("digest"), "digest", "left_anti").join(others, "digest")
    return digests.join(settled, "digest").unionByName(rest).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", counters: int = COUNTERS
) -> DataFrame:
    """The rows of `docs` that `exact_duplicates` keeps, with all their columns.

    Rows that repeat both the id and the text of a kept row count as one and stay once.

    Copies of frequent texts are dropped where they are read. Of the others only ids and
    digests are shuffled as long as the copies to drop are few enough to broadcast, and else
    each text once. Only rows that repeat a kept id and text meet each other.
    """
    digests = _text_digests(docs, id_column, text_column)
    settled, others = _winners(digests, counters)
    others = written(others.where("group_size > 1"), "repeated-digests")
    copies = digests.join(settled.select("digest"), "digest", "left_anti").join(others, "digest")
    lost = copies.where(~F.col("doc_id").eqNullSafe(F.col("keep_id"))).select("doc_id", "digest").distinct()
    lost = broadcast_if_small(written(lost.toDF("__id", "__digest"), "copies"))

    keyed = docs.withColumn("__own", F.unhex(F.sha2(text_of(docs, text_column), 256)))
    winner = settled.select(F.col("digest").alias("__heavy"), F.col("keep_id").alias("__keep"))
    stays = F.col("__heavy").isNull() | keyed[id_column].eqNullSafe(F.col("__keep"))
    left = keyed.join(winner, keyed["__own"] == winner["__heavy"], "left").where(stays)
    left = left.join(lost, left[id_column].eqNullSafe(lost["__id"]) & (left["__own"] == lost["__digest"]), "left_anti")

    kept = digests.join(settled, "digest").unionByName(copies).where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    twice = written(kept.groupBy("doc_id", "digest").count().where("count > 1"), "repeated-rows")
    if not twice.isEmpty():
        twice = broadcast_if_small(twice.select(F.col("doc_id").alias("__id"), F.col("digest").alias("__digest")))
        again = left[id_column].eqNullSafe(twice["__id"]) & (left["__own"] == twice["__digest"])
        once = left.join(twice, again, "left_semi").dropDuplicates([id_column, "__own"])
        left = left.join(twice, again, "left_anti").unionByName(once)
    return left.select(*docs.columns)
