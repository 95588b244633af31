"""Hard negatives for contrastive training, found with exact integer scores.

Vectors are scaled to whole numbers, and a score is their inner product. For each anchor, a
table holds the sum of every subset of eight of its components. A candidate is stored as bit
planes: one byte holds the same bit of eight components. The byte is then the place in the
table of what those eight bits add to the score, so eight products cost one look-up; the
planes are joined from the highest bit down by doubling and adding.

Anchors are a table in the shared folder that every task reads block by block, and each task
passes on only the best rows of its own candidates. So any number of anchors meets all rows
in one scan, and no anchor, label or vector is collected in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import dataset
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohort_rates.llm.work import open_folder
from cohort_rates.sources.storage import new_work_dir

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
EASIEST, HARDEST = 30, 90  # percent of the positive's score that a negative may have
LARGEST = 1 << 24  # of a scaled component: 64-bit scores of 32,000 of them stay exact
ANCHORS_AT_ONCE = 64
CANDIDATES_AT_ONCE = 1 << 16
_ROWS = 4096  # scored together, so that their sums stay in the processor's cache


def scaled(vectors: pa.Array, scale: int = SCALE) -> np.ndarray:
    """A row of whole numbers per vector, floor(scale * x), with zeros behind the shorter ones.

    The number of columns is a multiple of eight.
    """
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).astype(np.int64)
    width = max(8, -(-int(sizes.max(initial=0)) // 8) * 8)
    rows = np.zeros((len(sizes), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """[plane, group of eight columns, row]: the bits as bytes, lowest plane first.

    The last plane is the sign of the two's complement.
    """
    most = max(int(rows.max(initial=0)), -int(rows.min(initial=0)) - 1)
    planes = [np.packbits((rows >> b & 1).astype(np.uint8), axis=1, bitorder="little").T for b in range(most.bit_length() + 1)]
    return np.stack(planes)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """[group of eight columns, subset as a byte, anchor]: the sum of the subset's components."""
    groups = anchors.reshape(len(anchors), -1, 8)
    sums = np.zeros((groups.shape[1], 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, :, bit].T[:, None]
    return sums


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """[anchor, candidate]: the exact inner products; columns that one side lacks count as 0."""
    groups = planes.shape[1]
    anchors = np.pad(anchors[:, : 8 * groups], ((0, 0), (0, max(0, 8 * groups - anchors.shape[1]))))
    largest = int(np.abs(anchors).sum(1).max(initial=0)) << len(planes)
    sums = subset_sums(anchors.astype(np.int32 if largest < 1 << 31 else np.int64))
    found = np.empty((len(anchors), planes.shape[2]), sums.dtype)
    for start in range(0, planes.shape[2], _ROWS):
        block = planes[:, :, start : start + _ROWS].astype(np.intp)
        total = np.zeros((block.shape[2], len(anchors)), sums.dtype)
        for p in range(len(planes) - 1, -1, -1):
            total += total
            for table, subset in zip(sums, block[p]):
                total += table[subset]
            if p == len(planes) - 1:
                np.negative(total, out=total)
        found[:, start : start + _ROWS] = total.T
    return found


def best(scored: np.ndarray, k: int) -> np.ndarray:
    """The places of the k highest scores, highest first; of equal ones the earlier first."""
    if len(scored) > 4 * k:
        among = np.flatnonzero(scored >= np.partition(scored, len(scored) - k)[len(scored) - k])
        return among[np.argsort(-scored[among], kind="stable")[:k]]
    return np.argsort(-scored, kind="stable")[:k]


def _positives(count: int):
    """Picks, for one anchor, the first rows of its label; `anchor` has its row's columns."""

    def pick(anchor: dict, ids: np.ndarray, same: np.ndarray, found: np.ndarray) -> np.ndarray:
        rows = np.flatnonzero(same & (ids != anchor["id"]))
        return rows[best(found[rows], count)]

    return pick


def _negatives(count: int, easiest: int, hardest: int):
    """Picks, for one anchor, every row that is among the first in the range of one of its positives."""

    def pick(anchor: dict, ids: np.ndarray, same: np.ndarray, found: np.ndarray) -> np.ndarray:
        bounds = {(-(-easiest * p // 100), hardest * p // 100) for p in anchor["positive_scores"]}
        lowest, highest = min(low for low, _ in bounds), max(high for _, high in bounds)
        rows = np.flatnonzero(~same & (found >= lowest) & (found <= highest))
        near = found[rows]
        picked = [rows[inside[best(near[inside], count)]] for low, high in bounds
                  for inside in [np.flatnonzero((near >= low) & (near <= high))]]
        return np.unique(np.concatenate(picked))

    return pick


def _against(folder: str, scale: int, pick):
    """For each block of candidates, the rows that `pick` finds for each anchor in `folder`."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= CANDIDATES_AT_ONCE:
                yield pa.Table.from_batches(held)
                held, size = [], 0
        if size:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for table in blocks(batches):
            table = table.sort_by("id").combine_chunks()
            ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
            planes = bit_planes(scaled(table.column("vector").combine_chunks(), scale))
            for anchors in dataset.dataset(path, filesystem=system, format="parquet").to_batches(batch_size=ANCHORS_AT_ONCE):
                if not anchors.num_rows:
                    continue
                found = scores(scaled(anchors.column("vector"), scale), planes)
                rows = anchors.drop_columns(["vector"]).to_pylist()
                picked = [pick(row, ids, labels == row["label"], each) for row, each in zip(rows, found)]
                sizes = list(map(len, picked))
                columns = [
                    np.repeat([row["anchor"] for row in rows], sizes),
                    ids[np.concatenate(picked)],
                    np.concatenate([each[p] for each, p in zip(found, picked)]).astype(np.int64),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "other", "score"])

    return run


def _kept(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    easiest: int = EASIEST,
    hardest: int = HARDEST,
    scale: int = SCALE,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Each component x counts as floor(scale * x), and a score is the inner product with the
    anchor. An anchor's positives are the highest-scoring other rows of its label; for each,
    the negatives are the highest-scoring rows of other labels between `easiest` and `hardest`
    percent of the positive's score. Equal scores go by the smaller id.

    Rows take no part without an id, label or vector, with a component that is null or not
    finite, or with one so large that scores would not fit 64 bits (2**24 once scaled).
    Shorter vectors count as filled up with zeros. Repeated rows are rows of their own, but
    rows with an anchor's id are never its positives. Other columns are ignored.
    """
    fit = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale))
    usable = rows.select(
        rows[id_column].cast("long").alias("id"),
        rows[label_column].cast("long").alias("label"),
        rows[vector_column].cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & fit)
    candidates, schema = usable.drop("is_anchor"), "anchor long, other long, score long"
    anchors, folder = _kept(
        usable.where("is_anchor").select(F.monotonically_increasing_id().alias("anchor"), *candidates.columns), "anchors"
    )

    first = Window.partitionBy("anchor").orderBy(F.desc("score"), "other")
    near = candidates.mapInArrow(_against(folder, scale, _positives(positives)), schema)
    near = near.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)
    # At most `positives` rows an anchor.
    near = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("place", "other", "score"))).alias("positives"))
    paired, folder = _kept(
        anchors.join(near, "anchor").withColumn("positive_scores", F.col("positives.score")), "anchors-with-positives"
    )

    far = candidates.mapInArrow(_against(folder, scale, _negatives(negatives, easiest, hardest)), schema)
    each = paired.select("anchor", F.col("id").alias("anchor_id"), F.explode("positives").alias("positive"))
    percent = 100 * F.col("score")
    inside = (percent >= easiest * F.col("positive.score")) & (percent <= hardest * F.col("positive.score"))
    order = Window.partitionBy("anchor", "positive.place").orderBy(F.desc("score"), "other")
    ranked = far.join(each, "anchor").where(inside).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= negatives).select(
        "anchor_id",
        F.col("positive.other").alias("positive_id"),
        "rank",
        F.col("other").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
