"""Text quality by a vote of the most similar labelled texts.

A text is described by how often it uses hashed terms: three-byte sequences, and the
shapes of its words and word pairs (`The,` and `Cat,` share one; a pair also tells whether
it repeats one word). A singular value
decomposition of a bounded sample of labelled texts turns these counts into latent
semantic vectors. The sample's vectors go to every task, which computes the cosine of each
of its texts with all of them, block by block, and lets the nearest vote for their labels,
weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_rates.llm.text import WHITE_SPACE, mix, sequence_hashes, words
from cohort_rates.llm.work import text_blocks, text_of

TERMS = 512  # of each kind
DIMENSIONS = 48
NEIGHBOURS = 15
MAX_LABELLED = 4000
THRESHOLD = 0.3

_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[97:123] = 97
_SHAPES[65:91] = 65
_SHAPES[48:58] = 48
_SHAPES[128:] = 97  # parts of letters beyond ASCII


def term_counts(texts: pa.Array) -> np.ndarray:
    """A row per text: log counts of its terms, as shares of the text."""
    n = len(texts)
    written_words = words(texts)
    data = written_words.data
    sizes = np.array(pc.binary_length(texts.cast(pa.large_binary()).fill_null(b"")))
    owner = np.repeat(np.arange(n), sizes)
    low = data.astype(np.uint64)
    grams = mix(low[:-2] | low[1:-1] << np.uint64(8) | low[2:] << np.uint64(16)) if len(data) > 2 else low[:0]
    same = owner[: len(grams)] == owner[2:] if len(data) > 2 else np.zeros(0, bool)
    kinds = [(owner[: len(grams)][same], grams[same])]
    # A word's shape: each run of one kind of character written once.
    shapes, spaces = _SHAPES[data], np.isin(data, list(WHITE_SPACE))
    first = np.ones(len(data), bool)
    first[1:] = (shapes[1:] != shapes[:-1]) | (owner[1:] != owner[:-1])
    kept = first & ~spaces | spaces
    ends = np.concatenate(([0], np.cumsum(np.bincount(owner[kept], minlength=n)))).astype(np.int64)
    shaped = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(shapes[kept]))]
    )
    found = words(shaped, WHITE_SPACE)
    place, pairs = found.owners(), sequence_hashes(found.hashes, 2)
    pairs = mix(pairs + (written_words.hashes[1:] == written_words.hashes[:-1])[: len(pairs)].astype(np.uint64))
    inside = place[: len(pairs)] == place[1:] if len(place) > 1 else np.zeros(0, bool)
    kinds += [(place, found.hashes), (place[: len(pairs)][inside], pairs[inside])]
    columns = []
    for rows, values in kinds:
        key = rows * TERMS + (values % np.uint64(TERMS)).astype(np.int64)
        counts = np.bincount(key, minlength=n * TERMS).reshape(n, TERMS).astype(np.float32)
        counts = np.log1p(100 * counts / np.maximum(counts.sum(1, keepdims=True), 1))
        columns.append(counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9))
    return np.concatenate(columns, axis=1)


@dataclass
class Model:
    """Term weights, projection and labelled vectors; `prior` is the share of label 1."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def project(self, counts: np.ndarray) -> np.ndarray:
        vectors = (counts * self.weights) @ self.projection
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Between 0 and 1 for each text, higher where label 1 is likelier."""
        vectors = self.project(term_counts(texts))
        if not len(self.labels):
            return np.full(len(vectors), self.prior)
        near = vectors @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(float) ** 4
        votes = (weight * self.labels[best]).sum(1) + 1e-3 * self.prior
        return np.clip(votes / (weight.sum(1) + 1e-3), 0, 1)


def fit(labelled: DataFrame, text_column: str = "text", label_column: str = "label") -> Model:
    """Learn from the rows of (text, label 0 or 1), which must be a sample of bounded size.

    Rows without a label are left out. Without any labelled row every score is 0.5.
    """
    rows = labelled.select(text_of(labelled, text_column).alias("text"), labelled[label_column].cast("int").alias("label"))
    sample = rows.where("label in (0, 1)")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            counts = [row.astype(np.float16).tobytes() for row in term_counts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), batch.column("label")], ["counts", "label"])

    found = sample.mapInArrow(run, "counts binary, label int").toArrow()
    labels = found.column("label").to_numpy().astype(float)
    if not len(labels):
        empty = np.zeros((3 * TERMS, 1), np.float32)
        return Model(np.ones(3 * TERMS, np.float32), empty, np.zeros((0, 1), np.float32), labels, 0.5)
    counts = np.stack([np.frombuffer(x.as_py(), np.float16) for x in found.column("counts")]).astype(np.float32)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    weighted = counts * weights
    values, axes = np.linalg.eigh(weighted.T @ weighted)  # the right singular vectors
    model = Model(weights, np.ascontiguousarray(axes[:, ::-1][:, :DIMENSIONS]), weighted, labels, float(labels.mean()))
    model.vectors = model.project(counts)
    return model


def quality_scores(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and score for each row of `docs`. Null and empty texts score near the share of label 1."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            scores = sent.value.scores(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), text_of(docs, text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def drop_low_quality(docs: DataFrame, model: Model, threshold: float = THRESHOLD, text_column: str = "text") -> DataFrame:
    """The rows of `docs` that score at least `threshold`, with all their columns.

    Null and empty texts score like the average labelled one; repeated rows stay or go alike;
    an empty table stays empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, text_column=text_column):
            yield batch.filter(pa.array(sent.value.scores(batch.column(text_column)) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out(docs: DataFrame, id_column: str = "doc_id"):
    """True for the fifth of the ids that is kept from training."""
    return F.crc32(docs[id_column].cast("string")) % 5 == 0


def labelled_texts(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """(text, label) of up to `max_labelled` labelled documents outside the held-out fifth.

    They are picked by a hash of their ids from the labels alone, so that only the texts of
    the sample leave the scan of the documents. A document with several labels counts once for
    each; labels without a document are left out.
    """
    known = labels.where(~held_out(labels) & labels["quality"].isNotNull()).select("doc_id", "quality")
    sample = known.orderBy(F.xxhash64("doc_id"), "quality").limit(max_labelled)
    sample = F.broadcast(sample.select(F.col("doc_id").alias("__id"), F.col("quality").alias("label")))
    return docs.join(sample, docs["doc_id"] == sample["__id"]).select(docs["text"].alias("text"), sample["label"])
