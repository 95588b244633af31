"""Removing passages of 50 or more words that an earlier document already has.

Every run of 50 words has an anchor: the least hash among its runs of 25 words. Equal runs
have equal anchors, and a text has about one anchor for every 13 words, so the anchors show
cheaply which parts of which documents can repeat at all. Only there are the 50-word runs
themselves compared, by hash, each with the smallest id it occurs under. Both steps are
plain aggregations whose partial sums leave one row per task for a passage, however many
documents share it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_rates.llm.text import Words, mix, sequence_hashes, words
from cohort_rates.llm.work import text_blocks, text_of, written

PASSAGE = 50  # words
ANCHOR = 25


def passage_anchors(found: Words, length: int = PASSAGE, anchor: int = ANCHOR) -> np.ndarray:
    """The anchor of the passage that would start at each word, text borders ignored."""
    least = sequence_hashes(found.hashes, anchor)
    span, width = length - anchor + 1, 1
    while width < span and len(least) > 1:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    return least


def passages(found: Words, text: int, length: int = PASSAGE) -> slice:
    """The words at which a whole passage of one text can start."""
    return slice(int(found.offsets[text]), max(int(found.offsets[text]), int(found.offsets[text + 1]) - length + 1))


def _anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            found = words(batch.column("text"))
            least = passage_anchors(found, length, length // 2)
            own = [np.unique(least[passages(found, i, length)]) for i in range(batch.num_rows)]
            ids = pa.array(np.repeat(np.arange(batch.num_rows), [len(a) for a in own]))
            anchors = np.concatenate([*own, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(anchors), batch.column("doc_id").take(ids)], ["anchor", "doc_id"])

    return run


def _kept(found: Words, text: int, removed: np.ndarray) -> str:
    """SHA-256 of the text's words that are not removed, joined by single blanks."""
    first, end = int(found.offsets[text]), int(found.offsets[text + 1])
    if first == end:
        return hashlib.sha256(b"").hexdigest()
    begin = int(found.starts[first])
    listed = found.data[begin : int(found.ends[end - 1])].tobytes().split()  # the same white space
    return hashlib.sha256(b" ".join(compress(listed, (~removed).tolist()))).hexdigest()


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the texts without shared anchors; pass the others on with their text."""
    for batch in text_blocks(batches):
        found, shared = words(batch.column("text")), batch.column("shared").is_valid().to_pylist()
        shas = [
            None if open_ else _kept(found, i, np.zeros(int(found.counts[i]), bool)) for i, open_ in enumerate(shared)
        ]
        text = pa.array([t.as_py() if open_ else None for t, open_ in zip(batch.column("text"), shared)], pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(found.counts), pa.array(shas, pa.string()), text, batch.column("shared")],
            ["doc_id", "n_words", "kept_sha256", "text", "shared"],
        )


def _open_passages(length: int):
    """Passages whose anchors other documents share: a 64-bit hash, and 16 bits of another one.

    Of 10 million million different passages, a few dozen are then taken for another one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            found = words(batch.column("text"))
            least, hashes = passage_anchors(found, length, length // 2), sequence_hashes(found.hashes, length)
            checks, own, own_checks = sequence_hashes(mix(found.hashes), length), [], []
            for i, shared in enumerate(batch.column("shared")):
                at = passages(found, i, length)
                anchors = shared.values.to_numpy().view(np.uint64)
                passage, one = np.unique(hashes[at][open_ := np.isin(least[at], anchors)], return_index=True)
                own.append(passage)
                own_checks.append(checks[at][open_][one])
            ids = pa.array(np.repeat(np.arange(batch.num_rows), [len(a) for a in own]))
            passage = np.concatenate([*own, np.zeros(0, np.uint64)]).view(np.int64)
            check = np.concatenate([*own_checks, np.zeros(0, np.uint64)]).astype(np.uint16).view(np.int16)
            columns = [pa.array(passage), pa.array(check), batch.column("doc_id").take(ids)]
            yield pa.RecordBatch.from_arrays(columns, ["passage", "check", "doc_id"])

    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            found = words(batch.column("text"))
            hashes, rows = sequence_hashes(found.hashes, length), []
            for i, repeated in enumerate(batch.column("repeated")):
                at, n = passages(found, i, length), int(found.counts[i])
                steps = np.zeros(n + 1, np.int64)
                if repeated.is_valid:
                    starts = np.flatnonzero(np.isin(hashes[at], repeated.values.to_numpy().view(np.uint64)))
                    steps[starts] += 1
                    steps[starts + length] -= 1
                removed = np.cumsum(steps)[:n] > 0
                rows.append((n, int(removed.sum()), _kept(found, i, removed)))
            n, gone, shas = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(shas)],
                ["doc_id", "n_words", "n_removed", "kept_sha256"],
            )

    return run


def repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = PASSAGE
) -> DataFrame:
    """One row per input row: doc_id, n_words, n_removed, kept_sha256.

    Removes each word covered by `length` words in a row that also stand in a document with
    a smaller id; passages are judged on the input. Words are runs without white space, as
    written. Null texts have no words. Rows without an id lose nothing and take nothing from
    others, and rows that repeat an id do not remove each other's words. Other columns are
    ignored.
    """
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), text_of(docs, text_column).alias("text"))
    named = rows.where("doc_id is not null")
    anchors = written(named.mapInArrow(_anchors(length), "anchor long, doc_id long"), "anchors")
    common = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    shared = anchors.join(common.select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))
    schema = "doc_id long, n_words long, kept_sha256 string, text string, shared array<long>"
    state = written(rows.join(shared, "doc_id", "left").mapInArrow(_settle, schema), "settled-texts")

    unsettled = state.where("shared is not null").select("doc_id", "text", "shared")
    found = written(unsettled.mapInArrow(_open_passages(length), "passage long, check short, doc_id long"), "passages")
    first = found.groupBy("passage", "check").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    later = found.join(first.where("first_id < last_id"), ["passage", "check"]).where("doc_id > first_id")
    repeated = later.groupBy("doc_id").agg(F.collect_set("passage").alias("repeated"))
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string"
    cut = unsettled.select("doc_id", "text").join(repeated, "doc_id", "left").mapInArrow(_remove(length), schema)
    whole = state.where("shared is null").select("doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept_sha256")
    return whole.unionByName(cut)
