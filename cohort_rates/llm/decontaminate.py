"""Finding benchmark passages in training documents, also where words were replaced.

Spaced seeds find the places: a mask of 1s and 0s is laid on the words, only those under a
1 are hashed, and equal hashes of a benchmark item and a document align the two. The three
masks below were chosen so that any 13 words with up to 2 replacements still show at least
one of them intact. Each alignment is then compared word by word. An item shorter than 13
words is sought whole: by all its words up to 6, and else by each of its halves, one of which
is intact if a single word was replaced.

The benchmark is taken in blocks of bounded size, each sent to all tasks, and every
document is searched for every block, so neither table is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_rates.llm.text import NOT_ALPHANUMERIC, Words, mix, words
from cohort_rates.llm.work import text_blocks, text_of

MASKS = ("11110111", "11001001111", "100111010011")
WINDOW = 13  # words that must align
REPLACED = 2  # of them that may differ
BLOCK_BYTES = 4 << 20  # benchmark text sent to the tasks at a time
_FILTER_BITS = 20


def seed_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the words under each 1 of `mask`, for every place that it fits."""
    n = max(0, len(hashes) - len(mask) + 1)
    total = np.zeros(n, np.uint64)
    weights = mix(np.arange(1, len(mask) + 1, dtype=np.uint64)) | np.uint64(1)
    for k, used in enumerate(mask):
        if used == "1":
            total += hashes[k : k + n] * weights[k]
    return mix(total)


@dataclass
class Benchmark:
    """Words and sorted seeds of a block of benchmark items."""

    item_ids: list
    hashes: np.ndarray
    offsets: np.ndarray
    seeds: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by mask: sorted hashes, their places, a filter

    @classmethod
    def of(cls, item_ids: list, texts: list[str], min_words: int = 1) -> Benchmark:
        """The items of at least `min_words` words are sought."""
        found = words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)
        last, seeds = np.repeat(found.offsets[1:], found.counts), {}
        sought = np.repeat(found.counts, found.counts) >= max(WINDOW, min_words)
        places = {mask: np.flatnonzero(sought & (np.arange(len(last)) + len(mask) <= last)) for mask in MASKS}
        for n in range(max(1, min_words), WINDOW):
            starts = found.offsets[:-1][found.counts == n]
            half = n // 2 if replaceable(n) else 0
            for start, size in ((starts, half), (starts + half, n - half)):
                if size and len(start):
                    places["1" * size] = np.concatenate((places.get("1" * size, start[:0]), start))
        for mask, at in places.items():
            values = seed_hashes(found.hashes, mask)[at]
            order = np.argsort(values, kind="stable")
            known = np.zeros(1 << _FILTER_BITS, bool)
            known[values >> np.uint64(64 - _FILTER_BITS)] = True
            seeds[mask] = (values[order], at[order], known)
        return cls(item_ids, found.hashes, found.offsets, seeds)


def replaceable(size):
    """How many of `size` aligned words, 13 at most, may differ."""
    return REPLACED * size // WINDOW


def may_align(found: Words, benchmark: Benchmark, at: np.ndarray, place: np.ndarray) -> np.ndarray:
    """False where a short item is not whole when word `place` of the benchmark lies on word `at`."""
    text = np.searchsorted(found.offsets, at, "right") - 1
    item = np.searchsorted(benchmark.offsets, place, "right") - 1
    begin, size = benchmark.offsets[item], benchmark.offsets[item + 1] - benchmark.offsets[item]
    start = begin + at - place
    fits = (start >= found.offsets[text]) & (start + size <= found.offsets[text + 1])
    short = np.flatnonzero(fits & (size < WINDOW))
    equal = np.zeros(len(short), np.int64)
    for k in range(WINDOW - 1):
        inside = np.flatnonzero(k < size[short])
        which = short[inside]
        equal[inside] += found.hashes[start[which] + k] == benchmark.hashes[begin[which] + k]
    good = size >= WINDOW
    good[short] = equal >= size[short] - replaceable(size[short])
    return good


def aligned_span(equal: np.ndarray) -> tuple[int, int] | None:
    """First and last+1 place of the windows with enough equal words, or None.

    `equal` tells for each word of an alignment whether it is the same on both sides.
    An alignment shorter than a window must be a whole item, and counts as one window.
    """
    size = min(WINDOW, len(equal))
    sums = np.concatenate(([0], np.cumsum(equal)))
    good = np.flatnonzero(sums[size:] - sums[:-size] >= size - replaceable(size))
    if not len(good):
        return None
    inside = np.flatnonzero(equal[good[0] : good[-1] + size]) + good[0]
    return int(inside[0]), int(inside[-1]) + 1


def find_passages(texts: pa.Array, benchmark: Benchmark) -> list[tuple[int, int, int, int, int]]:
    """(text, item, first word, end word, equal words) of each benchmark passage in `texts`."""
    found = words(texts, NOT_ALPHANUMERIC, lower=True)
    last, pairs = np.repeat(found.offsets[1:], found.counts), []
    for mask, (values, places, known) in benchmark.seeds.items():
        here = seed_hashes(found.hashes, mask)
        at = np.flatnonzero(known[here >> np.uint64(64 - _FILTER_BITS)])
        at = at[at + len(mask) <= last[at]]
        low, high = np.searchsorted(values, here[at], "left"), np.searchsorted(values, here[at], "right")
        n = high - low
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at, place = np.repeat(at, n), places[np.repeat(low, n) + nth]
        good = may_align(found, benchmark, at, place)
        pairs.append(np.stack((at[good], place[good])))
    at, place = np.concatenate(pairs, axis=1)
    text = np.searchsorted(found.offsets, at, "right") - 1
    item = np.searchsorted(benchmark.offsets, place, "right") - 1
    passages = []
    for t, i, shift in np.unique(np.stack((text, item, at - place)), axis=1).T.tolist():
        first = max(int(found.offsets[t]), int(benchmark.offsets[i]) + shift)
        end = min(int(found.offsets[t + 1]), int(benchmark.offsets[i + 1]) + shift)
        if end - first < min(WINDOW, int(benchmark.offsets[i + 1] - benchmark.offsets[i])):
            continue
        equal = found.hashes[first:end] == benchmark.hashes[first - shift : end - shift]
        if span := aligned_span(equal):
            begin = first - int(found.offsets[t])
            passages.append((t, i, begin + span[0], begin + span[1], int(equal[span[0] : span[1]].sum())))
    return passages


def _blocks(benchmark: DataFrame, id_column: str, text_column: str, min_words: int = 1) -> Iterator[Benchmark]:
    """The benchmark in blocks of about BLOCK_BYTES; repeated and empty items are harmless."""
    items = benchmark.select(benchmark[id_column].alias("item_id"), text_of(benchmark, text_column).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // BLOCK_BYTES + 1
    for block in range(n):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == block).collect()
        if rows:
            yield Benchmark.of([r["item_id"] for r in rows], [r["text"] for r in rows], min_words)


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id"
) -> DataFrame:
    """One row per passage found: doc_id, item_id, first_word, end_word, n_equal.

    Words are runs of letters and digits, A-Z lower-cased, counted from 0. A passage has a
    window of 13 aligned words of which at most 2 differ; a shorter item must occur whole,
    from 7 words on with at most one of them replaced.
    Documents without a passage have no row; null texts have none; rows without an id and
    repeated rows are searched like others; repeated items are each reported.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), text_of(docs, text_column).alias("text"))
    schema = "doc_id long, item_id long, first_word int, end_word int, n_equal int"
    result = spark.createDataFrame([], schema)
    for block in _blocks(benchmark, item_column, text_column="text"):
        sent = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in text_blocks(batches):
                if found := find_passages(batch.column("text"), sent.value):
                    text, item, first, end, equal = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id").take(pa.array(text)),
                            pa.array([sent.value.item_ids[i] for i in item], pa.int64()),
                            *(pa.array(x, pa.int32()) for x in (first, end, equal)),
                        ],
                        ["doc_id", "item_id", "first_word", "end_word", "n_equal"],
                    )

        result = result.unionByName(rows.mapInArrow(run, schema))
    return result


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", min_words: int = 1
) -> DataFrame:
    """The rows of `docs` in which no benchmark passage is found, with all their columns.

    Items of fewer than `min_words` words drop no document, for benchmarks with answers like
    "yes" that stand in most texts. Null and empty texts stay, repeated rows stay or go alike,
    and an empty table on either side changes nothing.
    """
    for block in _blocks(benchmark, "item_id", "text", min_words):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in text_blocks(batches, text_column=text_column):
                found = {text for text, *_ in find_passages(batch.column(text_column), sent.value)}
                yield batch.filter(pa.array([i not in found for i in range(batch.num_rows)]))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
