"""Packing documents into as few fixed-length token sequences as possible.

Only lengths matter for packing, and a piece is at most one sequence long, so the whole
problem fits in a histogram with one bin per length however many documents there are.
The linear program over that histogram asks how often to use each way of filling a sequence,
in fractions, so that every length is placed. It is solved with multiplicative weights. A
knapsack dynamic program finds the fillings worth most at the present price of each length,
among them the best one with a piece of each length. Fillings are then used more often where
their lengths are still short of places and less where they have too many, and the prices
follow. Whole uses are kept, and the pieces left over are placed best fit, longest first. As
rounding may cost more than the program saves, the plan of best fit alone is kept where it
needs fewer sequences. Pieces then find their places by joining the plan on their length and
their number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohort_rates.llm.tokens import encoder, tokenizer_definition
from cohort_rates.llm.work import text_of, written

SEQUENCE_LENGTH = 2048
END = 0  # the id after each document
ROUNDS = 12  # times that prices are set and new fillings sought
STEPS = 300  # changes of weights in a round
GOOD = 0.97  # what a filling has to be worth, as a share of the best one

Filling = tuple[tuple[int, int], ...]  # (length, pieces of it), longest first


def dearest_fillings(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each space, the highest total price of pieces that fit, and the last of them (0: none).

    prices[length] is 0 for lengths that do not occur; the last entry is for a whole sequence.
    """
    lengths = np.flatnonzero(prices)
    worth, last = np.zeros(len(prices)), np.zeros(len(prices), np.int64)
    usable = np.searchsorted(lengths, np.arange(len(prices)), side="right")
    for space in range(1, len(prices)):
        worth[space] = worth[space - 1]
        if usable[space]:
            fit = lengths[: usable[space]]
            value = worth[space - fit] + prices[fit]
            best = value.argmax()
            if value[best] > worth[space]:
                worth[space], last[space] = value[best], fit[best]
    return worth, last


def _good_fillings(prices: np.ndarray) -> Iterator[tuple[int, ...]]:
    """The lengths, longest first, in the best filling with each length, if that is worth its sequence."""
    worth, last = dearest_fillings(prices)
    room = len(prices) - 1
    for length in np.flatnonzero(prices).tolist():
        if prices[length] + worth[room - length] < GOOD * worth[room]:
            continue
        held, space = [length], room - length
        while space > 0:
            if last[space]:
                held.append(int(last[space]))
            space -= int(last[space]) or 1
        yield tuple(sorted(held, reverse=True))


def fractional_plan(pieces: np.ndarray, rounds: int = ROUNDS, steps: int = STEPS) -> dict[Filling, float]:
    """How often to use each filling, in fractions, to place close to pieces[length] of each length."""
    room, lengths = len(pieces) - 1, np.flatnonzero(pieces)
    wanted, row = pieces[lengths].astype(float), np.zeros(len(pieces), np.int64)
    row[lengths] = np.arange(len(lengths))
    chance = np.random.default_rng(0)  # settles which of equally good fillings are found
    prices, known = lengths / room, {}
    rows, fillings, times = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for number in range(rounds if len(lengths) else 0):
        varied = np.zeros(len(pieces))
        varied[lengths] = prices * (1 + 0.002 * chance.random(len(lengths)))
        new = [f for f in dict.fromkeys(_good_fillings(varied)) if f not in known]
        if new:
            rows = np.concatenate([rows, *(row[list(f)] for f in new)])
            fillings = np.concatenate([fillings, np.repeat(np.arange(len(new)) + len(known), list(map(len, new)))])
            share = wanted @ lengths / room / len(new) * (0.1 if number else 1)
            times = np.concatenate([times, np.full(len(new), share)])
            known |= {f: len(known) + k for k, f in enumerate(new)}
        held = np.bincount(fillings)
        for _ in range(steps):
            lack = wanted / np.maximum(np.bincount(rows, times[fillings], len(lengths)), 1e-9)
            times *= np.exp(1.5 * np.bincount(fillings, np.log(np.clip(lack, 0.2, 5))[rows]) / held)
        prices = prices * np.clip(lack, 0.5, 2) ** 0.3
    return {tuple(sorted(Counter(f).items(), reverse=True)): float(times[k]) for f, k in known.items()}


def best_fit(pieces: np.ndarray, plan: Counter[Filling]) -> Counter[Filling]:
    """`plan` with `pieces` added, longest first, each to the fullest sequence that has room."""
    room = len(pieces) - 1
    open_by_space: dict[int, Counter[Filling]] = defaultdict(Counter)
    for filling, times in plan.items():
        open_by_space[room - sum(length * n for length, n in filling)][filling] += times
    for length in range(room, 0, -1):
        waiting = int(pieces[length])
        while waiting:
            space = min((s for s, held in open_by_space.items() if s >= length and held), default=None)
            if space is None:
                each = min(waiting, room // length)
                filling, times = ((length, each),), waiting // each
                open_by_space[room - each * length][filling] += times
                waiting -= each * times
                continue
            filling, there = next(iter(open_by_space[space].items()))
            each = min(waiting, space // length)
            times = min(there, waiting // each)
            open_by_space[space][filling] -= times
            if there == times:
                del open_by_space[space][filling]
            held = Counter(dict(filling))
            held[length] += each
            open_by_space[space - each * length][tuple(sorted(held.items(), reverse=True))] += times
            waiting -= each * times
    total: Counter[Filling] = Counter()
    for held in open_by_space.values():
        total.update(held)
    return total


def packing_plan(pieces: np.ndarray) -> Counter[Filling]:
    """Whole uses of fillings that place exactly pieces[length] pieces of each length."""
    whole: Counter[Filling] = Counter()
    left = pieces.astype(np.int64).copy()
    for filling, times in sorted(fractional_plan(pieces).items(), key=lambda item: -item[1]):
        times = min([int(times), *(int(left[length] // n) for length, n in filling)])
        if times:
            whole[filling] += times
            for length, n in filling:
                left[length] -= n * times
    plans = best_fit(left, whole), best_fit(pieces, Counter())
    return min(plans, key=lambda plan: sum(plan.values()))


def places(plan: Counter[Filling]) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first piece number, end, pieces a sequence, first sequence, offset) of each run of places."""
    rows, given, sequence = [], Counter(), 0
    for filling, times in sorted(plan.items(), reverse=True):
        offset = 0
        for length, n in filling:
            rows.append((length, given[length], given[length] + n * times, n, sequence, offset))
            given[length] += n * times
            offset += n * length
        sequence += times
    return rows


def token_pieces(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE_LENGTH, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each text's ids and an end id, cut into pieces of `size`, of which the first may be shorter.

    One row per piece: doc_id, piece, start, length, ids_crc32, and its number among the
    task's pieces of that length (task, number).
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, task, seen = encoder(definition.value), TaskContext.get().partitionId(), Counter()
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memoryview(encode_text(text.as_py()) + end)
                total = len(ids) // 4
                start, length, piece = 0, (total - 1) % size + 1, 0
                while start < total:
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((doc_id, piece, start, length, crc, task, seen[length]))
                    seen[length] += 1
                    start, length, piece = start + length, size, piece + 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), text_of(docs, text_column).alias("text"))
    return rows.mapInArrow(run, ", ".join(f"{name} long" for name in names))


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    size: int = SEQUENCE_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Where each piece of each document lies in sequences of at most `size` ids.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset. Sequences are
    filled from offset 0 without gaps. A null or empty text is one piece holding the end
    id alone; rows without an id and repeated rows are packed like any others; an empty
    table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = written(
        token_pieces(docs, tokenizer or tokenizer_definition(), size, id_column, text_column), "token-pieces"
    )
    by_task = written(pieces.groupBy("task", "length").count(), "piece-counts")
    histogram = np.zeros(size + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most `size` rows
        histogram[row["length"]] = row["n"]
    plan = spark.createDataFrame(
        places(packing_plan(histogram)),
        "length long, first long, end long, each long, first_sequence long, first_offset long",
    )
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(offsets, ["task", "length"]).withColumn("n", F.col("before") + F.col("number"))
    here = (F.col("n") >= F.col("first")) & (F.col("n") < F.col("end"))
    placed = numbered.join(F.broadcast(plan.withColumnRenamed("length", "long")), (F.col("length") == F.col("long")) & here)
    at = F.col("n") - F.col("first")
    return placed.select(
        "doc_id",
        F.col("piece").cast("int").alias("piece"),
        "start",
        "length",
        "ids_crc32",
        (F.col("first_sequence") + F.floor(at / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + (at % F.col("each")) * F.col("length")).alias("offset"),
    )
