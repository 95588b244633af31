"""A word n-gram model of any order with interpolated modified Kneser-Ney smoothing.

Spark first counts the words and numbers them, frequent ones first. Texts then become small
numbers, and each task sends its grams, runs of `order` words, sorted and as steps from one to
the next: a few bytes each. Every range of grams is merged by one task, which writes it to the
shared folder as a sorted hash array. The distinct grams of one length tell the next step how
many different words stand before each shorter gram, and what follows each context.

Grams lie in the range of their last word but one, where most of both sums are complete. For a
word frequent enough to fill a range, they are spread by their last word, or one by one if
that is frequent as well. The number of ranges grows with the texts, so none outgrows a task.

Scoring tasks map the files into memory and look up the sorted grams of a block of texts,
so they touch only the pages that hold them, and the model may exceed memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_rates.llm.number_files import (
    key_arrays,
    mapped,
    packed,
    places,
    save_arrays,
    unpacked,
    value_arrays,
    values_at,
)
from cohort_rates.llm.text import mix, words
from cohort_rates.llm.work import open_folder, text_blocks, text_of, unique_name
from cohort_rates.sources.storage import new_work_dir

START, END = np.uint64(1), np.uint64(2)  # stand for the border before and after a text, as hashes
BEFORE, UNKNOWN, FIRST = 0, 1, 2  # numbers of the border before a text, of unknown words, and of the first word
ORDER = 3  # words of a gram
RANGE_BYTES = 16 << 20  # of text for each range of grams
WORDS_AT_ONCE = 3 << 20
SHARE = 8  # a word is frequent if it fills more than this part of a range
_ROWS = "part long, grams binary, contexts binary, summary binary"


def text_grams(tokens: np.ndarray, sizes: np.ndarray, order: int, before: int) -> list[np.ndarray]:
    """First to last word of the gram that ends at each token; texts have `sizes` tokens each."""
    texts, back = len(sizes), order - 1
    last = np.arange(len(tokens)) + back * (1 + np.repeat(np.arange(texts), sizes))
    padded = np.full(len(tokens) + texts * back, before, tokens.dtype)
    padded[last] = tokens
    return [padded[last - back + k] for k in range(order)]


def gram_keys(grams: list[np.ndarray]) -> np.ndarray:
    keys = np.zeros(len(grams[0]), np.uint64)
    for word in grams:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + word)
    return keys


def ranges(hashes: np.ndarray, n: int) -> np.ndarray:
    """The range, of `n` equal ones, that each hash lies in."""
    return (((mix(hashes) >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)).astype(np.int64)


def gram_ranges(grams: list[np.ndarray], parts: int, frequent: int) -> np.ndarray:
    """The range that each gram is counted in; numbers below `frequent` are those of frequent words."""
    by = gram_keys(grams)
    if len(grams) > 1:
        by = np.where(grams[-1] >= frequent, gram_keys(grams[-2:]), by)
        by = np.where(grams[-2] >= frequent, gram_keys(grams[-2:-1]), by)
    return ranges(by, parts)


def _by_size(grams: list[np.ndarray]) -> list[np.ndarray]:
    """The columns in the order that rows are sorted by: last but one, last, then backwards."""
    return [*grams[-2:], *grams[-3::-1]]


def _by_place(columns: list[np.ndarray]) -> list[np.ndarray]:
    return [*columns[:1:-1], *columns[:2]]


def _ranked(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers, sorted, and the place of each number among them."""
    if (most := int(column.max(initial=0))) > 1 << 26:
        return np.unique(column, return_inverse=True)
    present = np.zeros(most + 1, bool)
    present[column] = True
    return np.flatnonzero(present).astype(np.uint64), (np.cumsum(present) - 1)[column].astype(np.uint64)


def summed(grams: list[np.ndarray], values: list[np.ndarray] | None = None) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Distinct grams, sorted, and the sums of their `values`, or how often each occurs."""
    columns, known = _by_size(grams), None
    widths = [int(c.max(initial=0)).bit_length() for c in columns]
    if sum(widths) > 64:
        known, columns = zip(*map(_ranked, columns))
        widths = [len(k).bit_length() for k in known]
    if sum(widths) <= 64:
        key = np.zeros(len(columns[0]), np.uint64)
        for column, width in zip(columns, widths):
            key = (key << np.uint64(width)) | column
        order = None if values is None else np.argsort(key, kind="stable")  # quick on runs that are sorted already
        ordered = np.sort(key) if order is None else key[order]
        new = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(key) else np.zeros(0, np.int64)
        key, found = ordered[new], []
        for width in reversed(widths):
            found.append(key & np.uint64((1 << width) - 1))
            key = key >> np.uint64(width)
        columns = found[::-1]
    else:  # long grams of many different words
        order = np.lexsort(columns[::-1])
        moved = [np.concatenate(([True], c[order][1:] != c[order][:-1])) for c in columns]
        new = np.flatnonzero(np.logical_or.reduce(moved)) if len(order) else order
        columns = [c[order[new]] for c in columns]
    if known:
        columns = [k[c.astype(np.int64)] for k, c in zip(known, columns)]
    if values is None:
        sums = [np.diff(new, append=len(grams[0]))]
    else:
        sums = [np.add.reduceat(v[order], new) if len(new) else v[:0] for v in values]
    return _by_place(columns), sums


def _by_part(part: np.ndarray) -> np.ndarray:
    """The order that puts rows of one range together, otherwise as they were."""
    return np.argsort(part.astype(np.min_scalar_type(int(part.max(initial=0)))), kind="stable")


def _rows(part: np.ndarray, columns: list[np.ndarray], values: list[np.ndarray], name: str) -> pa.RecordBatch:
    """A row for each range, with its sorted grams and their values packed in column `name`."""
    order = _by_part(part)
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(part[order])) + 1, [len(part)]))
    pieces = [
        packed([c[order[a:b]] for c in columns], [v[order[a:b]] for v in values]) for a, b in zip(cuts[:-1], cuts[1:])
    ]
    numbers = pa.array(part[order[cuts[:-1]]], pa.int64())
    other = pa.nulls(len(pieces), pa.binary())
    found = {"part": numbers, "grams": other, "contexts": other, "summary": other, name: pa.array(pieces, pa.binary())}
    return pa.RecordBatch.from_pydict(found)


def _joined(table: pa.Table, name: str, columns: int) -> list[np.ndarray]:
    pieces = [unpacked(x) for x in table.column(name).to_pylist() if x is not None]
    return [np.concatenate(c) for c in zip(*pieces)] if pieces else [np.zeros(0, np.uint64)] * columns


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words, each text's followed by END, and how many tokens each text has."""
    found = words(texts, lower=True)
    return np.insert(found.hashes, found.offsets[1:], END), found.counts + 1


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The tokens of many texts at once."""
    held, size = [], 0
    for batch in text_blocks(batches):
        held.append(text_tokens(batch.column("text")))
        size += len(held[-1][0])
        if size >= WORDS_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _count_words(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _ in _blocks(batches):
            found, counts = np.unique(tokens, return_counts=True)
            yield _rows(ranges(found, parts), [found], [counts], "grams")

    return run


def _number_words(folder: str, parts: int):
    """Save the words of a range with their numbers, most frequent first; return how many have which count."""

    def run(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        found, counts = _joined(table, "grams", 2)
        (found,), (counts,) = summed([found], [counts.astype(np.int64)])
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(order), np.uint64)
        rank[order] = np.arange(len(order))
        different, first = np.unique(-counts[order], return_index=True)
        rank = rank.astype(np.min_scalar_type(len(rank)))
        own = {"rank": rank, "counts": -different, "first": first}
        save_arrays(folder, f"words-{part}", key_arrays(found, exact=True) | own)
        sizes = np.bincount(np.frexp(counts.astype(float))[1], minlength=65)  # by the bits of the count
        return pa.table({"summary": pa.array([np.append(sizes, counts.sum()).astype(np.int64).tobytes()], pa.binary())})

    return run


def _rows_by_part(part: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    order = _by_part(part)
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(cuts)):
        yield int(p), order[cuts[p] : cuts[p + 1]]


def word_numbers(folder: str, parts: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and count of each word; unknown ones have the number UNKNOWN and the count 0."""
    numbers, counts = np.full(len(hashes), UNKNOWN, np.uint64), np.zeros(len(hashes), np.int64)
    numbers[hashes == START] = BEFORE
    for p, here in _rows_by_part(ranges(hashes, parts), parts):
        if (known := mapped(folder, f"words-{p}")) is None:
            continue
        place = places(known, hashes[here])
        here, place = here[place >= 0], place[place >= 0]
        rank = known["rank"][place].astype(np.int64)
        numbers[here] = FIRST + rank * parts + p
        counts[here] = known["counts"][np.searchsorted(known["first"], rank, side="right") - 1]
    return numbers, counts


def _count_grams(folder: str, parts: int, order: int, frequent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, sizes in _blocks(batches):
            found, which = np.unique(tokens, return_inverse=True)
            tokens = word_numbers(folder, parts, found)[0][which]
            grams, counts = summed(text_grams(tokens, sizes, order, BEFORE))
            yield _rows(gram_ranges(grams, parts, frequent), _by_size(grams), counts, "grams")

    return run


def _save(folder: str, name: str, grams: list[np.ndarray], values: list[np.ndarray]) -> None:
    keys = gram_keys(grams)
    order = np.argsort(keys)
    rows = np.stack([v[order] for v in values], 1)
    save_arrays(folder, name, key_arrays(keys[order]) | value_arrays(rows))


def _worth_saving(context: list[np.ndarray], total: np.ndarray) -> np.ndarray:
    """All but contexts of several words that occur once: they are known from the grams of their length."""
    return (total > 1) | (context[-1] == BEFORE) | (len(context) < 2)


def _merge(folder: str, parts: int, length: int, order: int, frequent: int):
    """Save the grams of `length` words, and what follows them as contexts; pass on what they tell of shorter ones."""

    def run(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        *columns, n = _joined(table, "grams", length + 1)
        grams, (n,) = summed(_by_place(columns), [n.astype(np.int64)])
        if len(n):
            _save(folder, f"gram-{length}-{part}", grams, [n])
        columns = _joined(table, "contexts", length + 4)
        contexts, followers = summed(_by_place(columns[:length]), [c.astype(np.int64) for c in columns[length:]])
        keep = _worth_saving(contexts, followers[0])
        if keep.any():
            _save(folder, f"context-{length}-{part}", [c[keep] for c in contexts], [f[keep] for f in followers])
        summaries = [np.frombuffer(x, np.int64) for x in table.column("summary").to_pylist() if x is not None]
        summary = sum(summaries, np.zeros(4 * (order + 1), np.int64)).reshape(order + 1, 4)
        summary[length] += np.bincount(np.minimum(n, 5), minlength=6)[1:5]
        if length == 1:
            summary[0, 0] += n.sum()
        none = pa.nulls(1, pa.binary())
        own = [pa.array([part], pa.int64()), none, none, pa.array([summary.tobytes()], pa.binary())]
        rows = [pa.RecordBatch.from_arrays(own, ["part", "grams", "contexts", "summary"])]
        if len(n) and length > 1:
            shorter, counts = summed(grams[1:])
            rows.append(_rows(gram_ranges(shorter, parts, frequent), _by_size(shorter), counts, "grams"))
            followers = [n, *(x.astype(np.int64) for x in (n == 1, n == 2, n >= 3))]
            contexts, followers = summed(grams[:-1], followers)
            # What follows a frequent word is spread over ranges, so its sums are not complete yet.
            keep = _worth_saving(contexts, followers[0]) | (contexts[-1] < frequent)
            if keep.any():
                contexts, followers = ([c[keep] for c in x] for x in (contexts, followers))
                rows.append(_rows(ranges(gram_keys(contexts), parts), _by_size(contexts), followers, "contexts"))
        return pa.Table.from_batches(rows)

    return run


def discounts(of_each: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 1, 2 and 3 or more.

    Few texts can leave a count unseen; the estimates are then held inside their bounds.
    """
    n1, n2, n3, n4 = np.maximum(of_each, 1).astype(float)
    y = n1 / (n1 + 2 * n2)
    return np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [0.95, 1.9, 2.85])


class KneserNey:
    """A trained model: the folder of its arrays and the totals over all of them."""

    def __init__(self, folder: str, parts: int, order: int, frequent: int, words: tuple[int, int], totals: np.ndarray):
        self.folder, self.parts, self.order, self.frequent = folder, parts, order, frequent
        self.tokens, self.types = words  # a text's end is a token too
        self.low_total = int(totals[0, 0])
        self.low_of_each = totals[1]
        self.cuts = [discounts(x) for x in totals[1:]]  # by the length of a gram, from 1 on

    def find(self, kind: str, grams: list[np.ndarray], width: int) -> np.ndarray:
        """The `width` values of each gram or context, one row for each value; 0 where it is unknown."""
        if len(grams) == 1 and len(grams[0]) > 1:  # few different words
            known, which = _ranked(grams[0])
            if len(known) < len(which):
                return self.find(kind, [known], width)[:, which.astype(np.int64)]
        values, keys = np.zeros((len(grams[0]), width), np.int64), gram_keys(grams)
        part = gram_ranges(grams, self.parts, self.frequent) if kind == "gram" else ranges(keys, self.parts)
        for p, here in _rows_by_part(part, self.parts):
            if known := mapped(self.folder, f"{kind}-{len(grams)}-{p}"):
                here = here[np.argsort(keys[here])]  # neighbours in the arrays are looked up together
                place = places(known, keys[here])
                values[here[place >= 0]] = values_at(known, place[place >= 0])
        return values.T

    def followers(self, context: list[np.ndarray]) -> np.ndarray:
        """What follows each context: the sum of the counts, and how many are 1, 2 and more."""
        found = self.find("context", context, 4)
        if len(context) > 1:
            once = np.flatnonzero(found[0] == 0)
            once = once[self.find("gram", [c[once] for c in context], 1)[0] > 0]
            found[:2, once] = 1
        return found

    def chances(self, grams: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of the last word of each gram of numbers after the others."""
        (before,) = self.find("gram", grams[-1:], 1)
        take = np.concatenate(([0.0], self.cuts[0]))
        of_each = [*self.low_of_each[:2], self.types - self.low_of_each[:2].sum()]
        spread = (self.cuts[0] * of_each).sum() if self.low_total else 1
        chance = (np.maximum(before - take[np.minimum(before, 3)], 0) + spread / (self.types + 1)) / max(1, self.low_total)
        for length in range(2, len(grams) + 1):
            gram, cut = grams[-length:], self.cuts[length - 1]
            (count,) = self.find("gram", gram, 1)
            total, *followers = self.followers(gram[:-1])
            seen, take = np.maximum(total, 1), np.concatenate(([0.0], cut))
            left = np.where(total > 0, cut @ np.stack(followers) / seen, 1.0)
            chance = np.maximum(count - take[np.minimum(count, 3)], 0) / seen + left * chance
        return np.log10(chance)

    def look_up(self, *hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of the last word of each gram of word hashes, and that word's count.

        Grams may be shorter than the model's order; the last word is then judged by the shorter context.
        """
        found = [word_numbers(self.folder, self.parts, x) for x in hashes]
        return self.chances([numbers for numbers, _ in found]), found[-1][1]

    def score(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """For each text: tokens, known tokens, log10 probability by add-one word counts and by the model."""
        tokens, sizes = text_tokens(texts)
        found, which = np.unique(tokens, return_inverse=True)
        numbers, counts = word_numbers(self.folder, self.parts, found)
        grams = text_grams(numbers[which], sizes, self.order, BEFORE)
        _, one, gram = np.unique(gram_keys(grams), return_index=True, return_inverse=True)
        chance = self.chances([word[one] for word in grams])[gram]
        base = np.log10((counts + 1) / (self.tokens + self.types + 1))[which]
        starts = np.cumsum(sizes) - sizes
        return sizes, *(np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64)[which], base, chance))


def train(
    texts: DataFrame,
    folder: str | None = None,
    text_column: str = "text",
    order: int = ORDER,
    range_bytes: int = RANGE_BYTES,
) -> KneserNey:
    """Count the runs of up to `order` words of all `texts`; the arrays go to `folder` in shared storage.

    A null text is an end alone. Repeated rows count each time. A model of no texts gives every
    word the same small chance.
    """
    if order < 2:
        raise ValueError(f"order is {order}; a gram needs a word and at least one before it")
    folder = folder or new_work_dir(texts.sparkSession, "language-model")
    open_folder(folder)
    rows = texts.select(text_of(texts, text_column).alias("text"))
    parts = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // range_bytes

    counted = rows.mapInArrow(_count_words(parts), _ROWS)
    counted = counted.groupBy("part").applyInArrow(_number_words(folder, parts), "summary binary")
    sizes = np.array([np.frombuffer(r[0], np.int64) for r in counted.collect()] or [np.zeros(66, np.int64)])
    tokens, types = int(sizes[:, -1].sum()), int(sizes[:, :-1].sum())
    least = (tokens // (SHARE * parts)).bit_length()  # bits of a frequent word's count
    frequent = FIRST + parts * int(sizes[:, least:-1].sum(1).max())

    rows = rows.mapInArrow(_count_grams(folder, parts, order, frequent), _ROWS)
    for length in range(order, 0, -1):
        rows = rows.groupBy("part").applyInArrow(_merge(folder, parts, length, order, frequent), _ROWS)
    summaries = rows.where("summary is not null").select("summary").collect()  # one a range
    totals = sum((np.frombuffer(r[0], np.int64) for r in summaries), np.zeros(4 * (order + 1), np.int64))
    return KneserNey(folder, parts, order, frequent, (tokens, types), totals.reshape(order + 1, 4))


def text_scores(docs: DataFrame, model: KneserNey, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score, score for each row of `docs`.

    Tokens are the words between white space, A-Z lower-cased, and one end. Scores are log10
    probabilities of the whole text, by add-one word frequencies and by the model. A null
    text is the end alone; repeated rows and rows without an id are scored like others.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, 4 << 20):
            n, known, base, chance = sent.value.score(batch.column("text"))
            columns = [batch.column("doc_id"), *map(pa.array, (n, known, np.full(len(n), sent.value.tokens), base, chance))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), text_of(docs, text_column).alias("text"))
    return rows.mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def held_out(docs: DataFrame, id_column: str = "doc_id"):
    """True for the seventh of the ids that is kept from training."""
    return F.crc32(docs[id_column].cast("string")) % 7 == 2
