"""Quality votes, licence statements, the language model and benchmark passages."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohort_rates.llm import decontaminate, language_model, licences, number_files, quality
from cohort_rates.llm.text import words
from tests.llm.texts import changed, frame, odd_texts, sentence

LICENCE_ROWS = [
    (1, "CC by cc-by, cc by"),
    (2, "All rights. RESERVED General public\nlicense"),
    (3, "x " * 50 + "Released under the MIT License."),
    (4, "Permission is hereby granted, free of charge, to any human obtaining a copy of this software"),
    (5, "by cc general license reserved"),
    (6, None),
    (None, "the the all rights reserved all rights reserved"),
]


def test_licence_phrases_equal_brute_force(spark):
    rows = LICENCE_ROWS + odd_texts()
    want = Counter()
    for doc_id, text in rows:
        listed = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [
            (i, label)
            for phrase, label in licences.PHRASES.items()
            for i in range(len(listed))
            if listed[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in found]
        labels = ",".join(sorted({label for _, label in found}))
        want[doc_id, len(listed), len(found), min(starts, default=None), max(starts, default=None), labels] += 1
    result = licences.licence_statements(frame(spark, rows)).collect()
    assert Counter(tuple(r)[:6] for r in result) == want
    by_id = {r.doc_id: r for r in result if r.doc_id is not None}
    assert by_id[3].labels == "mit" and by_id[3].score == 1.0 and by_id[3].spans[0].first_word == 50
    assert by_id[4].labels == "mit" and 0.7 <= by_id[4].score < 1  # one word of the notice differs
    assert by_id[5].labels == "" and by_id[5].score == 0


def test_model_probabilities_sum_to_one(spark):
    model = language_model.train(spark.createDataFrame([("a b a c",), ("a b b",), ("c a b a",), ("b",)], "text string"))
    known = words(pa.array(["a b c unseen"])).hashes
    second = np.append(known, language_model.END)  # `unseen` stands for all other words
    for first in (*known, language_model.START):
        assert 10 ** model.look_up(np.full(5, first), second)[0].sum(initial=0) > 0
        assert (10 ** model.look_up(np.full(5, first), second)[0]).sum() == pytest.approx(1)


def test_model_heeds_more_than_one_word_before(spark):
    rows = [("a b c",), ("x b d",)] * 20
    model = language_model.train(spark.createDataFrame(rows, "text string"))
    known = words(pa.array(["a b c d x unseen"])).hashes
    chance, _ = model.look_up(known[[0, 4]], known[[1, 1]], known[[2, 2]])  # c after "a b" and after "x b"
    assert 10 ** chance[0] > 0.9 and 10 ** chance[1] < 0.1
    second = np.append(known, language_model.END)
    for first in (*known, language_model.START):
        for middle in known:
            chance, _ = model.look_up(np.full(7, first), np.full(7, middle), second)
            assert (10**chance).sum() == pytest.approx(1)


def test_whole_licence_texts_are_found_and_told_apart():
    automaton = licences.LicenceAutomaton()
    for label, text in licences.TEXTS:
        listed = text.split()
        body = " ".join("changed" if i % 40 == 7 else w for i, w in enumerate(listed[len(listed) // 4 :]))
        for part in (text, body):  # the body lacks the opening and has words replaced
            (found,) = licences.scan(pa.array([f"{sentence(70, 50)} {part} {sentence(71, 50)}"]), automaton)
            assert {span[0] for span in found["spans"]} == {label}, (label, found["spans"])
    notices = {
        "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "epl": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0",
        "lgpl": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    }
    for (label, _), found in zip(notices.items(), licences.scan(pa.array(notices.values()), automaton)):
        assert {span[0] for span in found["spans"]} == {label}


def test_grams_of_a_frequent_word_are_spread_over_all_ranges(spark):
    rows = [(" ".join(f"the w{i}x{j}" for j in range(100)),) for i in range(80)]
    model = language_model.train(spark.createDataFrame(rows, "text string"), order=2, range_bytes=10_000)
    files = [number_files.mapped(model.folder, f"gram-2-{p}") for p in range(model.parts)]
    sizes = [len(f["code"]) for f in files if f]
    assert model.parts > 7 and sum(sizes) == 2 * 8000 + 1 and max(sizes) < 1.2 * sum(sizes) / model.parts
    the, _ = language_model.word_numbers(model.folder, model.parts, words(pa.array(["the"])).hashes)
    assert model.followers([the]).ravel().tolist() == [8000, 8000, 0, 0]


def _kneser_ney(texts: list[str], order: int):
    """Chance of a word after others by the definition of the model, with every gram in a dictionary."""
    lists = [[None] * (order - 1) + t.split() + ["</s>"] for t in texts]
    grams = {order: Counter(tuple(t[i : i + order]) for t in lists for i in range(len(t) - order + 1))}
    for n in range(order, 1, -1):
        grams[n - 1] = Counter(gram[1:] for gram in grams[n])
    cuts = {}
    for n, counts in grams.items():
        of_each = Counter(counts.values())
        cuts[n] = [0, *language_model.discounts(np.array([of_each[k] for k in (1, 2, 3, 4)]))]

    def chance(gram: tuple) -> float:
        if not gram:
            return 1 / (len(grams[1]) + 1)
        n = len(gram)
        after = [c for g, c in grams[n].items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        count = grams[n][gram]
        left = sum(cuts[n][min(c, 3)] for c in after)
        return (max(count - cuts[n][min(count, 3)], 0) + left * chance(gram[1:])) / sum(after)

    return chance


@pytest.mark.parametrize("order, range_bytes", [(2, 200), (3, 150), (3, 1 << 20), (4, 150)])
def test_model_equals_its_definition(spark, order, range_bytes):
    chance = random.Random(order)
    texts = [" ".join(chance.choices("abcdefghij", range(10, 0, -1), k=chance.randrange(12))) for _ in range(90)]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"), None, "text", order, range_bytes)
    assert (model.parts > 3) == (range_bytes < 1000)
    expected, tests = _kneser_ney(texts, order), [*texts[:20], "a b x a b a", "", "j j j j j"]
    *_, scores = model.score(pa.array(tests))
    for text, score in zip(tests, scores):
        tokens = [None] * (order - 1) + text.split() + ["</s>"]
        want = sum(math.log10(expected(tuple(tokens[i : i + order]))) for i in range(len(tokens) - order + 1))
        assert score == pytest.approx(want)


def test_counts_beyond_32_bits_stay_whole(tmp_path):
    folder, many = str(tmp_path), 6_000_000_000
    word = words(pa.array(["a"])).hashes
    counted = pa.Table.from_batches([language_model._rows(np.array([0]), [word], [np.array([many])], "grams")] * 2)
    language_model._number_words(folder, 1)(counted)
    assert language_model.word_numbers(folder, 1, word)[1].tolist() == [2 * many]
    gram = [np.array([n], np.uint64) for n in (2, 3, 4)]
    rows = [language_model._rows(np.array([0]), language_model._by_size(gram), [np.array([many])], "grams")] * 2
    table = pa.Table.from_batches(rows)
    for length in (3, 2, 1):
        table = language_model._merge(folder, 1, length, 3, 0)(table)
    model = language_model.KneserNey(folder, 1, 3, 0, (2 * many, 1), np.ones((4, 4)))
    assert model.find("gram", gram, 1).tolist() == [[2 * many]]
    assert model.followers(gram[:2]).ravel().tolist() == [2 * many, 0, 0, 1]
    followers = [np.array([many])] * 4
    rows = [language_model._rows(np.array([0]), language_model._by_size(gram[:2]), followers, "contexts")] * 2
    other = str(tmp_path / "other")
    language_model._merge(other, 1, 2, 3, 0)(pa.Table.from_batches(rows))
    assert number_files.values_at(number_files.mapped(other, "context-2-0"), np.array([0])).tolist() == [[2 * many] * 4]


def test_numbers_survive_packing():
    chance = np.random.default_rng(8)
    for n in (0, 1, 5000):
        rows = np.sort(chance.integers(0, [[9], [70], [1 << 40]], (3, n)).T.copy().view("i8,i8,i8").ravel())
        columns = [rows[f].astype(np.uint64) for f in rows.dtype.names]
        other = chance.integers(0, 1 << 63, n, np.uint64)
        again = number_files.unpacked(number_files.packed(columns, [other]))
        assert all(np.array_equal(a, b) for a, b in zip([*columns, other], again, strict=True))
    values = np.minimum(chance.zipf(1.2, (20_000, 2)), 1 << 40)
    arrays = number_files.value_arrays(values)
    assert len(arrays["rare"]) and np.array_equal(number_files.values_at(arrays, np.arange(20_000)), values)


def test_language_model_scores(spark):
    chance = random.Random(1)
    follow = {w: chance.sample("abcdefgh", 2) for w in "abcdefgh"}  # each word has two successors

    def text() -> str:
        listed = [chance.choice("abcdefgh")]
        while len(listed) < 60:
            listed.append(chance.choice(follow[listed[-1]]))
        return " ".join(listed)

    train, test = [(i, text()) for i in range(80)], [(i, text()) for i in range(100, 110)] + odd_texts()
    counts = Counter(w for _, t in train for w in [*t.encode().split(), None])
    total, types = sum(counts.values()), len(counts)
    model = language_model.train(frame(spark, train))
    result = language_model.text_scores(frame(spark, test), model).collect()
    want = Counter()
    for doc_id, t in test:
        tokens = [*(t or "").encode().lower().split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in tokens)
        want[doc_id, len(tokens), sum(counts[w] > 0 for w in tokens), total, round(base, 3)] += 1
    assert Counter((*tuple(r)[:4], round(r.base_score, 3)) for r in result) == want
    chain = [r for r in result if r.doc_id is not None and r.doc_id >= 100]
    assert sum(r.score for r in chain) > 0.6 * sum(r.base_score for r in chain)


def test_quality_vote_on_held_out_texts(spark):
    def text(i: int, good: int) -> str:
        plain = sentence(i, 40)
        return plain if good else plain.replace(" ", "!! " if i % 4 else " | ").upper()

    rows = [(text(i, good), good) for i in range(150) for good in (0, 1)] + [("no label", None)]
    model = quality.fit(spark.createDataFrame(rows, "text string, label int"))
    test = [(2 * i + good, text(i, good)) for i in range(200, 240) for good in (0, 1)]
    scores = {r.doc_id: r.score for r in quality.quality_scores(frame(spark, test), model).collect()}
    assert all((scores[i] >= 0.5) == i % 2 for i, _ in test)
    odd = quality.quality_scores(frame(spark, odd_texts()), model).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r.score <= 1 for r in odd)
    kept = quality.drop_low_quality(frame(spark, test), model)
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in test if i % 2}
    assert kept.columns == frame(spark, []).columns


def test_without_labels_every_score_is_one_half(spark):
    model = quality.fit(spark.createDataFrame([], "text string, label int"))
    assert {r.score for r in quality.quality_scores(frame(spark, odd_texts()), model).collect()} == {0.5}


def test_any_two_replacements_in_a_window_are_found():
    item = sentence(50, 13)
    bench = decontaminate.Benchmark.of([5], [item])
    listed = item.split(" ")
    for i in range(13):
        for j in range(i):
            text = " ".join("other" if k in (i, j) else w for k, w in enumerate(listed))
            assert decontaminate.find_passages(pa.array([f"before {text} after"]), bench)
    assert not decontaminate.find_passages(pa.array([changed(item, 1, 6), sentence(51, 300), "", None]), bench)


def test_short_items_are_found_whole_and_with_one_replacement():
    for n in range(1, 13):
        item = [f"w{n}x{i}" for i in range(n)]
        bench = decontaminate.Benchmark.of([5], [" ".join(item)])
        texts = [f"before {' '.join(item)} after", *(" ".join("other" if k == i else w for k, w in enumerate(item)) for i in range(n))]
        found = {text for text, *_ in decontaminate.find_passages(pa.array(texts), bench)}
        assert found == (set(range(n + 1)) if n >= 7 else {0})
        assert not decontaminate.find_passages(pa.array([" ".join(item[1:]), " ".join(item[:-1]), "", None]), bench)


def test_benchmark_passages_and_clean_documents(spark):
    items = [(1, sentence(60, 30)), (2, sentence(61, 9)), (3, None), (3, ""), (None, sentence(62, 20)), (4, "a b")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = odd_texts() + [(100, f"{sentence(63, 9)} {changed(items[0][1], 2, 3)}, x"), (101, re.sub("[a-g]", lambda m: m[0].upper(), items[1][1]))]
    rows += [(102, f"x {items[4][1]}"), (103, items[0][1][: len(items[0][1]) // 3])]
    found = decontaminate.benchmark_passages(frame(spark, rows), benchmark).collect()
    listed = [(i, re.sub(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ", f" {t or ''} ").lower()) for i, t in rows]
    short = {(i, 4) for i, t in listed if " a b " in t}
    assert {(82, 4), (83, 4)} <= short
    assert {(r.doc_id, r.item_id) for r in found} == {(100, 1), (101, 2), (102, None)} | short
    clean = decontaminate.drop_contaminated(frame(spark, rows), benchmark)
    dropped = {100, 101, 102} | {i for i, _ in short}
    assert Counter(r.doc_id for r in clean.collect()) == Counter(i for i, _ in rows if i not in dropped)
    assert decontaminate.benchmark_passages(frame(spark, rows), benchmark.limit(0)).count() == 0


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert licences.licence_statements(empty).count() == 0
    model = language_model.train(empty)
    assert language_model.text_scores(empty, model).count() == 0
    assert all(math.isfinite(r.score) for r in language_model.text_scores(frame(spark, odd_texts()), model).collect())
