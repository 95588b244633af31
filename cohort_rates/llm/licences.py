"""Licence statements in documents, found with a suffix automaton of licence texts.

The automaton holds every run of words of every template. Reading a document through it
gives, at each word, the longest run ending there that some template contains (matching
statistics). Runs of a template that follow each other in both texts are chained, so a
statement with a few words changed is still covered. Only places where two words in a row
are a pair of some notice, or five in a row stand in some whole text, are read; no run that
counts can lie anywhere else.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohort_rates.llm.text import NOT_ALPHANUMERIC, sequence_hashes, words
from cohort_rates.llm.work import text_blocks, text_of

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Openings of common licence notices, and short statements that name a licence.
NOTICES = (
    ("mit", "released under the MIT License"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the Apache License Version 2 0"),
    ("apache", "you may not use this file except in compliance with the License"),
    ("gpl", "licensed under the GNU General Public License version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the GNU General Public License"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under a Creative Commons Attribution 4 0 International License"),
    ("cc-by-nc", "licensed under CC BY NC 4 0"),
    ("cc-by-sa", "licensed under CC BY SA 4 0"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution ShareAlike 4 0 International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution NonCommercial 4 0 International License"),
    ("cc0", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("cc0", "released under CC0 1 0 Universal"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the GNU Lesser General Public License"),
    ("agpl", "you can redistribute it and or modify it under the terms of the GNU Affero General Public License"),
    ("mpl", "this source code form is subject to the terms of the Mozilla Public License v 2 0"),
    ("mpl", "the contents of this file are subject to the Mozilla Public License Version 1 1"),
    ("epl", "this program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("isc", "released under the ISC License"),
    ("zlib", "released under the zlib License"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)
# Whole licence texts; a file is named after its label and version.
TEXTS = tuple(
    (file.name.split("_")[0], file.read_text("utf-8"))
    for file in sorted(files(__package__).joinpath("licence_texts").iterdir(), key=lambda file: file.name)
    if file.name.endswith(".txt")
)
TEMPLATES = NOTICES + TEXTS
WHOLE_TEXT = 40  # words from which on a template counts as a whole text
MIN_RUN, MIN_TEXT_RUN = 2, 5  # words in a row of a notice and of a whole text
MAX_GAP, MAX_TEXT_GAP = 3, 12  # words between two chained runs; names of holders stand in whole texts
MIN_COVERED = 0.7  # share of a template that makes it a find
MIN_WORDS = 30  # covered words that make a find, however long the template


class KnownHashes:
    """A set of hashes; a table of their first 20 bits rules out most others at once."""

    def __init__(self, hashes: list[np.ndarray]):
        self.hashes = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]))
        self.starts = np.zeros(1 << 20, bool)
        self.starts[self.hashes >> np.uint64(44)] = True

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where in `hashes` known ones stand."""
        at = np.flatnonzero(self.starts[hashes >> np.uint64(44)])
        place = np.searchsorted(self.hashes, hashes[at])
        place[place == len(self.hashes)] = 0
        return at[self.hashes[place] == hashes[at]] if len(at) else at


class LicenceAutomaton:
    """A generalised suffix automaton over word hashes; the first templates are exact phrases."""

    def __init__(self, phrases: dict[str, str] = PHRASES, templates: tuple = TEMPLATES):
        listed = [(label, text) for text, label in phrases.items()] + list(templates)
        self.labels = [label for label, _ in listed]
        texts = words(pa.array([text for _, text in listed]), NOT_ALPHANUMERIC, lower=True)
        bounds = list(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()))
        self.sizes, self.n_phrases = [b - a for a, b in bounds], len(phrases)
        hashes = texts.hashes.tolist()
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for a, b in bounds:
            state = 0
            for word in hashes[a:b]:
                state = self._extend(state, word)
        # Where each state's runs end in the templates; a state's ends are also its suffixes'.
        self.ends: list[dict[int, list[int]]] = [{} for _ in self.next]
        for t, (a, b) in enumerate(bounds):
            state = 0
            for i, word in enumerate(hashes[a:b], 1):
                state = self.next[state][word]
                at = state
                while self.length[at] >= MIN_RUN:
                    self.ends[at].setdefault(t, []).append(i)
                    at = self.link[at]
        # The whole phrases that end wherever a state's longest run ends.
        spelled = defaultdict(list)
        for t, (a, b) in enumerate(bounds[: self.n_phrases]):
            state = 0
            for word in hashes[a:b]:
                state = self.next[state][word]
            spelled[state].append(t)
        self.whole: list[list[int]] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.whole[state] = spelled.get(state, []) + self.whole[self.link[state]]
        notices = [texts.hashes[a:b] for a, b in bounds if b - a < WHOLE_TEXT]
        whole_texts = [texts.hashes[a:b] for a, b in bounds if b - a >= WHOLE_TEXT]
        self.pairs = KnownHashes([sequence_hashes(x, MIN_RUN) for x in notices])
        self.text_runs = KnownHashes([sequence_hashes(x, MIN_TEXT_RUN) for x in whole_texts])

    def _state(self, length: int, link: int, after: dict[int, int]) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        new = None
        if word not in self.next[last]:
            new = self._state(self.length[last] + 1, 0, {})
            while last >= 0 and word not in self.next[last]:
                self.next[last][word] = new
                last = self.link[last]
            if last < 0:
                return new
        shared = self.next[last][word]
        if self.length[shared] != self.length[last] + 1:
            split = self._state(self.length[last] + 1, self.link[shared], dict(self.next[shared]))
            self.link[shared] = split
            while last >= 0 and self.next[last].get(word) == shared:
                self.next[last][word] = split
                last = self.link[last]
            shared = split
        if new is None:
            return shared
        self.link[new] = shared
        return new

    def read(self, run: list[int]) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of the longest template run that ends at each word."""
        state = length = 0
        for end, word in enumerate(run, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield end, length, state


def scan(texts: pa.Array, automaton: LicenceAutomaton) -> list[dict]:
    """Phrase places and covered template spans of each text."""
    found = words(texts, NOT_ALPHANUMERIC, lower=True)
    owner = found.owners()
    at = automaton.pairs.places(sequence_hashes(found.hashes, MIN_RUN))
    at = at[owner[at] == owner[at + MIN_RUN - 1]]
    long = automaton.text_runs.places(sequence_hashes(found.hashes, MIN_TEXT_RUN))
    long = long[owner[long] == owner[long + MIN_TEXT_RUN - 1]]
    at = np.unique(np.concatenate([at, *(long + k for k in range(MIN_TEXT_RUN - 1))]))
    results = [{"n_words": int(n), "places": [], "spans": []} for n in found.counts]
    runs: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
    for group in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1) if len(at) else []:
        text, first = int(owner[group[0]]), int(group[0])
        if owner[group[-1]] != text:  # neighbouring texts: cannot happen, as pairs stay inside one
            raise AssertionError("a run of pairs crosses texts")
        begin = first - int(found.offsets[text])
        steps = list(automaton.read(found.hashes[first : int(group[-1]) + 2].tolist()))
        for (end, length, state), after in zip(steps, [*steps[1:], (0, 0, 0)]):
            for t in automaton.whole[state]:
                if automaton.sizes[t] <= length:
                    results[text]["places"].append((begin + end - automaton.sizes[t], automaton.labels[t]))
            if length >= MIN_RUN and after[1] <= length:
                for t, ends in automaton.ends[state].items():
                    if t >= automaton.n_phrases and (length >= MIN_TEXT_RUN or automaton.sizes[t] < WHOLE_TEXT):
                        runs[text][t].append((begin + end - length, begin + end, ends))
    for text, by_template in runs.items():
        spans = [(automaton.labels[t], *x) for t, pieces in by_template.items() for x in chained(pieces, automaton.sizes[t])]
        results[text]["spans"] = [(*x[:3], x[4]) for x in spans if not any(explains(y, x) for y in spans)]
    return results


def explains(y: tuple, x: tuple) -> bool:
    """Whether span `x` is only what its licence shares with another one, which covers more there."""
    return y[0] != x[0] and y[1] <= x[1] and x[2] <= y[2] and y[3] > x[3]


def chained(pieces: list[tuple[int, int, list[int]]], size: int) -> list[tuple[int, int, int, float]]:
    """(first word, end word, words covered, share covered) of runs that follow each other in text and template.

    A piece is the first and end word of a run in the text, and all its ends in the template.
    """
    spans, chain = [], None
    gap = MAX_TEXT_GAP if size >= WHOLE_TEXT else MAX_GAP
    for start, end, ends in [*sorted(pieces), (1 << 62, 1 << 62, [0])]:
        if chain and 0 <= start - chain[1] <= gap:
            following = bisect_left(ends, chain[3] + end - start)
            if following < len(ends):
                chain = (chain[0], end, chain[2] + end - start, ends[following])
                continue
        if chain and chain[2] >= min(MIN_WORDS, MIN_COVERED * size):
            spans.append((chain[0], chain[1], chain[2], min(1.0, chain[2] / size)))
        chain = (start, end, end - start, ends[0])
    return spans


def licence_statements(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", phrases: dict[str, str] = PHRASES, templates: tuple = TEMPLATES
) -> DataFrame:
    """One row per input row: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, spans.

    Words are runs of letters and digits, A-Z lower-cased. n_base counts the places where a
    phrase stands, first_word and last_word are the first and last of their starts, and
    base_labels names them. `spans` lists the template statements found, `labels` names
    both, and score is the largest share of a template or phrase that is covered. A text
    without any, null and empty texts included, has no labels, null places and score 0.
    Repeated rows and rows without an id are read like others.
    """
    sent = docs.sparkSession.sparkContext.broadcast(LicenceAutomaton(phrases, templates))
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("covered", pa.float64())])
    fields = [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64())]
    fields += [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))]
    schema = pa.schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            rows = []
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), scan(batch.column("text"), sent.value)):
                starts, base = [p for p, _ in found["places"]], {label for _, label in found["places"]}
                labels = base | {label for label, *_ in found["spans"]}
                rows.append(
                    {
                        "doc_id": doc_id,
                        "n_words": found["n_words"],
                        "n_base": len(starts),
                        "first_word": min(starts, default=None),
                        "last_word": max(starts, default=None),
                        "base_labels": ",".join(sorted(base)),
                        "labels": ",".join(sorted(labels)),
                        "score": 1.0 if starts else max((s[3] for s in found["spans"]), default=0.0),
                        "spans": [dict(zip(("label", "first_word", "end_word", "covered"), s)) for s in found["spans"]],
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, schema)

    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), text_of(docs, text_column).alias("text"))
    return rows.mapInArrow(
        run,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, spans array<struct<label: string, first_word: long, end_word: long, covered: double>>",
    )
