"""Exact duplicates, similar documents and repeated passages against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohort_rates.llm import jaccard_join
from cohort_rates.llm.components import connected_components
from cohort_rates.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, summarise
from cohort_rates.llm.jaccard_join import GROUPS, drop_similar_documents, linked, signatures, similar_documents
from cohort_rates.llm.repeated_passages import repeated_passages
from tests.llm.texts import changed, frame, odd_texts, sentence


@pytest.mark.parametrize("counters", [1, 1000])
def test_exact_duplicates_keep_the_largest_id(spark, counters):
    rows, groups = odd_texts(), defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    want = Counter()
    for doc_id, text in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        want[doc_id, keep, len(ids), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_duplicates(frame(spark, rows), counters=counters).collect())) == want


def test_dropping_exact_duplicates_leaves_each_text_once(spark):
    left = drop_exact_duplicates(frame(spark, odd_texts()))
    assert left.columns == frame(spark, []).columns
    texts = [r.text or "" for r in left.collect()]
    assert len(texts) == len(set(texts)) == len({t or "" for _, t in odd_texts()})


def test_summary_keeps_every_frequent_digest():
    stream = [b"a"] * 40 + [bytes([i]) for i in range(60)] + [b"b"] * 30
    counts: dict[bytes, int] = {}
    for i in range(0, len(stream), 7):
        part = stream[i : i + 7]
        counts = summarise(counts, part, [1] * len(part), 4)
    assert {b"a", b"b"} <= set(counts) and len(counts) <= 4


def _shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_documents_equal_brute_force(spark):
    rows = odd_texts()
    sets, root = [_shingles(t) for _, t in rows], list(range(len(rows)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    least: dict[int, int] = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    want = Counter(
        (doc_id, len(sets[i]), least.get(find(i)) if sets[i] else doc_id) for i, (doc_id, _) in enumerate(rows)
    )
    for most_groups in (GROUPS, None):
        assert Counter(map(tuple, similar_documents(frame(spark, rows), most_groups=most_groups).collect())) == want
    left = drop_similar_documents(frame(spark, [r for r in rows if r[0] != 72]))
    kept = [r.doc_id for r in left.collect() if r.doc_id is not None]
    assert len(kept) == len(set(kept)) == len({c for i, _, c in want if i not in (None, 72) and c is not None})


def test_similar_sets_always_share_a_signature():
    chance, sets = np.random.default_rng(4), []
    for size in [*range(1, 60), 80, 150, 400, 1500]:
        for _ in range(20):
            a = chance.integers(1, 1 << 62, size, np.uint64)
            differ = size // 9  # so many replaced on one side leave a similarity of at least 0.8
            sets += [np.unique(a), np.unique(np.concatenate((a[differ:], chance.integers(1, 1 << 62, differ, np.uint64))))]
    for most_groups in (GROUPS, None):
        signed = signatures(sets, most_groups=most_groups)
        _each_pair_meets(sets, signed)


def _each_pair_meets(sets: list[np.ndarray], signed: list[np.ndarray]) -> None:
    for i in range(0, len(sets), 2):
        equal = np.array_equal(sets[i], sets[i + 1])
        assert equal or np.isin(signed[i], signed[i + 1]).any()
        assert linked(sets[i : i + 2]).tolist() == [0, 0]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(1, 60, 2) if i != 7] + [(500, 500)]
    roots = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert {roots[i] for i in range(100, 141)} == {100}
    assert {roots[i] for i in range(1, 60, 2)} == {1}


def test_repeated_passages_equal_brute_force(spark):
    shared = sentence(9, 55)
    rows = odd_texts() + [(i, f"{sentence(i, 30)} {shared} {sentence(-i, 20)} {shared}") for i in range(200, 206)]
    first: dict[tuple, int] = {}
    listed = [(i, (t or "").encode().split()) for i, t in rows]
    for doc_id, words in listed:
        for k in range(len(words) - 49 if doc_id is not None else 0):
            window = tuple(words[k : k + 50])
            first[window] = min(doc_id, first.get(window, doc_id))
    want = Counter()
    for doc_id, words in listed:
        gone = [False] * len(words)
        for k in range(len(words) - 49 if doc_id is not None else 0):
            if first[tuple(words[k : k + 50])] < doc_id:
                gone[k : k + 50] = [True] * 50
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        want[doc_id, len(words), sum(gone), hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, repeated_passages(frame(spark, rows)).collect())) == want


@pytest.mark.parametrize(
    "operator", [exact_duplicates, drop_exact_duplicates, similar_documents, drop_similar_documents, repeated_passages]
)
def test_empty_table(spark, operator):
    assert operator(frame(spark, [])).collect() == []


def test_near_copies_in_one_large_group_are_linked(spark):
    base = sentence(11, 150)
    rows = [(i, changed(base, i, 1)) for i in range(1200)]  # more than one block of a cluster
    assert {r.component_id for r in similar_documents(frame(spark, rows)).collect()} == {0}


def test_chained_copies_and_strangers_of_large_clusters(spark, monkeypatch):
    """Blocks of 8 sets: components larger and smaller than a block, linked only across them."""
    monkeypatch.setattr(jaccard_join, "CLUSTER_BLOCK", 8)
    common = sentence(20, 60).split()
    rows = []
    for group in range(4):  # within a group each text differs from the next by one more word
        for step in range(12 * (group + 1)):
            listed = common + sentence(30 + group, 16).split()
            listed[:step] = [f"new{group}x{k}" for k in range(step)]
            rows.append((1000 * group + step, " ".join(listed)))
    sets, root = [_shingles(t) for _, t in rows], list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            root[i] = min(root[j] for j, b in enumerate(sets) if 100 * len(a & b) >= 80 * len(a | b))
    want = {doc_id: rows[root[i]][0] for i, (doc_id, _) in enumerate(rows)}
    assert {r.doc_id: r.component_id for r in similar_documents(frame(spark, rows)).collect()} == want


def test_every_pair_of_unlinked_components_meets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CLUSTER_BLOCK", 8)
    root = {i: 100 if i < 40 else 200 if i < 60 else 300 + i // 3 for i in range(90)}
    met = spark.createDataFrame([(1, i) for i in root] + [(2, i) for i in range(40)], "leader long, digest long")
    roots = spark.createDataFrame(list(root.items()), "node long, root long")
    meetings = defaultdict(set)
    for leader, meeting, digest in jaccard_join._meetings_across(met, roots).collect():
        assert leader == 1  # the other cluster is one component
        meetings[meeting].add(digest)
    together = {(a, b) for members in meetings.values() for a in members for b in members}
    assert all((a, b) in together for a in root for b in root if root[a] != root[b])
    assert sum(len(m) for m in meetings.values()) < 90 * 12
    assert not any({root[i] for i in members} == {100} for members in meetings.values())
