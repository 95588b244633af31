"""Token files, flat files and packing: every id has to come back."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohort_rates.llm import separator_scan, token_files
from cohort_rates.llm.packing import best_fit, pack_documents, packing_plan
from cohort_rates.llm.tokens import Encoder, tokenizer_definition
from tests.llm.texts import frame, odd_texts, sentence


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_tokenizer(ids_of):
    encode = Encoder(tokenizer_definition())
    odd = ["a  b", "a   b", " \n a", "x\n\n  y ", "é  b  ", " ", "  ", " a", "don't I'll 12,3 中文 x", "a\x1cb !\x1c c"]
    odd += ["Ⅷ ª", "é x", "a b\nc\nd, e\n", "a !\n! ,\n,", "<|endoftext|> a <|endoftext|>b", "a　 b  c"]
    for text in odd + [t or "" for _, t in odd_texts()]:
        assert np.frombuffer(encode(text), "<u4").tolist() == ids_of(text), text[:40]


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000, 100_000])
def test_code_words_round_trip(n):
    ids = (2 ** np.random.default_rng(n).uniform(0, 17, n)).astype(np.uint32)
    ids[n // 3 : n // 2] = 3
    ids[n // 2 : n // 2 + 1] = 2**32 - 1  # needs the escape
    words, per_block = token_files.encode(ids)
    assert (token_files.decode(words, per_block, n) == ids).all()


def test_token_files_hold_every_document_in_order(spark, ids_of):
    rows = [r for r in odd_texts() if r[0] is not None and r[0] != 72]
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*ids_of(text), 0], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_file_index(frame(spark, rows)).collect())) == want
    everything = token_files.token_file_index(frame(spark, odd_texts())).collect()
    assert Counter(r.doc_id for r in everything) == Counter(i for i, _ in odd_texts())


def test_separators_are_counted_across_blocks(spark, ids_of, scratch):
    docs, folder = frame(spark, odd_texts()), f"{scratch}/flat"
    files = separator_scan.write_flat_files(docs, folder, tokenizer_definition())
    found = separator_scan.scan_flat_files(files, folder, block_ids=50)
    counts = files.join(found, ["file", "place"]).select("doc_id", "n_tokens")
    assert Counter(map(tuple, counts.collect())) == Counter((i, len(ids_of(t))) for i, t in odd_texts())


def test_packing_places_every_piece_without_gaps(spark, ids_of):
    rows = odd_texts() + [(i, sentence(i, 400)) for i in range(300, 330)]
    sequences, lengths, pieces = defaultdict(list), Counter(), Counter()
    for doc_id, text in rows:
        ids = np.array([*ids_of(text), 0], "<u4")
        cuts = [0, *range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)]
        for k, (start, end) in enumerate(zip(cuts, cuts[1:])):
            pieces[doc_id, k, start, end - start, zlib.crc32(ids[start:end])] += 1
    found = pack_documents(frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == pieces
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        lengths[r.doc_id] += r.length
        assert r.length == 2048 or r.piece == 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    want = Counter()
    for doc_id, text in rows:
        want[doc_id] += len(ids_of(text)) + 1
    assert lengths == want
    assert len(sequences) <= 1.1 * sum(want.values()) / 2048


@pytest.mark.parametrize("n", [1, 40, 100_000])
def test_plan_places_all_lengths_and_wastes_little(n):
    lengths = np.minimum(64, np.random.default_rng(n).lognormal(2.7, 1, n).astype(int) + 1)
    pieces = np.bincount(lengths, minlength=65)
    placed, plan = np.zeros(65, int), packing_plan(pieces)
    for filling, times in plan.items():
        assert sum(length * k for length, k in filling) <= 64
        for length, k in filling:
            placed[length] += k * times
    assert (placed == pieces).all()
    assert sum(plan.values()) <= 1.01 * lengths.sum() / 64 + 2


@pytest.mark.parametrize("kind", ["uniform", "normal", "lognormal"])
def test_plan_never_needs_more_than_best_fit(kind):
    chance, n = np.random.default_rng(7), 2_000_000
    lengths = {
        "uniform": lambda: chance.integers(1, 2049, n),
        "normal": lambda: chance.normal(1100, 300, n),
        "lognormal": lambda: chance.lognormal(6, 1, n),
    }[kind]()
    pieces = np.bincount(np.clip(lengths, 1, 2048).astype(int), minlength=2049)
    used, least = sum(packing_plan(pieces).values()), pieces @ np.arange(2049) / 2048
    assert used <= sum(best_fit(pieces, Counter()).values())
    assert used <= 1.001 * least or kind == "normal"  # few pieces of over half a sequence find a partner


@pytest.mark.parametrize("operator", [token_files.token_file_index, separator_scan.document_token_counts, pack_documents])
def test_empty_table(spark, operator):
    assert operator(frame(spark, [])).collect() == []
