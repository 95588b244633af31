"""The quality stage's training rows, and the whole pipeline on awkward documents."""

from __future__ import annotations

import os
import zlib

import pytest

import corpus_pipeline
from cohort_rates.llm import jobs, language_model, quality
from tests.llm.texts import frame, odd_texts, sentence


def _labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_held_out_documents_are_never_learnt_from(spark):
    docs = frame(spark, [(i, f"text {i}") for i in range(300)]).withColumnRenamed("kept", "label")
    labels = _labels(spark, [(i, i % 2, 0) for i in range(310)] + [(3, None, 1), (None, 1, 1)])
    learnt = {r.text: r.label for r in quality.labelled_texts(docs, labels).collect()}
    assert learnt == {f"text {i}": i % 2 for i in range(300) if zlib.crc32(str(i).encode()) % 5}
    ids = {r.doc_id for r in docs.where(language_model.held_out(docs)).collect()}
    assert ids == {i for i in range(300) if zlib.crc32(str(i).encode()) % 7 == 2}
    sample = quality.labelled_texts(docs, labels, 20).collect()
    assert len(sample) == 20


@pytest.fixture
def tables(spark, tmp_path):
    """Writes small tables of made-up texts and returns their folder."""

    def write(rows: list[tuple], name: str) -> str:
        folder = str(tmp_path / name)
        frame(spark, rows).withColumnRenamed("kept", "label").write.parquet(os.path.join(folder, "documents.parquet"))
        _labels(spark, [(i, 1, 0) for i, _ in rows if i is not None]).write.parquet(os.path.join(folder, "labels.parquet"))
        items = spark.createDataFrame([(1, sentence(41, 20)), (2, None)], "item_id long, text string")
        items.write.parquet(os.path.join(folder, "benchmark.parquet"))
        return folder

    return write


def test_pipeline_keeps_one_of_each_text_and_no_benchmark(spark, tables):
    rows = odd_texts() + [(500, sentence(8, 30) + " " + sentence(41, 20)), (501, sentence(9, 90)), (501, sentence(9, 90))]
    placed = corpus_pipeline.run(spark, tables(rows, "odd")).collect()
    ids = [r.doc_id for r in placed if r.piece == 0]
    assert ids.count(501) == 1 and 500 not in ids
    assert len({*range(10, 40), 70} & set(ids)) == 1  # near copies of one text
    ends = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length


def test_jobs_and_pipeline_on_empty_tables(spark, tables):
    folder = tables([], "empty")
    assert corpus_pipeline.run(spark, folder).collect() == []
    for job in (jobs.quality_scores, jobs.language_model_scores, jobs.benchmark_passages, jobs.similar_documents):
        assert job(spark, folder).collect() == []
