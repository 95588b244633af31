"""Token counts of documents in flat token files that have no index.

A flat file is nothing but ids, each document ended by a separator id. Files are cut into
blocks that tasks search on their own for separators. A document's length is the distance
between two separators, which may lie in different blocks, so a prefix scan over one row
per block tells each block how many documents ended before it and where the last one did.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohort_rates.llm.tokens import encoder, tokenizer_definition
from cohort_rates.llm.work import open_folder, text_of, unique_name, written
from cohort_rates.sources.storage import new_work_dir

SEPARATOR = 50256  # <|endoftext|> of the GPT-2 vocabulary; no text encodes to it
ID_TYPE = "<u2"
BLOCK_IDS = 1 << 21


def write_flat_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    separator: int = SEPARATOR,
    id_type: str = ID_TYPE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write each task's texts as one flat file; returns doc_id, file, place (its order there)."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, name, place = encoder(definition.value, plain_specials=True), None, 0
        end = np.array([separator], id_type).tobytes()
        for batch in batches:
            if name is None and batch.num_rows:
                system, path = open_folder(folder)
                name = unique_name(TaskContext.get().partitionId(), ".ids")
                stream = system.open_output_stream(f"{path}/{name}")
            for text in batch.column("text"):
                ids = np.frombuffer(encode_text(text.as_py()), "<u4")
                if ids.max(initial=0) > np.iinfo(id_type).max:
                    raise ValueError(f"token id {ids.max()} does not fit {id_type}; choose a wider id_type")
                stream.write(ids.astype(id_type).tobytes() + end)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([name] * batch.num_rows, pa.string()),
                    pa.array(range(place, place + batch.num_rows), pa.int64()),
                ],
                ["doc_id", "file", "place"],
            )
            place += batch.num_rows
        if name is not None:
            stream.close()

    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), text_of(docs, text_column).alias("text"))
    return written(rows.mapInArrow(run, "doc_id long, file string, place long"), "flat-file-list")


def scan_flat_files(
    files: DataFrame, folder: str, separator: int = SEPARATOR, id_type: str = ID_TYPE, block_ids: int = BLOCK_IDS
) -> DataFrame:
    """One row per document found in the files named in `files.file`: file, place, start, n_tokens.

    `start` is the place of its first id in the file; n_tokens leaves the separator out.
    """
    spark, width = files.sparkSession, np.dtype(id_type).itemsize

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for name, block in zip(batch.column("file").to_pylist(), batch.column("block").to_pylist()):
                with system.open_input_file(f"{path}/{name}") as file:
                    ids = np.frombuffer(file.read_at(block_ids * width, block * block_ids * width), id_type)
                ends = np.flatnonzero(ids == separator) + block * block_ids
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([name] * n, pa.string()),
                        pa.array(np.full(n, block)),
                        pa.array(np.arange(n)),
                        pa.array(ends),
                        pa.array(np.concatenate(([0], ends[:-1] + 1))[:n], mask=np.arange(n) == 0),
                    ],
                    ["file", "block", "nth", "end", "start"],
                )

    listed = files.select("file").distinct().mapInArrow(_sizes(folder), "file string, size long")
    last_block = F.floor((F.col("size") / width - 1) / block_ids).cast("long")
    blocks = listed.select("file", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block"))
    spread = blocks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file", "block")
    found = written(
        spread.mapInArrow(search, "file string, block long, nth long, end long, start long"), "separators"
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        found.groupBy("file", "block")
        .agg(F.count("*").alias("n"), F.max("end").alias("last"))
        .select(
            "file",
            "block",
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("places"),
            (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("open_since"),
        )
    )
    start = F.coalesce("start", "open_since")
    return found.join(before, ["file", "block"]).select(
        "file", (F.col("places") + F.col("nth")).alias("place"), start.alias("start"), (F.col("end") - start).alias("n_tokens")
    )


def _sizes(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            names = batch.column("file").to_pylist()
            sizes = [system.get_file_info(f"{path}/{name}").size for name in names]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(sizes, pa.int64())], ["file", "size"])

    return run


def document_token_counts(
    docs: DataFrame,
    tokenizer: str | None = None,
    folder: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokens of each document, counted in flat files written from `docs`.

    Returns doc_id, file, place, start, n_tokens (the separator left out). A null or empty
    text has 0 tokens; rows without an id and repeated rows are each counted; an empty
    table gives no rows. Other columns are ignored.
    """
    folder = folder or new_work_dir(docs.sparkSession, "flat-files")
    written_docs = write_flat_files(
        docs, folder, tokenizer or tokenizer_definition(), id_column=id_column, text_column=text_column
    )
    counts = scan_flat_files(written_docs, folder)
    return written_docs.join(counts, ["file", "place"]).select("doc_id", "file", "place", "start", "n_tokens")
