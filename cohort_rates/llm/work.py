"""Intermediate tables and files in the folder that driver and executors share."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_rates.sources.storage import new_work_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """`df` computed once, kept as Parquet in the shared folder and read back.

    Ends the lineage: a lost executor costs a read of this table, not its computation.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(docs: DataFrame, column: str = "text") -> Column:
    """The text column as a string, with null read as the empty text."""
    return F.coalesce(docs[column].cast("string"), F.lit(""))


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a shared folder, made if missing."""
    if re.match(r"\w[\w+.-]+:", uri):
        system, path = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    else:
        system, path = fs.LocalFileSystem(), os.path.abspath(uri)
    system.create_dir(path, recursive=True)
    return system, path


def unique_name(partition: int, suffix: str) -> str:
    """A file name no other task attempt uses, so retried tasks never share a file."""
    return f"part-{partition:06d}-{uuid.uuid4().hex[:12]}{suffix}"


def text_blocks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = 1 << 20, text_column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in slices of about `max_bytes` of their text column.

    A row is never cut, so a longer text makes a slice of its own.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(text_column)).fill_null(0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if i > start and total + size > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)
