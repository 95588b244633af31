"""Token-id files in a word-aligned code: Simple-8b words in blocks of fixed id counts.

Layout of a file (everything little-endian, 8 bytes an entry unless noted):

    magic | code words | first word of each block, then the end | document ids
    | where each document ends (in ids) | 1 byte per document: has it an id?
    | number of blocks, of documents, of ids

A code word holds a selector in its low 4 bits and, above it, as many ids as `LAYOUTS`
lists for it, the first lowest. The last layout is the escape for ids too wide for all
others. Blocks of `BLOCK` ids are coded apart, so any of them can be decoded alone, and
numpy codes and decodes all blocks of a chunk side by side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohort_rates.llm.tokens import encoder, tokenizer_definition
from cohort_rates.llm.work import open_folder, text_of, unique_name, written
from cohort_rates.sources.storage import new_work_dir

MAGIC = np.uint64(0x3130_4238_534B_4F54)
LAYOUTS = ((10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))  # (ids, bits each)
COUNTS = np.array([n for n, _ in LAYOUTS])
BITS = np.array([b for _, b in LAYOUTS], np.uint64)
BLOCK = 512
CHUNK = BLOCK * 1024  # ids coded at a time
END = 0  # the id after each document


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code words of `ids`, and the number of words in each block."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    padded = np.zeros(blocks * BLOCK + COUNTS[0], np.uint32)
    padded[:n] = ids
    # The narrowest layout each id fits, then the widest of the next k ids for each k.
    need = np.full(len(padded), len(LAYOUTS) - 1, np.uint8)
    for _, bits in LAYOUTS[:-1]:
        need -= padded < np.uint32(1 << bits)
    layout, widest = np.full(len(padded), len(LAYOUTS) - 1, np.uint8), need.copy()
    fits = {count: i for i, (count, _) in enumerate(LAYOUTS)}
    for k in range(2, COUNTS[0] + 1):
        widest[: 1 - k] = np.maximum(widest[: 1 - k], need[k - 1 :])
        if k in fits:
            layout[widest <= fits[k]] = fits[k]
    # Walk all blocks at once: word j of every block that has one.
    last = np.minimum(np.arange(1, blocks + 1) * BLOCK, n)
    at, block, starts, owners = np.arange(blocks) * BLOCK, np.arange(blocks), [], []
    step = COUNTS[layout]
    while len(at):
        starts.append(at)
        owners.append(block)
        at = at + step[at]
        on = at < last[block]
        at, block = at[on], block[on]
    per_block = np.bincount(np.concatenate(owners), minlength=blocks)
    first, in_order = np.cumsum(per_block) - per_block, np.empty(per_block.sum(), np.int64)
    for j, (at, block) in enumerate(zip(starts, owners)):
        in_order[first[block] + j] = at
    starts, owners = in_order, np.repeat(np.arange(blocks), per_block)
    chosen = layout[starts]
    words, bits, shift = chosen.astype(np.uint64), BITS[chosen], np.full(len(starts), 4, np.uint64)
    stop = np.minimum(starts + COUNTS[chosen], last[owners])
    for k in range(COUNTS[0]):
        held = starts + k < stop
        if not held.any():
            break
        words[held] |= padded[starts[held] + k].astype(np.uint64) << shift[held]
        shift += bits
    return words, per_block


def decode(words: np.ndarray, per_block: np.ndarray, n: int) -> np.ndarray:
    """The `n` ids of consecutive blocks, of which the last may be short."""
    chosen = (words & np.uint64(15)).astype(np.int64)
    counts, bits = COUNTS[chosen], BITS[chosen]
    first = np.concatenate(([0], np.cumsum(per_block)))
    before = np.concatenate(([0], np.cumsum(counts)))
    # A block's last word may have unused places, so each block starts at its own multiple.
    block = np.repeat(np.arange(len(per_block)), per_block)
    to = before[:-1] - before[first[block]] + block * BLOCK
    end = np.minimum((block + 1) * BLOCK, n)
    ids, mask, shift = np.zeros(n, np.uint32), (np.uint64(1) << bits) - np.uint64(1), np.full(len(words), 4, np.uint64)
    for k in range(COUNTS[0]):
        held = (k < counts) & (to + k < end)
        if not held.any():
            break
        ids[to[held] + k] = (words[held] >> shift[held]) & mask[held]
        shift += bits
    return ids


class Writer:
    """Writes one file, a chunk of ids at a time."""

    def __init__(self, stream):
        self.stream, self.waiting, self.held = stream, [], 0
        self.per_block, self.doc_ids, self.ends, self.total = [], [], [], 0
        stream.write(MAGIC.tobytes())

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.waiting.append(ids)
        self.held += len(ids) // 4
        self.total += len(ids) // 4
        self.doc_ids.append(doc_id)
        self.ends.append(self.total)
        if self.held >= CHUNK:
            self._code(self.held // BLOCK * BLOCK)

    def _code(self, n: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        for i in range(0, n, CHUNK):
            words, per_block = encode(ids[i : min(i + CHUNK, n)])
            self.stream.write(words.tobytes())
            self.per_block.append(per_block)
        self.waiting, self.held = [ids[n:].tobytes()], len(ids) - n

    def close(self) -> None:
        self._code(self.held)
        per_block = np.concatenate(self.per_block or [np.zeros(0, np.int64)])
        for x in (
            np.concatenate(([0], np.cumsum(per_block))).astype("<u8"),
            np.array([i or 0 for i in self.doc_ids], "<i8"),
            np.array(self.ends, "<u8"),
            np.array([i is not None for i in self.doc_ids], np.uint8),
            np.array([len(per_block), len(self.ends), self.total], "<u8"),
        ):
            self.stream.write(x.tobytes())
        self.stream.close()


class Reader:
    """Reads a file's documents in order, or any range of its ids."""

    def __init__(self, file):
        self.file, size = file, file.size()
        blocks, docs, self.total = np.frombuffer(file.read_at(24, size - 24), "<u8").astype(int)
        at = size - 24 - docs * 17 - (blocks + 1) * 8
        if file.read_at(8, 0) != MAGIC.tobytes():
            raise ValueError("not a token-id file")
        index = file.read_at(size - 24 - at, at)
        self.first = np.frombuffer(index, "<u8", blocks + 1).astype(np.int64)
        self.doc_ids = np.frombuffer(index, "<i8", docs, (blocks + 1) * 8)
        self.ends = np.frombuffer(index, "<u8", docs, (blocks + 1 + docs) * 8).astype(np.int64)
        self.has_id = np.frombuffer(index, np.uint8, docs, (blocks + 1 + 2 * docs) * 8).astype(bool)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at places start..stop-1; decodes only the blocks that hold them."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        a, b = start // BLOCK, -(-stop // BLOCK)
        words = np.frombuffer(self.file.read_at(int(self.first[b] - self.first[a]) * 8, 8 + int(self.first[a]) * 8), "<u8")
        n = min(b * BLOCK, self.total) - a * BLOCK
        return decode(words, np.diff(self.first[a : b + 1]), n)[start - a * BLOCK : stop - a * BLOCK]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(document id, its first place, its ids), decoding about a chunk at a time."""
        starts = np.concatenate(([0], self.ends[:-1]))
        i = 0
        while i < len(self.ends):
            j = max(i + 1, int(np.searchsorted(self.ends, starts[i] + CHUNK)))
            held = self.ids(starts[i], self.ends[j - 1])
            for k in range(i, j):
                ids = held[starts[k] - starts[i] : self.ends[k] - starts[i]]
                yield (int(self.doc_ids[k]) if self.has_id[k] else None), int(starts[k]), ids
            i = j


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every text, end it with id `END` and write files in ascending document order.

    Returns one row per file: part (files follow each other by it), file, n_docs,
    n_tokens. Null texts count as empty, rows without an id come first, repeated rows are
    each written, and an empty table makes no file. Other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, part, writer = encoder(definition.value), TaskContext.get().partitionId(), None
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if writer is None:
                    system, path = open_folder(folder)
                    name = unique_name(part, ".s8b")
                    writer = Writer(system.open_output_stream(f"{path}/{name}"))
                writer.add(doc_id, encode_text(text.as_py()) + end)
        if writer is not None:
            writer.close()
            row = {"part": [part], "file": [name], "n_docs": [len(writer.ends)], "n_tokens": [writer.total]}
            yield pa.RecordBatch.from_pydict(row)

    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), text_of(docs, text_column).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return written(ordered.mapInArrow(run, "part long, file string, n_docs long, n_tokens long"), "token-file-list")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document of the files: doc_id, start, n_tokens, ids_crc32.

    `start` counts the ids of all documents before it, in this file and earlier ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, base in zip(batch.column("file").to_pylist(), batch.column("base").to_pylist()):
                system, path = open_folder(folder)
                with system.open_input_file(f"{path}/{name}") as file:
                    found = [(i, base + at, len(ids), zlib.crc32(ids)) for i, at, ids in Reader(file).documents()]
                columns = [pa.array(c, pa.int64()) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per file
    based = files.select("file", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("base"))
    spread = based.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(docs: DataFrame, tokenizer: str | None = None, folder: str | None = None) -> DataFrame:
    """Write the texts of `docs` to token files and list the documents read back from them."""
    folder = folder or new_work_dir(docs.sparkSession, "token-files")
    files = write_token_files(docs, folder, tokenizer or tokenizer_definition())
    return read_token_files(files, folder)
