"""Whole numbers in few bytes for the shuffle, and sorted hash arrays in mapped files."""

from __future__ import annotations

import json
import os
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs

from cohort_rates.llm.text import mix
from cohort_rates.llm.work import open_folder, unique_name

PER_SLOT = 4  # keys that share one, on average
COMMON = 255  # values with a code of their own


def _starts(steps: list[np.ndarray]) -> np.ndarray:
    """Rows at which one of the columns before has moved on, and the first row."""
    new = np.zeros(len(steps[0]), bool)
    new[:1] = True
    for step in steps:
        new |= step != 0
    return np.flatnonzero(new)


def packed(sorted_columns: list[np.ndarray], others: list[np.ndarray]) -> bytes:
    """Rows sorted by `sorted_columns`, as steps from row to row, and `others` beside them.

    Each column becomes its bytes by significance, which compress well while numbers are small.
    """
    steps: list[np.ndarray] = []
    for column in sorted_columns:
        step = np.diff(column.astype(np.uint64), prepend=np.uint64(0))
        if steps:
            new = _starts(steps)
            step[new] = column[new]
        steps.append(step)
    columns = [*steps, *others]
    widths = [max(1, -(-int(c.max(initial=0)).bit_length() // 8)) for c in columns]
    planes = [c.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes() for c, width in zip(columns, widths)]
    head = struct.pack(f"<qBB{len(columns)}B", len(columns[0]), len(columns), len(sorted_columns), *widths)
    return head + pa.compress(b"".join(planes), "zstd", asbytes=True)


def unpacked(data: bytes) -> list[np.ndarray]:
    """The columns that `packed` was given, as uint64."""
    n, count, ordered = struct.unpack_from("<qBB", data)
    widths = struct.unpack_from(f"{count}B", data, 10)
    planes = np.frombuffer(pa.decompress(memoryview(data)[10 + count :], n * sum(widths), "zstd"), np.uint8)
    columns, at = [], 0
    for width in widths:
        column = np.zeros((n, 8), np.uint8)
        column[:, :width] = planes[at : at + n * width].reshape(width, n).T
        columns.append(column.view("<u8").reshape(n).astype(np.uint64))
        at += n * width
    steps = columns[:ordered]
    for k, step in enumerate(steps):
        total = np.cumsum(step, dtype=np.uint64)
        if k and n:
            new = _starts(steps[:k])
            total -= np.repeat(total[new] - step[new], np.diff(new, append=n))
        columns[k] = total
    return columns


def save_arrays(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays to one file that `mapped` reads.

    The file has a name of its own first, so a retried task replaces a whole file by an equal one.
    """
    system, path = open_folder(folder)
    own = f"{path}/{unique_name(0, '.tmp')}"
    head = json.dumps([[key, array.dtype.str, array.shape] for key, array in arrays.items()]).encode()
    with system.open_output_stream(own) as stream:
        stream.write(struct.pack("<q", len(head)) + head + b" " * (-len(head) % 8))
        for array in arrays.values():
            stream.write(array.tobytes() + b" " * (-array.nbytes % 8))
    system.move(own, f"{path}/{name}.arrays")


@lru_cache(maxsize=1 << 14)
def mapped(folder: str, name: str) -> dict[str, np.ndarray] | None:
    """The arrays of a saved file, mapped into memory; None if there is no such file."""
    system, path = open_folder(folder)
    if not isinstance(system, fs.LocalFileSystem):
        raise ValueError(f"{folder}: the folder must be mounted on every machine to be mapped into memory")
    path = f"{path}/{name}.arrays"
    if not os.path.exists(path):
        return None
    data = np.memmap(path, np.uint8, "r").view(np.ndarray)
    size = int(data[:8].view(np.int64)[0])
    at, arrays = 8 + size + -size % 8, {}
    for key, kind, shape in json.loads(data[8 : 8 + size].tobytes()):
        length = int(np.prod(shape)) * np.dtype(kind).itemsize
        arrays[key] = data[at : at + length].view(kind).reshape(shape)
        at += length + -length % 8
    return arrays


def _slots(keys: np.ndarray, slots: int) -> np.ndarray:
    return (((keys >> np.uint64(32)) * np.uint64(slots)) >> np.uint64(32)).astype(np.int64)


def key_arrays(keys: np.ndarray, exact: bool = False) -> dict[str, np.ndarray]:
    """Sorted hashes as the slot that each falls into, and its last 24 bits (40 if `exact`).

    An unknown key is taken for a known one about once in 4 million times (2**38 if `exact`).
    """
    slots = max(1, len(keys) // PER_SLOT)
    starts = np.concatenate(([0], np.cumsum(np.bincount(_slots(keys, slots), minlength=slots)))).astype(np.uint32)
    arrays = {"starts": starts, "low": keys.astype(np.uint16), "next": (keys >> np.uint64(16)).astype(np.uint8)}
    return arrays | ({"more": (keys >> np.uint64(24)).astype(np.uint16)} if exact else {})


def places(arrays: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Where each key stands among the sorted ones; -1 if it does not."""
    found = np.full(len(keys), -1, np.int64)
    slot = _slots(keys, len(arrays["starts"]) - 1)
    at, end = (arrays["starts"][slot + k].astype(np.int64) for k in (0, 1))
    here = np.arange(len(keys))
    low, after, more = keys.astype(np.uint16), (keys >> np.uint64(16)).astype(np.uint8), (keys >> np.uint64(24)).astype(np.uint16)
    while len(here := here[at[here] < end[here]]):
        place = at[here]
        hit = (arrays["low"][place] == low[here]) & (arrays["next"][place] == after[here])
        if "more" in arrays:
            hit &= arrays["more"][place] == more[here]
        found[here[hit]] = place[hit]
        here = here[~hit]
        at[here] += 1
    return found


def value_arrays(rows: np.ndarray) -> dict[str, np.ndarray]:
    """Rows of numbers as one byte each: the most frequent rows have codes, others stand in a list."""
    keys = rows[:, 0].astype(np.uint64)
    for column in rows.T[1:]:
        keys = mix(keys) + column.astype(np.uint64)
    _, one, kind, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    kinds, code = rows[one], np.empty(len(one), np.int64)
    code[order] = np.arange(len(one))
    code = code[kind]
    rare = np.flatnonzero(code >= COMMON)
    return {
        "code": np.minimum(code, COMMON).astype(np.uint8),
        "kinds": kinds[order].astype(np.int64),
        "rare": rare.astype(np.uint32),
        "rare_code": code[rare].astype(np.uint32),
    }


def values_at(arrays: dict[str, np.ndarray], place: np.ndarray) -> np.ndarray:
    """The rows of numbers at these places."""
    code = arrays["code"][place].astype(np.int64)
    rare = np.flatnonzero(code == COMMON)
    code[rare] = arrays["rare_code"][np.searchsorted(arrays["rare"], place[rare])]
    return arrays["kinds"][code]
