"""Repairing the order of speakers in conversations at the least cost.

A well-formed conversation is an optional system turn, then user and assistant turns in
pairs. Its grammar has a symbol for each pair of states that a span of turns can lead from
and to, and two kinds of rules: a span is two shorter ones that meet in a state, or it is one
turn, kept, given another role or deleted. Turns may be inserted anywhere, so the cells of
single turns are closed under insertion. Each cell of the chart holds the cheapest edits of
its span, and cells are joined bottom-up by span length. The state where two spans meet is all
that one needs to know of the other, so every place to split a span gives the same cell, and
spans of doubling length are enough: a conversation of n turns costs about n log n.

Turns reach the parser as one byte each, sorted within their conversation, and conversations
with equal bytes are parsed once. Whether an earlier turn said the same is found before by
sums over all tasks. So nothing but one conversation's bytes and edits is held at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = {"s": "system", "u": "user", "a": "assistant"}
INITIALS = "sua"  # a turn's code is 4 * (its place here, 3 for others) + its fault
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
KEEP, REROLE, DELETE, INSERT, LEFT_TRUNCATED = 0, 2, 3, 2, 1

# States between turns: nothing yet, after system, after user, after assistant.
STEPS = {(0, 1): "s", (0, 2): "u", (1, 2): "u", (2, 3): "a", (3, 2): "u"}
ENDS = (0, 3)
FEW = 64  # turns; the edits of conversations up to this length are remembered

Cell = dict[tuple[int, int], tuple[int, str]]  # (from, to): cost and initials of the edits


def joined(left: Cell, right: Cell) -> Cell:
    """The cheapest edits of two neighbouring spans; of equally cheap ones the ASCII-least.

    Edits of one span that cost the same never start one another (the longer would have paid
    for its insertions), so the least of the whole is made of the least of its parts.
    """
    cell: Cell = {}
    for (start, middle), (cost, edits) in left.items():
        for (other, end), (more, rest) in right.items():
            if other == middle:
                found = (cost + more, edits + rest)
                if (start, end) not in cell or found < cell[start, end]:
                    cell[start, end] = found
    return cell


def _insertions() -> Cell:
    step = {states: (INSERT, "I") for states, role in STEPS.items() if role != "s"}
    stay = {(state, state): (0, "") for state in range(4)}
    closed = stay
    for _ in range(3):  # no two states are further apart
        closed = joined(closed, stay | step)
    return closed


@lru_cache(maxsize=16)
def turn_cell(code: int) -> Cell:
    """The edits of a single turn, with turns inserted before and after it."""
    role, fault = (INITIALS + "?")[code >> 2], code & 3
    cell: Cell = {(state, state): (DELETE, "D") for state in range(4)}
    if fault in (SOUND, TRUNCATED):
        left = LEFT_TRUNCATED if fault == TRUNCATED else 0
        for states, wanted in STEPS.items():
            if wanted == role:
                cell[states] = (KEEP + left, "K")
            elif wanted != "s":
                cell[states] = (REROLE + left, "R")
    return joined(joined(_insertions(), cell), _insertions())


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and initials (Delete, Insert, Keep, Rerole) of the edits that repair the turns."""
    spans = [turn_cell(code) for code in codes]
    while len(spans) > 1:
        longer = [joined(*spans[i : i + 2]) for i in range(0, len(spans) - 1, 2)]
        spans = longer + spans[2 * len(longer) :]
    return min(spans[0][0, end] for end in ENDS) if spans else (0, "")


def _report(codes: bytes) -> tuple:
    """blank, duplicate, truncated, illegal, cost, audit."""
    faults, roles = [code & 3 for code in codes], [(INITIALS + "?")[code >> 2] for code in codes]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, *cheapest_edits(codes)


_remembered = lru_cache(maxsize=1 << 16)(_report)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per conversation, from rows sorted by conversation and turn."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    kind = None
    held: tuple | None = None  # of the conversation that the next batch may go on with

    def finished(conv_id, codes: list[bytes], least, last, turns: int) -> tuple:
        codes = b"".join(codes)
        gaps = last - least + 1 - turns if turns else 0
        return conv_id, gaps, *(_remembered if len(codes) <= FEW else _report)(codes)

    def rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * 6, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)

    for batch in batches:
        if not batch.num_rows:
            continue
        kind, done = batch.schema.field("conv_id").type, []
        n, code = (batch.column(name).to_numpy() for name in ("n", "code"))
        first = batch.column("first").to_numpy(zero_copy_only=False).astype(bool)
        turns = batch.column("turn").to_pylist()
        runs = pc.run_end_encode(batch.column("conv_id"))
        copies = np.repeat(code, n).astype(np.uint8)
        ends = np.cumsum(n)
        again = copies & 3 != BLANK
        again[(ends - n)[first]] = False  # the first of its words in the conversation
        copies[again] = copies[again] & 0xFC | DUPLICATE
        start = 0
        for conv_id, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if held is None or held[0] != conv_id:
                if held:
                    done.append(finished(*held))
                held = (conv_id, [], None, None, 0)
            _, codes, least, last, known = held
            codes.append(copies[ends[start] - n[start] : ends[end - 1]].tobytes())
            for turn in turns[start:end]:
                if turn is not None and turn != last:
                    least, last, known = turn if least is None else least, turn, known + 1
            held, start = (conv_id, codes, least, last, known), end
        if done:
            yield rows(done)
    if held:
        yield rows([finished(*held)])


def _in_order(df: DataFrame, *more: str) -> DataFrame:
    """Whole conversations in one partition, turn by turn; a null turn comes first."""
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *more, "turn", "role", "digest")


def _turns(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(turns[name].cast("string"), F.lit(" ")) for name in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(text, 256)), 1, 16)
    return turns.select(
        turns["conv_id"], turns["turn"].cast("long").alias("turn"), role.alias("role"), digest.alias("digest"), text.alias("text")
    )


def _code(role: Column, text: Column) -> Column:
    last = F.right(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    place = F.lit(3)
    for k, initial in enumerate(INITIALS):
        place = F.when(F.startswith(role, F.lit(initial)), k).otherwise(place)
    return 4 * place + fault


def repair_plans(turns: DataFrame) -> DataFrame:
    """A row per conversation: its faults, and the cheapest edits that put its speakers in order.

    `turns` has conv_id, turn, role and text. A turn has one fault at most: it is blank, or an
    earlier turn has its role and text (duplicate), or its text does not end in `.`, `!` or `?`
    (truncated). gaps counts the missing numbers between the first and last turn; illegal
    counts neighbours that do not follow each other as system-user, user-assistant or
    assistant-user. Keeping a turn is free, another role costs 2, deletion 3 and an inserted
    empty turn 2. Blank and duplicate turns have to go, and truncated ones that stay cost 1.
    audit has the initial of each edit in order; of equally cheap ones the ASCII-least.

    A null role or text counts as one space. Turns without a number come first; turns of the
    same number go by role, then by a hash of their text. Rows without a conv_id form one
    conversation. An empty table gives an empty result. Other columns are ignored.
    """
    rows = _turns(turns)
    rows = rows.select("conv_id", "turn", "role", "digest", _code(F.col("role"), F.col("text")).cast("int").alias("code"))
    words = ["conv_id", "role", "digest", "code"]
    # Struct order puts null first, as the order of turns does.
    firsts = rows.groupBy(*words).agg(F.min(F.struct("turn")).alias("at"))
    firsts = firsts.select(*words, F.col("at.turn").alias("turn"), F.lit(0).alias("n"), F.lit(1).alias("first"))
    both = rows.select(*words, "turn", F.lit(1).alias("n"), F.lit(0).alias("first")).unionByName(firsts)
    counted = both.groupBy(*words, "turn").agg(F.sum("n").alias("n"), F.max("first").alias("first"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return _in_order(counted).mapInArrow(_plans, schema)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns, from each conversation's edits followed by its turns in order."""
    names = ["conv_id", "place", "edit", "role", "text"]
    audit, at, place, before = "", 0, 0, ""

    for batch in batches:
        done = []

        def put(edit: str, text: str, role: str | None = None) -> None:
            nonlocal place, before
            role = role or ROLES["a" if before == "u" else "u"]
            done.append((conv_id, place, edit, role, text))
            place, before = place + 1, role[0]

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                put("I", "")
                at += 1

        columns = (batch.column(name).to_pylist() for name in ("conv_id", "audit", "role", "text"))
        for conv_id, edits, role, text in zip(*columns):
            if edits is not None:
                audit, at, place, before = edits, 0, 0, ""
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    put(edit, text, role if edit == "K" else None)
            insert()
        if done:
            kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that `repair_plans` leaves or inserts: conv_id, place (from 0), edit, role, text.

    Each conversation's rows follow one another in order within a partition.
    """
    edits = plans.select("conv_id", F.col("audit"), *(F.lit(None).cast(t).alias(n) for n, t in
                         [("turn", "long"), ("role", "string"), ("digest", "binary"), ("text", "string")]))
    rows = edits.unionByName(_turns(turns).withColumn("audit", F.lit(None).cast("string")))
    rows = _in_order(rows.withColumn("is_turn", F.col("audit").isNull()), "is_turn")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "audit", "role", "text").mapInArrow(
        _edited, f"conv_id {kind}, place long, edit string, role string, text string"
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv_id = found = kind = None

    def rows(done: list[tuple]) -> pa.RecordBatch:
        ids, digests = zip(*done)
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests)], ["conv_id", "repaired_sha256"])

    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        for conv, place, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "place", "role", "text"))):
            if place == 0:
                if found:
                    done.append((conv_id, found.hexdigest()))
                conv_id, found = conv, hashlib.sha256()
            found.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        if done:
            yield rows(done)
    if found:
        yield rows([(conv_id, found.hexdigest())])


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of `role:text` of its `repaired_turns`, joined by newlines.

    Conversations without a turn left have no row.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_digests, f"conv_id {kind}, repaired_sha256 string")
