"""Repaired conversations against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

from cohort_rates.llm.conversation_repair import cheapest_edits, repair_plans, repaired_digests, repaired_turns

SCHEMA = "audit string, conv_id long, turn long, role string, text string, digest string"


def _search(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """The cheapest edits of (role initial, fault), ASCII-least, and the roles they leave."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, roles
        if (edits, at, roles) in seen:
            continue
        seen.add((edits, at, roles))
        steps = [(2, "I", at, r) for r in "ua"] if edits[-3:] != "III" else []
        if at < len(turns):
            role, fault = turns[at]
            steps.append((3, "D", at + 1, ""))
            if fault not in ("blank", "duplicate"):
                left = fault == "truncated"
                steps += [(left, "K", at + 1, role), *((2 + left, "R", at + 1, r) for r in "ua")]
        for more, edit, then, r in steps:
            if re.fullmatch("s?(ua)*u?", roles + r):
                heapq.heappush(queue, (cost + more, edits + edit, then, roles + r))
    raise AssertionError("no repair")


def test_edits_equal_a_search_over_all():
    faults = ["sound", "blank", "duplicate", "truncated"]
    kinds = [(role, fault) for role in "sua?" for fault in faults]
    chance = random.Random(2)
    lists = [*itertools.product(kinds, repeat=2)] + [tuple(chance.choices(kinds, k=n)) for n in (1, 3, 4, 5, 6) for _ in range(40)]
    for turns in [(), *lists]:
        codes = bytes(4 * "sua?".index(role) + faults.index(fault) for role, fault in turns)
        assert cheapest_edits(codes) == _search(list(turns))[:2]


def _conversations() -> list[tuple]:
    """Made-up turns with every fault, ties, nulls and one long conversation."""
    chance, rows = random.Random(8), []
    texts = ["Yes.", "No!", "Why", "  ", None, "\t.", "Well? \n", "", "One, two"]
    for conv in [*range(60), None]:
        for turn in range(chance.randrange(1, 8)):
            role = chance.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            number, text = chance.choice([turn, turn, turn + 3, None]), chance.choice(texts)
            rows.append((conv, number, role, text))
            rows += rows[-1:] * (chance.random() < 0.2)
    return rows + [(99, i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(700)]


def _expected(rows: list[tuple]) -> dict:
    found = {}
    for conv in {r[0] for r in rows}:
        turns = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conv]
        turns.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
        faults, seen = [], set()
        for _, role, text in turns:
            end = text.strip(" \t\n\x0b\x0c\r")[-1:]
            again = (role, text) in seen
            seen.add((role, text))
            faults.append("blank" if not end else "duplicate" if again else "sound" if end in ".!?" else "truncated")
        initials = [r[1][:1] for r in turns]
        numbers = {t for t, _, _ in turns if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        n = len(turns)
        cost, audit, roles = _search(list(zip(initials, faults))) if n < 100 else (0, "K" * n, "ua" * (n // 2))
        left, words = iter(turns), []
        spoken = iter(roles)
        for edit in audit:
            text = "" if edit == "I" else next(left)[2]
            if edit != "D":
                words.append({"s": "system", "u": "user", "a": "assistant"}[next(spoken)] + ":" + text)
        sha = hashlib.sha256("\n".join(words).encode()).hexdigest() if words else None
        counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        found[conv] = (gaps, *counts, illegal, cost, audit, sha)
    return found


def test_conversations_equal_brute_force(spark):
    rows = _conversations()
    turns = spark.createDataFrame([("KD", *r, "x") for r in rows], SCHEMA).repartition(7)
    plans = repair_plans(turns)
    digests = dict(map(tuple, repaired_digests(repaired_turns(turns, plans)).collect()))
    found = {r[0]: (*r[1:], digests.get(r[0])) for r in plans.collect()}
    assert found == _expected(rows)


def test_repaired_turns_and_empty_table(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "assistant", "What is it?"), (2, 0, "user", " ")]
    turns = spark.createDataFrame([("", *r, "") for r in rows], SCHEMA)
    plans = repair_plans(turns)
    assert {r.conv_id: (r.cost, r.audit) for r in plans.collect()} == {1: (2, "RK"), 2: (3, "D")}
    left = [tuple(r) for r in repaired_turns(turns, plans).collect()]
    assert left == [(1, 0, "R", "user", "Hello."), (1, 1, "K", "assistant", "What is it?")]
    nothing = turns.where("false")
    assert repair_plans(nothing).collect() == repaired_turns(nothing, repair_plans(nothing)).collect() == []
