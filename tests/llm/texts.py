"""Small made-up documents that hold the awkward cases: nulls, repeats, ties, long and empty texts."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, kept string, score string, digest string, shared string, length string, file string"


def sentence(seed: int, n: int) -> str:
    """`n` made-up words; equal seeds give equal words."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefgé", k=chance.randint(1, 7))) for _ in range(n))


def changed(text: str, seed: int, n: int) -> str:
    """`text` with `n` of its words replaced."""
    chance, listed = random.Random(seed), text.split(" ")
    for i in chance.sample(range(len(listed)), n):
        listed[i] = f"new{seed}x{i}"
    return " ".join(listed)


def odd_texts() -> list[tuple[int | None, str | None]]:
    base, long = sentence(1, 200), sentence(2, 30_000)
    rows = [(i, changed(base, i, i % 5)) for i in range(10, 40)]
    rows += [(i, sentence(i, i % 7)) for i in range(40, 70)]
    rows += [(70, base), (71, base.upper()), (72, base), (72, base), (72, sentence(3, 60)), (None, base), (None, None)]
    rows += [(73, None), (74, ""), (75, " \n\t "), (76, long), (77, long + " end"), (78, sentence(5, 80) + "\n" + base)]
    rows += [(79, "Same,  blanks and don't 12,5 !\n\n x"), (80, "one"), (81, "One"), (82, "a b c d"), (83, "a b c d")]
    return rows


def frame(spark, rows):
    """The rows as documents with more columns, named like the operators' own."""
    return spark.createDataFrame([(i, t, *["clash"] * 6) for i, t in rows], SCHEMA)
