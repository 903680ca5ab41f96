"""Small corpora made up for these tests, with odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Random words with shared lines and passages, exact and near copies, empty and null texts."""
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ka", "Lo", "mi", "né", "PU", "ßa") for b in ("r", "st", "n.", "v,", "x")]

    def say(n: int) -> str:
        return " ".join(rng.choice(vocabulary) + str(rng.randrange(30)) for _ in range(n))

    licence, passage = "This made-up licence line is shared by many documents.", say(60)
    found: dict[int, str | None] = {k: say(rng.randrange(1, 90)) for k in range(40)}
    for k in range(40, 52):
        found[k] = f"{say(9)}\n {licence.upper() if k % 2 else licence}\t\n{say(20)}"
    for k in range(52, 56):
        found[k] = f"{say(12)} {passage}\n{say(5)}"
    base = say(300).split()
    for k in range(56, 64):
        found[k] = " ".join(w if i != 31 * (k - 55) else "changed" for i, w in enumerate(base))
    found |= {64: found[3], 65: found[3], 66: "", 67: None, 68: "\n\n", 69: "a", 70: "again and again " * 40, -5: "漢字 かな\n\x1c x"}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(k, t, "en", None if k % 7 == 0 else f"s{k % 3}", 0) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
