"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetrisk.llm import spellings


def one_edit(a: str, b: str) -> bool:
    """Do the words differ by exactly one inserted, deleted or replaced character?"""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def made_up_words() -> dict[str, int]:
    rng = random.Random(2)
    base = ["".join(rng.choices("abé", k=rng.randrange(5, 12))) for _ in range(150)]
    edits = [w[:k] + rng.choice(["", "a", "z", w[k] * 2]) + w[k + 1 :] for w in base for k in (0, len(w) // 2, len(w) - 1)]
    alike = [f"shared{x}{y}tail" for x in "abcdef" for y in "ghijkl"] + ["a" * k for k in range(5, 40)]
    return {w: rng.choice([3, 4, 9, 20, 50, 110]) for w in sorted({*base, *edits, *alike}) if len(w) >= 5}


@pytest.mark.parametrize("group_words", [3, 4000])
def test_near_words_equal_all_pairs(spark, group_words):
    words = made_up_words()
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    found = {r.word: (r.n_near, r.form_n, r.form) for r in spellings.near_words(table, group_words).collect()}
    best = {a: min((-words[b], b) for b in bs) for a, bs in near.items() if bs}
    assert found == {a: (len(near[a]), -low, form) for a, (low, form) in best.items()}


def test_groups_follow_forms_to_their_end(spark):
    words = {"colour": 100, "color": 30, "colr0": 3, "colouur": 7, "colouuur": 3, "alone": 5, "stone": 8, "stony": 9}
    found = {r.word: r for r in spellings.spelling_groups(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert {w: (r.form, r.root) for w, r in found.items()} == {
        "colour": (None, "colour"),
        "color": ("colour", "colour"),
        "colr0": (None, "colr0"),
        "colouur": ("colour", "colour"),
        "colouuur": ("colouur", "colour"),
        "alone": (None, "alone"),
        "stone": (None, "stone"),
        "stony": (None, "stony"),
    }
    assert (found["alone"].n_near, found["stone"].n_near, found["stone"].form_n) == (0, 1, None)


def test_vocabulary_counts_whole_texts(spark, docs, texts):
    expected: Counter = Counter()
    for i, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{i}:{word}".encode())
            expected[word if h % 7 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    found = spellings.vocabulary(docs.withColumn("n", F.lit(1)), min_chars=3, min_count=2, typo_every=7)
    assert {r.word: r.n for r in found.collect()} == {w: n for w, n in expected.items() if n > 1 and len(w) > 2}


def test_tables_without_words(spark, empty):
    assert spellings.spelling_groups(spellings.vocabulary(empty)).collect() == []
    rows = [(None, "twice twice twice"), (1, None), (2, "")]
    found = spellings.spelling_groups(spellings.vocabulary(spark.createDataFrame(rows, "doc_id long, text string"), typo_every=0))
    assert [tuple(r) for r in found.collect()] == [("twice", None, "twice", 3, 0, None)]
