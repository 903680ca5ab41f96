"""Order-sensitive fingerprints, on made-up texts."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from fleetrisk.llm.order_sketches import OrderSketcher, edit_probe, fingerprints, likeness


def slow_sketch(sketcher: OrderSketcher, text: str) -> bytes:
    """The fingerprint of a text hashed by itself, without neighbours in the same chunk."""
    return sketcher.sketches([text])[0]


def test_likeness_follows_edits_and_order():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(600)]
    text, sketcher = " ".join(words), OrderSketcher(size=256)
    few = " ".join(w if k % 150 else "changed" for k, w in enumerate(words))
    turned = " ".join(words[300:] + words[:300])
    other = " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(600))
    own, *rest = sketcher.sketches([text, text, few, turned, other, text * 2])
    same, edited, moved, strange, doubled = (likeness(own, x) for x in rest)
    assert same == 1 and edited > 0.85 and strange < 0.02
    assert 0.3 < moved < 0.75  # the same k-mers, but half of the pairs are in another order
    assert doubled < 0.7  # repeats are numbered, so they count


def test_equal_texts_have_equal_fingerprints():
    rng, sketcher = random.Random(9), OrderSketcher()
    texts = ["", "a", "ab", "a" * 70000, "漢字 and 🙂 in one line", *("ab" * rng.randrange(1, 3000) + "c" for _ in range(40))]
    found = sketcher.sketches(texts * 2)
    assert found[: len(texts)] == found[len(texts) :] == [slow_sketch(sketcher, t) for t in texts]
    assert found[0] == b"" and len(set(found[1:5])) == 4
    assert (likeness(b"", b""), likeness(b"", found[1])) == (1.0, 0.0)


def test_edit_probe_pairs_each_document_with_the_next(spark, docs, texts):
    rows = sorted(((k, t or "") for k, t in texts.items()), reverse=True)
    sketcher = OrderSketcher()
    extra = docs.withColumn("id", F.lit("x")).withColumn("part", F.lit(1)).repartition(5)
    found = {r.doc_id: r for r in edit_probe(extra).collect()}
    assert len(found) == len(rows)
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        own, other, third = (slow_sketch(sketcher, t) for t in (text, edited, after))
        expected = (i, len(text), hashlib.sha256(edited.encode()).hexdigest(), own.hex(), other.hex(), likeness(own, other), likeness(own, third))
        assert tuple(found[i]) == expected


def test_edit_probe_on_odd_tables(spark, empty):
    assert edit_probe(empty).collect() == fingerprints(empty).collect() == []
    one = edit_probe(spark.createDataFrame([(None, "just one text")], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.n_chars, r.near_next) for r in one] == [(None, 13, 1.0)]
    rows = [(3, "one and the same"), (3, "one and the same"), (3, None), (None, "x"), (None, "y")]
    assert len(edit_probe(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == 5
