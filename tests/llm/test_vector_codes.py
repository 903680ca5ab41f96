"""Vector compression against plain Python integers, on small made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from fleetrisk.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def expected(rows: list[tuple], entries: int) -> tuple[dict, str]:
    """``{vec_id: (code, error)}`` and the hash of the codebooks, for 32 components in 16 parts."""
    whole = sorted((i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows if v is not None and None not in v and all(map(math.isfinite, v)))
    books = [[v[2 * p : 2 * p + 2] for _, v in whole[:entries]] for p in range(16)]

    def near(v, p):
        return min((sum((a - b) ** 2 for a, b in zip(v[2 * p : 2 * p + 2], e)), k) for k, e in enumerate(books[p]))

    for _ in range(2):
        chosen = [[near(v, p)[1] for p in range(16)] for _, v in whole]
        for p in range(16):
            for k in range(len(books[p])):
                mine = [v[2 * p : 2 * p + 2] for (_, v), c in zip(whole, chosen) if c[p] == k]
                if mine:
                    books[p][k] = [sum(x) // len(mine) for x in zip(*mine)]
    found = {i: ("".join(f"{near(v, p)[1]:02x}" for p in range(16)), sum(near(v, p)[0] for p in range(16))) for i, v in whole}
    return found, hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


def test_codes_equal_plain_integers(spark, tmp_path):
    rng = random.Random(3)
    rows = [(k, [rng.gauss(0, 0.4) for _ in range(32)], k % 3 or None, "x") for k in range(-5, 150)]
    rows = [(i, np.array(v, np.float32).tolist(), label, x) for i, v, label, x in rows]
    rows += [(200, rows[3][1], 1, ""), (201, None, 1, ""), (202, [None] * 32, 1, ""), (203, [math.nan] + [0.0] * 31, 1, ""), (-9, [math.inf] * 32, 2, "")]
    rows += [(204, [3000.0, -2999.5] * 16, 2, "")]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    found, digest = expected(rows, 64)
    result = vector_codes.vector_codes(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.code, r.error) for r in result} == found
    assert {r.codebooks_sha256 for r in result} == {digest}
    label = {i: x for i, _, x, _ in rows}
    assert all(r.label_error == sum(e for i, (_, e) in found.items() if label[i] == r.label) for r in result)


def test_products_stay_exact_for_large_integers():
    rng = random.Random(4)
    for size in (3, 12, 28):
        a, b = ([[rng.randrange(-(2**size), 2**size) for _ in range(5)] for _ in range(9)] for _ in range(2))
        exact = [[sum(p * q for p, q in zip(x, y)) for y in b] for x in a]
        assert vector_codes.dot_products(np.array(a), np.array(b)).tolist() == exact


def test_odd_tables_of_vectors(spark):
    schema = "vec_id long, embedding array<float>, label string"
    codes, _ = vector_codes.compressed(spark.createDataFrame([], schema))
    assert codes.collect() == []
    rows = [(1, [0.5, 0.25], "a"), (1, [0.5, 0.25, 0.0], "a"), (None, [1e30, -1.0, 2.0], None), (2, [], "b")]
    codes, coder = vector_codes.compressed(spark.createDataFrame(rows, schema), parts=3)
    back = {(r.vec_id, r.error): r.vector for r in vector_codes.restored(codes, coder).collect()}
    assert len(back) == 3 and back[1, 0] == [0.5, 0.25, 0.0] and back[2, 0] == [0.0, 0.0, 0.0]
