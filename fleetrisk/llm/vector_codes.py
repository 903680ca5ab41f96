"""Compressing vectors to one byte a part, with codebooks that are exact in every run.

Components become integers, vectors are cut into parts, and each part is replaced by the
number of the nearest entry of its codebook. All sums and distances are integers, so results
don't depend on how rows are dealt to tasks. The many dot products still run as floating-point
matrix products: integers are split into limbs so small that no product sum exceeds 2^53.

Null vectors and vectors with a null, NaN or infinite component have no code. Shorter vectors
count as filled up with zeros. Components so large that distances would not fit 64 bits
(beyond half a million for 64 components) count as the largest that fit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm.tables import read, saved

#: Integers up to this are exact in a 64-bit floating-point number.
EXACT_BITS = 53


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Arrays ``y`` with ``x = y[0] + y[1] * 2^bits + ...``, each below ``2^bits`` in size."""
    found = []
    while True:
        if np.abs(x).max(initial=0) < 1 << bits:
            return [*found, x.astype(np.float64)]
        found.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact ``a @ b.T`` of 64-bit integer matrices whose products fit 64 bits."""
    bits = (EXACT_BITS - 1 - (a.shape[1] - 1).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    right = limbs(b, bits)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(right):
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x`` the first of the nearest entries and its squared distance."""
    beyond = (entries * entries).sum(1) - 2 * dot_products(x, entries)
    best = beyond.argmin(1)
    return best, beyond[np.arange(len(x)), best] + (x * x).sum(1)


@dataclass
class Coder:
    """How vectors become integers and parts; ``codebooks`` has the axes part, entry, position."""

    length: int
    parts: int
    scale: int
    codebooks: np.ndarray | None = None

    @property
    def width(self) -> int:
        return -(-self.length // self.parts)

    def integers(self, vectors: pa.Array) -> np.ndarray:
        """Whole vectors as integers, with the axes row, part, position."""
        size = self.width * self.parts
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        filled = np.zeros((len(vectors), size))
        filled[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
        most = 2.0 ** ((62 - (size - 1).bit_length()) // 2 - 1)
        return np.clip(np.floor(filled * self.scale), -most, most).astype(np.int64).reshape(-1, self.parts, self.width)

    def codes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry number and squared distance of each part of each row."""
        found = [nearest(np.ascontiguousarray(x[:, p]), self.codebooks[p]) for p in range(self.parts)]
        return np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)

    def digest(self) -> str:
        """Hash of all entries as decimal text."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """``vec_id``, ``vector`` and ``label`` of the rows whose vector is whole and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite).select("vec_id", F.col(vector).alias("vector"), "label")


def moved(kept: DataFrame, coder: Coder) -> np.ndarray:
    """New codebooks: each entry the rounded-down mean of the parts nearest to it, or as before without any.

    Every task sends one sum for each entry, so what is shuffled and collected depends on
    the size of the codebooks, not on the number of vectors in a task.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(coder.codebooks), np.zeros(coder.codebooks.shape[:2], np.int64)
        for batch in batches:
            x = coder.integers(batch.column("vector"))
            codes, _ = coder.codes(x)
            for p in range(coder.parts):
                np.add.at(total[p], codes[:, p], x[:, p])
                count[p] += np.bincount(codes[:, p], minlength=count.shape[1])
        used = np.flatnonzero(count.ravel())
        columns = [pa.array(used), pa.array(count.ravel()[used]), pa.array(total.reshape(-1, coder.width)[used].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["entry", "n", "total"])

    parts = kept.select("vector").mapInArrow(sums, "entry long, n long, total array<long>")
    cells = parts.select("entry", "n", F.posexplode("total").alias("position", "total"))
    whole = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    after = coder.codebooks.reshape(-1, coder.width).copy()
    for row in cells.groupBy("entry", "position").agg(F.sum("n").alias("n"), whole).collect():
        after[row.entry, row.position] = int(row.total) // row.n
    return after.reshape(coder.codebooks.shape)


def fitted(kept: DataFrame, parts: int, entries: int, rounds: int, scale: int) -> Coder:
    """Codebooks that start as the vectors of the smallest ids and move to the means of their parts.

    Null ids come last; vectors of equal ids are ordered by their components.
    """
    length = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    coder = Coder(max(length, 1), parts, scale)
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = coder.integers(pa.array([r.vector for r in first], pa.list_(pa.float64())))
    coder.codebooks = np.ascontiguousarray(start.transpose(1, 0, 2))
    for _ in range(rounds if first else 0):
        coder.codebooks = moved(kept, coder)
    return coder


def compressed(vectors: DataFrame, vector: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, Coder]:
    """``vec_id, label, code (bytes), error`` of each usable row, and the coder that restores vectors from codes.

    ``error`` is the squared distance between the integers of a vector and of its code.
    Repeated rows and ids are coded one by one. ``entries`` is at most 256.
    """
    kept = usable(vectors, vector)
    coder = fitted(kept, parts, entries, rounds, scale)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = coder.codes(coder.integers(batch.column("vector"))) if batch.num_rows else (np.zeros((0, parts)), np.zeros((0, parts), np.int64))
            code = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), code, pa.array(errors.sum(1))], ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in kept.schema}
    return kept.mapInArrow(coded, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long"), coder


def restored(codes: DataFrame, coder: Coder, code: str = "code") -> DataFrame:
    """``codes`` with the ``vector`` that each code stands for."""
    books, parts = coder.codebooks / coder.scale, np.arange(coder.parts)
    whole: Callable = F.udf(lambda c: books[parts, np.frombuffer(c, np.uint8)].ravel()[: coder.length].tolist(), "array<double>", useArrow=True)
    return codes.withColumn("vector", whole(code))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of each vector of ``embeddings``, its error and the error of all vectors with its label."""
    codes, coder = compressed(read(spark, data_dir, "embeddings"))
    codes = saved(codes, "vector-codes")
    # Written first, so that its size is known when Spark chooses how to join.
    errors = saved(codes.groupBy("label").agg(F.try_sum("error").alias("label_error")), "label-errors")
    joined = codes.join(errors, codes["label"].eqNullSafe(errors["label"])).drop(errors["label"])
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(coder.digest()).alias("codebooks_sha256"), "label")
