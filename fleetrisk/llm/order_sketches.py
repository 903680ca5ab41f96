"""Document fingerprints that react to edits and to the order of text, by order MinHash.

The k-mers of a text (runs of ``k`` characters) are numbered by occurrence, so that repeats count.
Each of many hash functions picks the few smallest of them; put back into the order they have in
the text, their hash is one number of the fingerprint. The share of equal numbers of two
fingerprints estimates how alike the texts are. A text of less than ``k`` characters is one
k-mer, and an empty text has the empty fingerprint, which is like nothing but itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetrisk.llm.tables import doc_id, plain, read, saved, text_partitions

#: Characters hashed at a time: few enough to stay in a processor's cache.
CHUNK = 1 << 16
#: Stands after the end of each text; no character has this number.
END = 0x110000
MOST = np.uint64(2**64 - 1)
#: K-mers of one text that are compared side by side.
ROWS = 16


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers whose high bits depend on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class OrderSketcher:
    """Fingerprints of ``size`` numbers of 16 bits, each from the ``picks`` smallest k-mers; ``k`` is a power of two."""

    def __init__(self, k: int = 8, size: int = 64, picks: int = 2):
        self.k, self.size, self.picks = k, size, picks
        self.factors = np.random.default_rng(11).integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def kmers(self, data: np.ndarray) -> np.ndarray:
        """One hash for the ``k`` characters from each position on, by doubling the length."""
        found, length, factor = data.astype(np.uint64), 1, 0x9E3779B97F4A7C15
        while length < self.k:
            found[:-length] = found[:-length] * np.uint64(factor) + found[length:]
            length, factor = 2 * length, factor * factor % 2**64
        return mixed(found)

    def chunk(self, texts: list[str]) -> np.ndarray:
        """Fingerprints of some texts that aren't empty, one row each."""
        end = np.full(self.k, END, np.uint32).tobytes()
        data = np.frombuffer(b"".join(t.encode("utf-32-le") + end for t in texts), np.uint32)
        lengths = np.array([len(t) for t in texts])
        counts = np.maximum(lengths - self.k + 1, 1)
        owner = np.repeat(np.arange(len(texts)), counts)
        starts = np.cumsum(counts) - counts
        at = np.arange(len(owner)) - np.repeat(starts - (np.cumsum(lengths + self.k) - lengths - self.k), counts)
        kmers = self.kmers(data)[at]

        # Texts start at a multiple of ROWS, so that each column of a table of ROWS rows is of one text.
        columns = -(-counts // ROWS)
        begins = np.cumsum(columns) - columns
        slots = np.arange(len(owner)) + np.repeat(ROWS * begins - starts, counts)
        size = ROWS * int(columns.sum())
        places = np.uint64((1 << max(17, size.bit_length())) - 1)
        contents = np.zeros(size, np.uint64)
        contents[slots] = kmers
        position = np.arange(size, dtype=np.uint64) | ~places  # slots between texts come last
        position[slots] &= places

        # Equal k-mers of a text stand side by side in sorted order, the first in the text first.
        ranked = np.sort(kmers & ~places | np.arange(len(kmers), dtype=np.uint64))
        repeats = np.flatnonzero(ranked[1:] ^ ranked[:-1] <= places) + 1
        here, before = ((ranked[x] & places).astype(np.int64) for x in (repeats, repeats - 1))
        equal = (kmers[here] == kmers[before]) & (owner[here] == owner[before])
        repeats, here = repeats[equal], here[equal]
        count = np.arange(len(repeats))
        first = np.append(True, np.diff(repeats) > 1)[: len(repeats)]
        count -= np.maximum.accumulate(np.where(first, count, 0))
        kmers[here] = mixed(kmers[here] + count.astype(np.uint64) + np.uint64(1))
        numbered = np.zeros(size, np.uint64)
        numbered[slots] = kmers & ~places  # products keep the low bits free, for the position

        numbered, position = (np.ascontiguousarray(x.reshape(-1, ROWS).T) for x in (numbered, position))
        picked = np.zeros((self.picks, self.size, len(texts)), np.int64)
        values = np.empty_like(numbered)
        for j, factor in enumerate(self.factors):
            np.multiply(numbered, factor, out=values)
            values |= position
            lowest = values.min(0)
            for k in range(self.picks):
                if k:
                    row, column = chosen & (ROWS - 1), chosen // ROWS
                    values[row, column] = MOST
                    lowest[column] = values[:, column].min(0)
                chosen = picked[k, j] = (np.minimum.reduceat(lowest, begins) & places).astype(np.int64)
        total = np.zeros(picked.shape[1:], np.uint64)
        for place in np.sort(picked, axis=0):
            total = mixed(total + contents[place])
        return (total >> np.uint64(48)).astype(np.uint16).T

    def sketches(self, texts: list[str]) -> list[bytes]:
        """The fingerprint of each text; long texts are hashed by themselves."""
        found = [b""] * len(texts)
        some: list[int] = []
        size = 0
        for i, text in [*enumerate(texts), (None, "")]:
            if some and (i is None or size + len(text) > CHUNK):
                for k, row in zip(some, self.chunk([texts[k] for k in some])):
                    found[k] = row.tobytes()
                some, size = [], 0
            if text:
                some.append(i)
                size += len(text)
        return found


def likeness(a: bytes, b: bytes) -> float:
    """Share of equal numbers of two fingerprints of the same kind."""
    if not a or not b:
        return float(a == b)
    return float(np.mean(np.frombuffer(a, np.uint16) == np.frombuffer(b, np.uint16)))


def fingerprints(docs: DataFrame, sketcher: OrderSketcher | None = None) -> DataFrame:
    """``doc_id, fingerprint`` (bytes) of each row; a null text counts as empty."""
    sketcher = sketcher or OrderSketcher()

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sketcher.sketches(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], ["id", "fingerprint"])

    return plain(docs).mapInArrow(sketched, "id long, fingerprint binary").select(doc_id(), "fingerprint")


PROBE = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
EDGE = "part int, is_first boolean, text string"


def edit_probe(docs: DataFrame, sketcher: OrderSketcher | None = None) -> DataFrame:
    """How the fingerprint of each document reacts when the second half of its text is replaced.

    The new half is the beginning of the next document in descending order of doc_id (after the
    last one the first). Rows with equal ids follow each other by a hash of their text, rows without
    id come last. Every text is moved once, into ranges of ids; only the documents at the
    ends of the ranges are paired by a join.
    """
    sketcher = sketcher or OrderSketcher()
    names = [c.split()[0] for c in PROBE.split(", ")]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]

    def probed(ids: list[int], texts: list[str], nexts: list[str]) -> list[pa.Array]:
        edited = [t[: len(t) - len(t) // 2] + x[: len(t) // 2] for t, x in zip(texts, nexts)]
        every = sketcher.sketches([*texts, *edited, *(nexts[-1:] if nexts[:-1] == texts[1:] else nexts)])
        n = len(ids)
        own, other, after = every[:n], every[n : 2 * n], every[2 * n :]
        after = after if len(after) == n else own[1:] + after
        values = [ids, [len(t) for t in texts], [hashlib.sha256(t.encode()).hexdigest() for t in edited], [x.hex() for x in own], [x.hex() for x in other]]
        values += [[likeness(*x) for x in zip(own, other)], [likeness(*x) for x in zip(own, after)]]
        return [pa.array(v, k) for v, k in zip(values, kinds)]

    def in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, texts, size, begun = TaskContext.get().partitionId(), [], [], 0, False

        def edge(is_first: bool, i: int, text: str) -> pa.RecordBatch:
            columns = [pa.array([i], pa.int64()), *[pa.nulls(1, k) for k in kinds[1:]], pa.array([part], pa.int32()), pa.array([is_first]), pa.array([text])]
            return pa.RecordBatch.from_arrays(columns, [*names, "part", "is_first", "text"])

        def results() -> pa.RecordBatch:
            columns = probed(ids[:-1], texts[:-1], texts[1:])
            empty = [pa.nulls(len(ids) - 1, k) for k in (pa.int32(), pa.bool_(), pa.string())]
            return pa.RecordBatch.from_arrays([*columns, *empty], [*names, "part", "is_first", "text"])

        for batch in batches:
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids.append(i)
                texts.append(text.as_py())
                size += len(texts[-1])
                if not begun:
                    yield edge(True, i, texts[0])
                    begun = True
                if size > 8 * CHUNK and len(ids) > 1:
                    yield results()
                    ids, texts, size = ids[-1:], texts[-1:], len(texts[-1])
        if len(ids) > 1:
            yield results()
        if ids:
            yield edge(False, ids[-1], texts[-1])

    def at_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays(probed([row["id"]], [row["text"]], [row["next"]]), names)

    order = [F.col("id").desc(), F.xxhash64("text")]
    dealt = plain(docs).repartitionByRange(text_partitions(docs), *order).sortWithinPartitions(*order)
    found = saved(dealt.mapInArrow(in_order, f"{PROBE}, {EDGE}"), "edit-probe")
    first, last = (found.where(F.col("is_first") == is_first).select("part", "id", "text") for is_first in (True, False))
    # One row for each range of ids, not for each document.
    following = F.coalesce(F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy(F.lit(1))))
    following = first.select("part", following.alias("following"))
    pairs = last.join(following, "part").join(first.select(F.col("part").alias("following"), F.col("text").alias("next")), "following")
    rest = pairs.select("id", "text", "next").mapInArrow(at_edges, PROBE)
    return found.where("part is null").select(names).unionAll(rest).select(doc_id(), *names[1:])


def order_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of ``documents``, before and after half of each text is replaced."""
    return edit_probe(read(spark, data_dir, "documents"))
