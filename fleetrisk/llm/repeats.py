"""Finding windows of text that occur more than once in a corpus.

The corpus is stored as blocks: rows of a few megabytes that hold whole documents in
rising order of id. A window is known by a 64-bit key, the polynomial hash of its bytes. Every
block sends its distinct keys, sorted and cut into buckets, to the task of the bucket; that
task sorts the keys of one bucket and answers each block with one bit a key. A string that
half of all documents hold is thus sent once a block, not once a document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm.tables import plain, saved, text_partitions

BLOCK = "block long, ids binary, lengths binary, data binary, marks binary"
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)
PRIME = np.uint64(2**31 - 1)
PRIME_FACTOR = 1_234_567_891
PRIME_INVERSE = pow(PRIME_FACTOR, -1, int(PRIME))
#: A random odd number for each byte.
BYTE_VALUES = np.random.default_rng(20240501).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Block:
    """Documents one after another: their ids, lengths in bytes, bytes, and marked positions."""

    number: int
    ids: np.ndarray
    lengths: np.ndarray
    data: np.ndarray
    marks: np.ndarray | None = None

    @staticmethod
    def all(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, dict]]:
        """The blocks of a table, each with the other columns of its row."""
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                data = np.frombuffer(row["data"].as_buffer() or b"", np.uint8)
                marks = row["marks"].as_py()
                yield Block(
                    row["block"].as_py(),
                    np.frombuffer(row["ids"].as_py(), np.int64),
                    np.frombuffer(row["lengths"].as_py(), np.int64),
                    data,
                    None if marks is None else np.unpackbits(np.frombuffer(marks, np.uint8), count=len(data)).astype(bool),
                ), row

    def row(self) -> pa.RecordBatch:
        marks = None if self.marks is None else np.packbits(self.marks).tobytes()
        values = [self.number, self.ids.tobytes(), self.lengths.tobytes(), self.data.tobytes(), marks]
        kinds = [pa.int64()] + [pa.binary()] * 4
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], [c.split()[0] for c in BLOCK.split(", ")])

    @property
    def ends(self) -> np.ndarray:
        return np.cumsum(self.lengths)

    def owners(self, at: np.ndarray) -> np.ndarray:
        """Ids of the documents that hold the bytes ``at``."""
        return self.ids[np.searchsorted(self.ends, at, side="right")]

    def fits(self, width: int) -> np.ndarray:
        """Flags each byte from which on its document has ``width`` bytes or more."""
        found = np.ones(len(self.data), bool)
        for end, n in zip(self.ends.tolist(), self.lengths.tolist()):
            found[max(end - n, end - width + 1) : end] = False
        return found


def blocks(docs: DataFrame, prepare: Callable[[bytes], bytes] = bytes, block_bytes: int = 2 << 20) -> DataFrame:
    """Write the corpus as blocks, in rising order of id. Rows of one id share a block."""

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

        def block() -> pa.RecordBatch:
            lengths = np.array([len(t) for t in texts], np.int64)
            return Block(number, np.array(ids, np.int64), lengths, np.frombuffer(b"".join(texts), np.uint8)).row()

        for batch in batches:
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                if size >= block_bytes and i != ids[-1]:
                    yield block()
                    number, ids, texts, size = number + 1, [], [], 0
                ids.append(i)
                texts.append(prepare(text.as_py()))
                size += len(texts[-1])
        if ids:
            yield block()

    ordered = plain(docs, binary=True).repartitionByRange(text_partitions(docs), "id").sortWithinPartitions("id", "text")
    return saved(ordered.mapInArrow(grouped, BLOCK), "text-blocks")


def folded(x: np.ndarray) -> np.ndarray:
    """``x`` modulo PRIME, except that 0 may stay PRIME; for ``x`` below 2^62."""
    x = (x & PRIME) + (x >> np.uint64(31))
    return (x & PRIME) + (x >> np.uint64(31))


def powers(base: int, n: int, prime: bool = False, kept: dict = {}) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64 or PRIME, kept from call to call."""
    row = kept.get((base, prime), np.ones(1, np.uint32 if prime else np.uint64))
    while len(row) < n:
        step = np.uint64(pow(base, len(row), int(PRIME) if prime else 2**64))
        more = row[: max(n, 1 << 21) - len(row)].astype(np.uint64) * step
        row = np.append(row, folded(more).astype(np.uint32) if prime else more)
    kept[base, prime] = row
    return row[:n]


class Hasher:
    """Keys of any stretches of one array of bytes, from sums over its beginnings.

    A key joins two polynomial hashes. The one modulo 2^64 tells ordinary stretches apart; some
    regular ones of a thousand bytes or more have the same, whatever its factor, and differ in the
    one modulo a prime. Stretches that are always ``short`` do without the second.
    """

    def __init__(self, data: np.ndarray, short: bool = False):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(FACTOR, len(data)), out=self.sums[1:])
        self.back = powers(INVERSE, len(data) + 1)
        self.short = short
        if short:
            return
        self.prime_sums = np.zeros(len(data) + 1, np.uint32)
        self.prime_sums[1:] = folded(np.cumsum(folded((BYTE_VALUES & PRIME)[data] * powers(PRIME_FACTOR, len(data), prime=True)), dtype=np.uint64))
        self.prime_back = powers(PRIME_INVERSE, len(data) + 1, prime=True)

    def keys(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        key = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        if self.short:
            return key
        rest = self.prime_sums[ends].astype(np.uint64) + PRIME + PRIME - self.prime_sums[starts]
        rest = folded(folded(rest) * self.prime_back[starts])
        rest[rest >= PRIME] -= PRIME
        return key + rest * np.uint64(0xD6E8FEB86659FD93)


def buckets_for(blocks: DataFrame, keys_per_byte: float, bucket_keys: int = 4 << 20) -> int:
    """As many buckets as keep the keys of one at about ``bucket_keys``, whatever the corpus."""
    size = blocks.agg(F.sum(F.length("data"))).first()[0] or 0
    return max(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(size * keys_per_byte / bucket_keys) + 1)


def edge(bucket: int | np.ndarray, n_buckets: int) -> np.uint64 | np.ndarray:
    """The smallest key of a bucket."""
    return np.uint64(-(-(bucket << 32) // n_buckets)) << np.uint64(32)


def bounds(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted keys."""
    return np.append(np.searchsorted(keys, edge(np.arange(n_buckets), n_buckets)), len(keys))


def seen_elsewhere(
    blocks: DataFrame, keys: Callable[[Block], np.ndarray], n_buckets: int, earlier_only: bool, passes: int = 1, short: bool = False
) -> DataFrame:
    """For each block and bucket a bit a key: does another block hold it? ``block, bucket, bits``.

    ``keys`` gives the keys of a block; answers follow its sorted distinct keys. With ``earlier_only`` only blocks of
    smaller ids count. The buckets are worked off in ``passes`` groups, which divides the disk
    needed at a time. With ``short`` only half of each key is sent: a few keys are
    then taken for repeated that are not, so an exact search has to follow.
    """

    def sent(first: int, last: int) -> Callable:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, _ in Block.all(batches):
                found = keys(block)
                if first:
                    found = found[found >= edge(first, n_buckets)]
                if last < n_buckets:
                    found = found[found < edge(last, n_buckets)]
                found = np.unique(found)
                at = bounds(found, n_buckets)
                full = (np.flatnonzero(at[first:last] < at[first + 1 : last + 1]) + first).tolist()
                sendable = found.astype(np.uint32) if short else found
                parts = [sendable[at[b] : at[b + 1]].tobytes() for b in full]
                columns = [pa.array(full, pa.int32()), pa.array([block.number] * len(full), pa.int64()), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "block", "keys"])

        return rows

    def matched(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        parts = [np.frombuffer(x.as_py(), np.uint32 if short else np.uint64) for x in table.column("keys")]
        every = np.concatenate(parts)
        order = np.argsort(every, kind="stable")
        ranked = every[order]
        same = np.flatnonzero(ranked[1:] == ranked[:-1])
        hit = np.zeros(len(every), bool)
        hit[order[same + 1]] = True
        if not earlier_only:
            hit[order[same]] = True
        bits = [np.packbits(x).tobytes() if x.any() else None for x in np.split(hit, np.cumsum([len(p) for p in parts])[:-1])]
        answer = pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "bits": pa.array(bits, pa.binary())})
        return answer.filter(pa.compute.is_valid(answer.column("bits")))

    answers = None
    for k in range(passes):
        first, last = k * n_buckets // passes, (k + 1) * n_buckets // passes
        exchanged = blocks.mapInArrow(sent(first, last), "bucket int, block long, keys binary").groupBy("bucket")
        part = saved(exchanged.applyInArrow(matched, "block long, bucket int, bits binary"), "repeated-keys")
        answers = part if answers is None else answers.unionAll(part)
    return answers


def with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """``blocks`` with the ``answers`` to each: an array of bucket and bits."""
    gathered = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "bits")).alias("answers"))
    return blocks.join(gathered, "block", "left")


def answered(keys: np.ndarray, answers: list[dict] | None, n_buckets: int) -> np.ndarray:
    """The answer bits of a block as one boolean for each of its sorted distinct keys."""
    hit, at = np.zeros(len(keys), bool), bounds(keys, n_buckets)
    for x in answers or ():
        first, last = at[x["bucket"]], at[x["bucket"] + 1]
        hit[first:last] = np.unpackbits(np.frombuffer(x["bits"], np.uint8), count=last - first)
    return hit


def covered(starts: np.ndarray, width: int) -> np.ndarray:
    """Positions inside windows of ``width`` whose starts are flagged."""
    total = np.cumsum(starts, dtype=np.int32)
    total[width:] -= total[:-width].copy()
    return total > 0
