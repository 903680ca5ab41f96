"""Removing long strings that an earlier document already has, by blockwise sorting of suffixes.

Suffixes only matter here up to ``width`` bytes. First a difference cover picks 5 of every
21 positions: two equal strings always have a picked position at the same distance from
their starts, so a suffix whose picked neighbours are all unique can't repeat and drops out.
The others are sorted bucket by bucket, by the key of their first ``width`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm.repeats import BLOCK, Block, Hasher, answered, blocks, buckets_for, covered, seen_elsewhere, with_answers
from fleetrisk.llm.tables import doc_id, read, saved

#: Every distance modulo 21 is the difference of two of these.
COVER, PERIOD = (3, 6, 7, 12, 14), 21


def in_more_documents(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the place of each key among them, and the smallest owner of each."""
    distinct, at, place = np.unique(keys, return_index=True, return_inverse=True)
    return distinct, place, owner[at]  # owners rise, so the first place has the smallest


def picked(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the difference cover, counted within each document, and keys of the strings there."""
    length = width - PERIOD + 1
    chosen = block.fits(length)
    cover = np.resize(np.isin(np.arange(PERIOD), COVER), int(block.lengths.max(initial=0)))
    for end, n in zip(block.ends.tolist(), block.lengths.tolist()):
        chosen[end - n : end] &= cover[:n]
    at = np.flatnonzero(chosen)
    return at, Hasher(block.data, short=length < 1000).keys(at, at + length)


def candidates(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Marked positions where a whole window fits into its document, and keys of the windows."""
    at = np.flatnonzero(block.marks)
    return at, Hasher(block.data, short=width < 1000).keys(at, at + width)


def repeated_strings(docs: DataFrame, width: int = 50, passes: int = 4) -> DataFrame:
    """Blocks in which ``marks`` flags each byte covered by a string of ``width`` bytes of an earlier document.

    "Earlier" is a smaller doc_id; rows that repeat a doc_id don't take from each other. Texts
    shorter than ``width`` stay whole.
    """
    text = blocks(docs)
    few = buckets_for(text, len(COVER) / PERIOD)
    sampled = seen_elsewhere(text, lambda b: picked(b, width)[1], few, earlier_only=False, short=True)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, row in Block.all(batches):
            at, keys = picked(block, width)
            owner = block.owners(at)
            distinct, place, first = in_more_documents(keys, owner)
            shared = answered(distinct, row["answers"].as_py(), few)
            shared[place[owner != first[place]]] = True
            hits = np.zeros(len(block.data) + PERIOD + 1, np.int32)
            hits[at[shared[place]] + 1] = 1
            # A window can repeat if a shared string starts at one of its first 21 bytes.
            near = np.cumsum(hits, out=hits)
            block.marks = near[PERIOD : PERIOD + len(block.data)] > near[: len(block.data)]
            block.marks &= block.fits(width)
            yield block.row()

    text = saved(with_answers(text, sampled).mapInArrow(marked, BLOCK), "marked-blocks")
    many = buckets_for(text, 0.5)
    earlier = seen_elsewhere(text, lambda b: candidates(b, width)[1], many, earlier_only=True, passes=passes)

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, row in Block.all(batches):
            at, keys = candidates(block, width)
            owner = block.owners(at)
            distinct, place, first = in_more_documents(keys, owner)
            repeats = answered(distinct, row["answers"].as_py(), many)[place] | (owner != first[place])
            block.marks = np.zeros(len(block.data), bool)
            block.marks[at[repeats]] = True
            block.marks = covered(block.marks, width)
            yield block.row()

    return with_answers(text, earlier).mapInArrow(removed, BLOCK)


def drop_repeated_strings(docs: DataFrame, width: int = 50) -> DataFrame:
    """``doc_id, kept (bytes), n_bytes, n_removed, n_spans`` of each document.

    What stays is joined without a gap and may cut a character in two, so it is bytes.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _ in Block.all(batches):
            kept, removed, spans = [], [], []
            for end, n in zip(block.ends.tolist(), block.lengths.tolist()):
                gone = block.marks[end - n : end]
                kept.append(block.data[end - n : end][~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
            columns = [pa.array(block.ids), pa.array(kept, pa.binary()), pa.array(block.lengths), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "kept", "n_bytes", "n_removed", "n_spans"])

    found = repeated_strings(docs, width).mapInArrow(texts, "id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return found.select(doc_id(), "kept", "n_bytes", "n_removed", "n_spans")


def repeated_string_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document of ``documents`` loses to earlier ones, and the hash of what stays."""
    kept = drop_repeated_strings(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
