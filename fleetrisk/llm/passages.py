"""Removing long passages that occur more than once, as repeated paths of a de Bruijn graph of words.

Every run of ``k`` words is an edge between its first and its last ``k - 1`` words. An edge that
occurs twice is repeated, and neighbouring repeated edges of a document join into one
path: a span from the first word of its first edge to the last word of its last edge. With ``k``
as long as the shortest passage looked for, the spans are exactly the repeated passages, in the
coordinates of their sources.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm.repeats import BLOCK, Block, Hasher, answered, blocks, buckets_for, covered, seen_elsewhere, with_answers
from fleetrisk.llm.tables import doc_id, read

SPACE = 32


def single_spaced(text: bytes) -> bytes:
    """The words of a text (runs of bytes other than ASCII white space) joined by one space."""
    return b" ".join(text.split())


def word_bounds(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word of a block of single-spaced texts."""
    full = block.lengths > 0
    gaps = np.flatnonzero(block.data == SPACE)
    return np.sort(np.append(gaps + 1, (block.ends - block.lengths)[full])), np.sort(np.append(gaps, block.ends[full]))


def edges(block: Block, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Index of the first word of each edge, keys of the edges, and the number of words of the block."""
    starts, ends = word_bounds(block)
    if len(starts) < k:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), len(starts)
    document = np.searchsorted(block.ends, starts, side="right")
    first = np.flatnonzero(document[k - 1 :] == document[: len(starts) - k + 1])
    return first, Hasher(block.data).keys(starts[first], ends[first + k - 1]), len(starts)


def repeated_passages(docs: DataFrame, k: int = 35) -> DataFrame:
    """Blocks of single-spaced texts in which ``marks`` flags the first byte of each word on a repeated path."""
    text = blocks(docs, prepare=single_spaced)
    n_buckets = buckets_for(text, 0.2)
    twice = seen_elsewhere(text, lambda b: edges(b, k)[1], n_buckets, earlier_only=False, passes=2)

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, row in Block.all(batches):
            first, keys, n_words = edges(block, k)
            distinct, place, count = np.unique(keys, return_inverse=True, return_counts=True)
            repeated = answered(distinct, row["answers"].as_py(), n_buckets) | (count > 1)
            begins = np.zeros(n_words, bool)
            begins[first[repeated[place]]] = True
            block.marks = np.zeros(len(block.data), bool)
            block.marks[word_bounds(block)[0][covered(begins, k)]] = True
            yield block.row()

    return with_answers(text, twice).mapInArrow(paths, BLOCK)


def drop_repeated_passages(docs: DataFrame, k: int = 35) -> DataFrame:
    """``doc_id, kept, n_words, n_removed``: documents without words on repeated paths of ``k`` words or more.

    All occurrences go, also those within one document and those of repeated rows. Kept
    words are joined by one space; a null text has no words.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _ in Block.all(batches):
            starts, _ = word_bounds(block)
            stays = ~block.marks[starts]
            at = np.searchsorted(starts, np.append(0, block.ends))
            kept, words, removed = [], [], []
            for k, (end, n) in enumerate(zip(block.ends.tolist(), block.lengths.tolist())):
                text, stay = block.data[end - n : end].tobytes(), stays[at[k] : at[k + 1]]
                words.append(len(stay))
                removed.append(len(stay) - int(stay.sum()))
                kept.append(b" ".join(compress(text.split(b" "), stay.tolist())) if removed[-1] else text)
            columns = [pa.array(block.ids), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "kept", "n_words", "n_removed"])

    found = repeated_passages(docs, k).mapInArrow(texts, "id long, kept string, n_words long, n_removed long")
    return found.select(doc_id(), "kept", "n_words", "n_removed")


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document of ``documents`` has and loses, and the hash of what stays."""
    kept = drop_repeated_passages(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
