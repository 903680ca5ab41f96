"""Removing lines that many documents share (menus, licences, notices)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm.tables import doc_id, plain, read, saved

BLANKS = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """16-byte hash of the trimmed line with A-Z in lower case; None for a key under ``min_chars``."""
    key = line.strip(BLANKS)
    if len(key) < min_chars or (not key.isascii() and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key.lower())


def shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """For each document the keys of the lines it has to give up: ``id``, ``drops``.

    A key of at least ``min_chars`` code points found in at least ``min_docs``
    documents stays only in the document with the largest id. Rows that repeat a
    doc_id count as one document.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = [], []
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                found = {line_key(x, min_chars) for x in text.as_py().split(b"\n")} - {None}
                ids += [i] * len(found)
                out += found
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, pa.binary())], ["id", "key"])

    lines = saved(plain(docs, binary=True).mapInArrow(keys, "id long, key binary"), "line-keys")
    counted = lines.groupBy("key").agg(F.count_distinct("id").alias("n"), F.max("id").alias("last"))
    frequent = saved(counted.where(F.col("n") >= min_docs).select("key", "last"), "frequent-lines")
    # Both sides come from written tables, so adaptive execution can broadcast the
    # small side after checking its size, or split the partition of a very common line.
    given_up = lines.join(frequent, "key").where(F.col("id") != F.col("last"))
    return given_up.groupBy("id").agg(F.collect_set("key").alias("drops"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Documents without the lines they share: ``doc_id, kept (bytes), n_lines, n_dropped``.

    A null or empty text is one empty line. Line breaks between kept lines stay
    single; nothing else in the text changes.
    """

    def rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, before, dropped = [], [], []
            for text, drops in zip(batch.column("text"), batch.column("drops").to_pylist()):
                lines = text.as_py().split(b"\n")
                bad = set(drops or ())
                kept = [x for x in lines if line_key(x, min_chars) not in bad] if bad else lines
                out.append(b"\n".join(kept))
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(out, pa.binary()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
                ["id", "kept", "n_lines", "n_dropped"],
            )

    whole = plain(docs, binary=True).join(shared_lines(docs, min_chars, min_docs), "id", "left")
    result = whole.mapInArrow(rebuilt, "id long, kept binary, n_lines long, n_dropped long")
    return result.select(doc_id(), "kept", "n_lines", "n_dropped")


def shared_line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``: lines before, lines dropped, and the hash of the text that stays."""
    kept = drop_shared_lines(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
