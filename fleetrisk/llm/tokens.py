"""Token files: documents as ids of a public tokenizer, packed into segments.

A token table is a folder of Parquet files whose rows are segments. A segment holds
the ids of whole documents in ascending order of doc_id, coded by
:mod:`fleetrisk.llm.packing`, together with the doc_ids and lengths. Spark's writer commits
the files, so a lost executor leaves no half-written segment, on any shared storage.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetrisk.llm import packing
from fleetrisk.llm.tables import doc_id, plain, read, saved, text_partitions

SEGMENT = "shard int, part int, n_docs long, n_tokens long, doc_ids binary, lengths binary, tokens binary"

#: Printable ASCII and the letters of Latin-1: here lowering and cutting need no Unicode rules.
LATIN = re.compile("[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
#: How the tokenizer cuts a lower-case word: endings, letters, single digits, signs.
PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[^a-z0-9\u00df-\u00f6\u00f8-\u00ff]+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others in rising order for U+0100 and on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class WordTokenizer:
    """Ids of texts for a tokenizer that never joins words, from a bounded cache of words.

    Words repeat, so looking them up beats tokenizing the text. ASCII letters are
    lowered first, as the tokenizer does, unless the text may name a special token.
    """

    def __init__(self, path: str, max_words: int = 800_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.max_words = max_words
        self.letters = byte_letters()

    def piece(self, text: str) -> bytes:
        found = self.pieces.get(text)
        if found is None:
            letters = text if text.isascii() else "".join([self.letters[b] for b in text.encode()])
            ids = [t.id for t in self.tokenizer.model.tokenize(letters)]
            found = self.pieces[text] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def word(self, word: bytes) -> bytes:
        text = word.decode()
        if b"<|" not in word and LATIN.fullmatch(text):
            return b"".join(map(self.piece, PIECES.findall(text.lower())))
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def ids(self, text: bytes) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        words = (text if b"<|" in text else text.lower()).split()
        known = self.known
        if len(known) > self.max_words:
            known.clear()
        if len(self.pieces) > self.max_words:
            self.pieces.clear()
        for w in set(words).difference(known):
            known[w] = self.word(w)
        return b"".join([known[w] for w in words])


def tokenizer_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_tokens(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, segment_tokens: int = 1 << 20) -> DataFrame:
    """Tokenize every whole text, write the token table and return it as read back.

    Each document ends with ``end_id``; a null or empty text is that id alone. Rows
    that repeat a doc_id are all kept, next to each other. A document longer than
    ``segment_tokens`` gets a segment of its own.
    """
    path = tokenizer_path(tokenizer)
    end = np.array([end_id], np.uint32).tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordTokenizer(path)
        shard, part, ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def segment() -> pa.RecordBatch:
            lengths = np.array([len(t) // 4 for t in texts], np.int64)
            tokens = packing.encode(np.frombuffer(b"".join(texts), np.uint32))
            row = [shard, part, len(ids), int(lengths.sum()), np.array(ids, np.int64).tobytes(), lengths.tobytes(), tokens]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], [c.split()[0] for c in SEGMENT.split(", ")])

        for batch in batches:
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids.append(i)
                texts.append(coder.ids(text.as_py()) + end)
                size += len(texts[-1]) // 4
                if size >= segment_tokens:
                    yield segment()
                    part, ids, texts, size = part + 1, [], [], 0
        if ids:
            yield segment()

    ordered = plain(docs, binary=True).repartitionByRange(text_partitions(docs), "id").sortWithinPartitions("id", "text")
    return saved(ordered.mapInArrow(segments, SEGMENT), "tokens")


def read_tokens(segments: DataFrame) -> DataFrame:
    """``id, start, n_tokens, tokens`` per document of a token table.

    ``start`` counts the ids of all documents before it. Shards hold rising ranges of
    ids, so it is the sum of earlier shards, earlier segments and earlier documents.
    """
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.select("shard", "part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("inside"))
    starts = parts.join(shards, "shard").select("shard", "part", (F.col("ahead") + F.col("inside")).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                tokens = packing.decode(row["tokens"]).tobytes()
                texts = [tokens[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
                columns = [pa.array(ids), pa.array(row["start"] + ends - lengths), pa.array(lengths), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "tokens"])

    # The starts are a few numbers a segment: sent to the segments, they spare a shuffle of all tokens.
    return segments.join(F.broadcast(starts), ["shard", "part"]).mapInArrow(documents, "id long, start long, n_tokens long, tokens binary")


def token_digests(segments: DataFrame) -> DataFrame:
    """``doc_id``, place, length and CRC-32 of the ids of each document of a token table."""
    return read_tokens(segments).select(doc_id(), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``documents`` as a token table, read it back and describe each document's ids."""
    return token_digests(write_tokens(read(spark, data_dir, "documents")))
