"""Near copies: documents whose sets of word n-grams have a Jaccard similarity of 0.8 or more.

MinHash signatures are cut into bands, and documents that share a band become candidates.
Candidates form clusters; within a cluster every pair is compared on the full n-gram sets.
Large clusters are compared as pairs of parts of a bounded size, in as many tasks as there
are such pairs; only counts and the links of a spanning forest leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm.graphs import components
from fleetrisk.llm.passages import edges, single_spaced
from fleetrisk.llm.repeats import Block, Hasher
from fleetrisk.llm.tables import NO_ID, doc_id, plain, read, row_key, saved, without

#: Documents of one part of a cluster.
PART = 1000


def bands_for(similarity: float, recall: float, rows: int = 6) -> int:
    """Bands of ``rows`` hashes that find a pair of this similarity with the given probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def shingles(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the runs of ``n`` words of single-spaced texts, and the text each belongs to.

    A text of fewer words has one key, for all of it; an empty text has none.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    block = Block(0, np.arange(len(texts)), lengths, np.frombuffer(b"".join(texts), np.uint8))
    first, keys, n_words = edges(block, n)
    starts = np.sort(np.append(np.flatnonzero(block.data == 32) + 1, (block.ends - lengths)[lengths > 0]))
    owner = np.searchsorted(block.ends, starts[first], side="right") if n_words else first
    short = np.setdiff1d(np.flatnonzero(lengths > 0), owner)
    if len(short):
        whole = Hasher(block.data).keys((block.ends - lengths)[short], block.ends[short])
        owner, keys = np.append(owner, short), np.append(keys, whole)
        order = np.argsort(owner, kind="stable")
        owner, keys = owner[order], keys[order]
    return keys, owner


def band_keys(keys: np.ndarray, owner: np.ndarray, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have keys, and for each of them one number a band of its MinHash signature."""
    owners, starts = np.unique(owner, return_index=True)
    out = np.zeros((len(owners), bands), np.uint64)
    if len(owners):
        factors = np.random.default_rng(7).integers(0, 2**63, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        mixed = keys ^ (keys >> np.uint64(31))
        for b in range(bands):
            out[:, b] = b
            for factor in factors[b]:
                low = np.minimum.reduceat(mixed * factor, starts)
                out[:, b] = (out[:, b] ^ (low >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15)
                out[:, b] ^= out[:, b] >> np.uint64(29)
    return owners, out


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``id``, ``words`` (hash of the words in order; null without words) and ``bands`` of each document."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                texts = [single_spaced(t.as_py()) for t in part.column("text")]
                owners, found = band_keys(*shingles(texts, n), bands, rows)
                lists: list = [None] * len(texts)
                for k, row in zip(owners.tolist(), found.view(np.int64).tolist()):
                    lists[k] = row
                words = [xxhash.xxh3_128_digest(t) if t else None for t in texts]
                columns = [part.column("id"), pa.array(words, pa.binary()), pa.array(lists, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "words", "bands"])

    return plain(docs, binary=True).mapInArrow(signed, "id long, words binary, bands array<long>")


def linked(texts: list[bytes], half: np.ndarray, n: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of texts that are similar enough; with two halves, only pairs across them."""
    keys, owner = shingles(texts, n)
    pairs = np.unique(np.stack([keys, owner.astype(np.uint64)]), axis=1) if len(texts) > 2 else None
    if pairs is None:
        a, b = np.unique(keys[owner == 0]), np.unique(keys[owner == 1])
        common = len(np.intersect1d(a, b, assume_unique=True))
        near = len(texts) == 2 and common >= similarity * (len(a) + len(b) - common)
        return (np.array([0]), np.array([1])) if near else (np.zeros(0, int), np.zeros(0, int))
    owner = pairs[1].astype(np.int64)
    sizes = np.bincount(owner, minlength=len(texts))
    _, column, holders = np.unique(pairs[0], return_inverse=True, return_counts=True)
    shared = holders[column] > 1  # an n-gram of one text adds to no intersection
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(texts), len(texts)), np.float32)
    for lo in range(0, int(column.max(initial=-1)) + 1, 4096):
        some = slice(*np.searchsorted(column, [lo, lo + 4096]))  # columns rise with the keys
        held = np.zeros((len(texts), 4096), np.float32)
        held[owner[some], column[some] - lo] = 1
        common += held @ held.T
    near = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    near &= np.triu(np.ones_like(near), 1)
    if half.any() and not half.all():
        near &= half[:, None] != half[None, :]
    return np.nonzero(near)


def forest(n: int, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Those of the links a-b that join separate trees."""
    root = list(range(n))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        p, q = top(x), top(y)
        if p != q:
            root[p] = q
            kept.append((x, y))
    return kept


def near_copies(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.998, rows: int = 6) -> DataFrame:
    """``id, class_id, n_links, n_copies`` of each document.

    The class is the smallest id among documents joined by links, ``n_links`` the number of
    different texts that are linked to this one, and ``n_copies`` the number of documents with
    just its words. Texts without a word are linked to nothing. Rows that repeat an id are
    one document, for which the smallest text hash speaks.
    """
    signed = signatures(docs, n, bands_for(similarity, recall, rows), rows)
    signed = saved(signed, "signatures")
    one = signed.groupBy("id").agg(F.min_by("words", "words").alias("words"))
    texts = one.where("words is not null").groupBy("words").agg(F.min("id").alias("first"), F.count("*").alias("n_copies"))
    texts = saved(texts, "distinct-texts")

    first = signed.join(texts.select("words", F.col("first").alias("id")), ["id", "words"]).dropDuplicates(["id"])
    band = saved(first.select("id", F.explode("bands").alias("band")), "bands")
    shared = saved(band.groupBy("band").agg(F.min("id").alias("lowest"), F.count("*").alias("n")).where("n > 1").select("band", "lowest"), "shared-bands")
    clusters = components(band.join(shared, "band").select(F.col("id").alias("a"), F.col("lowest").alias("b")))

    sizes = clusters.groupBy("root").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    members = clusters.join(sizes, "root").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    members = members.select("id", "root", "part", other)
    members = members.select("id", "root", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    # Most documents are in no cluster. With the members written, Spark knows their number and
    # filters the texts before it moves them. It only does so for a side with a condition; this one holds for all rows.
    members = saved(members, "cluster-members").where(F.col("id") >= NO_ID)
    whole = plain(docs, binary=True).join(members, "id")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                columns = [batch.column(c) for c in ("root", "i", "j", "id", "part", "text")]
                for row in zip(*columns):
                    yield tuple(x.as_py() for x in row)

        for (_, i, j), group in groupby(rows(), key=lambda r: r[:3]):
            found = {r[3]: r for r in group}  # repeated rows of an id are one document
            ids = np.array(list(found), np.int64)
            a, b = linked([single_spaced(r[5]) for r in found.values()], np.array([r[4] == i for r in found.values()]), n, similarity)
            links = np.bincount(np.append(a, b), minlength=len(ids))
            tree = forest(len(ids), a, b)
            ends = ids[np.array(tree, np.int64).reshape(-1, 2)]
            some = links > 0
            columns = [np.append(ids[some], ends[:, 0]), np.append(links[some], np.zeros(len(tree), np.int64))]
            to = pa.array([None] * int(some.sum()) + ends[:, 1].tolist(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1]), to], ["id", "n", "to"])

    dealt = whole.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j", "id", "text")
    links = saved(dealt.mapInArrow(compared, "id long, n long, to long"), "near-links")
    counts = links.groupBy("id").agg(F.sum("n").alias("n_links"))
    groups = components(links.where("to is not null").select(F.col("id").alias("a"), F.col("to").alias("b")))

    texts = texts.join(counts.withColumnRenamed("id", "first"), "first", "left").join(groups.withColumnRenamed("id", "first"), "first", "left")
    known = saved(texts.select("words", F.coalesce("root", "first").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies"), "classes")
    found = one.join(known, "words", "left")
    return found.select("id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near copies: that of the smallest doc_id.

    Rows are told apart by doc_id and text, so other texts under the same doc_id, or without
    one, are documents of their own. A row without a doc_id is kept only if its whole class has none.
    """
    classes = near_copies(docs.select(row_key().alias("doc_id"), "text")).select("id", "class_id")
    names = docs.select(row_key().alias("id"), F.col("doc_id").cast("long").alias("doc_id")).distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "id"))
    named = saved(classes.join(names, "id"), "named-classes")
    kept = named.groupBy("class_id").agg(first.alias("first")).select(F.col("first.id").alias("id"))
    rest = without(docs, named.join(kept, "id", "left_anti").select(F.col("id").alias("key")))
    repeated = saved(docs.groupBy(row_key().alias("key")).count().where("count > 1").select("key"), "repeated-rows")
    if repeated.isEmpty():
        return rest
    rows = rest.select(F.struct(*[F.col(f"`{c}`") for c in rest.columns]).alias("row"), row_key().alias("key"))
    alone, several = (rows.join(repeated, "key", how) for how in ("left_anti", "left_semi"))
    return alone.unionAll(several.dropDuplicates(["key"])).select("row.*")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy class of each document of ``documents``, with its links and exact copies."""
    found = near_copies(read(spark, data_dir, "documents"))
    class_id = F.when(F.col("class_id") != NO_ID, F.col("class_id")).alias("class_id")
    return found.select(doc_id(), class_id, "n_links", "n_copies")
