"""Shared conventions of the corpus operators.

A corpus is a table with an integer ``doc_id`` and a string ``text``. Every
operator reads it through :func:`plain`, which keeps these two columns only (so
extra columns can never clash), takes a null text as empty, and gives rows
without a ``doc_id`` the smallest possible id. Results carry null again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.plans.workspace import run_folder

#: The id that stands for a null doc_id inside the operators.
NO_ID = -(2**63)

#: A word: a longest run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Keys of dropped rows that every task may hold; about 100 MB. With more of them, texts are moved to the keys.
HELD_KEYS = 2_000_000

#: How written steps run. Shuffle files go as soon as a query ends, so that jobs of several steps
#: need disk for their largest step only. Joins that need few of the documents filter texts by
#: a Bloom filter of the other side before they move them, from 64 MB on.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "64MB",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "256MB",
}


def plain(docs: DataFrame, binary: bool = False) -> DataFrame:
    """``id`` and ``text`` of a corpus without nulls; the text as UTF-8 bytes if ``binary``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        (text.cast("binary") if binary else text).alias("text"),
    )


def doc_id(name: str = "id") -> Column:
    """The ``doc_id`` that an internal id stands for."""
    return F.when(F.col(name) != NO_ID, F.col(name)).alias("doc_id")


def row_key() -> Column:
    """A key of a row of a corpus, from its doc_id and its text; rows alike in both share it."""
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_partitions(docs: DataFrame, part_bytes: int = 48 << 20) -> int:
    """Partitions that hold about ``part_bytes`` of text each, so that tasks don't grow with the corpus."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // part_bytes))


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """``STEP_SETTINGS`` within this block, and what was set before after it."""
    before = {name: spark.conf.get(name, None) for name in STEP_SETTINGS}
    for name, value in STEP_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Later steps then survive the loss of executors and never repeat the work above.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    with step_settings(spark):
        # Small row groups: readers hold one at a time, and some tables have rows of megabytes.
        df.write.option("parquet.block.size", 32 << 20).option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def as_arrays(rows: DataFrame, slot: str, size: int) -> Column:
    """The columns of a small table as arrays of a fixed ``size``, in which ``slot`` is the place; 0 where it has no row.

    The result is a scalar subquery. Select it as a column, and every task has the arrays at
    hand without a join, and without long lists in the query plan.
    """
    names = [c for c in rows.columns if c != slot]
    places = rows.sparkSession.range(size).withColumnRenamed("id", slot).join(rows, slot, "left")
    listed = places.agg(F.sort_array(F.collect_list(F.struct(slot, *[F.coalesce(c, F.lit(0)).alias(c) for c in names]))).alias("listed"))
    return listed.select(F.struct(*[F.transform("listed", lambda x: x[c]).alias(c) for c in names])).scalar()


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose :func:`row_key` is in ``keys`` (one column ``key``).

    The keys are written first and counted. Up to ``HELD_KEYS`` of them are sent to the documents,
    which is far less than whole texts, whatever size Spark sends by itself.
    """
    keys = saved(keys.distinct(), "dropped-rows")
    if keys.count() <= HELD_KEYS:
        keys = F.broadcast(keys)
    # Rows travel as one struct, so their column names can't clash with the key.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), row_key().alias("key"))
    return rows.join(keys, "key", "left_anti").select("row.*")


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Table ``table`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{table}.parquet")
