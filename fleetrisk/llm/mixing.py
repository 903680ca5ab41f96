"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents, repeated up to ``max_epochs``
times. A copy of a document finishes at the virtual time (words of its queue up to
and with it) / (weight of its source). All queues are merged in the order of these
times and the merged list ends where the budget is used up, so every source gets
words in proportion to its weight until it runs dry.

All running totals are made in two levels (totals of ranges, then rows within a
range), so that no source and no stretch of the merged list lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetrisk.llm.tables import NO_ID, WORD, doc_id, read, saved

#: Ranges into which a queue, and the merged list, is cut for running totals.
RANGES = 4096


def word_count_columns() -> list[Column]:
    """``id``, ``source`` and ``size`` (words of the whole text; 0 for null)."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ]


def source_targets(sizes: DataFrame, max_epochs: int = 3) -> DataFrame:
    """``source, source_size, weight, target``: how many words each source gives.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ... and share the
    total size. A target stops at ``max_epochs`` times the size of its source and the
    excess goes to the others by weight. The level ``v`` with
    ``sum(min(max_epochs * size, v * weight)) = total`` is the largest of the levels
    that follow from taking the first k sources, by size / weight, as used up.
    """
    source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = source.withColumn("weight", (number - 1) % 3 + 1).withColumn("most", F.lit(max_epochs) * F.col("source_size"))
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(1))
    used, worn = (F.coalesce(F.sum(x).over(before), F.lit(0)) for x in ("most", "weight"))
    level = (F.sum("source_size").over(every) - used) / (F.sum("weight").over(every) - worn)
    levels = weighed.withColumn("level", level).withColumn("level", F.max("level").over(every))
    target = F.least(F.col("most").cast("double"), F.col("level") * F.col("weight"))
    return levels.select("source", "source_size", "weight", target.alias("target"))


def place(seed: int) -> Column:
    """Where a document stands in the shuffled queue of its source."""
    return F.xxhash64(F.lit(seed), F.col("id"), F.col("size"))


def cut(seed: int) -> Column:
    """The range of its queue that a document falls into."""
    return F.floor((place(seed) / 2.0**64 + 0.5) * RANGES)


def fair_queue(docs: DataFrame, max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """``id, source, size, source_size, target, times``: how often the mix takes each document.

    Repeated rows are separate documents of the queue. The same rows give the same mix
    in every run, whatever their order or partitioning.
    """
    sizes = saved(docs.select(word_count_columns()), "word-counts")
    targets = saved(source_targets(sizes, max_epochs), "source-targets")
    queue = sizes.withColumn("place", place(seed)).withColumn("cut", cut(seed))
    ranges = queue.groupBy("source", "cut").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("cut").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("source", "cut", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("ahead"))
    ranges = ranges.join(targets, ranges["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    same = queue["source"].eqNullSafe(ranges["source"]) & (queue["cut"] == ranges["cut"])
    within = Window.partitionBy("source", "cut").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = queue.withColumn("upto", F.sum("size").over(within)).join(ranges, same).drop(ranges["source"]).drop(ranges["cut"])
    queued = saved(
        queued.select("id", "source", "size", "source_size", "weight", "target", (F.col("ahead") + F.col("upto")).alias("upto")), "queues"
    )
    last = last_time(queued, max_epochs)
    taken = [F.when(finish(F.lit(k)) <= F.lit(last), 1).otherwise(0) for k in range(max_epochs)]
    return queued.withColumn("times", sum(taken[1:], taken[0])).drop("upto", "weight")


def finish(epoch: Column) -> Column:
    """Virtual finish time of the copy of a document in one pass over its source."""
    return (epoch * F.col("source_size") + F.col("upto")) / F.col("weight")


def last_time(queued: DataFrame, max_epochs: int) -> float:
    """The virtual time at which the merged queues have given all the words of the budget.

    The merged list is cut into ranges of time. Totals of the ranges tell in which of
    them the budget ends; only that one is sorted.
    """
    copies = queued.select("size", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch"), "source_size", "upto", "weight")
    copies = copies.where(F.col("size") > 0).select("size", finish(F.col("epoch")).alias("finish"))
    budget, end = queued.agg(F.sum("size"), F.max(finish(F.lit(max_epochs - 1)))).first()
    if not budget:
        return 0.0
    copies = copies.withColumn("cut", F.floor(F.col("finish") / F.lit(end) * RANGES))
    upto = F.sum("words").over(Window.orderBy("cut"))
    ranges = copies.groupBy("cut").agg(F.sum("size").alias("words")).withColumn("upto", upto)
    cut, words, total = ranges.where(F.col("upto") >= budget).orderBy("cut").select("cut", "words", "upto").first()
    times = copies.where(F.col("cut") == cut).groupBy("finish").agg(F.sum("size").alias("words"))
    running = times.withColumn("upto", F.lit(total - words) + F.sum("words").over(Window.orderBy("finish")))
    return running.where(F.col("upto") >= budget).agg(F.min("finish")).first()[0]


def mix_documents(docs: DataFrame, max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it; rows not taken are gone.

    Rows that share id, source and size are taken equally often. Documents without a
    word fit any budget and stay once.
    """
    queue = saved(fair_queue(docs, max_epochs, seed).select("id", "source", "size", "times", cut(seed).alias("cut")), "mix")
    # Nearly all ranges of a queue are taken equally often throughout, so a row a range tells
    # it; only the few ranges in which a pass over the source ends need a row a document.
    ranges = queue.groupBy("source", "cut").agg(F.min("times").alias("least"), F.max("times").alias("most"))
    ranges = saved(ranges, "mix-ranges")
    mixed = ranges.where("least < most").select(F.col("source").alias("in"), F.col("cut").alias("at"))
    names = ["id", "source", "size"]
    single = queue.join(mixed, queue["source"].eqNullSafe(mixed["in"]) & (queue["cut"] == mixed["at"]), "left_semi")
    single = saved(single.groupBy(names).agg(F.max("times").alias("times")), "mix-documents")
    # Rows travel as one struct, so their column names can't clash with those of the mix.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *word_count_columns()).withColumn("cut", cut(seed))
    found = rows.join(ranges, rows["source"].eqNullSafe(ranges["source"]) & (rows["cut"] == ranges["cut"]), "left")
    found = found.join(single, [rows[c].eqNullSafe(single[c]) for c in names], "left")
    copies = F.when(rows["size"] == 0, 1).otherwise(F.coalesce("times", "least")).alias("copies")
    taken = found.select("row", copies).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document of ``documents`` the mix takes, beside its source's target."""
    mix = fair_queue(read(spark, data_dir, "documents"))
    return mix.select(doc_id(), "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source", "times")
