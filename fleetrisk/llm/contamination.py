"""Finding benchmark questions in a corpus, also with other numbers, names and units.

Numbers, capitalised names within a sentence, and units after a number become typed
placeholders. Windows of the resulting templates are joined on their hashes, and a match
counts only if every value of the question stands for one value throughout an occurrence.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm.quality import let
from fleetrisk.llm.tables import as_arrays, doc_id, plain, read, saved, without

#: Words of a template window. Items without a usable window, such as shorter ones, match only word for word.
WINDOW = 8

NUMBER = r"(?<![\p{L}\p{N}])\p{N}+(?:[.,:/]\p{N}+)*"
UNIT = r"(<num>\S+)\s*(km|cm|mm|m|miles?|kg|mg|g|lbs?|l|ml|hours?|hrs?|minutes?|mins?|seconds?|days?|weeks?|years?|dollars?|euros?|cents?|percent|[%$€£])(?![\p{L}\p{N}])"
NAME = r"(?<=[\p{Ll},;] )(\p{Lu}\p{Ll}+)(?![\p{L}\p{N}])"

#: Words by which pieces of one occurrence may be moved against each other by additions and omissions.
SHIFT = 50

#: Bits of the filter of rare benchmark word pairs, in arrays of 64; its size is fixed.
FILTER_BITS = 1 << 20


def template_words(text: Column) -> Column:
    """The words of a text in lower case; a value is its placeholder and the value: ``<num>12``."""
    marked = F.regexp_replace(F.regexp_replace(text, NAME, "<name>$1"), NUMBER, " <num>$0 ")
    marked = F.lower(F.regexp_replace(marked, UNIT, "$1 <unit>$2 "))
    found = F.split(marked, r"[^\p{L}\p{N}<>.,:/%$€£]+|[.,:/]+(?!\p{N})")
    return F.filter(found, lambda w: w != "")


def placeholder(word: Column) -> Column:
    """The type of a value, or the word itself."""
    return F.when(word.startswith("<"), F.substring_index(word, ">", 1)).otherwise(word)


def pair(found: Column, word: Column, k: Column) -> Column:
    """Key of word ``k`` (counted from 0) and the next one."""
    return F.xxhash64(word, F.get(found, k + 1))


def anchor(part: Column) -> Column:
    """Key of the longest two neighbours of only letters in a window; null if it has none."""

    def rated(w: Column, k: Column) -> Column:
        after = F.get(part, k + 1)
        key = F.when(F.concat(w, after).rlike(r"^\p{L}+$"), pair(part, w, k))
        return F.struct(F.when(key.isNotNull(), F.length(w) + F.length(after)).alias("n"), key.alias("key"))

    return F.array_max(F.transform(part, rated))["key"]


def hashes(found: Column) -> Column:
    """``hash`` of the template and place ``at`` (from 1) of each window of a document."""

    def of(types: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(types) - (WINDOW - 1)), lambda i: F.struct(F.xxhash64(F.slice(types, i, F.lit(WINDOW))).alias("hash"), i.alias("at")))

    none = F.array().cast("array<struct<hash:bigint,at:int>>")
    return F.when(F.size(found) < WINDOW, none).otherwise(let(F.transform(found, placeholder), of))


def values(part: Column) -> Column:
    return F.filter(part, lambda w: w.startswith("<"))


def usable(part: Column) -> Column:
    """Can a window tell an item? It needs two neighbours of letters, and values may be half of it at most."""
    return anchor(part).isNotNull() & (F.size(values(part)) * 2 <= WINDOW)


def one_to_one(pairs: Column) -> Column:
    """Does every value of the item, the first word of each pair, stand for a single value?"""
    return F.size(F.array_distinct(F.transform(pairs, lambda p: F.substring_index(p, " ", 1)))) == F.size(pairs)


def best_occurrence(runs: Column) -> Column:
    """``n, same, n_values`` of the fullest consistent occurrence among ``runs``, sorted by ``start``.

    A run is all that matches at one distance between document and item. Each run is
    completed by the nearest others that don't contradict it, so an occurrence with words
    added or left out counts as a whole. Pieces all over the document count together if
    none contradicts another.
    """

    def joined(whole: Column, run: Column) -> Column:
        def checked(pairs: Column) -> Column:
            both = F.struct(F.array_union(whole["hashes"], run["hashes"]).alias("hashes"), pairs.alias("pairs"))
            return F.when(one_to_one(pairs), both).otherwise(whole)

        return let(F.array_union(whole["pairs"], run["pairs"]), checked)

    def completed(run: Column, k: Column) -> Column:
        around = F.slice(runs, F.greatest(k + 1 - SHIFT, F.lit(1)), F.lit(2 * SHIFT + 1))
        moved = F.transform(around, lambda r: F.struct(F.abs(r["start"] - run["start"]).alias("by"), r["hashes"].alias("hashes"), r["pairs"].alias("pairs")))
        near = F.sort_array(F.filter(moved, lambda r: r["by"].between(1, SHIFT)))
        return F.aggregate(near, F.struct(run["hashes"].alias("hashes"), run["pairs"].alias("pairs")), joined)

    def rated(found: Column) -> Column:
        same = F.forall(found["pairs"], lambda p: F.substring_index(p, " ", 1) == F.substring_index(p, " ", -1))
        n = F.when(one_to_one(found["pairs"]), F.size(found["hashes"])).otherwise(0)
        return F.struct(n.alias("n"), same.alias("same"), F.size(found["pairs"]).alias("n_values"))

    pieces = F.struct(F.array_distinct(F.flatten(runs["hashes"])).alias("hashes"), F.array_distinct(F.flatten(runs["pairs"])).alias("pairs"))
    return F.array_max(F.transform(F.concat(F.transform(runs, completed), F.array(pieces)), rated))


def spots(key: Column) -> list[Column]:
    """The two bits of the filter that stand for a key."""
    return [F.pmod(key, F.lit(FILTER_BITS)), F.pmod(F.shiftright(key, 24), F.lit(FILTER_BITS))]


def key_filter(items: DataFrame, column: str) -> Column:
    """A filter of the keys that ``column`` of a benchmark window has, for :func:`may_have`.

    It is a Bloom filter of a fixed size, whatever the size of the benchmark.
    """
    spot = F.col("spot")
    bits = items.select(F.explode(F.array(*spots(F.col(column)))).alias("spot")).select(F.floor(spot / 64).cast("int").alias("row"), F.call_function("shiftleft", F.lit(1).cast("long"), (spot % 64).cast("int")).alias("bit"))
    return as_arrays(bits.groupBy("row").agg(F.bit_or("bit").alias("bits")), "row", FILTER_BITS // 64)


def may_have(keys: str, key: Column) -> Column:
    """May ``key`` be in the filter in column ``keys``? Never wrong when it says no."""

    def is_set(at: Column) -> Column:
        row = F.get(F.col(keys)["bits"], F.shiftright(at, 6).cast("int"))
        return F.call_function("shiftright", row, at.bitwiseAND(F.lit(63)).cast("int")).bitwiseAND(F.lit(1)) == 1

    one, two = spots(key)
    return is_set(one) & is_set(two)


def verbatim_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """``id, key, item_id`` of documents that hold all words of an item without a usable window, in
    their order and with the same values; None if the benchmark has no such item.
    """

    def bare(text: Column) -> Column:
        return F.transform(template_words(text), lambda w: F.when(w.startswith("<"), F.substring_index(w, ">", -1)).otherwise(w))

    def start(found: Column, at: Column, n: Column) -> Column:
        return F.xxhash64(F.slice(found, at, n))

    text = F.coalesce(F.col("text"), F.lit(""))
    windows = let(template_words(text), lambda found: F.exists(hashes(found), lambda w: let(F.slice(found, w["at"], F.lit(WINDOW)), usable)))
    items = benchmark.where(~windows).select("item_id", bare(text).alias("item")).where(F.size("item") > 0).distinct()
    items = saved(items.withColumn("hash", start(F.col("item"), F.lit(1), F.least(F.size("item"), F.lit(WINDOW)))), "verbatim-items")
    sizes = items.agg(F.collect_set(F.least(F.size("item"), F.lit(WINDOW))).alias("first"), F.max(F.size("item")).alias("longest")).first()
    if not sizes.first:
        return None
    def starts(found: Column) -> Column:
        def of(n: int) -> Column:
            places = F.when(F.size(found) >= n, F.sequence(F.lit(1), F.size(found) - (n - 1)))
            some = F.transform(places, lambda at: F.struct(start(found, at, F.lit(n)).alias("hash"), F.slice(found, at, F.lit(sizes.longest)).alias("words")))
            return F.coalesce(F.filter(some, lambda w: may_have("starts", w["hash"])), F.array())

        return F.array_distinct(F.concat(*[of(n) for n in sorted(sizes.first)]))

    held = plain(docs).withColumn("starts", key_filter(items, "hash"))
    held = held.select("id", F.xxhash64("id", "text").alias("key"), F.explode(let(bare(F.col("text")), starts)).alias("w"))
    held = held.select("id", "key", "w.hash", "w.words").join(items, "hash")
    return held.where(F.slice("words", F.lit(1), F.size("item")) == F.col("item")).select("id", "key", "item_id").distinct()


def leaked_items(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """``id, key, item_id, share, n_values, changed``: documents that hold a benchmark item.

    ``key`` is the :func:`row_key` of the document, so texts that share an id are told apart.

    An item is held if at least ``share`` of its windows are in one occurrence in which its values
    map to single values; ``changed`` tells that some value differs. Other occurrences, with other
    values, don't matter. Items without a usable window must be held word for word. Null texts
    match nothing.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    part = F.slice("found", F.col("w.at"), F.lit(WINDOW))
    items = benchmark.select("item_id", template_words(text).alias("found")).select("item_id", "found", F.explode(hashes(F.col("found"))).alias("w"))
    items = items.select("item_id", "w.hash", F.col("w.at").alias("item_at"), let(part, anchor).alias("anchor"), values(part).alias("theirs"))
    items = saved(items.where(F.col("anchor").isNotNull() & (F.size("theirs") * 2 <= WINDOW)).distinct(), "benchmark-windows")
    sizes = items.groupBy(F.col("item_id").alias("of_item")).agg(F.count_distinct("hash").alias("n_windows"))

    # Templates are made only for documents with an anchor: neighbours of letters are neighbours in the raw text too.
    raw_pairs = let(F.split(F.lower("text"), r"[^\p{L}]+"), lambda found: F.transform(found, lambda w, k: pair(found, w, k)))
    likely = plain(docs).withColumn("anchors", key_filter(items, "anchor")).where(F.exists(raw_pairs, lambda k: may_have("anchors", k)))
    likely = saved(likely.select("id", F.xxhash64("id", "text").alias("key"), template_words(F.col("text")).alias("found")), "likely-leaks")
    windows = F.filter(hashes(F.col("found")), lambda w: may_have("templates", w["hash"]))
    held = likely.withColumn("templates", key_filter(items, "hash")).select("id", "key", "found", F.explode(windows).alias("w"))
    held = held.select("id", "key", "w.hash", "w.at", values(part).alias("ours"))
    matched = held.join(items.select("item_id", "hash", "item_at", "theirs"), "hash")
    pairs = F.zip_with("theirs", "ours", lambda a, b: F.concat_ws(" ", a, b))
    runs = matched.groupBy("id", "key", "item_id", (F.col("at") - F.col("item_at")).alias("start")).agg(
        F.collect_set("hash").alias("hashes"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs")
    )
    runs = runs.where(one_to_one(F.col("pairs"))).groupBy("id", "key", "item_id").agg(F.sort_array(F.collect_list(F.struct("start", "hashes", "pairs"))).alias("runs"))
    best = runs.select("id", "key", "item_id", best_occurrence(F.col("runs")).alias("best"))
    held_share = F.col("best.n") / F.col("n_windows")
    found = best.join(sizes, F.col("item_id").eqNullSafe(F.col("of_item"))).where(held_share >= share)
    found = found.select("id", "key", "item_id", held_share.alias("share"), "best.n_values", (~F.col("best.same")).alias("changed"))
    verbatim = verbatim_items(docs, benchmark)
    if verbatim is None:
        return found
    return found.unionAll(verbatim.select("id", "key", "item_id", F.lit(1.0).alias("share"), F.lit(0).alias("n_values"), F.lit(False).alias("changed")))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, min_words: int = 4) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item of at least ``min_words`` words.

    Shorter items, such as a plain "Yes", occur in documents that have nothing to do with the benchmark.
    """
    telling = benchmark.where(F.size(template_words(F.col("text"))) >= min_words)
    return without(docs, leaked_items(docs, telling).select("key"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document of ``documents`` that holds an item of ``benchmark``, with the item."""
    found = leaked_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(doc_id(), "item_id", "share", "n_values", "changed")
