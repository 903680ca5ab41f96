"""Quality rules: repetition limits, then a likelihood ratio between trusted text and the raw corpus.

The frequencies of n-grams of words over trusted documents and over the whole corpus give two
multinomials, and a document scores the mean log ratio of its n-grams. The model is a table
with a row for each distinct n-gram, so it grows with the corpus. Every task holds the ratios
of the most frequent ones; the others are joined. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm.tables import as_arrays, read, row_key, saved, without

BLANKS = " \t\n\x0b\x0c\r"

#: Frequent n-grams whose ratios every task holds. This bounds memory only; scores don't depend on it.
SLOTS = 1 << 17

#: Ratios are whole multiples of 1 / SCALE, so that sums don't depend on their order.
SCALE = 10_000

#: Documents whose mean log ratio lies under this are rejected.
THRESHOLD = -0.3


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once a row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text without nulls: runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def repeated_words(found: Column, width: int = 5) -> Column:
    """Number of words inside windows of ``width`` words that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        return let(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), in_repeats)

    def in_repeats(order: Column) -> Column:
        def start(x: Column, k: Column) -> Column:
            before, after = F.get(order, k - 1)["h"], F.get(order, k + 1)["h"]
            return F.when(x["h"].eqNullSafe(before) | x["h"].eqNullSafe(after), x["i"])

        starts = F.sort_array(F.filter(F.transform(order, start), lambda i: i.isNotNull()))
        return let(starts, union_length)

    def union_length(starts: Column) -> Column:
        steps = F.transform(starts, lambda i, k: F.least(F.coalesce(F.get(starts, k + 1) - i, F.lit(width)), F.lit(width)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def counted(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered(windows))

    starts = F.sequence(F.lit(0), F.size(found) - width)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(width)]))
    return F.when(F.size(found) < width, 0).otherwise(let(hashes, counted))


def ngrams(found: Column, n: int) -> Column:
    """The runs of ``n`` neighbouring words of a text, as arrays; for ``n = 1`` the words themselves."""
    if n == 1:
        return found
    starts = F.when(F.size(found) >= n, F.sequence(F.lit(1), F.size(found) - (n - 1)))
    return F.coalesce(F.transform(starts, lambda i: F.slice(found, i, F.lit(n))), F.array())


def log_ratios(docs: DataFrame, labels: DataFrame, n: int = 1, max_trusted: int = 50_000, prior: float = 20.0) -> DataFrame:
    """``gram, raw, ratio``: for the hash of each n-gram its count and the log, times ``SCALE``, of
    its share among trusted n-grams over its share in the corpus.

    Trusted are documents labelled ``quality = 1``, at most ``max_trusted`` of them, taken in
    the order of a hash of their ids; that bound also makes the broadcast of their ids safe.
    The corpus counts cover every document. ``prior`` n-grams of the usual mix are added to each
    n-gram, so that those seen only a few times, as all are in a small corpus, tell little.
    """
    good = labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("long").alias("id")).distinct()
    good = good.orderBy(F.xxhash64("id"), "id").limit(max_trusted).withColumn("trusted", F.lit(1))
    text = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    flagged = text.join(F.broadcast(good), "id", "left").select("trusted", F.explode(let(words(F.col("text")), lambda w: ngrams(w, n))).alias("gram"))
    grams = flagged.select("trusted", F.xxhash64("gram").alias("gram"))
    counts = saved(grams.groupBy("gram").agg(F.count("*").alias("raw"), F.count("trusted").alias("good")), "gram-counts")
    total = counts.agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).first()
    usual = (total.good or 0) / (total.raw or 1)
    ratio = F.log((F.col("good") + prior * usual) / (F.col("raw") + prior) / usual) if usual else F.lit(0.0)
    return counts.select("gram", "raw", F.round(ratio * SCALE).cast("long").alias("ratio"))


def slot(gram: Column) -> Column:
    return F.pmod(gram, F.lit(SLOTS)).cast("int")


def frequent(ratios: DataFrame) -> Column:
    """Arrays ``gram`` and ``ratio`` with the hash and the ratio of the most frequent n-gram of each slot."""
    best = ratios.groupBy(slot(F.col("gram")).alias("slot")).agg(F.max(F.struct("raw", "gram", "ratio")).alias("best"))
    return as_arrays(best.select("slot", "best.gram", "best.ratio"), "slot", SLOTS)


def measures(text: Column, n: int, held: Column) -> Column:
    """A struct of all counts of a text without nulls, the sum of the ratios ``held``, and the other n-grams."""

    def scored(hashes: Column) -> Column:
        # The arrays are taken out of the struct once a text, not once a word.
        return let(held["gram"], lambda grams: let(held["ratio"], lambda ratios: rated(hashes, grams, ratios)))

    def rated(hashes: Column, grams: Column, ratios: Column) -> Column:
        known = F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total + F.when(F.get(grams, slot(h)) == h, F.get(ratios, slot(h))).otherwise(0))
        return F.struct(F.size(hashes).alias("n_grams"), known.alias("known"), F.filter(hashes, lambda h: F.get(grams, slot(h)) != h).alias("others"))

    def counted(w: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]++", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            let(F.transform(ngrams(w, n), lambda g: F.xxhash64(g)), scored).alias("grams"),
        )

    return let(words(text), counted)


def judged(docs: DataFrame, labels: DataFrame, n: int, threshold: float) -> DataFrame:
    """``key``, ``doc_id``, all measures and the verdict ``kept`` of each row of ``docs``.

    A null text has no words. Texts of under ten words, or with over a fifth of their
    words in repeated five-word windows, fail the base rules whatever they score.
    """
    ratios = log_ratios(docs, labels, n)
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), row_key().alias("key"), "doc_id", text, frequent(ratios).alias("held"))
    rows = rows.select("row", "key", "doc_id", measures(F.col("text"), n, F.col("held")).alias("m"))
    rows = saved(rows.select("row", "key", "doc_id", "m.*"), "text-measures")
    others = rows.select("row", F.explode("grams.others").alias("gram")).join(ratios.select("gram", "ratio"), "gram")
    others = others.groupBy("row").agg(F.sum("ratio").alias("rest"))
    total = F.col("grams.known") + F.coalesce("rest", F.lit(0))
    score = F.when(F.col("grams.n_grams") == 0, 0.0).otherwise(total / F.col("grams.n_grams") / SCALE)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = rows.join(others, "row", "left").withColumn("score", score).withColumn("base_failed", failed)
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)).drop("row", "grams", "rest")


def measured(docs: DataFrame, labels: DataFrame, n: int = 1, threshold: float = THRESHOLD) -> DataFrame:
    """All measures and the verdict of each document, one row a row of ``docs``."""
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"]
    return judged(docs, labels, n, threshold).select(*names)


def keep_good(docs: DataFrame, labels: DataFrame, n: int = 1, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    return without(docs, judged(docs, labels, n, threshold).where("NOT kept").select("key"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, rule results and the likelihood-ratio verdict of each document of ``documents``."""
    return measured(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
