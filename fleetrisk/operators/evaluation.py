"""Hold-out evaluation: stratified split, class weights, ROC AUC, accuracy, best-model flags."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Algorithm names in their tie-break order: the first best in this order wins.
MODEL_ORDER = ("logistic_regression", "random_forest", "gradient_boosting", "neural_network")

HASH_BUCKET_CHARS = 2  # 16**2 = 256 rank buckets per class


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per label value (a handful of rows, collected)."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def holdout_quotas(counts: dict, test: float | str | Fraction) -> dict:
    """Hold-out size per class: ceil(test n) in all, each class floor or ceil of its share.

    Places left after the floors go to the classes with the largest
    fractional parts (ties to the smaller label).
    """
    frac = Fraction(str(test)) if not isinstance(test, Fraction) else test
    n = sum(counts.values())
    total = math.ceil(n * frac)
    exact = {c: k * frac for c, k in counts.items()}
    base = {c: math.floor(v) for c, v in exact.items()}
    extra = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - base[c]), c))
    for c in order[:extra]:
        base[c] += 1
    return base


def stratified_split(
    df: DataFrame,
    label: str,
    key: str = "driver",
    test: float = 0.3,
    seed: int = 42,
    out: str = "is_test",
) -> DataFrame:
    """Add ``is_test``: an exact stratified hold-out, repeatable for a seed.

    Rows of each class are ordered by an MD5 hash of seed and key, and the
    first quota rows form the hold-out. The order is global within a class
    but computed without a class-wide window: rows are ranked inside hash
    buckets (uniform by construction) and shifted by the cumulative bucket
    sizes, a table of at most 256 rows per class. The result does not depend
    on row order or partitioning.
    """
    counts = class_counts(df, label)
    small = {c: k for c, k in counts.items() if k < 2}
    if small:
        raise ValueError(f"stratified split needs at least two rows per class; got {counts}")
    quotas = holdout_quotas(counts, test)
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))
    hashed = df.withColumn("_h", h).withColumn("_b", F.substring("_h", 1, HASH_BUCKET_CHARS))
    sizes = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_size").over(
            Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(label, "_b", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    ranked = hashed.withColumn(
        "_r", F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", key))
    )
    quota = None
    for c, q in quotas.items():
        cond = F.col(label) == F.lit(c)
        quota = F.when(cond, q) if quota is None else quota.when(cond, q)
    return (
        ranked.join(F.broadcast(offsets), [label, "_b"])
        .withColumn(out, (F.col("_offset") + F.col("_r")) <= quota)
        .select(*df.columns, out)
    )


def balanced_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Weight n / (k n_c) per row: n rows, k labels present, n_c rows sharing the label."""
    counts = class_counts(df, label)
    n, k = sum(counts.values()), len(counts)
    w = None
    for c, nc in counts.items():
        cond = F.col(label) == F.lit(c)
        val = F.lit(n / (k * nc))
        w = F.when(cond, val) if w is None else w.when(cond, val)
    if w is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    return df.withColumn(out, w.cast("double"))


def roc_auc_counts(scored: DataFrame, label: str, score: str) -> tuple[float | None, int, int]:
    """(ROC AUC, positives, negatives) of ``score`` against a 0/1 ``label``; ties count one half.

    Uses MLlib's exact evaluator (no down-sampling), which sorts distinct
    scores across the cluster. The AUC is None when a class is absent. The
    (label, score) pairs are cached once for the count and the evaluation.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = (
        scored.select(F.col(label).cast("double").alias("_label"), F.col(score).cast("double").alias("_score"))
        .filter(F.col("_score").isNotNull())
        .persist()
    )
    try:
        counts = class_counts(data, "_label")
        pos, neg = counts.get(1.0, 0), counts.get(0.0, 0)
        if pos == 0 or neg == 0:
            return None, pos, neg
        ev = BinaryClassificationEvaluator(
            rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=0
        )
        return float(ev.evaluate(data)), pos, neg
    finally:
        data.unpersist()


def roc_auc(scored: DataFrame, label: str, score: str) -> float | None:
    """ROC AUC of ``score`` against a 0/1 ``label``; None when a class is absent."""
    return roc_auc_counts(scored, label, score)[0]


def accuracy(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: rows scored and the share whose prediction equals the label."""
    return scored.agg(
        F.count(F.lit(1)).alias("drivers"),
        F.avg((F.col(prediction) == F.col(label)).cast("int")).cast("double").alias("accuracy"),
    )


def model_priority(model: str = "model", order: Sequence[str] = MODEL_ORDER):
    """Sort key of an algorithm name: its place in ``order``, others after."""
    pri = None
    for i, m in enumerate(order):
        cond = F.col(model) == F.lit(m)
        pri = F.when(cond, i) if pri is None else pri.when(cond, i)
    return pri.otherwise(len(order))


def flag_best(
    results: DataFrame,
    group: Sequence[str] = ("task",),
    auc: str = "auc",
    model: str = "model",
    digits: int = 3,
    order: Sequence[str] = MODEL_ORDER,
) -> DataFrame:
    """Round AUC half to even, flag every model tied for the group's best, pick one winner.

    The winner is the first best model in ``order``; other names follow in
    ascending order. Rows with a null AUC are never best. Groups hold one row
    per algorithm, so the windows are small.
    """
    g = list(group)
    rounded = results.withColumn(auc, F.bround(F.col(auc), digits))
    best = F.max(auc).over(Window.partitionBy(*g))
    flagged = rounded.withColumn(
        "is_best", F.coalesce(F.col(auc) == best, F.lit(False))
    )
    rank = F.row_number().over(
        Window.partitionBy(*g).orderBy(
            F.col("is_best").desc(), model_priority(model, order), F.col(model)
        )
    )
    return flagged.withColumn("is_winner", F.col("is_best") & (rank == 1))


def auc_by_task(evaluations: DataFrame) -> DataFrame:
    """Mean non-null AUC and the number of non-null results per (task, model)."""
    return evaluations.groupBy("task", "model").agg(
        F.avg("auc").alias("mean_auc"), F.count("auc").alias("runs")
    )
