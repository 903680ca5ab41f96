"""Risk tables: bands, band counts, band filter, blended index and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetrisk.functions.flags import RISK_EDGES, RISK_LABELS, overall_risk_index, risk_band

PROBABILITY_COLUMNS = ["risk_score", "fatigue_probability", "speeding_probability"]


def add_risk_band(
    scored: DataFrame,
    score: str = "risk_score",
    out: str = "risk_category",
    labels: Sequence[str] = RISK_LABELS,
    include_lowest: bool = True,
) -> DataFrame:
    """Add the right-closed Low / Medium / High band of ``score``."""
    return scored.withColumn(out, risk_band(score, RISK_EDGES, labels, include_lowest))


def risk_distribution(
    scored: DataFrame, band: str = "risk_category", labels: Sequence[str] = RISK_LABELS
) -> DataFrame:
    """Drivers per band and their share of all scored rows; empty bands give 0.

    The band list is a literal of three rows; the counts are one aggregate
    whose per-band rows and grand total are joined on the band name, so no
    cross join is needed.
    """
    spark = scored.sparkSession
    order = spark.createDataFrame(
        [(lab, i) for i, lab in enumerate(labels)],
        T.StructType([T.StructField(band, T.StringType()), T.StructField("_order", T.IntegerType())]),
    )
    per_band = scored.groupBy(band).agg(F.count(F.lit(1)).alias("_c"))
    totals = per_band.agg(F.sum("_c").alias("_total")).withColumn("_k", F.lit(0))
    counted = order.join(F.broadcast(per_band), band, "left").withColumn("_k", F.lit(0))
    return (
        counted.join(F.broadcast(totals), "_k", "left")
        .select(
            band,
            F.coalesce(F.col("_c"), F.lit(0)).cast("long").alias("drivers"),
            F.when(
                F.col("_total") > 0,
                100.0 * F.coalesce(F.col("_c"), F.lit(0)) / F.col("_total"),
            ).alias("percentage"),
            "_order",
        )
        .orderBy("_order")
        .drop("_order")
    )


def filter_risk_bands(
    scored: DataFrame, bands: Sequence[str] | None = None, band: str = "risk_category"
) -> DataFrame:
    """Rows whose band is among ``bands`` (all three by default); an empty list gives none."""
    if bands is None:
        bands = list(RISK_LABELS)
    if not bands:
        return scored.limit(0)
    return scored.filter(F.col(band).isin(list(bands)))


def combine_risks(accident: DataFrame, fatigue: DataFrame, speeding: DataFrame) -> DataFrame:
    """Accident scores left-joined to the fatigue and speeding tables, zero filled, with the index.

    A driver missing from either table gets 0 in all of its columns;
    ``overall_risk_index`` is the mean of the three probabilities, always
    divided by three. All three inputs are driver-grain.
    """
    joined = accident.join(fatigue, "driver", "left").join(speeding, "driver", "left")
    numeric = [
        f.name
        for f in joined.schema.fields
        if f.name != "driver" and isinstance(f.dataType, T.NumericType)
    ]
    filled = joined.fillna(0, subset=numeric)
    return filled.withColumn("overall_risk_index", overall_risk_index(PROBABILITY_COLUMNS))


def top_n(
    df: DataFrame,
    order_col: str,
    n: int,
    columns: Sequence[str],
    tie: str = "driver",
    rank_col: str = "rank",
) -> DataFrame:
    """The ``n`` rows with the largest ``order_col`` (nulls last), ties by ``tie``, ranked from 1.

    ``orderBy().limit()`` plans a bounded top-k (``TakeOrderedAndProject``):
    each task keeps its own n best rows, so only n rows per task move.
    """
    top = df.orderBy(F.col(order_col).desc_nulls_last(), F.col(tie).asc()).limit(n)
    rank = F.row_number().over(
        _single_window(order_col, tie)
    )
    return top.select(rank.cast("int").alias(rank_col), *columns)


def _single_window(order_col: str, tie: str):
    # Ranks the at most n rows that survive the limit; the window therefore
    # sees a bounded input.
    from pyspark.sql import Window

    return Window.orderBy(F.col(order_col).desc_nulls_last(), F.col(tie).asc())


def leaderboard(board: str, df: DataFrame, score: str, n: int = 20) -> DataFrame:
    """One ranking board: (board, rank, driver, score) of the n highest scores."""
    ranked = top_n(df.filter(F.col(score).isNotNull()), score, n, ["driver", score])
    return ranked.select(
        F.lit(board).alias("board"), "rank", "driver", F.col(score).cast("double").alias("score")
    )


def empty_board(spark: SparkSession) -> DataFrame:
    """An empty ranking board, for a score table that is missing."""
    schema = T.StructType(
        [
            T.StructField("board", T.StringType()),
            T.StructField("rank", T.IntegerType()),
            T.StructField("driver", T.StringType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
    return spark.createDataFrame([], schema)
