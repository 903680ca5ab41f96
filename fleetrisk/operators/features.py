"""Per-driver features from clean alarms.

Every driver-grain feature of the summary (counts, speed statistics, routes,
severity, hour-of-day and alarm-type counts, fatigue and speeding inputs) is
one aggregate expression over the same ``groupBy("driver")``. The alarms are
therefore shuffled once, after map-side partial aggregation, which also
absorbs a driver holding a large share of all alarms. Queries that need only
some features select them and Catalyst prunes the unused aggregates.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.functions.flags import (
    FATIGUE_PATTERN,
    SPEEDING_PATTERN,
    keyword_flag,
    night_flag,
    route_count,
    severity_weight,
    threshold_label,
)
from fleetrisk.functions.keys import text_or_blank
from fleetrisk.functions.parse import DAY_FIRST_MINUTES, ISO_SECONDS, event_hour, to_number

HOURS = list(range(24))
HOUR_COLUMNS = [f"alarms_hour_{h}" for h in HOURS]
SPEED_STAT_COLUMNS = ["speed_mean", "speed_std", "speed_max", "speed_min"]

# What ``fatigue_features`` and ``speeding_features`` take from ``driver_features``.
FATIGUE_INPUTS = ["driver", "speed_mean", "mean_duration", "fatigue_count", "night_share"]
SPEEDING_INPUTS = ["driver", "speed_mean", "speed_std", "speed_max", "speeding_count"]

FATIGUE_THRESHOLD = 5
SPEEDING_THRESHOLD = 3
TYPE_FEATURE_PREFIX = "alarm_type:"


def alarm_type_columns(types: Sequence[str]) -> dict[str, str]:
    """Column name for each alarm type: ``alarm_<slug>``, collisions numbered in sorted order.

    Spark resolves names case-insensitively, so ``'Yawn'`` and ``'yawn'`` need
    distinct names.
    """
    out: dict[str, str] = {}
    used: set[str] = set()
    for t in sorted(types):
        slug = re.sub(r"[^0-9a-z]+", "_", t.lower()).strip("_") or "blank"
        base = f"alarm_{slug}"
        name, k = base, 1
        while name in used:
            k += 1
            name = f"{base}_{k}"
        used.add(name)
        out[t] = name
    return out


def observed_alarm_types(alarms: DataFrame) -> list[str]:
    """Sorted distinct non-null alarm types (small metadata, collected)."""
    rows = alarms.select("alarm_type").filter(F.col("alarm_type").isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def parsed_alarms(alarms: DataFrame) -> DataFrame:
    """Clean alarms narrowed to the parsed inputs of every feature."""
    cols = set(alarms.columns)

    def has(c: str) -> bool:
        return c in cols

    return alarms.select(
        "driver",
        (F.col("alarm_type") if has("alarm_type") else F.lit(None).cast("string")).alias("alarm_type"),
        (to_number("speed_kmh") if has("speed_kmh") else F.lit(None).cast("double")).alias("speed"),
        (to_number("alarm_duration") if has("alarm_duration") else F.lit(None).cast("double")).alias(
            "duration"
        ),
        (
            event_hour("event_time", [ISO_SECONDS]) if has("event_time") else F.lit(None).cast("int")
        ).alias("event_hour"),
        (
            event_hour("alarm_start_time", [ISO_SECONDS, DAY_FIRST_MINUTES])
            if has("alarm_start_time")
            else F.lit(None).cast("int")
        ).alias("start_hour"),
        (F.col("operation_line") if has("operation_line") else F.lit(None).cast("string")).alias(
            "operation_line"
        ),
    )


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def feature_aggregates(types: Sequence[str] | None = None) -> list[Column]:
    """Aggregate expressions of every per-driver feature over ``parsed_alarms``."""
    aggs = [
        F.count(F.lit(1)).alias("total_alarms"),
        F.avg("speed").alias("avg_speed"),
        F.array_join(F.array_sort(F.collect_set("operation_line")), ", ").alias("routes"),
        F.coalesce(F.sum(severity_weight("alarm_type")), F.lit(0)).cast("double").alias(
            "severity_score"
        ),
    ]
    aggs += [F.count_if(F.col("event_hour") == h).alias(f"alarms_hour_{h}") for h in HOURS]
    aggs += [
        _zero(F.avg("speed")).alias("speed_mean"),
        _zero(F.stddev_samp("speed")).alias("speed_std"),
        _zero(F.max("speed")).alias("speed_max"),
        _zero(F.min("speed")).alias("speed_min"),
        F.count("speed").alias("speed_readings"),
        _zero(F.avg("duration")).alias("mean_duration"),
        F.count_if(keyword_flag("alarm_type", FATIGUE_PATTERN)).alias("fatigue_count"),
        F.avg(night_flag("start_hour").cast("int")).cast("double").alias("night_share"),
        F.count_if(keyword_flag("alarm_type", SPEEDING_PATTERN)).alias("speeding_count"),
    ]
    if types:
        for t, name in alarm_type_columns(types).items():
            aggs.append(F.count_if(F.col("alarm_type") == F.lit(t)).alias(name))
    return aggs


def driver_features(alarms: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """One row per clean driver with every feature; one shuffle on ``driver``."""
    return parsed_alarms(alarms).groupBy("driver").agg(*feature_aggregates(types))


def alarm_type_frequency(alarms: DataFrame) -> DataFrame:
    """Alarms per exact non-null type, most frequent first, ties by type."""
    return (
        alarms.filter(F.col("alarm_type").isNotNull())
        .groupBy("alarm_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("alarm_type"))
    )


def driver_type_counts(alarms: DataFrame) -> DataFrame:
    """Long form: one row per observed (driver, non-null type) with its count."""
    return (
        alarms.filter(F.col("alarm_type").isNotNull())
        .groupBy("driver", "alarm_type")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def alarm_type_pivot(alarms: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """One zero-filled count column per alarm type (``alarm_<slug>``) per driver."""
    if types is None:
        types = observed_alarm_types(alarms)
    mapping = alarm_type_columns(types)
    aggs = [F.count_if(F.col("alarm_type") == F.lit(t)).alias(n) for t, n in mapping.items()]
    if not aggs:
        return alarms.select("driver").distinct()
    return alarms.groupBy("driver").agg(*aggs)


def fatigue_features(features: DataFrame) -> DataFrame:
    """Mean speed and duration, fatigue alarm count, night share and the fatigue label, from ``driver_features``."""
    return features.select(
        "driver",
        F.col("speed_mean").alias("mean_speed"),
        "mean_duration",
        "fatigue_count",
        "night_share",
        threshold_label("fatigue_count", FATIGUE_THRESHOLD).alias("fatigue_risk"),
    )


def speeding_features(features: DataFrame) -> DataFrame:
    """Mean, spread and top speed, speeding alarm count and the speeding label, from ``driver_features``."""
    return features.select(
        "driver",
        F.col("speed_mean").alias("avg_speed"),
        "speed_std",
        F.col("speed_max").alias("max_speed"),
        "speeding_count",
        threshold_label("speeding_count", SPEEDING_THRESHOLD).alias("speeding_risk"),
    )


def route_adjusted_speeding(alarms: DataFrame) -> DataFrame:
    """Each driver's speeding alarms against what is usual on the routes they drove.

    ``expected_speeding`` adds up, over the driver's alarms, the speeding share of the alarm's
    route; over the fleet it equals the number of speeding alarms. Alarms are counted per driver
    and route first, so that one scan serves both the shares and the sums.
    """
    route = text_or_blank("operation_line").alias("route")  # '' stands for all unknown routes
    counts = alarms.select("driver", route, keyword_flag("alarm_type", SPEEDING_PATTERN).alias("speeding")).groupBy("driver", "route").agg(
        F.count(F.lit(1)).alias("alarms"), F.count_if("speeding").alias("speeding_alarms")
    )
    shares = counts.groupBy("route").agg((F.sum("speeding_alarms") / F.sum("alarms")).alias("share"))
    found = counts.join(shares, "route").groupBy("driver").agg(
        F.sum("alarms").alias("alarms"), F.sum("speeding_alarms").alias("speeding_alarms"), F.sum(F.col("alarms") * F.col("share")).alias("expected_speeding")
    )
    ratio = F.when(F.col("expected_speeding") != 0, F.col("speeding_alarms") / F.col("expected_speeding"))
    return found.withColumn("speeding_ratio", ratio)


def flag_accidents(drivers: DataFrame, accidents: DataFrame, fan_out: bool = False) -> DataFrame:
    """Add ``has_accident``: 1 when the driver's key is in the accident register.

    ``accidents`` holds normalised keys in ``driver``. By default each driver
    keeps one row; ``fan_out=True`` gives one row per matching record, as a
    plain left join of the register would. Both sides are driver-grain, so the
    join needs no broadcast hint: adaptive execution broadcasts the keys when
    they are small and keeps a sort-merge join otherwise.
    """
    from fleetrisk.operators.cleaning import accident_keys

    if fan_out:
        keys = accidents.select("driver").filter(F.col("driver").isNotNull())
    else:
        keys = accident_keys(accidents)
    marked = keys.withColumn("_matched", F.lit(1))
    return (
        drivers.join(marked, "driver", "left")
        .withColumn("has_accident", F.coalesce(F.col("_matched"), F.lit(0)).cast("int"))
        .drop("_matched")
    )


def driver_route_counts(features: DataFrame) -> DataFrame:
    """``num_routes``: comma-separated pieces of the driver's routes text."""
    return features.select("driver", route_count("routes").alias("num_routes"))


SUMMARY_COLUMNS = (
    ["driver", "total_alarms", "has_accident", "avg_speed", "routes", "severity_score"]
    + HOUR_COLUMNS
    + SPEED_STAT_COLUMNS
)


def driver_summary(
    alarms: DataFrame,
    accidents: DataFrame,
    types: Sequence[str] | None = None,
    fan_out: bool = False,
) -> DataFrame:
    """The per-driver summary every model and report reads.

    ``alarms`` are clean alarms and ``accidents`` the clean accident table.
    With ``types`` the summary also holds one zero-filled count column per
    alarm type.
    """
    return summary_of(driver_features(alarms, types), accidents, types, fan_out)


def summary_of(
    features: DataFrame, accidents: DataFrame, types: Sequence[str] | None = None, fan_out: bool = False
) -> DataFrame:
    """The driver summary from ``driver_features`` that are already computed."""
    type_cols = list(alarm_type_columns(types).values()) if types else []
    return flag_accidents(features, accidents, fan_out=fan_out).select(*SUMMARY_COLUMNS, *type_cols)


def column_ranges(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """(feature, min, max) for each ``{feature name: column}``, as doubles, in one pass."""
    aggs = []
    for i, c in enumerate(columns.values()):
        aggs += [F.min(c).cast("double").alias(f"mn{i}"), F.max(c).cast("double").alias(f"mx{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("feature"), F.col(f"mn{i}").alias("min"), F.col(f"mx{i}").alias("max"))
        for i, name in enumerate(columns)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def longest_day_runs(days: DataFrame, key: str = "driver", day: str = "day") -> DataFrame:
    """Per key, the longest run of consecutive calendar days in ``days``.

    ``days`` holds (key, day) rows, repeats allowed. Repeats are removed by a
    partially aggregated distinct first, so a key holding a large share of
    the input reaches the window as at most one row per calendar day. Within
    a key, subtracting a day's rank from the day gives one island date per
    run of consecutive days; the run grouping and the final per-key choice
    reuse the window's partitioning by key (no further shuffle). Ties on
    length go to the earliest run. Returns key, ``longest_run_days``,
    ``run_start``, ``run_end`` and ``active_days`` (distinct days).
    """
    from pyspark.sql import Window

    distinct_days = days.select(key, day).filter(F.col(key).isNotNull() & F.col(day).isNotNull()).distinct()
    ranked = distinct_days.withColumn(
        "_island", F.date_sub(F.col(day), F.row_number().over(Window.partitionBy(key).orderBy(day)))
    )
    runs = ranked.groupBy(key, "_island").agg(
        F.count(F.lit(1)).cast("int").alias("_len"), F.min(day).alias("_start"), F.max(day).alias("_end")
    )
    best = F.min_by(F.struct("_len", "_start", "_end"), F.struct(-F.col("_len"), F.col("_start")))
    return runs.groupBy(key).agg(best.alias("_b"), F.sum("_len").cast("int").alias("active_days")).select(
        key,
        F.col("_b._len").alias("longest_run_days"),
        F.col("_b._start").alias("run_start"),
        F.col("_b._end").alias("run_end"),
        "active_days",
    )
