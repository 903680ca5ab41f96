"""Differences between two versions of the same alarms, and of the figures made from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.keys import normalize_id

#: Columns both exports carry and that a correction can change.
AUDITED = ["driver", "vehicle_no", "operation_line", "alarm_type", "alarm_start_time", "alarm_duration", "speed_kmh"]


def latest(versions: DataFrame, *ties: str) -> DataFrame:
    """The row of each ``alarm_id`` received last; of equally late ones the first by ``ties``."""
    order: list[Column] = [F.col("received_at").desc(), *[F.col(c).asc() for c in ties]]
    place = F.row_number().over(Window.partitionBy("alarm_id").orderBy(*order))
    return versions.withColumn("place", place).where("place = 1").drop("place")


def changed_values(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row for each value that differs between the latest version of an alarm in ``old`` and in ``new``.

    Only alarms take part whose new version was received later than the old one. The new
    export is reduced first; it is the small side, so Spark can broadcast its rows or use a
    filter on their ids, and otherwise both sides are shuffled once, by ``alarm_id``.
    """

    def version(df: DataFrame, name: str, *more: str) -> DataFrame:
        values = [normalize_id(c).alias(c) if c == "driver" else F.col(c) for c in AUDITED]
        return df.select("alarm_id", "received_at", *more, F.struct(*values).alias(name))

    corrected = latest(version(new, "new", "resend_reason"), "resend_reason", "new").withColumnRenamed("received_at", "new_received_at")
    known = version(old, "old", "export_file").join(corrected, "alarm_id")
    pairs = latest(known, "export_file", "old").where("new_received_at > received_at")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in AUDITED])
    changed = F.filter(cells, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return pairs.select("alarm_id", F.explode(changed).alias("cell"), F.col("new_received_at").alias("received_at"), "resend_reason").select(
        "alarm_id", "cell.*", "received_at", "resend_reason"
    )


FIGURES = ["total_alarms", "avg_speed", "severity_score"]


def with_late_versions(log: DataFrame, late: DataFrame) -> DataFrame:
    """The alarm versions that count before and after a late export arrived, flagged ``old`` and ``new``.

    Both exports are clean. Of the versions of an ``alarm_id`` the one received last counts; ties go to
    ``log``, then to the first ``export_file``. A version without an event time, as in late
    exports, keeps that of the alarm's other versions.
    """
    every = log.withColumn("source", F.lit(0)).unionByName(late.withColumn("source", F.lit(1)), allowMissingColumns=True)
    order = Window.partitionBy("alarm_id").orderBy(F.col("received_at").desc(), "source", "export_file")
    older = F.sum(F.when(F.col("source") == 0, 1).otherwise(0)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    known = F.first("event_time", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    flagged = every.withColumn("old", (F.col("source") == 0) & (older == 1)).withColumn("new", F.row_number().over(order) == 1)
    return flagged.withColumn("event_time", F.coalesce("event_time", known)).where("old OR new")


def moved_figures(old: DataFrame, new: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Drivers whose summary figures differ between two versions of the driver summary."""
    sides = [df.select("driver", F.lit(True).alias(f"in_{v}"), *[F.col(c).alias(f"{v}_{c}") for c in FIGURES]) for v, df in (("old", old), ("new", new))]
    both = sides[0].join(sides[1], "driver", "full")
    change = F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed")
    for c in FIGURES:
        before, after = F.col(f"old_{c}"), F.col(f"new_{c}")
        change = change.when((before.isNull() != after.isNull()) | (F.abs(after - before) > tolerance), "changed")
    return both.select("driver", change.alias("change"), *[f"{v}_{c}" for c in FIGURES for v in ("old", "new")]).where("change IS NOT NULL")
