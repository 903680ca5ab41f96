"""Features that respect time: what was known about a driver before an accident, and when.

All operators read *dated alarms* (see :func:`dated_alarms`). They first reduce them to counts per
driver and day, month or second, so that a driver with a large share of all alarms reaches the
following windows and joins as a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.flags import FATIGUE_PATTERN, SEVERITY_WEIGHTS, SPEEDING_PATTERN, keyword_flag, route_count, severity_weight
from fleetrisk.functions.keys import is_usable_normalized, text_or_blank
from fleetrisk.functions.parse import DAY_FIRST_MINUTES, ISO_SECONDS, parse_date, parse_time, to_number
from fleetrisk.operators.cleaning import clean_accidents, clean_alarms

COUNTS = ("alarms", "speeding_alarms", "fatigue_alarms")


def dated_alarms(*exports: DataFrame) -> DataFrame:
    """Clean alarms of all exports that have a readable start time.

    Returns ``driver, alarm_type, speed_kmh, operation_line, started`` and one row per alarm;
    repeated rows stay.
    """
    parts = [
        clean_alarms(raw).select(
            "driver", "alarm_type", "speed_kmh", "operation_line", parse_time("alarm_start_time", (ISO_SECONDS, DAY_FIRST_MINUTES)).alias("started")
        )
        for raw in exports
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where(F.col("started").isNotNull())


def month_of(day: Column | str) -> Column:
    """First day of the calendar month of a date or time."""
    return F.trunc(F.to_date(day), "MM")


def alarm_counts() -> list[Column]:
    """Aggregates over alarms: all, speeding and fatigue alarms."""
    patterns = (SPEEDING_PATTERN, FATIGUE_PATTERN)
    return [F.count(F.lit(1)).alias(COUNTS[0]), *[F.count_if(keyword_flag("alarm_type", p)).alias(c) for p, c in zip(patterns, COUNTS[1:])]]


def daily_counts(alarms: DataFrame) -> DataFrame:
    """``driver, day`` and the alarm counts of that day."""
    return alarms.withColumn("day", F.to_date("started")).groupBy("driver", "day").agg(*alarm_counts())


def accident_cases(register: DataFrame) -> DataFrame:
    """One row per ``case_no`` with the ``driver`` key, ``accident_date`` and the bus and route of the record.

    Copies of a record give one row; where they differ, the smallest values in column order win.
    """
    names = ["driver", "accident_date", "vehicle_no", "operation_line"]
    cases = clean_accidents(register).withColumn("accident_date", parse_date("accident_date"))
    return cases.groupBy("case_no").agg(F.min(F.struct(*names)).alias("record")).select("case_no", *[F.col(f"record.{c}") for c in names])


def alarm_lead(cases: DataFrame, daily: DataFrame, days: int = 30) -> DataFrame:
    """Per accident, the driver's alarms on the ``days`` calendar days before it, that day excluded.

    Accidents take their place among the driver's days, and a window over the days before each
    of them adds up the daily counts, so no row pairs an accident with an alarm. Counts are 0
    without alarms and null without a date or a usable driver key. ``covered`` tells whether
    all those days lie between the first and the last day on which any driver has an alarm.
    """
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    usable = is_usable_normalized("driver") & F.col("accident_date").isNotNull()
    marks = cases.where(usable).select("driver", F.col("accident_date").alias("day"), "case_no", *[F.lit(0).cast("long").alias(c) for c in COUNTS])
    line = daily.select("driver", "day", F.lit(None).cast("long").alias("case_no"), *COUNTS).unionByName(marks)
    before = Window.partitionBy("driver").orderBy(number).rangeBetween(-days, -1)
    sums = [F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in COUNTS]
    found = line.select("case_no", "day", *sums).where(F.col("case_no").isNotNull()).drop("day")
    first, last = (daily.select(f("day")).scalar() for f in (F.min, F.max))
    covered = (F.date_sub("accident_date", days) >= first) & (F.date_sub("accident_date", 1) <= last)
    return cases.select("case_no", "driver", "accident_date", F.coalesce(covered, F.lit(False)).alias("covered")).join(found, "case_no", "left").select(
        "case_no", "driver", "accident_date", *COUNTS, "covered"
    )


def month_panel(alarms: DataFrame, register: DataFrame) -> DataFrame:
    """Alarm features per driver and month, with whether the driver has an accident in the next month.

    The outcome is null as long as the register has no accident of any driver in or after that
    month, since it is then not known yet.
    """
    routes = F.array_join(F.array_sort(F.collect_set("operation_line")), ", ")
    features = alarms.select("driver", month_of("started").alias("month"), to_number("speed_kmh").alias("speed"), "operation_line").groupBy("driver", "month").agg(
        F.count(F.lit(1)).alias("total_alarms"), F.avg("speed").alias("avg_speed"), route_count(routes).alias("num_routes")
    )
    dates = clean_accidents(register).select("driver", parse_date("accident_date").alias("day")).where(F.col("day").isNotNull())
    month_before = F.add_months(month_of("day"), -1)
    accidents = dates.where(is_usable_normalized("driver")).select("driver", month_before.alias("month")).distinct().withColumn("accident", F.lit(1))
    known = F.add_months("month", 1) <= dates.select(month_of(F.max("day"))).scalar()
    outcome = F.when(known, F.coalesce("accident", F.lit(0)))
    return features.join(accidents, ["driver", "month"], "left").select("driver", "month", "total_alarms", "avg_speed", "num_routes", outcome.cast("int").alias("accident_next_month"))


def warning_types(alarms: DataFrame, panel: DataFrame) -> DataFrame:
    """Per alarm type, accidents in the month after it against those expected from alarm totals alone.

    The expectation for a driver and month is the share with an accident among all
    driver-months with as many alarms, so that busy drivers don't make every type look risky.
    """
    known = panel.where(F.col("accident_next_month").isNotNull()).select("driver", "month", "total_alarms", F.col("accident_next_month").alias("accident"))
    usual = known.groupBy("total_alarms").agg(F.avg("accident").alias("expected"))
    rated = known.join(usual, "total_alarms").drop("total_alarms")
    seen = alarms.select("driver", month_of("started").alias("month"), F.lower(text_or_blank("alarm_type")).alias("alarm_type")).where("alarm_type != ''").distinct()
    found = seen.join(rated, ["driver", "month"]).groupBy("alarm_type").agg(
        F.count(F.lit(1)).alias("driver_months"), F.sum("accident").cast("long").alias("accidents"), F.sum("expected").alias("expected_accidents")
    )
    ratio = F.when(F.col("expected_accidents") != 0, F.col("accidents") / F.col("expected_accidents"))
    return found.select("*", ratio.alias("risk_ratio"), severity_weight("alarm_type", SEVERITY_WEIGHTS).cast("double").alias("severity_weight"))


def safety_report(alarms: DataFrame, cases: DataFrame) -> DataFrame:
    """Alarms, drivers and accidents per month and route, with subtotals (null month or route) and the total."""
    route = text_or_blank("operation_line").alias("route")
    per_driver = alarms.select(month_of("started").alias("month"), route, "driver", "alarm_type").groupBy("month", "route", "driver").agg(*alarm_counts())
    dated = cases.where(F.col("accident_date").isNotNull())
    accidents = dated.groupBy(month_of("accident_date").alias("month"), route).agg(F.count(F.lit(1)).alias("accidents"))
    rows = per_driver.unionByName(accidents, allowMissingColumns=True)
    total = {c: F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*COUNTS, "accidents")}
    return rows.cube("month", "route").agg(*[total[c] for c in COUNTS], F.count_distinct("driver").alias("drivers"), total["accidents"])


def likely_drivers(cases: DataFrame, alarms: DataFrame) -> DataFrame:
    """Why an accident record names no known driver, and who raised most alarms on that bus that day.

    ``alarms`` are clean alarms with their bus. They are counted per bus, day and driver before
    they meet the records.
    """
    day = F.to_date(parse_time("alarm_start_time", (ISO_SECONDS, DAY_FIRST_MINUTES)))
    witnesses = alarms.select(text_or_blank("vehicle_no").alias("bus"), day.alias("accident_date"), F.col("driver").alias("witness")).where("bus != '' AND accident_date IS NOT NULL")
    witnesses = witnesses.groupBy("bus", "accident_date", "witness").agg(F.count(F.lit(1)).alias("n"))
    known = alarms.select("driver").distinct().withColumn("known", F.lit(True))
    status = F.when(F.col("known"), "matched").when(is_usable_normalized("driver"), "no alarms").otherwise("no key")
    judged = cases.join(known, "driver", "left").select("case_no", "driver", status.alias("status"), text_or_blank("vehicle_no").alias("bus"), "accident_date")
    most = F.min(F.when(F.col("n").isNotNull(), F.struct((-F.col("n")).alias("n"), "witness")))
    seen = judged.where("status != 'matched'").join(witnesses, ["bus", "accident_date"])
    best = seen.groupBy("case_no").agg(most.alias("most"), F.count(F.lit(1)).alias("drivers_seen"))
    return judged.join(best, "case_no", "left").select(
        "case_no",
        "driver",
        "status",
        F.col("most.witness").alias("suggested_driver"),
        F.coalesce(-F.col("most.n"), F.lit(0)).alias("witness_alarms"),
        F.coalesce("drivers_seen", F.lit(0)).alias("drivers_seen"),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds on the wall clock, whatever the session's time zone."""
    of_day = [F.hour(x) * 3600 + F.minute(x) * 60 + F.second(x) for x in (start, end)]
    return F.date_diff(end, start).cast("long") * 86400 + of_day[1] - of_day[0]


def _pieces(moments: DataFrame, keys: Sequence[str], rest_hours: float) -> DataFrame:
    """Join neighbours of each key that are at most ``rest_hours`` apart.

    ``moments`` has ``start, end, alarms, fatigue_alarms, tired`` (time of the first fatigue alarm).
    """
    order = Window.partitionBy(*keys).orderBy("start")
    pause = seconds_between(F.lag("end").over(order), F.col("start"))
    numbered = moments.withColumn("pause", pause)
    numbered = numbered.withColumn("piece", F.sum(F.when(F.col("pause") <= rest_hours * 3600, 0).otherwise(1)).over(order))
    counts = [F.sum(c).alias(c) for c in ("alarms", "fatigue_alarms")]
    return numbered.groupBy(*keys, "piece").agg(F.min("start").alias("start"), F.max("end").alias("end"), *counts, F.min("tired").alias("tired")).drop("piece")


def driver_shifts(alarms: DataFrame, rest_hours: float = 8) -> DataFrame:
    """Each driver's shifts: alarms with no pause of more than ``rest_hours`` between them.

    Alarms of the same second are counted first, then joined within each day, and the few
    pieces of a day are joined over a driver's whole time. No task has to sort all alarms of a driver.
    """
    tired = keyword_flag("alarm_type", FATIGUE_PATTERN)
    seconds = alarms.groupBy("driver", F.col("started").alias("start")).agg(F.count(F.lit(1)).alias("alarms"), F.count_if(tired).alias("fatigue_alarms"))
    seconds = seconds.withColumn("end", F.col("start")).withColumn("tired", F.when(F.col("fatigue_alarms") > 0, F.col("start")))
    days = _pieces(seconds.withColumn("day", F.to_date("start")), ["driver", "day"], rest_hours).drop("day")
    shifts = _pieces(days, ["driver"], rest_hours)
    hours = seconds_between(F.col("start"), F.col("tired")) / 3600
    return shifts.select("driver", F.col("start").alias("shift_start"), F.col("end").alias("shift_end"), "alarms", "fatigue_alarms", hours.alias("hours_to_fatigue"))
