"""Queries that respect time, against reference SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetrisk.operators import timeline
from fleetrisk.plans import timeline as plans
from fleetrisk.plans.queries import export_usability
from fleetrisk.plans.timeline_sql import TIMELINE_SQL
from fleetrisk.sources.published import publish, published
from tests.frames import assert_same, duck

FUNCTIONS = {
    "accident_alarm_lead": plans.accident_alarm_lead,
    "driver_month_panel": plans.driver_month_panel,
    "accident_warning_types": plans.accident_warning_types,
    "monthly_safety_report": plans.monthly_safety_report,
    "accident_driver_repair": plans.accident_driver_repair,
    "driver_shifts": plans.driver_shifts,
    "route_adjusted_speeding": plans.route_adjusted_speeding_query,
    "alarm_correction_audit": plans.alarm_correction_audit,
    "summary_republish": plans.summary_republish,
    "export_usability": export_usability,
}


@pytest.mark.parametrize("name", sorted(FUNCTIONS))
def test_query_matches_reference_sql(spark, tables, name):
    assert_same(FUNCTIONS[name](spark, tables).toPandas(), duck(tables).execute(TIMELINE_SQL[name]).df())


ALARM = "driver string, alarm_type string, speed_kmh string, operation_line string, alarm_start_time string"
CASE = "case_no long, employee_no string, accident_date string, vehicle_no string, operation_line string"


def alarms(spark, *rows: tuple[str, str]):
    """Dated alarms of made-up (driver, start time) pairs."""
    return timeline.dated_alarms(spark.createDataFrame([(d, "Speeding", "50", "7", t) for d, t in rows], ALARM))


def register(spark, *rows: tuple[str | None, str | None]):
    """A made-up accident register of (driver, date) pairs."""
    return spark.createDataFrame([(k, d, day, None, None) for k, (d, day) in enumerate(rows)], CASE)


def test_lead_counts_whole_days_before_the_accident(spark):
    seen = alarms(spark, ("1", "2025-01-01 23:59:59"), ("1.0", "01/01/2025 00:00"), (" 1", "2025-01-31 10:00:00"), ("2", "2024-12-01 00:00:00"), ("1", "2025-01-01 24:00:00"))
    cases = timeline.accident_cases(register(spark, ("1", "2025-01-31"), ("1", "01/02/2025"), ("2", "2025-01-31"), ("nan", "2025-01-31"), ("1", "31/31/2025"), (None, None)))
    found = {r.case_no: (r.alarms, r.speeding_alarms, r.covered) for r in timeline.alarm_lead(cases, timeline.daily_counts(seen)).collect()}
    assert found == {0: (2, 2, True), 1: (1, 1, True), 2: (0, 0, True), 3: (None, None, True), 4: (None, None, False), 5: (None, None, False)}


def test_panel_knows_no_outcome_beyond_the_register(spark):
    seen = alarms(spark, *[(d, f"2025-0{m}-15 08:00:00") for d in "12" for m in (1, 2, 3)])
    panel = timeline.month_panel(seen, register(spark, ("1", "2025-02-28"), ("1", "2025-02-01"), (None, "2025-03-01"), ("2", "NaT")))
    found = {(r.driver, r.month.month): r.accident_next_month for r in panel.collect()}
    assert found == {("1", 1): 1, ("1", 2): 0, ("1", 3): None, ("2", 1): 0, ("2", 2): 0, ("2", 3): None}


def test_later_accidents_change_no_forecast(spark):
    seen = alarms(spark, *[(str(d), f"2025-0{m}-{k + 1:02d} 08:00:00") for d in range(12) for m in (1, 2, 3) for k in range(d + 1)])
    before = [(str(d), f"2025-0{m}-10") for m in (2, 3) for d in range(6 + m, 12)]
    forecasts = []
    for later in ([("1", "2025-04-02")], [("11", "2025-04-20"), ("5", "2025-05-01"), ("9", "2025-04-01")]):
        rows = plans.forecast(timeline.month_panel(seen, register(spark, *before, *later)), dt.date(2025, 3, 1)).collect()
        assert {r.driver for r in rows if r.accident_next_month} == {d for d, day in later if "-04-" in day}
        forecasts.append({r.driver: r.accident_probability for r in rows})
    assert forecasts[0] == forecasts[1] and len(forecasts[0]) == 12
    assert forecasts[0]["11"] > 0.5 > forecasts[0]["0"]
    unknown = plans.forecast(timeline.month_panel(seen, register(spark)), dt.date(2025, 3, 1)).collect()
    assert len(unknown) == 12 and {r.accident_probability for r in unknown} == {None}


def test_forecast_job_publishes_its_quality(spark, sf001, tmp_path):
    found = plans.accident_forecast(spark, sf001, str(tmp_path)).toPandas()
    panel = plans.driver_month_panel(spark, sf001).toPandas()
    last = panel[panel.month == panel.month.max()]
    assert sorted(found.driver) == sorted(last.driver) and found.accident_probability.between(0, 1).all()
    quality = published(spark, "accident_forecast_quality", str(tmp_path)).first()
    assert quality.accidents + quality.others == last.accident_next_month.notna().sum() and 0 <= quality.auc <= 1


def test_backtest_ranks_every_known_month(spark, sf001):
    panel = plans.driver_month_panel(spark, sf001).toPandas()
    found = {r.month: r for r in plans.accident_forecast_backtest(spark, sf001).collect()}
    assert set(found) == set(panel[panel.accident_next_month.notna()].month)
    for month, r in found.items():
        rows = panel[panel.month == month]
        hit, miss = (rows[rows.accident_next_month == k].total_alarms for k in (1, 0))
        pairs = [(a > b) + (a == b) / 2 for a in hit for b in miss]
        assert (r.learning_rows, r.drivers, r.accidents) == ((panel.month < month).sum(), len(rows), len(hit))
        assert r.alarm_auc == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)


def test_expected_and_actual_speeding_agree_over_the_fleet(spark, sf001):
    found = plans.route_adjusted_speeding_query(spark, sf001).toPandas()
    assert found.expected_speeding.sum() == pytest.approx(found.speeding_alarms.sum())


def test_shifts_join_across_midnight_and_end_after_a_long_rest(spark):
    seen = alarms(spark, ("1", "2025-01-01 20:00:00"), ("1", "2025-01-02 04:00:00"), ("1", "2025-01-02 12:00:01"), ("1", "2025-01-02 12:00:01"), ("2", "2025-01-02 12:00:00"))
    found = sorted((r.driver, r.shift_start.isoformat(), r.shift_end.isoformat(), r.alarms) for r in timeline.driver_shifts(seen).collect())
    assert found == [
        ("1", "2025-01-01T20:00:00", "2025-01-02T04:00:00", 2),
        ("1", "2025-01-02T12:00:01", "2025-01-02T12:00:01", 2),
        ("2", "2025-01-02T12:00:00", "2025-01-02T12:00:00", 1),
    ]


def test_readers_find_whole_versions(spark, tmp_path):
    root = str(tmp_path)
    assert published(spark, "numbers", root) is None
    first = publish(spark.range(5), "numbers", root)
    failing = spark.range(3).select(F.raise_error(F.lit("stopped on purpose")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped on purpose"):
        publish(failing, "numbers", root)
    assert published(spark, "numbers", root).count() == 5
    publish(published(spark, "numbers", root).where("id > 1"), "numbers", root)
    assert (published(spark, "numbers", root).count(), first.count()) == (3, 5)


def test_republished_summary_replaces_the_old_one(spark, sf001, tmp_path):
    root = str(tmp_path)
    moved = {r.driver: r for r in plans.summary_republish(spark, sf001, root).collect()}
    plans.summary_republish(spark, sf001, root)
    summary = {r.driver: r for r in published(spark, "driver_summary", root).collect()}
    assert len(summary) == published(spark, "driver_summary", root).count()
    assert all(summary[d].total_alarms == r.new_total_alarms for d, r in moved.items() if r.change != "removed")
