"""Hand-worked edge cases on small rows built in the tests.

The alarm rows mix spellings of one driver ('101.0', ' 101 ', '101'), a
driver with a leading zero, unusable keys ('NaN', blanks, '.0', null),
unparseable speeds and times, and a case variant of an alarm type.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetrisk.functions.flags import overall_risk_index, risk_band, threshold_label
from fleetrisk.functions.keys import normalize_id
from fleetrisk.functions.parse import DAY_FIRST_MINUTES, ISO_SECONDS, event_hour, parse_time, to_number
from fleetrisk.operators.cleaning import clean_accidents, clean_alarms, invalid_alarms
from fleetrisk.operators.evaluation import balanced_weights, flag_best, holdout_quotas, roc_auc, stratified_split
from fleetrisk.operators.features import (
    driver_summary,
    longest_day_runs,
    driver_features,
    fatigue_features,
    flag_accidents,
    speeding_features,
)

ALARM_COLS = ["driver", "alarm_type", "speed_kmh", "alarm_duration", "alarm_start_time", "event_time", "operation_line"]
ALARMS = [
    ("101.0", "speeding", "80", "4", "2024-03-01 22:00:00", "2024-03-01 22:00:00", "2"),
    (" 101 ", "Speeding", "60", "2", "2024-03-01 05:59:59", "2024-03-01 05:59:59", "10"),
    ("101", "yawn", "nan", "nan", "NaT", "NaT", "10"),
    ("101", "fatigue alert", "40", "6", "2024-03-02 06:00:00", "2024-03-02 06:00:00", "nan"),
    ("102", "harsh braking", "30", "1", "2024-03-02 21:59:59", "2024-03-02 21:59:59", "2"),
    ("007", None, "n/a", "n/a", "2024-03-03 00:00:00", "2024-03-03 00:00:00", None),
    ("NaN", "speeding", "90", "1", "2024-03-03 01:00:00", "2024-03-03 01:00:00", "2"),
    ("  ", "speeding", "90", "1", "2024-03-03 01:00:00", "2024-03-03 01:00:00", "2"),
    (".0", "speeding", "90", "1", "2024-03-03 01:00:00", "2024-03-03 01:00:00", "2"),
    (None, None, None, None, None, None, None),
]
ACCIDENT_KEYS = ["101.0", " 101", "999", "nan"]


@pytest.fixture()
def alarms(spark):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ALARM_COLS])
    return spark.createDataFrame(ALARMS, schema)


@pytest.fixture()
def accidents(spark):
    raw = spark.createDataFrame([(i, k) for i, k in enumerate(ACCIDENT_KEYS)], "case_no long, employee_no string")
    return clean_accidents(raw)


def test_normalize_id(spark):
    cases = [
        ("101.0", "101"), (" 101 ", "101"), ("\t1000068.0", "1000068"), ("　1000094", "1000094"),
        (" 123 ", "123"), ("0123", "0123"), ("123.0.0", "123.0"), ("12.05", "12.05"), (None, None),
    ]
    df = spark.createDataFrame(cases, "raw string, want string")
    got = df.select(normalize_id("raw").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_to_number(spark):
    cases = [
        ("47 km/h", None), (" 12.5 ", 12.5), ("1e999", None), ("NaN", None), ("nan", None), ("-", None),
        ("", None), ("+3", 3.0), ("-2.5e1", -25.0), ("Infinity", None), ("12d", None), (None, None),
    ]
    df = spark.createDataFrame(cases, "raw string, want double")
    got = df.select(to_number("raw").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_time_parsing(spark):
    cases = [
        ("2025-02-28 10:11:12", 10), ("2025-02-30 10:00:00", None), ("2025-01-01 24:00:00", None),
        ("05/03/2025 19:12", 19), ("2025-01-01T10:00:00", None), ("NaT", None), ("", None), (None, None),
    ]
    df = spark.createDataFrame(cases, "raw string, want int")
    got = df.select(event_hour("raw", [ISO_SECONDS, DAY_FIRST_MINUTES]).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]
    ts = df.select(parse_time("raw", [ISO_SECONDS, DAY_FIRST_MINUTES]).alias("t")).collect()
    assert str(ts[3].t) == "2025-03-05 19:12:00"
    only_iso = df.select(event_hour("raw").alias("h")).collect()
    assert only_iso[3].h is None


def test_cleaning_keeps_six_alarms_and_quarantines_the_rest(alarms):
    clean = clean_alarms(alarms)
    assert sorted(r.driver for r in clean.collect()) == ["007", "101", "101", "101", "101", "102"]
    bad = {(r.driver, r.reason) for r in invalid_alarms(alarms).collect()}
    assert bad == {("NaN", "nan"), ("  ", "blank"), (".0", "blank"), (None, "null")}
    assert clean.count() + invalid_alarms(alarms).count() == alarms.count()


def test_driver_summary_edge_values(alarms, accidents):
    s = {r.driver: r for r in driver_summary(clean_alarms(alarms), accidents).collect()}
    assert set(s) == {"007", "101", "102"}
    a, b, z = s["101"], s["102"], s["007"]
    assert (a.total_alarms, a.has_accident, a.avg_speed) == (4, 1, 60.0)
    assert (a.speed_mean, a.speed_std, a.speed_max, a.speed_min) == (60.0, 20.0, 80.0, 40.0)
    assert a.severity_score == 6.0 and b.severity_score == 1.2 and z.severity_score == 0.0
    assert a.routes == "10, 2, nan" and b.routes == "2" and z.routes == ""
    assert z.avg_speed is None and (z.speed_mean, z.speed_std) == (0.0, 0.0)
    assert b.speed_std == 0.0 and b.has_accident == 0
    assert a.alarms_hour_22 == 1 and a.alarms_hour_5 == 1 and a.alarms_hour_6 == 1
    assert sum(getattr(a, f"alarms_hour_{h}") for h in range(24)) == 3


def test_fatigue_and_speeding_features(alarms):
    clean = clean_alarms(alarms)
    f = {r.driver: r for r in fatigue_features(driver_features(clean)).collect()}
    assert (f["101"].fatigue_count, f["101"].mean_duration, f["101"].night_share) == (2, 4.0, 0.5)
    assert (f["007"].night_share, f["102"].night_share, f["007"].mean_duration) == (1.0, 0.0, 0.0)
    s = {r.driver: r for r in speeding_features(driver_features(clean)).collect()}
    assert (s["101"].speeding_count, s["101"].max_speed, s["007"].avg_speed) == (2, 80.0, 0.0)


def test_fan_out_gives_one_row_per_accident_record(alarms, accidents):
    drivers = clean_alarms(alarms).groupBy("driver").count()
    assert flag_accidents(drivers, accidents).count() == 3
    fanned = [r.driver for r in flag_accidents(drivers, accidents, fan_out=True).collect()]
    assert sorted(fanned) == ["007", "101", "101", "102"]


def test_risk_bands_labels_and_index(spark):
    df = spark.createDataFrame([(0.0,), (0.3,), (0.31,), (0.7,), (0.71,), (1.0,)], "s double")
    got = [r.b for r in df.select(risk_band("s").alias("b")).collect()]
    assert got == ["Low", "Low", "Medium", "Medium", "High", "High"]
    assert df.select(risk_band("s", include_lowest=False).alias("b")).first().b is None
    counts = spark.createDataFrame([(5, 3), (6, 4)], "f int, s int")
    labels = counts.select(threshold_label("f", 5).alias("a"), threshold_label("s", 3).alias("b")).collect()
    assert [(r.a, r.b) for r in labels] == [(0, 0), (1, 1)]
    idx = spark.createDataFrame([(0.9, None, 0.3)], "a double, b double, c double")
    assert idx.select(overall_risk_index(["a", "b", "c"]).alias("i")).first().i == pytest.approx(0.4)


def test_best_model_ties_and_winner(spark):
    res = spark.createDataFrame(
        [("t", "random_forest", 0.6871), ("t", "logistic_regression", 0.6874), ("t", "neural_network", 0.6),
         ("u", "gradient_boosting", None)],
        "task string, model string, auc double",
    )
    got = {(r.task, r.model): (r.auc, r.is_best, r.is_winner) for r in flag_best(res).collect()}
    assert got[("t", "random_forest")] == (0.687, True, False)
    assert got[("t", "logistic_regression")] == (0.687, True, True)
    assert got[("t", "neural_network")][1:] == (False, False)
    assert got[("u", "gradient_boosting")] == (None, False, False)


def test_auc_accuracy_and_weights(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "label int, score double")
    assert roc_auc(df, "label", "score") == pytest.approx(0.875)
    assert roc_auc(df.filter("label = 0"), "label", "score") is None
    w = spark.createDataFrame([(0,), (0,), (0,), (1,)], "label int")
    weights = sorted({r.weight for r in balanced_weights(w, "label").collect()})
    assert weights == [pytest.approx(2 / 3), pytest.approx(2.0)]


def test_stratified_split_is_exact_and_repeatable(spark):
    rows = [(f"d{i}", 1 if i % 7 == 0 else 0) for i in range(101)]
    df = spark.createDataFrame(rows, "driver string, label int")
    a = stratified_split(df, "label")
    b = stratified_split(df.repartition(5), "label")
    test_a = {r.driver for r in a.filter("is_test").collect()}
    assert test_a == {r.driver for r in b.filter("is_test").collect()}
    counts = {r.label: r["count"] for r in df.groupBy("label").count().collect()}
    quotas = holdout_quotas(counts, 0.3)
    assert sum(quotas.values()) == 31
    per_class = {r.label: r["count"] for r in a.filter("is_test").groupBy("label").count().collect()}
    assert per_class == quotas
    with pytest.raises(ValueError):
        stratified_split(spark.createDataFrame([("x", 1), ("y", 0), ("z", 0)], "driver string, label int"), "label")


def test_sources_and_sinks_round_trip(spark, tmp_path):
    from fleetrisk.sources.tables import (
        COMPARISON_SCHEMA,
        read_comparison,
        read_optional,
        stringify,
        union_parts,
        write_comparison,
        write_table,
    )

    rows = [("accident", "random_forest", 0.571, True), ("accident", "neural_network", 0.47, False)]
    cmp = spark.createDataFrame(rows, COMPARISON_SCHEMA)
    path = str(tmp_path / "comparison")
    write_comparison(cmp, path)
    assert sorted(tuple(r) for r in read_comparison(spark, path).collect()) == sorted(rows)
    assert len([p for p in (tmp_path / "comparison").iterdir() if p.name.endswith(".csv")]) == 1

    missing = read_optional(spark, str(tmp_path / "absent"), COMPARISON_SCHEMA)
    assert missing.count() == 0 and missing.schema == COMPARISON_SCHEMA
    write_table(cmp, str(tmp_path / "present"))
    assert read_optional(spark, str(tmp_path / "present"), COMPARISON_SCHEMA).count() == 2

    a = spark.createDataFrame([(1, "x")], "id long, a string")
    b = spark.createDataFrame([("y", 2, "z")], "b string, id long, a string")
    stacked = union_parts(a, b)
    assert sorted(tuple(r) for r in stacked.collect()) == [(1, "x", None), (2, "z", "y")]
    text = stringify(a.withColumn("n", F.lit(None).cast("double")), null_token="nan").first()
    assert tuple(text) == ("1", "x", "nan")


def test_longest_day_runs_across_repeats_gaps_and_ties(spark):
    import datetime as dt

    d = dt.date
    rows = [
        # A: 30 Jan to 2 Feb crosses a month end (4 days, one day repeated), then 2 days.
        ("A", d(2025, 1, 30)), ("A", d(2025, 1, 31)), ("A", d(2025, 1, 31)),
        ("A", d(2025, 2, 1)), ("A", d(2025, 2, 2)), ("A", d(2025, 2, 10)), ("A", d(2025, 2, 11)),
        # B: two runs of 2 days; the earlier one wins the tie.
        ("B", d(2025, 3, 5)), ("B", d(2025, 3, 6)), ("B", d(2025, 3, 1)), ("B", d(2025, 3, 2)),
        # C: one day; null keys and days are left out.
        ("C", d(2025, 3, 9)), ("C", None), (None, d(2025, 3, 9)),
    ]
    days = spark.createDataFrame(rows, "driver string, day date")
    got = {r.driver: tuple(r)[1:] for r in longest_day_runs(days).collect()}
    assert got == {
        "A": (4, d(2025, 1, 30), d(2025, 2, 2), 6),
        "B": (2, d(2025, 3, 1), d(2025, 3, 2), 4),
        "C": (1, d(2025, 3, 9), d(2025, 3, 9), 1),
    }
