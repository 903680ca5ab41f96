"""Model jobs: invariants that hold whatever the fitted probabilities are."""

from __future__ import annotations

import json
import threading

import pytest
from pyspark.sql import functions as F

from fleetrisk.operators import features
from fleetrisk.operators.evaluation import MODEL_ORDER
from fleetrisk.operators.features import driver_features
from fleetrisk.plans import queries as q
from fleetrisk.plans import training
from fleetrisk.sources.published import publish, published
from fleetrisk.sources.tables import ALARM_LOG_SCHEMA, COMPARISON_SCHEMA, read_comparison, read_table


@pytest.fixture(scope="module")
def speeding(spark, sf001):
    return training.speeding_model(driver_features(q.clean_alarm_rows(spark, sf001)))


def test_speeding_model_scores_every_driver_once(spark, sf001, speeding):
    scored = speeding.scored
    drivers = q.clean_alarm_rows(spark, sf001).select("driver").distinct().count()
    assert scored.count() == drivers == scored.select("driver").distinct().count()
    bad = scored.filter((F.col("speeding_probability") < 0) | (F.col("speeding_probability") > 1)).count()
    assert bad == 0
    assert scored.columns == [
        "driver", "avg_speed", "speed_std", "max_speed", "speeding_count", "speeding_risk", "speeding_probability"
    ]
    # Identical features give identical probabilities.
    spread = scored.groupBy("avg_speed", "speed_std", "max_speed").agg(
        F.countDistinct("speeding_probability").alias("k")
    )
    assert spread.filter("k > 1").count() == 0


def test_comparison_flags_the_best_and_signal_is_found(speeding):
    res = {r.model: r for r in speeding.comparison.results.collect()}
    assert set(res) == set(MODEL_ORDER)
    best = max(r.auc for r in res.values())
    assert all(r.is_best == (r.auc == best) for r in res.values())
    assert speeding.comparison.winner in {m for m, r in res.items() if r.is_best}
    # Speeding alarms are faster, so the logistic model separates the classes.
    assert res["logistic_regression"].auc > 0.6


def test_accident_model_bands_and_copied_columns(spark, sf001):
    summary = q.summary_rows(spark, sf001).cache()
    res = training.accident_model(summary)
    out = res.scored
    assert out.columns == [
        "driver", "total_alarms", "avg_speed", "num_routes", "has_accident", "risk_score", "risk_category"
    ]
    assert out.count() == summary.count()
    rows = out.collect()
    for r in rows:
        assert 0 <= r.risk_score <= 1
        want = "Low" if r.risk_score <= 0.3 else ("Medium" if r.risk_score <= 0.7 else "High")
        assert r.risk_category == want
    src = {r.driver: r for r in summary.collect()}
    assert all(src[r.driver].avg_speed == r.avg_speed for r in rows)


@pytest.fixture(scope="module")
def trained(spark, sf001):
    """Tables of one run of the training job."""
    return q.train_risk_models(spark, sf001)


def test_training_job_compares_four_models_on_three_tasks(spark, trained):
    rows = read_comparison(spark, trained["model_comparison"]).collect()
    assert len(rows) == 12
    assert {(r.task, r.model) for r in rows} == {(t, m) for t in ("accident", "fatigue", "speeding") for m in MODEL_ORDER}
    for task in ("accident", "fatigue", "speeding"):
        mine = [r for r in rows if r.task == task]
        assert all(r.is_best == (r.auc == max(x.auc for x in mine)) for r in mine)


def test_combined_risk_is_the_mean_of_the_three_scores(spark, trained):
    combined = read_table(spark, trained["combined_risk"]).collect()
    accident = {r.driver: r.risk_score for r in read_table(spark, trained["accident_risk"]).collect()}
    fatigue = {r.driver: r.fatigue_probability for r in read_table(spark, trained["fatigue_risk"]).collect()}
    assert len(combined) == len(accident) == len(fatigue) > 0
    for r in combined:
        assert r.risk_score == accident[r.driver] and r.fatigue_probability == fatigue[r.driver]
        mean = (r.risk_score + r.fatigue_probability + r.speeding_probability) / 3
        assert r.overall_risk_index == pytest.approx(mean)


def test_single_task_replaces_its_rows_in_the_comparison(spark, sf001, tmp_path):
    root = str(tmp_path)
    before = [("accident", "random_forest", 0.5, True), ("fatigue", "random_forest", 2.0, True), ("fatigue", "retired", 2.0, False)]
    publish(spark.createDataFrame(before, COMPARISON_SCHEMA), "model_comparison", root)
    scored = q.fatigue_risk_model(spark, sf001, root)
    assert scored.columns == training.FATIGUE_COLUMNS + ["fatigue_probability"]
    rows = published(spark, "model_comparison", root).collect()
    assert sorted(r.task for r in rows) == ["accident"] + ["fatigue"] * 4
    assert not any(r.auc == 2.0 for r in rows)


def test_tasks_of_a_large_fleet_take_turns():
    together = threading.Barrier(3)
    assert training.train_tasks([lambda: together.wait(30) >= 0] * 3, 2_000) == [True] * 3
    busy = threading.Lock()

    def alone() -> bool:
        free = busy.acquire(blocking=False)
        threading.Event().wait(0.05)
        busy.release()
        return free

    assert training.train_tasks([alone] * 3, 2_000_000) == [True] * 3


@pytest.mark.parametrize("task, other", [("speeding", "night_share"), ("fatigue", "speed_std")])
def test_a_single_task_computes_its_own_features_only(spark, monkeypatch, tmp_path, task, other):
    # Alarms made up for this test: three of each of four drivers.
    time = "2025-01-04 23:38:41"
    alarms = [(i, "a.xlsx", str(i % 4), "bus", "speeding", "80", "1", time, time, "18", None, None) for i in range(12)]
    spark.createDataFrame(alarms, ALARM_LOG_SCHEMA).write.parquet(str(tmp_path / "alarm_log.parquet"))
    taken = []
    monkeypatch.setattr(training, f"{task}_model", taken.append)
    monkeypatch.setattr(q, "_publish_task", lambda *a: None)
    getattr(q, f"{task}_risk_model")(spark, str(tmp_path), str(tmp_path / "out"))
    assert not {other, "routes", "alarms_hour_0"} & set(taken[0].columns)
    every = driver_features(q.clean_alarm_rows(spark, str(tmp_path)))
    make = getattr(features, f"{task}_features")
    assert sorted(make(taken[0]).collect()) == sorted(make(every).collect()) and taken[0].count() == 4
