"""Queries that respect time: accident leads, monthly panels and forecasts, shifts, corrections."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.operators import timeline
from fleetrisk.operators.cleaning import clean_accidents, clean_alarms
from fleetrisk.operators.corrections import changed_values, moved_figures, with_late_versions
from fleetrisk.operators.evaluation import class_counts, roc_auc_counts
from fleetrisk.operators.features import driver_features, driver_summary, route_adjusted_speeding
from fleetrisk.operators.models import input_columns, prepare, score
from fleetrisk.plans.workspace import materialize
from fleetrisk.sources.published import publish
from fleetrisk.sources.tables import read_input

LOG = logging.getLogger(__name__)

PANEL_FEATURES = ("total_alarms", "avg_speed", "num_routes")


def all_dated_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated alarms of the current log and of the archive before it."""
    return timeline.dated_alarms(read_input(spark, data_dir, "alarm_log"), read_input(spark, data_dir, "alarm_archive"))


def accident_alarm_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accident, the driver's alarms in the 30 days before it, for a label that respects time."""
    daily = materialize(timeline.daily_counts(all_dated_alarms(spark, data_dir)))
    return timeline.alarm_lead(timeline.accident_cases(read_input(spark, data_dir, "accident_register")), daily)


def driver_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm features per driver and month with the following month's accident outcome."""
    return timeline.month_panel(all_dated_alarms(spark, data_dir), read_input(spark, data_dir, "accident_register"))


def fit_forecast(rows: DataFrame) -> PipelineModel | None:
    """A model of ``accident_next_month`` from the panel features; None unless both outcomes occur in ``rows``."""
    train = prepare(rows, PANEL_FEATURES, "accident_next_month", keep=[])
    if len(class_counts(train, "label")) < 2:
        return None
    inputs = VectorAssembler(inputCols=input_columns(PANEL_FEATURES), outputCol="features")
    return Pipeline(stages=[inputs, LogisticRegression(regParam=1e-4)]).fit(train)


def forecast(panel: DataFrame, month) -> DataFrame:
    """The panel's rows of ``month`` with ``accident_probability``, learned from earlier months with known outcomes."""
    rows = panel.where(F.col("month") == F.lit(month))
    model = fit_forecast(panel.where((F.col("month") < F.lit(month)) & F.col("accident_next_month").isNotNull()))
    if model is None:
        return rows.withColumn("accident_probability", F.lit(None).cast("double"))
    return score(model, prepare(rows, PANEL_FEATURES, keep=panel.columns), "accident_probability", keep=panel.columns).drop("prediction")


def accident_forecast(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Forecast which drivers have an accident after the latest month; publishes the forecast.

    The ROC AUC over outcomes that are known by now is published as ``accident_forecast_quality``.
    """
    panel = materialize(driver_month_panel(spark, data_dir))
    month = panel.agg(F.max("month")).first()[0]
    result = publish(forecast(panel, month), "accident_forecast", root)
    known = result.where("accident_next_month IS NOT NULL AND accident_probability IS NOT NULL")
    auc, accidents, others = roc_auc_counts(known, "accident_next_month", "accident_probability")
    publish(
        spark.createDataFrame([(month, auc, accidents, others)], "month date, auc double, accidents long, others long"), "accident_forecast_quality", root
    )
    LOG.info("accident forecast for %s: ROC AUC %s over %d drivers with and %d without an accident", month, auc, accidents, others)
    return result


def accident_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast replayed for every month with known outcomes, beside a plain ranking by alarms.

    There is one model a month, so the loop grows with the calendar and not with the fleet.
    """
    panel = materialize(driver_month_panel(spark, data_dir))
    sizes = panel.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.count("accident_next_month").alias("known")).orderBy("month").collect()

    def replay(month) -> tuple:
        rows = forecast(panel, month)
        model_auc, accidents, others = roc_auc_counts(rows, "accident_next_month", "accident_probability")
        alarm_auc, accidents, others = roc_auc_counts(rows, "accident_next_month", "total_alarms")
        return month, sum(r.n for r in sizes if r.month < month), accidents + others, accidents, model_auc, alarm_auc

    with ThreadPoolExecutor(max_workers=4) as pool:
        found = list(pool.map(replay, [r.month for r in sizes if r.known]))
    return spark.createDataFrame(found, "month date, learning_rows long, drivers long, accidents long, model_auc double, alarm_auc double")


def accident_warning_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which alarm types precede accidents more often than alarm totals explain, beside their severity weight."""
    return timeline.warning_types(all_dated_alarms(spark, data_dir), materialize(driver_month_panel(spark, data_dir)))


def monthly_safety_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms, drivers and accidents per month and route with all subtotals."""
    return timeline.safety_report(all_dated_alarms(spark, data_dir), timeline.accident_cases(read_input(spark, data_dir, "accident_register")))


def accident_driver_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident records that name no known driver, with the driver the bus's alarms of that day suggest."""
    alarms = clean_alarms(read_input(spark, data_dir, "alarm_log"))
    return timeline.likely_drivers(timeline.accident_cases(read_input(spark, data_dir, "accident_register")), alarms)


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's shifts, rebuilt from alarm times, with the hours until the first fatigue alarm."""
    return timeline.driver_shifts(all_dated_alarms(spark, data_dir))


def route_adjusted_speeding_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeding alarms per driver against what is usual on their routes."""
    return route_adjusted_speeding(clean_alarms(read_input(spark, data_dir, "alarm_log")))


def alarm_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alarm value that the late export changed, old beside new."""
    return changed_values(read_input(spark, data_dir, "alarm_log"), read_input(spark, data_dir, "alarm_late_export"))


def summary_republish(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the driver summary with the late export merged in; returns every driver whose figures moved."""
    log, late = (clean_alarms(read_input(spark, data_dir, name)).drop("remarks", "resend_reason") for name in ("alarm_log", "alarm_late_export"))
    versions = materialize(with_late_versions(log, late))
    accidents = clean_accidents(read_input(spark, data_dir, "accident_register"))
    new = publish(driver_summary(versions.where("new"), accidents), "driver_summary", root)
    return moved_figures(driver_features(versions.where("old")), new)
