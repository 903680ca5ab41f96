"""Driver summary and clean alarms to risk scores: the training job.

Three tasks, each comparing four algorithms on a stratified hold-out and
scoring every driver with the refitted winner (in-sample scores):

- accident: total alarms, average speed and number of routes -> has_accident
- fatigue: mean speed, mean duration and night share -> fatigue_risk
- speeding: mean, spread and top speed -> speeding_risk

The scores are blended into one overall risk index per driver.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.functions.flags import route_count
from fleetrisk.operators.features import fatigue_features, speeding_features
from fleetrisk.operators.models import ROWS_PER_PARTITION, Comparison, ModelSettings, compare_models, prepare, score
from fleetrisk.operators.risk import add_risk_band, combine_risks
from fleetrisk.sources.tables import (
    read_table,
    require_table,
    union_parts,
    write_comparison,
    write_table,
)

ACCIDENT_FEATURES = ["total_alarms", "avg_speed", "num_routes"]
FATIGUE_FEATURES = ["mean_speed", "mean_duration", "night_share"]
SPEEDING_FEATURES = ["avg_speed", "speed_std", "max_speed"]

FATIGUE_COLUMNS = ["driver", "mean_speed", "mean_duration", "fatigue_count", "night_share", "fatigue_risk"]
SPEEDING_COLUMNS = ["driver", "avg_speed", "speed_std", "max_speed", "speeding_count", "speeding_risk"]


@dataclass
class TaskResult:
    """Scored drivers and the algorithm comparison of one task."""

    scored: DataFrame
    comparison: Comparison


def _score_all(cmp: Comparison, df: DataFrame, features: list[str], out: str, keep: list[str]) -> DataFrame:
    return score(cmp.model, prepare(df, features, keep=keep), out, keep=keep)


def accident_model(summary: DataFrame, settings: ModelSettings | None = None) -> TaskResult:
    """Accident risk: best of four on the summary, banded ``risk_score`` per driver."""
    df = summary.select(
        "driver", "total_alarms", "avg_speed", route_count("routes").alias("num_routes"), "has_accident"
    )
    cmp = compare_models(df, ACCIDENT_FEATURES, "has_accident", "accident", settings=settings)
    keep = ["driver", "total_alarms", "avg_speed", "num_routes", "has_accident"]
    scored = add_risk_band(_score_all(cmp, df, ACCIDENT_FEATURES, "risk_score", keep)).drop("prediction")
    return TaskResult(scored, cmp)


def fatigue_model(features: DataFrame, settings: ModelSettings | None = None) -> TaskResult:
    """Fatigue risk: best of four on the fatigue features, ``fatigue_probability`` per driver.

    ``features`` is the table of ``driver_features``; it is read several times, so write it first.
    """
    df = fatigue_features(features)
    cmp = compare_models(df, FATIGUE_FEATURES, "fatigue_risk", "fatigue", settings=settings)
    scored = _score_all(cmp, df, FATIGUE_FEATURES, "fatigue_probability", FATIGUE_COLUMNS).drop("prediction")
    return TaskResult(scored, cmp)


def speeding_model(features: DataFrame, settings: ModelSettings | None = None) -> TaskResult:
    """Speeding risk: best of four on the speed features, ``speeding_probability`` per driver; input as above."""
    df = speeding_features(features)
    cmp = compare_models(df, SPEEDING_FEATURES, "speeding_risk", "speeding", settings=settings)
    scored = _score_all(cmp, df, SPEEDING_FEATURES, "speeding_probability", SPEEDING_COLUMNS).drop(
        "prediction"
    )
    return TaskResult(scored, cmp)


COMBINED_COLUMNS = (
    ["driver", "risk_score"]
    + FATIGUE_COLUMNS[1:]
    + ["fatigue_probability"]
    + SPEEDING_COLUMNS[1:]
    + ["speeding_probability", "overall_risk_index"]
)


@dataclass
class TrainingResult:
    """Paths of the written risk tables and the three task results."""

    paths: dict[str, str]
    accident: TaskResult
    fatigue: TaskResult
    speeding: TaskResult


def train_tasks(tasks: Sequence[Callable[[], TaskResult]], drivers: int) -> list[TaskResult]:
    """The results of independent tasks, trained side by side if the fleet is small.

    Every fit takes memory for plans, threads and results in the Spark driver. With more drivers than a
    partition should hold, the four fits of one task keep the executors busy, so the tasks take turns.
    """
    with ThreadPoolExecutor(max_workers=len(tasks) if drivers <= ROWS_PER_PARTITION else 1) as pool:
        return list(pool.map(lambda task: task(), tasks))


def run_training(
    spark: SparkSession,
    summary_path: str,
    features_path: str,
    out_dir: str,
    settings: ModelSettings | None = None,
) -> TrainingResult:
    """Train the three tasks on the driver summary and driver features, write their tables, the combined table and the comparison CSV.

    Fails with a clear error when an input table is missing.
    """
    summary = require_table(spark, summary_path)
    features = require_table(spark, features_path)
    acc, fat, spd = train_tasks(
        [
            lambda: accident_model(summary, settings),
            lambda: fatigue_model(features, settings),
            lambda: speeding_model(features, settings),
        ],
        summary.count(),
    )
    paths = {
        "accident_risk": os.path.join(out_dir, "accident_risk"),
        "fatigue_risk": os.path.join(out_dir, "fatigue_risk"),
        "speeding_risk": os.path.join(out_dir, "speeding_risk"),
        "combined_risk": os.path.join(out_dir, "combined_risk"),
        "model_comparison": os.path.join(out_dir, "model_comparison"),
    }
    write_table(acc.scored, paths["accident_risk"])
    write_table(fat.scored, paths["fatigue_risk"] + "_full")
    write_table(spd.scored, paths["speeding_risk"] + "_full")
    fatigue = read_table(spark, paths["fatigue_risk"] + "_full")
    speeding = read_table(spark, paths["speeding_risk"] + "_full")
    write_table(fatigue.select("driver", "fatigue_probability"), paths["fatigue_risk"])
    write_table(speeding.select("driver", "speeding_probability"), paths["speeding_risk"])
    accident = read_table(spark, paths["accident_risk"]).select("driver", "risk_score")
    write_table(combine_risks(accident, fatigue, speeding).select(*COMBINED_COLUMNS), paths["combined_risk"])
    comparison = union_parts(acc.comparison.results, fat.comparison.results, spd.comparison.results)
    write_comparison(comparison, paths["model_comparison"])
    return TrainingResult(paths, acc, fat, spd)
