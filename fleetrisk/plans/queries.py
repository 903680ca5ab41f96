"""One entry function per query: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables as ``<name>.parquet``. Queries whose job
writes tables publish them under fixed names below ``root``, by default the
session's shared ``spark.checkpoint.dir``, and return the written result. A
rerun replaces the published version (see ``fleetrisk.sources.published``).
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from fleetrisk.operators.cleaning import clean_accidents, clean_alarms, unusable_cells
from fleetrisk.operators.evaluation import (
    auc_by_task,
    balanced_weights,
    flag_best,
    stratified_split,
)
from fleetrisk.operators.features import (
    FATIGUE_INPUTS,
    HOUR_COLUMNS,
    SPEED_STAT_COLUMNS,
    SPEEDING_INPUTS,
    SUMMARY_COLUMNS,
    TYPE_FEATURE_PREFIX,
    alarm_type_frequency,
    alarm_type_pivot,
    column_ranges,
    driver_features,
    driver_route_counts,
    driver_summary,
    driver_type_counts,
    fatigue_features,
    flag_accidents,
    observed_alarm_types,
    speeding_features,
    summary_of,
)
from fleetrisk.functions.flags import BASELINE_RISK_LABELS
from fleetrisk.operators.risk import risk_distribution, top_n
from fleetrisk.plans import training
from fleetrisk.plans.workspace import materialize, run_folder
from fleetrisk.sources.published import publish, published
from fleetrisk.sources.tables import (
    merged_alarm_exports,
    read_comparison,
    read_input,
    read_table,
    table_path,
    table_shape,
    write_table,
)

# ---------------------------------------------------------------- inputs


def raw_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw alarm export with its declared schema."""
    return read_input(spark, data_dir, "alarm_log")


def clean_alarm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean alarms, computed from the raw export."""
    return clean_alarms(raw_alarms(spark, data_dir))


def clean_accident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accident register with the normalised driver key."""
    return clean_accidents(read_input(spark, data_dir, "accident_register"))


def summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The driver summary (without type columns), computed lazily."""
    return driver_summary(clean_alarm_rows(spark, data_dir), clean_accident_rows(spark, data_dir))


FILTERED_COLUMNS = ["driver", "total_alarms", "has_accident", "avg_speed", "routes"]


# ---------------------------------------------------------------- loads and cleaning


def alarm_export_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Both alarm exports stacked by column name; publishes the raw alarm table."""
    return publish(merged_alarm_exports(spark, data_dir), "raw_alarms", root)


def accident_register_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The accident register as declared; publishes the raw accident table."""
    return publish(read_input(spark, data_dir, "accident_register"), "raw_accidents", root)


def clean_alarm_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean alarms; publishes the clean alarm table."""
    return publish(clean_alarm_rows(spark, data_dir), "clean_alarms", root)


def clean_accident_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Accidents with the normalised driver key; publishes the clean accident table."""
    return publish(clean_accident_rows(spark, data_dir), "clean_accidents", root)


def export_usability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alarm export and column, the cells that are missing and those the analysis could not use."""
    main = unusable_cells(raw_alarms(spark, data_dir)).select(F.lit("alarm_log").alias("source"), "*")
    late = read_input(spark, data_dir, "alarm_late_export").withColumn("export_file", F.lit(""))
    return main.unionByName(unusable_cells(late).select(F.lit("alarm_late_export").alias("source"), "*"))


def raw_alarm_preview(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` raw alarms by (alarm_id, export_file): a bounded top-k."""
    return raw_alarms(spark, data_dir).orderBy("alarm_id", "export_file").limit(n)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of each input table, as stored."""
    names = ["alarm_log", "alarm_late_export", "accident_register", "model_evaluations"]
    parts = [table_shape(read_table(spark, table_path(data_dir, n)), n) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- per-driver features


def driver_alarm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``total_alarms`` per clean driver; repeated alarms count each time."""
    return driver_features(clean_alarm_rows(spark, data_dir)).select("driver", "total_alarms")


def alarm_type_frequency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms per exact alarm type over the fleet, most frequent first."""
    return alarm_type_frequency(clean_alarm_rows(spark, data_dir))


def driver_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean parsed speed per driver; null when no speed cell is a number."""
    return driver_features(clean_alarm_rows(spark, data_dir)).select("driver", "avg_speed")


def driver_speed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample spread, maximum and minimum speed per driver, undefined values as 0 (model inputs)."""
    return driver_features(clean_alarm_rows(spark, data_dir)).select("driver", *SPEED_STAT_COLUMNS)


def driver_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct routes per driver as one code-point-sorted, comma-separated text."""
    return driver_features(clean_alarm_rows(spark, data_dir)).select("driver", "routes")


def driver_type_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form counts per (driver, alarm type), the input of the per-type distributions."""
    return driver_type_counts(clean_alarm_rows(spark, data_dir))


def alarm_type_pivot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One zero-filled ``alarm_<type>`` count column per observed type, per driver."""
    return alarm_type_pivot(clean_alarm_rows(spark, data_dir))


def driver_severity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of fixed per-type severity weights over each driver's alarms."""
    return driver_features(clean_alarm_rows(spark, data_dir)).select("driver", "severity_score")


def hourly_alarm_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 zero-filled hour-of-day alarm counts per driver from the device report time."""
    return driver_features(clean_alarm_rows(spark, data_dir)).select("driver", *HOUR_COLUMNS)


def accident_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """``has_accident`` per clean driver: 1 when the register names the driver, whatever the date."""
    drivers = clean_alarm_rows(spark, data_dir).select("driver").distinct()
    return flag_accidents(drivers, clean_accident_rows(spark, data_dir))


def driver_route_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``num_routes``: pieces of the driver's routes text, the route feature of the accident model."""
    return driver_route_counts(driver_features(clean_alarm_rows(spark, data_dir)))


def driver_summary_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per matching accident record, as a plain left join of the register gives."""
    counts = driver_features(clean_alarm_rows(spark, data_dir)).select("driver", "total_alarms")
    return flag_accidents(counts, clean_accident_rows(spark, data_dir), fan_out=True)


def fatigue_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatigue model inputs and label per driver."""
    return fatigue_features(driver_features(clean_alarm_rows(spark, data_dir)))


def speeding_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeding model inputs and label per driver."""
    return speeding_features(driver_features(clean_alarm_rows(spark, data_dir)))


def distinct_alarm_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct alarm types, for the type filter and per-type panels."""
    return (
        clean_alarm_rows(spark, data_dir)
        .select("alarm_type")
        .filter(F.col("alarm_type").isNotNull())
        .distinct()
        .orderBy("alarm_type")
    )


def approx_distinct_drivers_per_line(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct drivers per trimmed route."""
    from fleetrisk.functions.keys import strip_whitespace

    alarms = clean_alarm_rows(spark, data_dir).filter(F.col("operation_line").isNotNull())
    return (
        alarms.select(strip_whitespace("operation_line").alias("route"), "driver")
        .groupBy("route")
        .agg(F.approx_count_distinct("driver", rsd).cast("double").alias("drivers_estimate"))
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile speed per driver (mergeable sketches)."""
    from fleetrisk.functions.parse import to_number

    alarms = clean_alarm_rows(spark, data_dir).select("driver", to_number("speed_kmh").alias("speed"))
    q = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    return alarms.groupBy("driver").agg(F.count("speed").alias("n"), q.alias("_q")).select(
        "driver", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def vehicle_alarm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms, distinct drivers, speeding and fatigue alarms per bus registration.

    Separates vehicle-side causes (a faulty camera, a bus on a hard route)
    from driver behaviour. Registrations are trimmed; null ones are left out.
    """
    from fleetrisk.functions.flags import FATIGUE_PATTERN, SPEEDING_PATTERN, keyword_flag
    from fleetrisk.functions.keys import strip_whitespace

    alarms = clean_alarm_rows(spark, data_dir).filter(F.col("vehicle_no").isNotNull())
    return (
        alarms.select(strip_whitespace("vehicle_no").alias("vehicle_no"), "driver", "alarm_type")
        .groupBy("vehicle_no")
        .agg(
            F.count(F.lit(1)).alias("alarms"),
            F.countDistinct("driver").alias("drivers"),
            F.count_if(keyword_flag("alarm_type", SPEEDING_PATTERN)).alias("speeding_alarms"),
            F.count_if(keyword_flag("alarm_type", FATIGUE_PATTERN)).alias("fatigue_alarms"),
        )
    )


def repeat_offender_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver, the longest run of consecutive days with a fatigue or speeding alarm.

    A driver who trips these alarms day after day is a coaching priority even
    when the total count is moderate. Days are calendar dates of the alarm
    start time; alarms without a readable start time are left out, and
    drivers with no such alarm do not appear.
    """
    from fleetrisk.functions.flags import FATIGUE_PATTERN, SPEEDING_PATTERN, keyword_flag
    from fleetrisk.functions.parse import DAY_FIRST_MINUTES, ISO_SECONDS, parse_time
    from fleetrisk.operators.features import longest_day_runs

    alarms = clean_alarm_rows(spark, data_dir)
    flagged = keyword_flag("alarm_type", SPEEDING_PATTERN) | keyword_flag("alarm_type", FATIGUE_PATTERN)
    days = alarms.filter(flagged).select(
        "driver", F.to_date(parse_time("alarm_start_time", [ISO_SECONDS, DAY_FIRST_MINUTES])).alias("day")
    )
    return longest_day_runs(days)


def route_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms and distinct drivers per trimmed route and hour of the alarm start time.

    Shows where and when along the network alarms concentrate; alarms without
    a route or a readable start time are left out.
    """
    from fleetrisk.functions.keys import strip_whitespace
    from fleetrisk.functions.parse import DAY_FIRST_MINUTES, ISO_SECONDS, event_hour

    alarms = clean_alarm_rows(spark, data_dir).select(
        strip_whitespace("operation_line").alias("route"),
        event_hour("alarm_start_time", [ISO_SECONDS, DAY_FIRST_MINUTES]).alias("hour"),
        "driver",
    )
    return (
        alarms.filter(F.col("route").isNotNull() & F.col("hour").isNotNull())
        .groupBy("route", "hour")
        .agg(F.count(F.lit(1)).alias("alarms"), F.countDistinct("driver").alias("drivers"))
    )


# ---------------------------------------------------------------- summary and analysis


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min and max of the summary features and of each type count (absent type as 0).

    Type ranges come from the long-form (driver, type) counts: a type's
    minimum is 0 when some clean driver lacks it. No type list is collected
    and no wide pivot is built, so the job scales with the number of types.
    """
    alarms = clean_alarm_rows(spark, data_dir)
    summary = materialize(driver_features(alarms).select("driver", "total_alarms", "severity_score", "speed_mean", "speed_std"))
    base = column_ranges(summary, {c: c for c in ["total_alarms", "severity_score", "speed_mean", "speed_std"]})
    drivers = summary.agg(F.count(F.lit(1)).alias("_drivers")).withColumn("_k", F.lit(0))
    per_type = (
        driver_type_counts(alarms)
        .groupBy("alarm_type")
        .agg(F.count(F.lit(1)).alias("_with"), F.min("count").alias("_mn"), F.max("count").alias("_mx"))
        .withColumn("_k", F.lit(0))
        .join(F.broadcast(drivers), "_k")
    )
    types = per_type.select(
        F.concat(F.lit(TYPE_FEATURE_PREFIX), "alarm_type").alias("feature"),
        F.when(F.col("_with") < F.col("_drivers"), F.lit(0)).otherwise(F.col("_mn")).cast("double").alias("min"),
        F.col("_mx").cast("double").alias("max"),
    )
    return base.unionByName(types)


def stratified_split_query(spark: SparkSession, data_dir: str, test: float = 0.3, seed: int = 42) -> DataFrame:
    """Exact, repeatable 70/30 stratified hold-out of drivers by accident flag."""
    flags = accident_flags(spark, data_dir).withColumnRenamed("has_accident", "label")
    return stratified_split(flags, "label", "driver", test, seed)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-driver weights that balance the accident classes."""
    flags = accident_flags(spark, data_dir).withColumnRenamed("has_accident", "label")
    return balanced_weights(flags, "label")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers, drivers with an accident, clean alarm rows and accident records, in one row."""
    summary = summary_rows(spark, data_dir).agg(
        F.count(F.lit(1)).alias("drivers"),
        F.coalesce(F.sum("has_accident"), F.lit(0)).cast("long").alias("drivers_with_accident"),
        F.sum("total_alarms").alias("clean_alarms"),
    )
    records = read_input(spark, data_dir, "accident_register").agg(
        F.count(F.lit(1)).alias("accident_records")
    )
    one = F.lit(0)
    return (
        summary.withColumn("_k", one)
        .join(F.broadcast(records.withColumn("_k", one)), "_k")
        .select(
            "drivers",
            "drivers_with_accident",
            F.coalesce(F.col("clean_alarms"), F.lit(0)).cast("long").alias("clean_alarms"),
            "accident_records",
        )
    )


def top_alarm_drivers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` drivers with the most alarms, ranked."""
    counts = driver_features(clean_alarm_rows(spark, data_dir)).select("driver", "total_alarms")
    return top_n(counts, "total_alarms", n, ["driver", "total_alarms"])


# ---------------------------------------------------------------- dashboard


def _type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (driver, type) counts, computed once for the several passes of a distribution."""
    return materialize(driver_type_counts(clean_alarm_rows(spark, data_dir)))


# ---------------------------------------------------------------- model evaluations log


def model_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of past hold-out evaluations."""
    return read_input(spark, data_dir, "model_evaluations")


def auc_by_task_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean logged AUC and number of results per task and algorithm."""
    return auc_by_task(model_evaluations(spark, data_dir))


def flag_best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and winning models per evaluation run and task; repeated rows collapse."""
    logged = model_evaluations(spark, data_dir).dropDuplicates(["run_id", "task", "model"])
    return flag_best(logged, group=["run_id", "task"]).select(
        "run_id", "task", "model", "auc", "is_best", "is_winner"
    )


# ---------------------------------------------------------------- models


BASELINE_COLUMNS = ["driver", "total_alarms", "has_accident", "risk_score", "risk_category"]


def _features(spark: SparkSession, data_dir: str, folder: str, columns: Sequence[str] = ("*",)) -> str:
    """Write every driver feature, or those in ``columns``, in one pass over the alarms; returns the table's path.

    Rows are in order, since forests draw their samples by position.
    """
    features = driver_features(clean_alarm_rows(spark, data_dir)).select(*columns)
    return write_table(features.sortWithinPartitions("driver"), os.path.join(folder, "driver_features"))


def _summary(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Write the driver summary from the features in ``folder``; returns the table's path."""
    features = read_table(spark, os.path.join(folder, "driver_features"))
    return write_table(summary_of(features, clean_accident_rows(spark, data_dir)), os.path.join(folder, "driver_summary"))


def train_risk_models(spark: SparkSession, data_dir: str, root: str | None = None) -> dict[str, str]:
    """Run the training job from the input tables; returns the paths of all tables it wrote."""
    folder = run_folder(spark, "training", root)
    features = _features(spark, data_dir, folder)
    summary = _summary(spark, data_dir, folder)
    paths = training.run_training(spark, summary, features, folder).paths
    paths |= {"driver_features": features, "driver_summary": summary}
    publish(spark.createDataFrame(list(paths.items()), "name string, path string"), _risk_tables(data_dir), root)
    return paths


def _risk_tables(data_dir: str) -> str:
    """Name of the published list of risk tables trained from the tables in ``data_dir``."""
    return f"risk_tables_{hashlib.sha256(data_dir.encode()).hexdigest()[:12]}"


def latest_risk_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> dict[str, str]:
    """Paths of the risk tables of the last training job on ``data_dir``; trains if there was none."""
    found = published(spark, _risk_tables(data_dir), root)
    if found is None:
        return train_risk_models(spark, data_dir, root)
    return {r.name: r.path for r in found.collect()}  # one row a table


def _publish_task(spark: SparkSession, result: training.TaskResult, table: str, columns: list[str], root: str | None) -> DataFrame:
    """Publish a task's risk table and put its rows into the published comparison, in place of its earlier ones."""
    scored = publish(result.scored, f"{table}_scored", root)
    publish(scored.select(*columns), table, root)
    rows, before = result.comparison.results, published(spark, "model_comparison", root)
    if before is not None:
        rows = before.join(rows.select("task").distinct(), "task", "left_anti").unionByName(rows)
    publish(rows.coalesce(1), "model_comparison", root)
    return scored


def accident_risk_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Accident task: best of four, refitted, banded ``risk_score`` per driver.

    Like the other two tasks it publishes its risk table, and its four rows in
    the comparison of all tasks.
    """
    folder = run_folder(spark, "accident_risk", root)
    _features(spark, data_dir, folder)
    result = training.accident_model(read_table(spark, _summary(spark, data_dir, folder)))
    return _publish_task(spark, result, "accident_risk", result.scored.columns, root)


def fatigue_risk_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fatigue task: best of four, refitted, ``fatigue_probability`` per driver."""
    folder = run_folder(spark, "fatigue_risk", root)
    result = training.fatigue_model(read_table(spark, _features(spark, data_dir, folder, FATIGUE_INPUTS)))
    return _publish_task(spark, result, "fatigue_risk", ["driver", "fatigue_probability"], root)


def speeding_risk_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Speeding task: best of four, refitted, ``speeding_probability`` per driver."""
    folder = run_folder(spark, "speeding_risk", root)
    result = training.speeding_model(read_table(spark, _features(spark, data_dir, folder, SPEEDING_INPUTS)))
    return _publish_task(spark, result, "speeding_risk", ["driver", "speeding_probability"], root)


def model_comparison(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The 12-row comparison of four algorithms on three tasks, read from the written CSV."""
    return read_comparison(spark, train_risk_models(spark, data_dir, root)["model_comparison"])


def risk_model_training(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The training job; returns the combined risk table."""
    return read_table(spark, train_risk_models(spark, data_dir, root)["combined_risk"])
