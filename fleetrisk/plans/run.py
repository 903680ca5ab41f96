"""The whole run: analysis, then training, then the report, stopping at the first failure."""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.plans import analysis, report, training
from fleetrisk.plans.workspace import run_folder
from fleetrisk.sources.tables import read_comparison, read_existing, read_input, read_table, write_table

STAGES = ("analysis", "training", "report")


def fleet_risk_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log: Callable[[str], None] = print,
) -> DataFrame:
    """Run the three stages in order; one status row per stage that started.

    A failing stage is reported with its error and the later stages do not
    run. Each stage reads what the previous one wrote.
    """
    folder = out_dir or run_folder(spark, "fleet_risk_run")
    status: list[tuple[str, str, float, str]] = []
    state: dict = {}

    def do_analysis():
        res = analysis.run_analysis(
            spark,
            read_input(spark, data_dir, "alarm_log"),
            read_input(spark, data_dir, "accident_register"),
            os.path.join(folder, "analysis"),
            log=log,
        )
        state["analysis"] = res
        return f"{res.counts.get('drivers', 0)} drivers"

    def do_training():
        paths = state["analysis"].paths
        res = training.run_training(
            spark, paths["driver_summary"], paths["driver_features"], os.path.join(folder, "training")
        )
        state["training"] = res
        return "4 algorithms x 3 tasks"

    def do_report():
        a, t = state["analysis"].paths, state["training"].paths
        inputs = report.ReportInputs(
            summary=read_table(spark, a["driver_summary"]),
            alarms=read_table(spark, a["clean_alarms"]).drop("reason"),
            # A missing score table leaves its boards empty instead of failing.
            accident_risk=read_existing(spark, t["accident_risk"]),
            combined_risk=read_existing(spark, t["combined_risk"]),
            comparison=read_comparison(spark, t["model_comparison"]),
        )
        out = os.path.join(folder, "report")
        write_table(report.panels_as_rows(report.driver_report(inputs)), out, partition_by=["panel"])
        return out

    for name, fn in (("analysis", do_analysis), ("training", do_training), ("report", do_report)):
        t0 = time.time()
        try:
            detail = fn()
            status.append((name, "ok", round(time.time() - t0, 3), str(detail)))
        except Exception as exc:
            status.append((name, "failed", round(time.time() - t0, 3), f"{type(exc).__name__}: {exc}"))
            log(f"stage {name} failed; stopping: {exc}")
            break
    return spark.createDataFrame(status, "stage string, status string, seconds double, detail string")
