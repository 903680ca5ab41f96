"""Physical-plan checks: one alarm shuffle for the summary, no Python in the data path, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from fleetrisk.plans import queries as q

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|MapInArrow")


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_summary_shuffles_the_alarms_once(spark, sf001):
    plan = formatted(q.summary_rows(spark, sf001))
    scans = set(re.findall(r"\((\d+)\) Scan parquet[^\n]*\n[^\n]*\n[^\n]*\nLocation: [^\n]*alarm_log.parquet", plan))
    assert len(scans) == 1
    shuffles = set(re.findall(r"Arguments: hashpartitioning\(driver#\d+", plan))
    # One shuffle of the pre-aggregated alarms and one of the distinct accident keys.
    assert len(shuffles) == 2


@pytest.mark.parametrize(
    "name",
    ["summary_rows", "feature_ranges", "driver_summary_fanout",
     "approx_speed_quantiles", "flag_best_models"],
)
def test_no_python_in_the_data_path(spark, sf001, name):
    assert not PYTHON_NODES.search(formatted(getattr(q, name)(spark, sf001)))


def test_single_feature_queries_read_only_their_columns(spark, sf001):
    plan = formatted(q.driver_alarm_counts(spark, sf001))
    assert "ReadSchema: struct<driver:string>" in plan
    plan = formatted(q.driver_avg_speed(spark, sf001))
    assert "ReadSchema: struct<driver:string,speed_kmh:string>" in plan
    assert "remarks" not in formatted(q.summary_rows(spark, sf001))


def test_top_k_is_a_bounded_sort(spark, sf001):
    assert "TakeOrderedAndProject" in formatted(q.top_alarm_drivers(spark, sf001))
    assert "TakeOrderedAndProject" in formatted(q.raw_alarm_preview(spark, sf001))
