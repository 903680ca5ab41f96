"""Every deterministic query against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from fleetrisk.plans import queries as q
from fleetrisk.plans.reference_sql import REFERENCE_SQL
from tests.frames import assert_same, duck

QUERY_FUNCTIONS = {
    "driver_alarm_counts": q.driver_alarm_counts,
    "alarm_type_frequency": q.alarm_type_frequency_query,
    "driver_avg_speed": q.driver_avg_speed,
    "driver_speed_stats": q.driver_speed_stats,
    "driver_routes": q.driver_routes,
    "driver_type_counts": q.driver_type_counts_query,
    "driver_severity_score": q.driver_severity_score,
    "hourly_alarm_profile": q.hourly_alarm_profile,
    "accident_flags": q.accident_flags,
    "driver_route_counts": q.driver_route_counts_query,
    "alarm_export_merge": q.alarm_export_merge,
    "accident_register_load": q.accident_register_load,
    "clean_alarm_table": q.clean_alarm_table,
    "clean_accident_table": q.clean_accident_table,
    "driver_summary_fanout": q.driver_summary_fanout,
    "fatigue_features": q.fatigue_features_query,
    "speeding_features": q.speeding_features_query,
    "distinct_alarm_types": q.distinct_alarm_types,
    "feature_ranges": q.feature_ranges,
    "run_summary": q.run_summary,
    "table_shapes": q.table_shapes,
    "raw_alarm_preview": q.raw_alarm_preview,
    "top_alarm_drivers": q.top_alarm_drivers,
    "auc_by_task": q.auc_by_task_query,
    "flag_best_models": q.flag_best_models,
    "balanced_class_weights": q.balanced_class_weights,
    "vehicle_alarm_counts": q.vehicle_alarm_counts,
    "route_hour_profile": q.route_hour_profile,
    "repeat_offender_streaks": q.repeat_offender_streaks,
}

ORDERED = {"alarm_type_frequency", "distinct_alarm_types", "top_alarm_drivers"}


def test_every_reference_statement_has_a_query():
    assert set(REFERENCE_SQL) == set(QUERY_FUNCTIONS)


@pytest.mark.parametrize("name", sorted(QUERY_FUNCTIONS))
def test_query_matches_reference_sql(spark, tables, name):
    actual = QUERY_FUNCTIONS[name](spark, tables).toPandas()
    expected = duck(tables).execute(REFERENCE_SQL[name]).df()
    assert_same(actual, expected, ordered=name in ORDERED)
