"""Input tables are checked against the stored file; dashboard queries take filters."""

from __future__ import annotations

import pytest

from fleetrisk.plans import queries
from fleetrisk.sources.tables import ALARM_LOG_SCHEMA, read_input


def made_up_alarms(spark, folder, **renamed):
    """One made-up alarm, stored under other column names where given."""
    row = spark.createDataFrame([(1, "f", " 7.0", "v", "speeding", "50", "1", None, None, "7", None, None)], ALARM_LOG_SCHEMA)
    row.withColumnsRenamed(renamed).write.parquet(f"{folder}/alarm_log.parquet")
    return str(folder)


def test_missing_driver_column_fails(spark, tmp_path):
    with pytest.raises(ValueError, match="alarm_log has no column driver"):
        queries.clean_alarm_table(spark, made_up_alarms(spark, tmp_path, driver="person"))


def test_column_names_are_normalised(spark, tmp_path):
    folder = made_up_alarms(spark, tmp_path, driver=" Driver ")
    assert [r.driver for r in queries.clean_alarm_table(spark, folder).collect()] == ["7"]


def test_repeated_column_names_fail(spark, tmp_path):
    with pytest.raises(ValueError, match="duplicate"):
        read_input(spark, made_up_alarms(spark, tmp_path, vehicle_no=" driver"), "alarm_log")
