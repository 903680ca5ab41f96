"""Reference SQL (DuckDB dialect) of the final tables of the streaming and upsert jobs.

A stream's final table does not depend on batch boundaries, so it equals a
batch query over both exports; the tests compare the two.
"""

from __future__ import annotations

from fleetrisk.plans.reference_sql import (
    ACCIDENT_KEYS,
    DAY_FIRST,
    ISO,
    SHARED_COLUMNS,
    _features,
    _norm,
    _usable,
)

VERSIONS = f"""versions AS (
  SELECT alarm_id, received_at, {_norm('driver')} AS driver, vehicle_no, operation_line, alarm_type,
         alarm_start_time, alarm_duration, speed_kmh
  FROM (SELECT {SHARED_COLUMNS} FROM alarm_log UNION ALL SELECT {SHARED_COLUMNS} FROM alarm_late_export)
  WHERE {_usable('driver')}
)"""

TIE_COLUMNS = ["driver", "vehicle_no", "operation_line", "alarm_type", "alarm_start_time", "alarm_duration", "speed_kmh"]
EARLIEST_ORDER = ", ".join(["received_at"] + [f"{c} ASC NULLS FIRST" for c in TIE_COLUMNS])
LATEST_ORDER = ", ".join(["received_at DESC"] + [f"{c} DESC NULLS LAST" for c in TIE_COLUMNS])

FIRST = f"""{VERSIONS},
first AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY alarm_id ORDER BY {EARLIEST_ORDER}) = 1)"""

LATEST = f"""{VERSIONS},
latest AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY alarm_id ORDER BY {LATEST_ORDER}) = 1)"""

STREAMING_SQL = {
}
