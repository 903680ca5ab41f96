"""Reference SQL (DuckDB dialect) stating what the deterministic queries return.

Each statement runs over the input tables registered as views under their
names (``alarm_log``, ``alarm_late_export``, ``accident_register``,
``model_evaluations``). The tests compare every Spark query of
``fleetrisk.plans.queries`` with its statement here.
"""

from __future__ import annotations

# Unicode white space as one regular-expression class (see functions.keys).
WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DAY_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+\\z', '', 'g')"


def _norm(x: str) -> str:
    return f"regexp_replace({_strip(x)}, '\\.0\\z', '')"


def _number(x: str) -> str:
    s = _strip(x)
    return (
        f"(CASE WHEN regexp_matches({s}, '{NUMBER}') AND isfinite(TRY_CAST({s} AS DOUBLE)) "
        f"THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def _iso_hour(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, '{ISO}') AND try_strptime({x}, '%Y-%m-%d %H:%M:%S') IS NOT NULL "
        f"THEN CAST(substr({x}, 12, 2) AS INTEGER) END)"
    )


def _start_time(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, '{ISO}') THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_matches({x}, '{DAY_FIRST}') THEN try_strptime({x}, '%d/%m/%Y %H:%M') END)"
    )


def _usable(x: str) -> str:
    n = _norm(x)
    return f"({x} IS NOT NULL AND {n} <> '' AND lower({n}) <> 'nan')"


ALARM_COLUMNS = (
    "alarm_id, export_file, driver, vehicle_no, alarm_type, speed_kmh, alarm_duration, "
    "alarm_start_time, event_time, operation_line, remarks, received_at"
)
SHARED_COLUMNS = (
    "alarm_id, received_at, driver, vehicle_no, operation_line, alarm_type, alarm_start_time, "
    "alarm_duration, speed_kmh"
)

CLEAN_ALARMS = f"""clean AS (
  SELECT alarm_id, export_file, {_norm('driver')} AS driver, vehicle_no, alarm_type, speed_kmh,
         alarm_duration, alarm_start_time, event_time, operation_line, remarks, received_at
  FROM alarm_log WHERE {_usable('driver')}
)"""

ACCIDENT_KEYS = f"""acc AS (
  SELECT DISTINCT {_norm('employee_no')} AS driver FROM accident_register
  WHERE {_usable('employee_no')}
)"""

SEVERITY = """CASE alarm_type
    WHEN 'harsh acceleration' THEN 1.0 WHEN 'harsh braking' THEN 1.2 WHEN 'speeding' THEN 1.5
    WHEN 'swaying' THEN 0.8 WHEN 'sharp cornering' THEN 1.1 WHEN 'fatigue alert' THEN 2.0
    WHEN 'yawn' THEN 1.5 WHEN 'headway monitoring alert' THEN 1.3
    WHEN 'forward collision warning' THEN 2.5 WHEN 'pedestrian collision alert' THEN 3.0
    ELSE 1.0 END"""

HOUR_SUMS = ",\n         ".join(
    f"count(*) FILTER (WHERE ev_hour = {h}) AS alarms_hour_{h}" for h in range(24)
)
HOUR_LIST = ", ".join(f"alarms_hour_{h}" for h in range(24))


def _features(source: str = "clean") -> str:
    return f"""parsed AS (
  SELECT driver, alarm_type, operation_line, {_number('speed_kmh')} AS speed,
         {_number('alarm_duration')} AS duration,
         {_iso_hour('event_time')} AS ev_hour,
         hour({_start_time('alarm_start_time')}) AS start_hour
  FROM {source}
),
feats AS (
  SELECT driver,
         count(*) AS total_alarms,
         avg(speed) AS avg_speed,
         coalesce(array_to_string(list_sort(list(DISTINCT operation_line)
                  FILTER (WHERE operation_line IS NOT NULL)), ', '), '') AS routes,
         CAST(coalesce(sum(CASE WHEN alarm_type IS NULL THEN NULL
                  ELSE CAST({SEVERITY} AS DECIMAL(6,2)) END), 0) AS DOUBLE) AS severity_score,
         {HOUR_SUMS},
         coalesce(avg(speed), 0) AS speed_mean,
         coalesce(stddev_samp(speed), 0) AS speed_std,
         coalesce(max(speed), 0) AS speed_max,
         coalesce(min(speed), 0) AS speed_min,
         coalesce(avg(duration), 0) AS mean_duration,
         count(*) FILTER (WHERE regexp_matches(lower(alarm_type), 'fatigue|yawn')) AS fatigue_count,
         avg(CASE WHEN start_hour BETWEEN 22 AND 23 OR start_hour BETWEEN 0 AND 5 THEN 1 ELSE 0 END)
           AS night_share,
         count(*) FILTER (WHERE regexp_matches(lower(alarm_type), 'speed')) AS speeding_count
  FROM parsed GROUP BY driver
)"""


SUMMARY = f"""WITH {CLEAN_ALARMS}, {ACCIDENT_KEYS}, {_features()},
summary AS (
  SELECT f.driver, total_alarms, CAST(CASE WHEN a.driver IS NULL THEN 0 ELSE 1 END AS INTEGER) AS has_accident,
         avg_speed, routes, severity_score, {HOUR_LIST}, speed_mean, speed_std, speed_max, speed_min
  FROM feats f LEFT JOIN acc a ON f.driver = a.driver
)"""

FILTERED = f"""{SUMMARY},
filtered AS (SELECT driver, total_alarms, has_accident, avg_speed, routes FROM summary)"""


def _box(values: str, by: str) -> str:
    """Box statistics of ``values(g, v)``; ``by`` is the group column."""
    return f"""quart AS (
  SELECT {by}, count(*) AS n,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM {values} GROUP BY {by}
),
reach AS (
  SELECT x.{by},
         min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS wl,
         max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS wh
  FROM {values} x JOIN quart q ON x.{by} = q.{by} GROUP BY x.{by}
),
box AS (
  SELECT q.{by}, n, q1, median, q3, least(wl, q1) AS whisker_low, greatest(wh, q3) AS whisker_high
  FROM quart q JOIN reach r ON q.{by} = r.{by}
)"""


def _histogram(values: str, by: str, bins: int = 30) -> str:
    return f"""bounds AS (
  SELECT {by}, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM {values} GROUP BY {by}
),
binned AS (
  SELECT x.{by}, least(CAST(floor({bins} * (v - lo) / (hi - lo)) AS INTEGER), {bins - 1}) AS bin
  FROM {values} x JOIN bounds b ON x.{by} = b.{by}
),
grid AS (SELECT {by}, lo, hi, unnest(range(0, {bins})) AS bin FROM bounds),
hist AS (
  SELECT g.{by}, CAST(g.bin AS INTEGER) AS bin,
         lo + g.bin * (hi - lo) / {bins} AS lower, lo + (g.bin + 1) * (hi - lo) / {bins} AS upper,
         (SELECT count(*) FROM binned b WHERE b.{by} = g.{by} AND b.bin = g.bin) AS count
  FROM grid g
)"""


def _kde(values: str, by: str, points: int, cut: float) -> str:
    return f"""kstats AS (
  SELECT {by}, count(*) AS n, stddev_samp(v) AS s, min(v) AS mn, max(v) AS mx
  FROM {values} GROUP BY {by} HAVING count(*) >= 2 AND stddev_samp(v) > 0
),
kgrid AS (
  SELECT {by}, n, s * pow(n, -0.2) AS h, j,
         (mn - {cut} * s * pow(n, -0.2)) + j * ((mx + {cut} * s * pow(n, -0.2)) - (mn - {cut} * s * pow(n, -0.2))) / {points - 1} AS x
  FROM kstats, range(0, {points}) t(j)
),
density AS (
  SELECT g.{by}, CAST(g.j AS INTEGER) AS point, g.x,
         sum(exp(-0.5 * ((g.x - v) / g.h) * ((g.x - v) / g.h)) / (g.h * sqrt(2 * pi()))) / g.n AS density
  FROM kgrid g JOIN {values} x ON x.{by} = g.{by}
  GROUP BY g.{by}, g.j, g.x, g.n, g.h
)"""


TYPE_COUNTS = f"""WITH {CLEAN_ALARMS},
tc AS (SELECT driver, alarm_type, count(*) AS count FROM clean WHERE alarm_type IS NOT NULL
       GROUP BY driver, alarm_type),
vals AS (SELECT alarm_type AS g, CAST(count AS DOUBLE) AS v FROM tc)"""

TOTALS = f"""{FILTERED},
vals AS (SELECT 0 AS g, CAST(total_alarms AS DOUBLE) AS v FROM filtered)"""

REFERENCE_SQL = {
    "vehicle_alarm_counts": f"""WITH {CLEAN_ALARMS}
SELECT {_strip('vehicle_no')} AS vehicle_no, count(*) AS alarms, count(DISTINCT driver) AS drivers,
       count(*) FILTER (WHERE regexp_matches(lower(alarm_type), 'speed')) AS speeding_alarms,
       count(*) FILTER (WHERE regexp_matches(lower(alarm_type), 'fatigue|yawn')) AS fatigue_alarms
FROM clean WHERE vehicle_no IS NOT NULL GROUP BY 1""",
    "repeat_offender_streaks": f"""WITH {CLEAN_ALARMS},
d AS (SELECT DISTINCT driver, CAST({_start_time('alarm_start_time')} AS DATE) AS day FROM clean
      WHERE regexp_matches(lower(alarm_type), 'speed') OR regexp_matches(lower(alarm_type), 'fatigue|yawn')),
r AS (SELECT driver, day, day - CAST(row_number() OVER (PARTITION BY driver ORDER BY day) AS INTEGER) AS island
      FROM d WHERE day IS NOT NULL),
runs AS (SELECT driver, CAST(count(*) AS INTEGER) AS len, min(day) AS s, max(day) AS e FROM r GROUP BY driver, island)
SELECT driver, CAST(arg_min(len, (-len, s)) AS INTEGER) AS longest_run_days, arg_min(s, (-len, s)) AS run_start,
       arg_min(e, (-len, s)) AS run_end, CAST(sum(len) AS INTEGER) AS active_days
FROM runs GROUP BY driver""",
    "route_hour_profile": f"""WITH {CLEAN_ALARMS},
x AS (SELECT {_strip('operation_line')} AS route, hour({_start_time('alarm_start_time')}) AS hour, driver FROM clean)
SELECT route, CAST(hour AS INTEGER) AS hour, count(*) AS alarms, count(DISTINCT driver) AS drivers
FROM x WHERE route IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2""",
    "driver_alarm_counts": f"WITH {CLEAN_ALARMS} SELECT driver, count(*) AS total_alarms FROM clean GROUP BY driver",
    "alarm_type_frequency": f"""WITH {CLEAN_ALARMS}
SELECT alarm_type, count(*) AS count FROM clean WHERE alarm_type IS NOT NULL
GROUP BY alarm_type ORDER BY count DESC, alarm_type""",
    "driver_avg_speed": f"WITH {CLEAN_ALARMS}, {_features()} SELECT driver, avg_speed FROM feats",
    "driver_speed_stats": f"""WITH {CLEAN_ALARMS}, {_features()}
SELECT driver, speed_mean, speed_std, speed_max, speed_min FROM feats""",
    "driver_routes": f"WITH {CLEAN_ALARMS}, {_features()} SELECT driver, routes FROM feats",
    "driver_type_counts": f"""WITH {CLEAN_ALARMS}
SELECT driver, alarm_type, count(*) AS count FROM clean WHERE alarm_type IS NOT NULL GROUP BY driver, alarm_type""",
    "driver_severity_score": f"WITH {CLEAN_ALARMS}, {_features()} SELECT driver, severity_score FROM feats",
    "hourly_alarm_profile": f"WITH {CLEAN_ALARMS}, {_features()} SELECT driver, {HOUR_LIST} FROM feats",
    "accident_flags": f"""WITH {CLEAN_ALARMS}, {ACCIDENT_KEYS}
SELECT d.driver, CAST(CASE WHEN a.driver IS NULL THEN 0 ELSE 1 END AS INTEGER) AS has_accident
FROM (SELECT DISTINCT driver FROM clean) d LEFT JOIN acc a ON d.driver = a.driver""",
    "driver_route_counts": f"""WITH {CLEAN_ALARMS}, {_features()}
SELECT driver, CAST(len(string_split(routes, ',')) AS INTEGER) AS num_routes FROM feats""",
    "alarm_export_merge": f"""SELECT {ALARM_COLUMNS}, NULL::VARCHAR AS resend_reason FROM alarm_log
UNION ALL
SELECT alarm_id, NULL AS export_file, driver, vehicle_no, alarm_type, speed_kmh, alarm_duration,
       alarm_start_time, NULL AS event_time, operation_line, NULL AS remarks, received_at, resend_reason
FROM alarm_late_export""",
    "accident_register_load": "SELECT * FROM accident_register",
    "clean_alarm_table": f"WITH {CLEAN_ALARMS} SELECT * FROM clean",
    "clean_accident_table": f"""SELECT case_no, {_norm('employee_no')} AS driver, accident_date, vehicle_no,
       operation_line, accident_type, severity, at_fault, description, reported_at FROM accident_register""",
    "driver_summary_fanout": f"""WITH {CLEAN_ALARMS},
keys AS (SELECT {_norm('employee_no')} AS driver FROM accident_register WHERE employee_no IS NOT NULL),
counts AS (SELECT driver, count(*) AS total_alarms FROM clean GROUP BY driver)
SELECT c.driver, c.total_alarms, CAST(CASE WHEN k.driver IS NULL THEN 0 ELSE 1 END AS INTEGER) AS has_accident
FROM counts c LEFT JOIN keys k ON c.driver = k.driver""",
    "fatigue_features": f"""WITH {CLEAN_ALARMS}, {_features()}
SELECT driver, speed_mean AS mean_speed, mean_duration, fatigue_count, night_share,
       CAST(fatigue_count > 5 AS INTEGER) AS fatigue_risk FROM feats""",
    "speeding_features": f"""WITH {CLEAN_ALARMS}, {_features()}
SELECT driver, speed_mean AS avg_speed, speed_std, speed_max AS max_speed, speeding_count,
       CAST(speeding_count > 3 AS INTEGER) AS speeding_risk FROM feats""",
    "distinct_alarm_types": f"""WITH {CLEAN_ALARMS}
SELECT DISTINCT alarm_type FROM clean WHERE alarm_type IS NOT NULL ORDER BY alarm_type""",
    "feature_ranges": f"""{SUMMARY},
tc AS (SELECT driver, alarm_type, count(*) AS c FROM clean WHERE alarm_type IS NOT NULL GROUP BY ALL),
nd AS (SELECT count(*) AS drivers FROM summary)
SELECT 'total_alarms' AS feature, CAST(min(total_alarms) AS DOUBLE) AS min, CAST(max(total_alarms) AS DOUBLE) AS max FROM summary
UNION ALL SELECT 'severity_score', min(severity_score), max(severity_score) FROM summary
UNION ALL SELECT 'speed_mean', min(speed_mean), max(speed_mean) FROM summary
UNION ALL SELECT 'speed_std', min(speed_std), max(speed_std) FROM summary
UNION ALL SELECT 'alarm_type:' || alarm_type,
  CAST(CASE WHEN count(*) < (SELECT drivers FROM nd) THEN 0 ELSE min(c) END AS DOUBLE), CAST(max(c) AS DOUBLE)
FROM tc GROUP BY alarm_type""",
    "run_summary": f"""{SUMMARY}
SELECT (SELECT count(*) FROM summary) AS drivers,
       (SELECT coalesce(sum(has_accident), 0) FROM summary) AS drivers_with_accident,
       (SELECT count(*) FROM clean) AS clean_alarms,
       (SELECT count(*) FROM accident_register) AS accident_records""",
    "table_shapes": """SELECT 'alarm_log' AS table_name, count(*) AS row_count, 12 AS column_count FROM alarm_log
UNION ALL SELECT 'alarm_late_export', count(*), 10 FROM alarm_late_export
UNION ALL SELECT 'accident_register', count(*), 10 FROM accident_register
UNION ALL SELECT 'model_evaluations', count(*), 5 FROM model_evaluations""",
    "raw_alarm_preview": "SELECT * FROM alarm_log ORDER BY alarm_id, export_file LIMIT 1000",
    "top_alarm_drivers": f"""WITH {CLEAN_ALARMS},
counts AS (SELECT driver, count(*) AS total_alarms FROM clean GROUP BY driver)
SELECT CAST(row_number() OVER (ORDER BY total_alarms DESC, driver) AS INTEGER) AS rank, driver, total_alarms
FROM counts ORDER BY total_alarms DESC, driver LIMIT 10""",
    "auc_by_task": """SELECT task, model, avg(auc) AS mean_auc, count(auc) AS runs
FROM model_evaluations GROUP BY task, model""",
    "flag_best_models": """WITH logged AS (
  SELECT run_id, task, model, round_even(any_value(auc), 3) AS auc FROM model_evaluations GROUP BY ALL
),
flagged AS (
  SELECT *, coalesce(auc = max(auc) OVER (PARTITION BY run_id, task), false) AS is_best,
         CASE model WHEN 'logistic_regression' THEN 0 WHEN 'random_forest' THEN 1
              WHEN 'gradient_boosting' THEN 2 WHEN 'neural_network' THEN 3 ELSE 4 END AS pri
  FROM logged
)
SELECT run_id, task, model, auc, is_best,
       is_best AND row_number() OVER (PARTITION BY run_id, task ORDER BY is_best DESC, pri, model) = 1 AS is_winner
FROM flagged""",
    "balanced_class_weights": f"""WITH {CLEAN_ALARMS}, {ACCIDENT_KEYS},
flags AS (SELECT d.driver, CAST(CASE WHEN a.driver IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label
          FROM (SELECT DISTINCT driver FROM clean) d LEFT JOIN acc a ON d.driver = a.driver),
counts AS (SELECT label, count(*) AS nc FROM flags GROUP BY label)
SELECT driver, f.label,
       (SELECT count(*) FROM flags) / ((SELECT count(*) FROM counts) * nc) AS weight
FROM flags f JOIN counts c ON f.label = c.label""",
}
