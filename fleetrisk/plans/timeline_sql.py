"""Reference SQL (DuckDB dialect) of the queries that respect time; see :mod:`fleetrisk.plans.reference_sql`."""

from __future__ import annotations

from fleetrisk.plans.reference_sql import CLEAN_ALARMS, SEVERITY, _iso_hour, _norm, _number, _start_time, _strip, _usable


def _date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_matches({x}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END)"
    )


def _text(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR lower({_strip(x)}) = 'nan' THEN '' ELSE {_strip(x)} END)"


DATED = f"""every AS (
  SELECT driver, alarm_type, speed_kmh, alarm_start_time, operation_line FROM alarm_log
  UNION ALL SELECT driver, alarm_type, speed_kmh, alarm_start_time, operation_line FROM alarm_archive
),
dated AS (
  SELECT {_norm('driver')} AS driver, alarm_type, speed_kmh, operation_line, {_start_time('alarm_start_time')} AS started
  FROM every WHERE {_usable('driver')} AND {_start_time('alarm_start_time')} IS NOT NULL
)"""
CASES = f"""cases AS (
  SELECT case_no, any_value({_norm('employee_no')}) AS driver, any_value({_date('accident_date')}) AS accident_date,
         any_value(vehicle_no) AS vehicle_no, any_value(operation_line) AS operation_line
  FROM accident_register GROUP BY case_no
)"""
SPEEDING = "coalesce(contains(lower(alarm_type), 'speed'), false)"
FATIGUE = "coalesce(regexp_matches(lower(alarm_type), 'fatigue|yawn'), false)"
PANEL = f"""{DATED},
accidents AS (
  SELECT {_norm('employee_no')} AS driver, {_date('accident_date')} AS day FROM accident_register WHERE {_date('accident_date')} IS NOT NULL
),
panel AS (
  SELECT driver, CAST(date_trunc('month', started) AS DATE) AS month, count(*) AS total_alarms, avg({_number('speed_kmh')}) AS avg_speed,
         CAST(len(string_split(coalesce(array_to_string(list(DISTINCT operation_line) FILTER (WHERE operation_line IS NOT NULL), ', '), ''), ',')) AS INTEGER) AS num_routes
  FROM dated GROUP BY ALL
),
outcomes AS (
  SELECT p.*, CASE WHEN (SELECT max(day) FROM accidents) >= p.month + INTERVAL 1 MONTH THEN
           CAST(EXISTS (SELECT 1 FROM accidents a WHERE a.driver = p.driver AND a.day >= p.month + INTERVAL 1 MONTH AND a.day < p.month + INTERVAL 2 MONTH) AS INTEGER)
         END AS accident_next_month
  FROM panel p
)"""

#: When a cell of each alarm column is of use to the analysis.
USABLE = {
    "driver": _usable("driver"),
    "alarm_type": f"{_text('alarm_type')} <> ''",
    "speed_kmh": f"{_number('speed_kmh')} IS NOT NULL",
    "alarm_duration": f"{_number('alarm_duration')} IS NOT NULL",
    "alarm_start_time": f"{_start_time('alarm_start_time')} IS NOT NULL",
    "event_time": f"{_iso_hour('event_time')} IS NOT NULL",
    "operation_line": f"{_text('operation_line')} <> ''",
}

TIMELINE_SQL: dict[str, str] = {
    "accident_alarm_lead": f"""WITH {DATED}, {CASES}
SELECT case_no, c.driver, accident_date,
       CASE WHEN usable THEN count(d.driver) END AS alarms,
       CASE WHEN usable THEN count(d.driver) FILTER (WHERE {SPEEDING}) END AS speeding_alarms,
       CASE WHEN usable THEN count(d.driver) FILTER (WHERE {FATIGUE}) END AS fatigue_alarms,
       coalesce(accident_date - 30 >= (SELECT min(CAST(started AS DATE)) FROM dated)
                AND accident_date - 1 <= (SELECT max(CAST(started AS DATE)) FROM dated), false) AS covered
FROM (SELECT *, accident_date IS NOT NULL AND driver IS NOT NULL AND driver <> '' AND lower(driver) <> 'nan' AS usable FROM cases) c
LEFT JOIN dated d ON usable AND d.driver = c.driver
  AND CAST(started AS DATE) BETWEEN accident_date - 30 AND accident_date - 1
GROUP BY case_no, c.driver, accident_date, usable""",
    "driver_month_panel": f"""WITH {PANEL} SELECT * FROM outcomes""",
    "accident_warning_types": f"""WITH {PANEL},
known AS (SELECT *, avg(accident_next_month) OVER (PARTITION BY total_alarms) AS expected FROM outcomes WHERE accident_next_month IS NOT NULL),
seen AS (SELECT DISTINCT driver, CAST(date_trunc('month', started) AS DATE) AS month, lower({_text('alarm_type')}) AS alarm_type FROM dated),
found AS (
  SELECT alarm_type, count(*) AS driver_months, CAST(sum(accident_next_month) AS BIGINT) AS accidents, sum(expected) AS expected_accidents
  FROM seen JOIN known USING (driver, month) WHERE alarm_type <> '' GROUP BY alarm_type
)
SELECT *, CASE WHEN expected_accidents <> 0 THEN accidents / expected_accidents END AS risk_ratio, CAST({SEVERITY} AS DOUBLE) AS severity_weight FROM found""",
    "monthly_safety_report": f"""WITH {DATED}, {CASES},
rows AS (
  SELECT CAST(date_trunc('month', started) AS DATE) AS month, {_text('operation_line')} AS route, 1 AS a,
         CAST({SPEEDING} AS INTEGER) AS s, CAST({FATIGUE} AS INTEGER) AS f, driver, 0 AS c FROM dated
  UNION ALL
  SELECT CAST(date_trunc('month', accident_date) AS DATE), {_text('operation_line')}, 0, 0, 0, NULL, 1 FROM cases WHERE accident_date IS NOT NULL
)
SELECT month, route, CAST(sum(a) AS BIGINT) AS alarms, CAST(sum(s) AS BIGINT) AS speeding_alarms, CAST(sum(f) AS BIGINT) AS fatigue_alarms,
       count(DISTINCT driver) AS drivers, CAST(sum(c) AS BIGINT) AS accidents
FROM rows GROUP BY CUBE (month, route)""",
    "accident_driver_repair": f"""WITH {CLEAN_ALARMS}, {CASES},
judged AS (
  SELECT *, CASE WHEN driver IN (SELECT driver FROM clean) THEN 'matched'
                 WHEN driver IS NULL OR driver = '' OR lower(driver) = 'nan' THEN 'no key' ELSE 'no alarms' END AS status FROM cases
),
witnesses AS (
  SELECT case_no, c.driver AS witness, count(*) AS n FROM judged j
  JOIN clean c ON status <> 'matched' AND {_text('j.vehicle_no')} <> '' AND {_text('j.vehicle_no')} = {_text('c.vehicle_no')}
    AND CAST({_start_time('c.alarm_start_time')} AS DATE) = accident_date
  GROUP BY ALL
),
best AS (SELECT *, row_number() OVER (PARTITION BY case_no ORDER BY n DESC, witness) AS place, count(*) OVER (PARTITION BY case_no) AS seen FROM witnesses)
SELECT case_no, driver, status, witness AS suggested_driver, coalesce(n, 0) AS witness_alarms, coalesce(seen, 0) AS drivers_seen
FROM judged LEFT JOIN (SELECT * FROM best WHERE place = 1) USING (case_no)""",
    "driver_shifts": f"""WITH {DATED},
gaps AS (SELECT *, lag(started) OVER (PARTITION BY driver ORDER BY started) AS before FROM dated),
numbered AS (
  SELECT *, sum(CASE WHEN started - before <= INTERVAL 8 HOUR THEN 0 ELSE 1 END)
              OVER (PARTITION BY driver ORDER BY started ROWS UNBOUNDED PRECEDING) AS shift FROM gaps
)
SELECT driver, min(started) AS shift_start, max(started) AS shift_end, count(*) AS alarms, count(*) FILTER (WHERE {FATIGUE}) AS fatigue_alarms,
       date_diff('second', min(started), min(started) FILTER (WHERE {FATIGUE})) / 3600 AS hours_to_fatigue
FROM numbered GROUP BY driver, shift""",
    "route_adjusted_speeding": f"""WITH {CLEAN_ALARMS},
routed AS (SELECT driver, {_text('operation_line')} AS route, CAST({SPEEDING} AS INTEGER) AS speeding FROM clean),
shared AS (SELECT *, avg(speeding) OVER (PARTITION BY route) AS share FROM routed)
SELECT driver, count(*) AS alarms, CAST(sum(speeding) AS BIGINT) AS speeding_alarms, sum(share) AS expected_speeding,
       CASE WHEN sum(share) <> 0 THEN sum(speeding) / sum(share) END AS speeding_ratio
FROM shared GROUP BY driver""",
    "alarm_correction_audit": f"""WITH old AS (
  SELECT *, {_norm('driver')} AS key FROM alarm_log QUALIFY row_number() OVER (PARTITION BY alarm_id ORDER BY received_at DESC, export_file) = 1
),
new AS (
  SELECT *, {_norm('driver')} AS key FROM alarm_late_export QUALIFY row_number() OVER (PARTITION BY alarm_id ORDER BY received_at DESC) = 1
),
pairs AS (
  SELECT n.alarm_id, n.received_at, n.resend_reason, unnest([
    {', '.join(f"{{'column_name': '{c}', 'old_value': o.{k}, 'new_value': n.{k}}}" for c, k in [
        ('driver', 'key'), ('vehicle_no', 'vehicle_no'), ('operation_line', 'operation_line'), ('alarm_type', 'alarm_type'),
        ('alarm_start_time', 'alarm_start_time'), ('alarm_duration', 'alarm_duration'), ('speed_kmh', 'speed_kmh')])}
  ]) AS cell
  FROM old o JOIN new n ON o.alarm_id = n.alarm_id AND n.received_at > o.received_at
)
SELECT alarm_id, cell.column_name, cell.old_value, cell.new_value, received_at, resend_reason
FROM pairs WHERE cell.old_value IS DISTINCT FROM cell.new_value""",
    "export_usability": "\nUNION ALL\n".join(
        f"""SELECT '{source}' AS source, {file} AS export_file, '{column}' AS column_name, count(*) AS cells, count(*) FILTER (WHERE {column} IS NULL) AS missing,
       count(*) FILTER (WHERE {column} IS NOT NULL AND NOT ({usable})) AS unusable,
       count(*) FILTER (WHERE {column} IS NOT NULL AND {usable}) / count(*) AS usable_share
FROM {source} GROUP BY ALL"""
        for source, file in (("alarm_log", "export_file"), ("alarm_late_export", "''"))
        for column, usable in USABLE.items()
        if (source, column) != ("alarm_late_export", "event_time")
    ),
    "summary_republish": f"""WITH every AS (
  SELECT alarm_id, received_at, {_norm('driver')} AS driver, alarm_type, speed_kmh, export_file, 0 AS source FROM alarm_log WHERE {_usable('driver')}
  UNION ALL SELECT alarm_id, received_at, {_norm('driver')}, alarm_type, speed_kmh, '', 1 FROM alarm_late_export WHERE {_usable('driver')}
),
versions AS (
  SELECT 'old' AS v, * FROM every WHERE source = 0 QUALIFY row_number() OVER (PARTITION BY alarm_id ORDER BY received_at DESC, export_file) = 1
  UNION ALL SELECT 'new', * FROM every QUALIFY row_number() OVER (PARTITION BY alarm_id ORDER BY received_at DESC, source, export_file) = 1
),
figures AS (
  SELECT v, driver, count(*) AS total_alarms, avg({_number('speed_kmh')}) AS avg_speed,
         CAST(coalesce(sum(CASE WHEN alarm_type IS NOT NULL THEN CAST({SEVERITY} AS DECIMAL(6,2)) END), 0) AS DOUBLE) AS severity_score
  FROM versions GROUP BY v, driver
)
SELECT driver, CASE WHEN o.v IS NULL THEN 'added' WHEN n.v IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.total_alarms AS old_total_alarms, n.total_alarms AS new_total_alarms, o.avg_speed AS old_avg_speed, n.avg_speed AS new_avg_speed,
       o.severity_score AS old_severity_score, n.severity_score AS new_severity_score
FROM (SELECT * FROM figures WHERE v = 'old') o FULL JOIN (SELECT * FROM figures WHERE v = 'new') n USING (driver)
WHERE o.v IS NULL OR n.v IS NULL OR o.total_alarms <> n.total_alarms OR (o.avg_speed IS NULL) <> (n.avg_speed IS NULL)
   OR abs(o.avg_speed - n.avg_speed) > 0.000001 OR abs(o.severity_score - n.severity_score) > 0.000001""",
}
