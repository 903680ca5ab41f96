"""Queries whose result is not fixed exactly: checked against brute-force values and their tolerances."""

from __future__ import annotations

from fleetrisk.operators.features import alarm_type_columns
from fleetrisk.plans import queries as q
from fleetrisk.plans.reference_sql import CLEAN_ALARMS, _number, _strip
from fleetrisk.plans.run import fleet_risk_run
from tests.frames import duck


def test_approx_speed_quantiles_lie_within_rank_tolerance(spark, sf001):
    got = {r.driver: r for r in q.approx_speed_quantiles(spark, sf001).collect()}
    sql = f"WITH {CLEAN_ALARMS} SELECT driver, list({_number('speed_kmh')} ORDER BY {_number('speed_kmh')}) " \
          f"FILTER (WHERE {_number('speed_kmh')} IS NOT NULL) AS v FROM clean GROUP BY driver"
    exact = {d: (list(v) if v is not None else []) for d, v in duck(sf001).execute(sql).fetchall()}
    assert set(got) == set(exact)
    for d, vals in exact.items():
        r = got[d]
        assert r.n == len(vals)
        if not vals:
            assert r.p50 is None and r.p90 is None and r.p99 is None
            continue
        n, slack = len(vals), max(1.0, 0.01 * len(vals))
        for q_, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q_ * n) for k in ranks) <= slack, (d, q_, v)
        assert r.p50 <= r.p90 <= r.p99


def test_approx_distinct_drivers_within_five_percent(spark, sf001):
    got = {r.route: r.drivers_estimate for r in q.approx_distinct_drivers_per_line(spark, sf001).collect()}
    sql = f"WITH {CLEAN_ALARMS} SELECT {_strip('operation_line')} AS route, count(DISTINCT driver) " \
          "FROM clean WHERE operation_line IS NOT NULL GROUP BY 1"
    exact = dict(duck(sf001).execute(sql).fetchall())
    assert set(got) == set(exact)
    for route, n in exact.items():
        tol = 1 if n < 20 else 0.05 * n
        assert abs(got[route] - n) <= tol, (route, got[route], n)


def test_alarm_type_pivot_matches_long_counts(spark, sf001):
    pivot = q.alarm_type_pivot_query(spark, sf001)
    long = {(r.driver, r.alarm_type): r["count"] for r in q.driver_type_counts_query(spark, sf001).collect()}
    types = sorted({t for _, t in long})
    names = alarm_type_columns(types)
    assert set(pivot.columns) == {"driver", *names.values()}
    for r in pivot.collect():
        for t, col in names.items():
            assert r[col] == long.get((r.driver, t), 0)


def test_fleet_run_stops_at_the_first_failing_stage(spark, tmp_path):
    empty = str(tmp_path / "no_tables")
    status = fleet_risk_run(spark, empty, out_dir=str(tmp_path / "out"), log=lambda _: None).collect()
    assert [(r.stage, r.status) for r in status] == [("analysis", "failed")]
