"""Flags, labels, bands and scores used by the features and the risk tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetrisk.functions.keys import _col

# Severity weight per alarm type, matched on the exact type text; any other
# non-null type weighs DEFAULT_SEVERITY.
SEVERITY_WEIGHTS = {
    "harsh acceleration": "1.0",
    "harsh braking": "1.2",
    "speeding": "1.5",
    "swaying": "0.8",
    "sharp cornering": "1.1",
    "fatigue alert": "2.0",
    "yawn": "1.5",
    "headway monitoring alert": "1.3",
    "forward collision warning": "2.5",
    "pedestrian collision alert": "3.0",
}
DEFAULT_SEVERITY = "1.0"

# Lower-cased alarm-type patterns marking fatigue and speeding alarms.
FATIGUE_PATTERN = "fatigue|yawn"
SPEEDING_PATTERN = "speed"

# Night hours: 22:00 to 05:59.
NIGHT_HOURS = ((22, 23), (0, 5))

# Risk bands: right-closed edges and their labels.
RISK_EDGES = (0.0, 0.3, 0.7, 1.0)
RISK_LABELS = ("Low", "Medium", "High")
BASELINE_RISK_LABELS = ("Low Risk", "Medium Risk", "High Risk")

WEIGHT_TYPE = "decimal(6,2)"


def severity_weight(
    alarm_type: Column | str,
    weights: dict[str, str] = SEVERITY_WEIGHTS,
    default: str = DEFAULT_SEVERITY,
) -> Column:
    """Exact-text weight lookup as a decimal; null for a null type.

    Decimals keep the per-driver sum independent of row order.
    """
    t = _col(alarm_type)
    lookup = F.create_map(
        *[x for k, v in weights.items() for x in (F.lit(k), F.lit(v).cast(WEIGHT_TYPE))]
    )
    return F.when(
        t.isNotNull(),
        F.coalesce(F.try_element_at(lookup, t), F.lit(default).cast(WEIGHT_TYPE)),
    )


def keyword_flag(alarm_type: Column | str, pattern: str) -> Column:
    """Lower-cased type matches ``pattern``; a null type is false."""
    return F.coalesce(F.lower(_col(alarm_type)).rlike(pattern), F.lit(False))


def night_flag(hour: Column | str, ranges=NIGHT_HOURS) -> Column:
    """Hour lies in one of the inclusive night ranges; a null hour is false."""
    h = _col(hour)
    cond = None
    for lo, hi in ranges:
        part = h.between(lo, hi)
        cond = part if cond is None else cond | part
    return F.coalesce(cond, F.lit(False))


def threshold_label(c: Column | str, above: int) -> Column:
    """1 when strictly above the threshold, else 0."""
    return F.when(_col(c) > above, 1).otherwise(0).cast("int")


def route_count(routes: Column | str) -> Column:
    """Pieces of a comma-separated route text, empty pieces included; null counts 0."""
    return F.coalesce(F.size(F.split(_col(routes), ",", -1)), F.lit(0)).cast("int")


def risk_band(
    score: Column | str,
    edges: Sequence[float] = RISK_EDGES,
    labels: Sequence[str] = RISK_LABELS,
    include_lowest: bool = True,
) -> Column:
    """Right-closed band of a score: ``(edges[i], edges[i+1]]`` gets ``labels[i]``.

    With ``include_lowest`` the first band also takes ``edges[0]``; scores
    outside the edges get null.
    """
    s = _col(score)
    out = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        lower_ok = (s >= lo) if (i == 0 and include_lowest) else (s > lo)
        cond = lower_ok & (s <= hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def overall_risk_index(cols: Sequence[Column | str]) -> Column:
    """Row mean of the scores with missing ones as 0, always divided by ``len(cols)``."""
    total = None
    for c in cols:
        term = F.coalesce(_col(c).cast("double"), F.lit(0.0))
        total = term if total is None else total + term
    return total / F.lit(float(len(cols)))


def numeric_driver_id(driver: Column | str) -> Column:
    """Integer value of a driver key made of 1 to 18 ASCII digits; null otherwise."""
    d = _col(driver)
    return F.when(d.rlike(r"^[0-9]{1,18}$"), d.cast("long"))
