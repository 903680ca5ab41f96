"""Cleaning of raw alarms and accident records.

Every alarm keeps its values; only the driver key is normalised, and alarms
without a usable driver are split off into a quarantine table with the
reason, so that clean plus quarantined rows make up the raw table exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.functions.keys import invalid_key_reason, is_usable_normalized, normalize_id, text_or_blank
from fleetrisk.functions.parse import DAY_FIRST_MINUTES, ISO_SECONDS, event_hour, to_number

# Spreadsheet headers (after trimming and lower-casing) and the column names
# used throughout the library.
HEADER_ALIASES = {
    "alarm type": "alarm_type",
    "speed(km/h)": "speed_kmh",
    "alarm duration": "alarm_duration",
    "alarm start time": "alarm_start_time",
    "timestamp": "event_time",
    "operation line": "operation_line",
    "employee no": "employee_no",
    "vehicle no": "vehicle_no",
}


def normalize_headers(df: DataFrame, aliases: dict[str, str] = HEADER_ALIASES) -> DataFrame:
    """Trim and lower-case column names, map known headers, reject duplicates."""
    names = [c.strip().lower() for c in df.columns]
    names = [aliases.get(n, n) for n in names]
    seen: set[str] = set()
    dups = sorted({n for n in names if n in seen or seen.add(n)})
    if dups:
        raise ValueError(f"duplicate column names after normalising headers: {dups}")
    if names == df.columns:
        return df
    return df.toDF(*names)


def _require(df: DataFrame, column: str, table: str) -> None:
    if column not in df.columns:
        raise ValueError(f"{table} has no '{column}' column; found {df.columns}")


def clean_alarms(raw: DataFrame, key: str = "driver") -> DataFrame:
    """Clean alarms: normalised driver key, rows without a usable driver dropped.

    A row is dropped when its driver is null, or the normalised key is empty
    or ``'nan'`` in any letter case. Repeated rows stay; every other column
    passes unchanged. A row whose cells are all null has a null driver, so
    the key filter also drops every empty row; testing the key alone keeps
    wide text columns out of the scan when later steps do not read them.
    """
    df = normalize_headers(raw)
    _require(df, key, "alarm table")
    return df.filter(invalid_key_reason(key).isNull()).withColumn(key, normalize_id(key))


def invalid_alarms(raw: DataFrame, key: str = "driver") -> DataFrame:
    """The alarms that ``clean_alarms`` drops, raw, with a ``reason`` column.

    Empty rows have a null driver and appear here with reason ``'null'``, so
    clean and quarantined rows together make up the raw table exactly.
    """
    df = normalize_headers(raw)
    _require(df, key, "alarm table")
    return df.withColumn("reason", invalid_key_reason(key)).filter(F.col("reason").isNotNull())


QUALITY = "quality"
CLEAN, QUARANTINE = "clean", "quarantine"


def tag_alarms(raw: DataFrame, key: str = "driver") -> DataFrame:
    """Every raw alarm with ``reason`` and ``quality`` (``clean`` or ``quarantine``).

    Clean rows carry the normalised key, quarantined rows the raw one, so
    writing this table partitioned by ``quality`` stores the clean alarms and
    the quarantine in one pass over the raw export.
    """
    df = normalize_headers(raw)
    _require(df, key, "alarm table")
    reason = invalid_key_reason(key)
    cols = [
        F.when(reason.isNull(), normalize_id(key)).otherwise(F.col(key)).alias(key) if c == key else F.col(c)
        for c in df.columns
    ]
    return df.select(
        *cols,
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)).alias(QUALITY),
    )


def unusable_cells(raw: DataFrame) -> DataFrame:
    """Per ``export_file`` and alarm column: cells, nulls, and values the analysis can't use.

    Returns ``export_file, column_name, cells, missing, unusable, usable_share``. A column that
    the export lacks has no row. Counts come from one pass, with one row per export shuffled.
    """
    usable = {
        "driver": invalid_key_reason("driver").isNull(),
        "alarm_type": text_or_blank("alarm_type") != "",
        "speed_kmh": to_number("speed_kmh").isNotNull(),
        "alarm_duration": to_number("alarm_duration").isNotNull(),
        "alarm_start_time": event_hour("alarm_start_time", (ISO_SECONDS, DAY_FIRST_MINUTES)).isNotNull(),
        "event_time": event_hour("event_time").isNotNull(),
        "operation_line": text_or_blank("operation_line") != "",
    }
    usable = {c: ok for c, ok in usable.items() if c in raw.columns}
    counts = [F.struct(F.count_if(F.col(c).isNull()).alias("missing"), F.count_if(F.col(c).isNotNull() & ~ok).alias("unusable")).alias(c) for c, ok in usable.items()]
    wide = raw.groupBy("export_file").agg(F.count(F.lit(1)).alias("cells"), *counts)
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), f"{c}.missing", f"{c}.unusable") for c in usable]))
    share = (F.col("cells") - F.col("missing") - F.col("unusable")) / F.col("cells")
    return wide.select("export_file", "cells", rows.alias("row")).select("export_file", "row.column_name", "cells", "row.missing", "row.unusable").withColumn("usable_share", share)


def clean_accidents(raw: DataFrame, key: str = "employee_no", out: str = "driver") -> DataFrame:
    """Accident register with ``employee_no`` normalised and renamed ``driver``.

    No record is dropped, not even one whose key is null, blank or a token.
    """
    df = normalize_headers(raw)
    _require(df, key, "accident table")
    cols = [normalize_id(c).alias(out) if c == key else F.col(c) for c in df.columns]
    return df.select(*cols)


def accident_keys(accidents: DataFrame, key: str = "driver") -> DataFrame:
    """Distinct normalised accident keys that could name a clean driver."""
    return (
        accidents.select(F.col(key).alias("driver"))
        .filter(is_usable_normalized("driver"))
        .distinct()
    )
