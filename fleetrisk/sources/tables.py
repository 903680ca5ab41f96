"""Declared schemas, readers and writers of the fleet tables.

Inputs are checked against declared schemas when they are read, so that a
missing column fails at once instead of deep inside a job. Outputs are Parquet folders
written with overwrite, so a rerun replaces the earlier version.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetrisk.operators.cleaning import normalize_headers

S, L, TS = T.StringType(), T.LongType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ALARM_LOG_SCHEMA = _schema(
    ("alarm_id", L),
    ("export_file", S),
    ("driver", S),
    ("vehicle_no", S),
    ("alarm_type", S),
    ("speed_kmh", S),
    ("alarm_duration", S),
    ("alarm_start_time", S),
    ("event_time", S),
    ("operation_line", S),
    ("remarks", S),
    ("received_at", TS),
)

ALARM_LATE_EXPORT_SCHEMA = _schema(
    ("alarm_id", L),
    ("received_at", TS),
    ("driver", S),
    ("vehicle_no", S),
    ("operation_line", S),
    ("alarm_type", S),
    ("alarm_start_time", S),
    ("alarm_duration", S),
    ("speed_kmh", S),
    ("resend_reason", S),
)

ALARM_ARCHIVE_SCHEMA = _schema(
    ("alarm_id", L),
    ("driver", S),
    ("alarm_type", S),
    ("speed_kmh", S),
    ("alarm_start_time", S),
    ("operation_line", S),
)

ACCIDENT_REGISTER_SCHEMA = _schema(
    ("case_no", L),
    ("employee_no", S),
    ("accident_date", S),
    ("vehicle_no", S),
    ("operation_line", S),
    ("accident_type", S),
    ("severity", S),
    ("at_fault", S),
    ("description", S),
    ("reported_at", TS),
)

MODEL_EVALUATIONS_SCHEMA = _schema(
    ("run_id", L),
    ("run_at", TS),
    ("task", S),
    ("model", S),
    ("auc", T.DoubleType()),
)

COMPARISON_SCHEMA = _schema(
    ("task", S),
    ("model", S),
    ("auc", T.DoubleType()),
    ("is_best", T.BooleanType()),
)

SCHEMAS = {
    "alarm_log": ALARM_LOG_SCHEMA,
    "alarm_late_export": ALARM_LATE_EXPORT_SCHEMA,
    "alarm_archive": ALARM_ARCHIVE_SCHEMA,
    "accident_register": ACCIDENT_REGISTER_SCHEMA,
    "model_evaluations": MODEL_EVALUATIONS_SCHEMA,
}

# Columns both alarm exports carry, in the clean-alarm order used by the
# upsert and streaming jobs.
SHARED_ALARM_COLUMNS = [
    "alarm_id",
    "received_at",
    "driver",
    "vehicle_no",
    "operation_line",
    "alarm_type",
    "alarm_start_time",
    "alarm_duration",
    "speed_kmh",
]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet scan, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the known input tables, with the declared columns and types.

    The file's own column names are trimmed and lower-cased first. A declared
    column that the file lacks, or a name that occurs twice, is an error;
    columns beyond the declared ones are left out.
    """
    stored = normalize_headers(read_table(spark, table_path(data_dir, name)))
    declared = SCHEMAS[name].fields
    missing = [f.name for f in declared if f.name not in stored.columns]
    if missing:
        raise ValueError(f"{name} has no column {', '.join(missing)}; found {stored.columns}")
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared])


def read_optional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet scan that gives an empty table when ``path`` does not exist.

    Only a missing path is forgiven; any other failure propagates.
    """
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolve now so a missing path fails here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when there is no table yet; any other failure propagates."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def require_table(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan that fails with a clear error when the table is missing."""
    found = read_existing(spark, path)
    if found is None:
        raise FileNotFoundError(f"input table is missing: {path}")
    return found


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Overwrite ``path`` with ``df`` as Parquet; returns the path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_comparison(spark: SparkSession, path: str) -> DataFrame:
    """Model comparison CSV with header; ``is_best`` read as boolean."""
    return spark.read.schema(COMPARISON_SCHEMA).option("header", True).csv(path)


def write_comparison(df: DataFrame, path: str) -> str:
    """Write the model comparison as one CSV file with a header row.

    The comparison has one row per task and algorithm (a dozen rows), so a
    single partition is safe.
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path


def union_parts(*parts: DataFrame) -> DataFrame:
    """Stack tables by column name; a column missing from a part is null there."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def merged_alarm_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main and late alarm exports stacked by name, every row and null kept."""
    main = read_input(spark, data_dir, "alarm_log")
    late = read_input(spark, data_dir, "alarm_late_export")
    cols = [f.name for f in ALARM_LOG_SCHEMA.fields] + ["resend_reason"]
    return union_parts(main, late).select(*cols)


def stringify(df: DataFrame, null_token: str | None = None) -> DataFrame:
    """Cast every column to text; with ``null_token`` nulls become that text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name).cast("string")
        if null_token is not None:
            c = F.coalesce(c, F.lit(null_token))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: table name, stored row count and top-level column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"),
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )
