"""Tables published under a fixed name, replaced whole by each new version.

A version is a numbered folder below the table's folder. Spark writes a ``_SUCCESS`` file into it
as the last step, and readers take the highest number that has one. So they find the old or the
new version, never a mix; a failed write leaves the old one in place, and a repeated
run adds no rows. Earlier versions stay on disk until whoever runs the storage removes them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.plans.workspace import output_root


def table_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    """The folder of the versions of table ``name``, the same in every run with the same ``root``."""
    return os.path.join(output_root(spark, root), "fleetrisk", "published", name)


def versions(spark: SparkSession, folder: str) -> dict[str, bool]:
    """Names of all versions in a table's folder, and whether each is finished."""
    at = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(at):
        return {}
    found = [status.getPath() for status in files.listStatus(at)]
    return {p.getName(): files.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")) for p in found}


def published(spark: SparkSession, name: str, root: str | None = None) -> DataFrame | None:
    """The current version of a published table, or None if there is none yet."""
    folder = table_folder(spark, name, root)
    finished = [v for v, done in versions(spark, folder).items() if done]
    return spark.read.parquet(os.path.join(folder, max(finished))) if finished else None


def publish(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write ``df`` as the new version of table ``name`` and return it as stored.

    ``df`` may be computed from the version it replaces.
    """
    spark = df.sparkSession
    folder = table_folder(spark, name, root)
    number = max((int(v.split("-")[0]) for v in versions(spark, folder)), default=0) + 1
    path = os.path.join(folder, f"{number:012d}-{uuid.uuid4().hex[:8]}")
    df.write.parquet(path)
    return spark.read.parquet(path)
