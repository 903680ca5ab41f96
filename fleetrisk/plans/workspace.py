"""Where jobs write their tables.

Jobs write to a shared folder so that an executor loss never loses a
finished table and later stages read written tables instead of re-running
long lineages. The folder is given explicitly or taken from the session's
``spark.checkpoint.dir``, which on a cluster names shared storage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when unset."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def output_root(spark: SparkSession, root: str | None = None) -> str:
    """``root`` if given, else the session's checkpoint folder.

    A local-mode session without a checkpoint folder gets a new one under the
    machine's temporary folder, which is shared by every task of such a
    session. A cluster session must name shared storage itself.
    """
    if root:
        return root
    found = checkpoint_root(spark)
    if found:
        return found
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="fleetrisk-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir() or folder
    raise ValueError(
        "no output folder: pass one, or set spark.checkpoint.dir to a folder on shared storage"
    )


def run_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new folder for one run of job ``name`` under the output root."""
    return os.path.join(output_root(spark, root), "fleetrisk", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used for small driver-grain intermediates that several aggregates read:
    the alarms are then scanned once, and a lost executor re-reads the
    checkpoint instead of recomputing the lineage.
    """
    spark = df.sparkSession
    root = output_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)
