"""Session helpers: reading the landing tables and locating shared output folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs rely on.  Adaptive execution re-plans joins from runtime
# sizes and splits skewed shuffle partitions, which matters because one publication
# may hold a third of all files and lines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "statwright", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing or control table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Streaming progress and lineage cuts go here, never to a machine-local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    return value


def warehouse_dir(spark: SparkSession) -> str:
    """Folder for the tables the load jobs write.

    ``statwright.warehouse`` wins; otherwise a folder under ``spark.sql.warehouse.dir``.
    """
    value = spark.conf.get("statwright.warehouse", None)
    if value:
        return value
    base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/statwright"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a writing job, so that runs never collide."""
    return f"{warehouse_dir(spark).rstrip('/')}/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate once and cut its lineage.

    Used for per-sheet and per-column structure frames that several later steps
    join against.  The frame is checkpointed (reliably) in the shared folder named
    by ``spark.checkpoint.dir``; without one it is persisted, which recomputes from
    lineage if an executor is lost.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
    if not sc._jsc.sc().getCheckpointDir().isEmpty():
        return df.checkpoint(eager=True)
    return df.persist()
