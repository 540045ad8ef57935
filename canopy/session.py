"""Session settings and the shared folders jobs write to.

Jobs never pick a machine-local folder on their own. Written tables and lineage cuts go under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``) unless a warehouse folder is
given explicitly (``canopy.warehouse.dir`` or a function argument).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from canopy.functions import geometry

WAREHOUSE_SETTING = "canopy.warehouse.dir"

#: Settings the jobs are tuned for: AQE re-plans joins at run time and splits skewed partitions,
#: dynamic partition overwrite replaces only the partitions a job writes, and timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings and register the geometry functions."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    geometry.register(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; fails when none is set."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        # Local mode runs on one machine, so a fresh local folder is shared by all tasks.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="canopy-checkpoint-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for written tables")
    return folder


def warehouse_dir(spark: SparkSession, warehouse: str | None = None) -> str:
    """Folder holding the tables jobs write: the argument, the setting, or a fresh folder under
    the shared checkpoint folder."""
    if warehouse:
        return warehouse.rstrip("/")
    configured = spark.conf.get(WAREHOUSE_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/canopy-warehouse-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Cut lineage through a table written once to the shared checkpoint folder, and read it
    back. Unlike ``DataFrame.checkpoint``, which computes the plan once to count it and again to
    save it, this computes the plan a single time; the files survive lost executors."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/canopy-cut-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
