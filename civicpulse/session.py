"""Session settings and the shared working folder.

Jobs that write intermediate tables (upserts, marts, stream state) put them under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by every executor and survives the loss
of one. A folder on the local disk of one machine would not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job expects: adaptive execution re-plans joins and coalesces small shuffles, skew
# join splits hot partitions, and Arrow moves batches to Python workers.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "civicpulse",
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; fails loudly when none is configured."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current is None and configured:
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    root = configured or current
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a folder shared by all executors")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root, unique to this call."""
    return f"{shared_root(spark)}/civicpulse/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under the shared folder and read it back.

    The copy survives lost executors, cuts the lineage, and gives the planner its true size, so a
    small side of a join is broadcast and a large one is not.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df):
    """Cut the lineage of `df` by writing it to the shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
