"""Session and workspace helpers.

Jobs that must write intermediate or output tables place them below the
shared folder that the cluster names in ``spark.checkpoint.dir``; nothing is
written to a machine-local temporary folder unless the session leaves that
setting empty (as in local tests), in which case one is created and set.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for inputs of many terabytes: start shuffles wide and let adaptive
# execution merge them to about 256 MB each, split skewed join partitions, and
# read files in 512 MB splits.
LARGE_SCALE = {
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  shuffle_partitions: int | None = None, large_scale: bool = False) -> SparkSession:
    """A session configured the way the library expects.

    UTC session zone (timestamps are wall clock without zone), adaptive query
    execution with skew-join splitting and partition coalescing, and no UI.
    ``large_scale`` applies :data:`LARGE_SCALE` for cluster runs over large inputs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if large_scale:
        for key, value in LARGE_SCALE.items():
            builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A session without one gets a temporary folder only when it runs in a single
    process; on a cluster executors could not see each other's files there, so
    the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tidemark-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return f"{root}/tidemark-work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` once as Parquet to the session's work folder and read it back.

    Used where a derived input feeds several jobs (a count and the main pass),
    so the work that derives it runs once; lost executors re-read the written
    data instead of recomputing it, and later reads take only their columns.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
