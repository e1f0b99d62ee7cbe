"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that the jobs rely on.  Adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions and turns joins whose measured
# side is small into broadcasts at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "terrastat", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """True when the session runs in local mode (one machine)."""
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write below it, so that
    the data survives the loss of any executor.  On a cluster the setting is
    required; a local session without it gets a new temporary folder.
    """
    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/terrastat-{name}-{uuid.uuid4().hex}"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The configured checkpoint folder, or None.

    The session setting is applied to the context when only the setting is
    present; a local session without any gets a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and is_local(spark):
        configured = tempfile.mkdtemp(prefix="terrastat-checkpoints-")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a parquet table to the shared checkpoint folder and continue from there.

    This cuts the lineage: later stages, and their retries after an executor loss, read the
    written table instead of computing everything above it again.  They read only the columns
    they need, and the planner knows the table's size, so it can broadcast a small one without
    first shuffling what it joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a DataFrame with fewer partitions than the cluster's cores over
    all of them (round robin) before CPU-heavy per-row work; wider inputs are
    left as they are, so a large input is never shuffled for this."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def tasks_for(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Tasks that take at most about ``rows_per_task`` of ``rows`` each, one for each core at least.

    Adaptive execution sizes tasks by compressed bytes, which says little about the memory
    that repetitive rows need."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_task))
