"""Session settings the jobs rely on, and where jobs put what they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(the same folder Spark uses for reliable checkpoints), so every executor can
read what another wrote and a lost executor never loses a job's state. The
setting is read from the session; :func:`ensure_checkpoint_dir` sets one only
where it is unset, as tests do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume (UTC, AQE, dynamic overwrite)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    conf = spark.sparkContext.getConf()
    d = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    opt = spark.sparkContext._jsc.sc().getCheckpointDir()
    return opt.get() if opt.isDefined() else None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set `fallback` only when none is set."""
    d = checkpoint_root(spark)
    if not d:
        spark.sparkContext.setCheckpointDir(fallback)
        d = fallback
    return d


def work_dir(spark: SparkSession, label: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return f"{root.rstrip('/')}/lakewright/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialise to the shared checkpoint folder.

    Used where one shuffle result feeds two consumers, so it is computed once
    and survives the loss of the executors that produced it.
    """
    spark = df.sparkSession
    if not checkpoint_root(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
