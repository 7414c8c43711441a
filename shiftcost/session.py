"""Session settings and shared working folders.

Jobs that stage data or cut lineage write below the folder the cluster names
in ``spark.checkpoint.dir``. A session on one machine may leave it unset and
gets a folder of its own; on a cluster the setting is required, because only a
shared folder is visible to every executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings a batch job of this library expects; callers may override them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shiftcost",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _own_checkpoint_root(spark: SparkSession) -> str:
    """The folder above the one ``setCheckpointDir`` made, or a new one for a one-machine session."""
    context = spark.sparkContext
    current = context._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rsplit("/", 1)[0]
    if not context.master.startswith("local[") and context.master != "local":
        raise ValueError(f"{CHECKPOINT_KEY} is not set: start the session with it naming a folder "
                         "that the driver and all executors share")
    root = tempfile.mkdtemp(prefix="shiftcost-")
    context.setCheckpointDir(root)
    return root


def work_root(spark: SparkSession) -> str:
    """The shared folder for staging copies and checkpoints, from ``spark.checkpoint.dir``.

    Without that setting, a one-machine session gets a folder of its own and a
    cluster session stops with a message that asks for a shared folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        return _own_checkpoint_root(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one run of a job, removed when the session's JVM ends.

    Results are read from it lazily, so it has to outlive the call that made it.
    """
    run = f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return run


def materialise(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared work folder and read back.

    Cuts lineage like a checkpoint, but keeps column pruning, and joins on the
    result are shuffled on both sides, so adaptive execution can split hot keys.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
