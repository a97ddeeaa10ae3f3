"""Session construction and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from the real
# shuffle sizes (broadcast only what proved small, split skewed partitions) and
# UTC keeps calendar arithmetic independent of the host.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app_name: str = "starmart",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data, named by ``spark.checkpoint.dir``.

    It must be storage that every executor can reach. A folder given through
    ``SparkContext.setCheckpointDir`` serves as well; with neither, the error
    names the option to set.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    root = root or context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "This job keeps intermediate data in a shared folder: set spark.checkpoint.dir "
            "when the session is built, or call SparkContext.setCheckpointDir"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def reuse(df):
    """Compute ``df`` once into the shared checkpoint folder and return a frame reading it.

    For small intermediate results (distinct values, per-group totals) that a
    job reads more than once: later reads skip recomputing the input, lineage
    is cut, no executor memory is held, and the files are cleaned once the
    frame is no longer referenced.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
