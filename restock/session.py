"""Session settings the jobs are tuned for, and the shared work folder they write to."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on.  AQE re-plans joins and coalesces shuffle partitions at
# run time and splits skewed join partitions; the session time zone pins date and
# timestamp rendering; ANSI mode turns silent overflows and bad casts into errors,
# which is why the jobs use the try_ functions where a null is meant.  Streams keep their
# state on the executors' disks, since it grows with the number of keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "restock",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Get or create a session with `RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


class WorkFolderUnsetError(RuntimeError):
    """Neither restock.work.dir nor spark.checkpoint.dir names a shared folder."""


def work_dir(spark: SparkSession) -> str:
    """Shared folder for saved models, lookups and intermediate tables.

    `restock.work.dir` wins; otherwise a `restock` folder under the cluster's
    `spark.checkpoint.dir`.  Both must name storage every executor can reach; only a
    local-mode session without either gets a scratch folder of its own.
    """
    conf = spark.conf
    explicit = conf.get("restock.work.dir", None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        if not spark.sparkContext.master.startswith("local"):
            raise WorkFolderUnsetError(
                "set restock.work.dir or spark.checkpoint.dir to a folder shared by the cluster")
        # A single-machine session: its own scratch folder is visible to every task.
        checkpoint = tempfile.mkdtemp(prefix="restock-")
        spark.sparkContext.setCheckpointDir(checkpoint)
    return checkpoint.rstrip("/") + "/restock"
