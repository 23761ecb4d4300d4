"""Session helpers: a tuned local session and the shared folder for written tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "ledgerlake",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings these jobs assume.

    UTC session time zone, adaptive execution (partition coalescing, skew-join
    splitting, runtime broadcast only under the size threshold), RocksDB for
    streaming state, and no web UI.
    On a cluster pass ``master=None`` and size ``shuffle_partitions`` to the data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Stream state (best delivery per submission) grows with the number of
        # submissions; RocksDB keeps it off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share for checkpoints and written ledger versions.

    This is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh temporary folder, since there the machine is the cluster.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
        elif spark.sparkContext.master.startswith("local"):
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Where jobs write ledger versions: ``spark.ledgerlake.warehouse`` if set,
    otherwise a folder inside the shared checkpoint folder."""
    configured = spark.conf.get("spark.ledgerlake.warehouse", None)
    return configured.rstrip("/") if configured else shared_dir(spark) + "/warehouse"
