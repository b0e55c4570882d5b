"""Session helpers: the shared working folder and lineage cuts.

Jobs that write tables, stream checkpoints or checkpointed DataFrames keep
them under the folder the cluster names in ``spark.checkpoint.dir``, or,
where that is unset, under the session's warehouse folder.  Both are shared
by the driver and the executors; no machine-local folder is ever made.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


#: Keeps the state of streams on disk instead of in the executors' memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if the session has none.

    Raises ``ValueError`` when a session on a cluster names neither
    ``spark.checkpoint.dir`` nor ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        named = sc.getConf().get("spark.sql.warehouse.dir")
        if not named and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised to the shared checkpoint folder, its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new table under the shared checkpoint folder and read back, its lineage cut.

    Many rows take a fraction of the disk that :func:`checkpointed` needs for them.
    """
    path = fresh_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_session(app_name: str = "corate", master: str | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join handling and stream state on disk."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.requireAllClusterKeysForCoPartition", "false")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
