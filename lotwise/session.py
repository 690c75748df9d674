"""Spark session defaults and shared-storage locations.

Jobs read ``spark.checkpoint.dir`` from the session to find the shared folder
where they cut lineage and keep streaming checkpoints.  ``build_session`` is a
convenience for local runs and tests; a cluster supplies its own session.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]", app: str = "lotwise", partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """A local session with the settings the library is tuned for (tests, local runs)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session without that setting keeps the folder it already checkpoints to;
    a local run or a test that has none gets a fresh private folder.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if context.getCheckpointDir() is None:
        if not root:
            if not context.master.startswith("local"):
                raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster")
            root = tempfile.mkdtemp(prefix="lotwise-ckpt-")
        context.setCheckpointDir(root)
    return root or context.getCheckpointDir()


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def lasting_dir(spark: SparkSession, purpose: str, *inputs: object) -> str:
    """The folder under the checkpoint root where every run for the same ``inputs`` finds what earlier ones left."""
    name = hashlib.sha1("|".join(str(i).rstrip("/") for i in inputs).encode("utf-8")).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "lotwise", name, purpose)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the checkpoint root and read back, which cuts its lineage.

    Unlike a checkpoint, which computes its rows once to count and again to
    write them, this computes them once; later reads load only the columns they need.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
