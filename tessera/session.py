"""Session defaults and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

STORE_CONF = "spark.tessera.store.dir"


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time, ANSI SQL, adaptive execution with skew-join splitting,
    and the Spark UI off for batch use.  On a cluster leave ``master`` None so
    spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def store_root(spark: SparkSession) -> str:
    """Root folder of the collection store.

    Taken from ``spark.tessera.store.dir`` when set, else a folder inside the
    session's warehouse directory, which on a cluster is shared storage.
    """
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        wh = spark.conf.get("spark.sql.warehouse.dir")
        root = wh.rstrip("/") + "/tessera_store"
    return root


def dataset_key(data_dir: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    norm = os.path.normpath(str(data_dir))
    tail = os.path.basename(norm) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    safe = "".join(c if c.isalnum() else "_" for c in tail)
    return f"{safe}_{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one under the store only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or (store_root(spark) + "/_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
