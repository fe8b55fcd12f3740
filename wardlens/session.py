"""Session settings and the shared work folder.

``work_dir`` resolves where jobs write intermediate and output tables: the
folder the cluster names in ``spark.checkpoint.dir``. Only when that is unset
(a local session, as in tests) does it pick a folder of its own and register it
as the checkpoint directory, so lineage cuts and written tables share one root.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC dates, ANSI arithmetic, adaptive execution.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "wardlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a fresh local one only when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    local = tempfile.mkdtemp(prefix="wardlens-")
    sc.setCheckpointDir(local)
    return local


def stored_once(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, for jobs that read it several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A folder that all sessions with the same ``spark.checkpoint.dir`` share."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/wardlens/{name}"


def work_dir(spark: SparkSession, name: str, unique: bool = True) -> str:
    """A folder under the checkpoint root for one job's written tables."""
    suffix = f"{name}-{uuid.uuid4().hex[:12]}" if unique else name
    return f"{checkpoint_root(spark)}/wardlens/{suffix}"
