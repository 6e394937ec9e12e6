"""Session helpers: table access, the shared checkpoint folder and output folders.

Jobs cut lineage and write their lake outputs under the folder the cluster names in
``spark.checkpoint.dir``. That setting is read from the session; a private folder is
created only for local sessions that leave it unset (tests, laptops).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_local_session(cores: int = 8, app_name: str = "cobalake") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the cluster's ``spark.checkpoint.dir`` (or the SparkContext's checkpoint dir).
    Only a local session with neither set gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster"
            )
        conf = tempfile.mkdtemp(prefix="cobalake-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def _local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def output_root(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's lake outputs, under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    root = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if base.startswith("file:") or "://" not in base:
        os.makedirs(_local_path(root), exist_ok=True)
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so that a lost executor does not
    recompute the whole upstream plan (a reliable checkpoint, not an executor-local one)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
