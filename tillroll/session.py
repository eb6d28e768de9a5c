"""Session settings and the shared work folder.

Jobs that write tables or cut lineage need a folder every executor can reach.
That folder is the one the cluster names in ``spark.checkpoint.dir``; only a
local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on: adaptive execution re-plans joins and shuffle
# partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Rows that a part of a shuffled table holds at most, about.
ROWS_PER_PART = 1_000_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tillroll", driver_memory: str = "16g") -> SparkSession:
    """A session for local runs and tests (no UI, UTC session time)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.driver.memory", driver_memory)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.session.timeZone", "UTC"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def fit_shuffles(spark: SparkSession, rows: int) -> None:
    """Let a shuffle of ``rows`` rows start with enough parts for a task to hold its own. Holds for the session.

    Adaptive execution joins parts that turn out small, but never splits those
    of an aggregation, so without this a task's memory grows with the table.
    A larger number that has been set already stays.
    """
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    parts = -(-rows // ROWS_PER_PART)
    if parts > max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(spark.conf.get(setting, None) or 0)):
        spark.conf.set(setting, parts)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a private one only for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables, the same for every session of a cluster."""
    configured = spark.conf.get("tillroll.work.dir", None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return shared.rstrip("/") + "/tillroll"
    return ensure_checkpoint_dir(spark).rstrip("/") + "/tillroll"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def kept_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder in which every run of ``job`` over ``data_dir`` finds what earlier runs left."""
    return f"{work_root(spark)}/{job}/kept-{crc32(data_dir.rstrip('/').encode()):08x}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used before iterative algorithms, so that a lost executor recomputes from
    the written state rather than from the first iteration.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
