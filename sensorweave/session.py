"""Session settings the engine relies on.

All timestamps are handled as UTC wall-clock values (TIMESTAMP_NTZ); the
session time zone is pinned to UTC so that conversions between
TIMESTAMP_NTZ and microsecond counts are exact.  Adaptive query execution
decides at run time whether a join side is small enough to broadcast
(measured size, not a guess) and splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spark deletes the shuffle files of every action when it ends, not when the driver next collects its garbage.
DELETE_SHUFFLES = ("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")

ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Logger columns `T` and `t` are different columns.
    "spark.sql.caseSensitive": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Runtime broadcast limit for join sides whose size AQE has measured.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    DELETE_SHUFFLES[0]: DELETE_SHUFFLES[1],
    # Frame rows grow many times over when their channels are unpacked. Small pieces keep a task's
    # rows in memory however large the tables are; Spark joins pieces that turn out too small.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "512",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "8m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the engine's SQL settings to an existing session."""
    for key, value in ENGINE_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "sensorweave",
    checkpoint_dir: str | None = None,
    driver_memory: str = "16g",
) -> SparkSession:
    """Create (or get) a session configured for the engine.

    ``checkpoint_dir`` is only used when the cluster does not already name
    one in ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in ENGINE_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` so that on a cluster it is the
    shared location the cluster names; never a machine-local default.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint.

    The data is written under ``spark.checkpoint.dir`` (a shared folder on a
    cluster), so a lost executor does not force recomputation of the whole
    upstream plan, and later plans start from a short scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as a compressed table in the shared folder and return it as stored.

    For large tables that several later steps read: it takes a fraction of a checkpoint's
    space, and each step reads only the columns it needs.
    """
    path = output_folder(df.sparkSession, "tables")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def version_name() -> str:
    """A new, sortable version folder name (UTC time, then a random suffix)."""
    import datetime as _dt
    import uuid as _uuid

    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"version={stamp}-{_uuid.uuid4().hex[:8]}"


def output_folder(spark: SparkSession, job: str) -> str:
    """A new folder for what one run of a job writes, in the shared folder of the cluster."""
    return f"{checkpoint_root(spark)}/{job}/{version_name()}"


def write_by_device(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table with one folder per device, and return it as stored.

    Tasks get parts of about equal size: small devices share one, a large device is split.
    """
    df.hint("rebalance", F.col("device_id")).write.mode("errorifexists").partitionBy("device_id").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Path of the newest ``version=...`` folder under ``base`` (None if none)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    done = [n for n in names if n.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{base}/{n}/_SUCCESS"))]
    return f"{base.rstrip('/')}/{max(done)}" if done else None
