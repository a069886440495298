"""Spark session settings and the shared work folder.

Every job that writes (results, models, stream checkpoints) writes below the
folder the cluster names in ``spark.checkpoint.dir``; it must be a shared
file system path (HDFS, S3, ...) so that lost executors and restarted drivers
find the same data.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

PARSING_RULES = {"spark.sql.session.timeZone": "UTC", "spark.sql.variant.allowDuplicateKeys": "true"}
# Settings that every job relies on: UTC wall clock for all date parsing,
# adaptive execution (runtime broadcast choice, partition coalescing, skew
# splitting) and a disk-backed streaming state store.
SESSION_DEFAULTS = {
    **PARSING_RULES,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (windows, de-duplicated ids) on local disk in RocksDB, checkpointed to the
    # shared folder, so large state does not live on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "reviewlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the job defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    set_parsing_rules(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required. A local-mode session without it (a
    laptop or a test run) gets a fresh scratch folder, since there every task
    runs on the one machine anyway.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a client session without a driver-side context
        sc = None
    root = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlens-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once below the shared folder, so later steps neither compute it again nor depend on
    the executors that made it."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, "models", "binary")``."""
    return "/".join([shared_root(spark), "reviewlens", *parts])


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder and read again.

    Like ``checkpointed``, for tables of many rows: columns are compressed, and the shuffle files that
    made them are removed at once, since nothing will read them again.
    """
    spark = df.sparkSession
    path = work_path(spark, "tables", uuid.uuid4().hex)
    before = spark.conf.get(REMOVE_SHUFFLES, None)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(REMOVE_SHUFFLES)
        else:
            spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def dataset_tag(folder: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    try:
        jvm = spark.sparkContext._jvm
    except Exception:  # a client session: ask the server by listing the path
        try:
            spark.read.format("binaryFile").load(path).limit(0).collect()
            return True
        except Exception:
            return False
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def set_parsing_rules(spark: SparkSession) -> None:
    """How every job reads text, whatever the caller's session settings were: times are UTC, and a JSON
    object that names a field twice is valid, its last value counting."""
    for key, value in PARSING_RULES.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
