"""Session defaults and the shared work folder.

Jobs that persist intermediate tables (saved incident subsets, the city-day
table, model folders, streaming progress) write under one shared folder: the
cluster's ``spark.checkpoint.dir``.  The library reads that setting from the
session and never invents a machine-local folder; a caller that runs locally
(tests, a laptop) sets it once with :func:`ensure_checkpoint_dir`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Defaults a user would put in spark-defaults.conf for this workload.  Adaptive
# execution re-plans joins from measured shuffle sizes, coalesces small shuffle
# partitions and splits skewed ones (one place can hold a large share of rows).
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "roadlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster pass ``master=None`` and let spark-submit decide; size
    ``shuffle_partitions`` to the data (about 128 MB of shuffle per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by the cluster in ``spark.checkpoint.dir``."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach "
            "(or call roadlens.session.ensure_checkpoint_dir for a local run)")
    return found.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, path: str) -> str:
    """Set ``path`` as checkpoint folder only when the session has none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Where jobs keep saved tables: the folder named by ``spark.checkpoint.dir``.

    Spark gives each session a subfolder of its own for checkpoints; saved
    tables and streaming progress lie beside it, so that later sessions find
    them.  Only a local session may do without the setting and uses its
    warehouse folder.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found and (own := spark.sparkContext.getCheckpointDir()):
        found = own.rstrip("/").rpartition("/")[0]
    if not found and spark.sparkContext.master.startswith("local["):
        found = spark.conf.get("spark.sql.warehouse.dir")
    return found.rstrip("/") if found else checkpoint_dir(spark)


def work_path(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder for ``job`` under the shared work root.

    ``parts`` (usually the input folder and the job's parameters) are hashed
    into the name, so outputs built from different inputs never collide and a
    saved table is only reused for the input it was built from.
    """
    root = work_root(spark)
    digest = hashlib.sha1("\x1f".join(str(p) for p in parts).encode()).hexdigest()[:16]
    return f"{root}/roadlens/{job}/{digest}"


def input_stamp(spark: SparkSession, folder: str) -> str:
    """Names, sizes and modification times of all files under ``folder``, as a hash.

    A table saved under a name with this stamp is never served for other input.
    """
    path, system = _hadoop_path(spark, folder)
    files = system.listFiles(path, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()


def input_path(spark: SparkSession, job: str, folder: str, *parts: str) -> str:
    """A folder for what ``job`` saves from the present content of ``folder``."""
    return work_path(spark, job, folder, input_stamp(spark, folder), *parts)


def _hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system; without a scheme that is the cluster's default one."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, files = _hadoop_path(spark, path)
    return bool(files.exists(found))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if it doesn't exist."""
    found, files = _hadoop_path(spark, path)
    return [s.getPath().getName() for s in files.listStatus(found)] if files.exists(found) else []


def is_complete(spark: SparkSession, folder: str) -> bool:
    """A folder written by a Spark job is complete once its ``_SUCCESS`` marker exists.

    The file committer writes the marker only after every task committed, so
    a folder left by a stopped or failed run never counts as complete.
    """
    return path_exists(spark, f"{folder}/_SUCCESS")
