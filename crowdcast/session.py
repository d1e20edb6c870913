"""Spark session settings and the shared work folder.

Jobs that write intermediate or published tables (exports, report tables,
streaming checkpoints, fitted models) put them under the shared folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be visible to
every executor, so a machine-local temporary folder is only used when the
setting is absent *and* Spark runs in local mode (tests, laptops).
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for every job in this package.  Adaptive execution
# re-plans joins at run time: a side whose measured size is under the
# broadcast threshold is broadcast, larger sides stay sort-merge joins, and
# skewed partitions (the neutral-site host holds a large share of all rows)
# are split.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (one entry per team-season or url) lives in RocksDB,
    # off the JVM heap, so it can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

_LOCAL_FALLBACK: dict[int, str] = {}


def build_session(master: str | None = None, app_name: str = "crowdcast",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the package's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent in local mode, a fresh temporary folder is
    made once per Spark context and registered as its checkpoint folder.
    On a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder "
                "that every executor can reach")
        folder = tempfile.mkdtemp(prefix="crowdcast-")
        spark.sparkContext.setCheckpointDir(folder)
        _LOCAL_FALLBACK[key] = folder
    return _LOCAL_FALLBACK[key]


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder (not created here)."""
    return "/".join([work_root(spark), "crowdcast", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared work folder for one run."""
    return shared_path(spark, *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_root(spark)}/crowdcast/checkpoints")


def reliable_checkpoint(df):
    """``df`` written once to the shared checkpoint folder, lineage cut.

    Used where a result is read more than once and recomputing it could give
    different rows (sampling-based partitioning) or would repeat costly work
    (page parsing).  The files survive the loss of any executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written_once(df):
    """``df`` written as Parquet to a new folder under the shared work folder, and read back.

    Like ``reliable_checkpoint``, for tables as long as the input: compressed by
    column, they take a fraction of a checkpoint's space.  How the rows were dealt
    out and sorted is not kept.
    """
    path = fresh_path(df.sparkSession, "written")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def folder_key(data_dir: str) -> str:
    """A short stable key for a table folder, to keep outputs of different inputs apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
