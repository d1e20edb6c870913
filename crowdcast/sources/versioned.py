"""Tables kept as numbered version folders.

Upserts without a transactional table format: each change writes a new
folder ``<root>/v=<n>``.  In a small table every version holds all rows, and
readers take the highest complete one.  In an appended table a version holds
only what its batch brought, apart from every ``MERGE_EVERY``th, which takes in
all before it; readers combine the last of these with those that follow.  A
version is complete once Spark's ``_SUCCESS`` marker is in it, so a job
stopped half-way leaves the previous version current.  Old versions are
kept; nothing is deleted here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "v="
MERGE_EVERY = 50


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete version numbers under ``root``, ascending."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def version_path(root: str, n: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{n:08d}"


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """The highest complete version, or None for a table not written yet."""
    found = versions(spark, root)
    if not found:
        return None
    return spark.read.schema(schema).parquet(version_path(root, found[-1]))


def read_appended(spark: SparkSession, root: str, schema: T.StructType, upto: int | None = None) -> DataFrame | None:
    """All rows of an appended table, or of its versions up to ``upto``; None if there are none."""
    found = [v for v in versions(spark, root) if upto is None or v <= upto]
    merged = max((v for v in found if v % MERGE_EVERY == 0), default=0)
    parts = [version_path(root, v) for v in found if v >= merged]
    return spark.read.schema(schema).parquet(*parts) if parts else None


def write_version(df: DataFrame, root: str, n: int) -> str:
    """Write ``df`` as version ``n`` (rewriting that version if it was begun)."""
    path = version_path(root, n)
    df.write.mode("overwrite").parquet(path)
    return path
