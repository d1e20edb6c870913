"""Saved schedule pages stored as one HTML file per fetch.

Besides the ``schedule_pages`` table, pages can be read straight from a
folder of saved files.  Each file becomes one fetch: its path is the
address (the season is read from the ``<LEAGUE>_<SEASON>_games.html`` file
name like from a url), its modification time the fetch time, and it has no
HTTP status -- which the checks treat as success.  Files are read whole,
one row per file, and spread over tasks by Spark's file splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdcast.sources.tables import SCHEDULE_PAGES_SCHEMA


def read_saved_pages(spark: SparkSession, path: str) -> DataFrame:
    """Saved page files under ``path`` in the ``schedule_pages`` layout."""
    files = spark.read.option("wholetext", "true").text(path)
    pages = files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("fetch_id"),
        F.col("_metadata.file_path").alias("url"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(None).cast("int").alias("status_code"),
        F.col("value").alias("html"))
    return pages.select(*[F.col(f.name).cast(f.dataType) for f in SCHEDULE_PAGES_SCHEMA.fields])
