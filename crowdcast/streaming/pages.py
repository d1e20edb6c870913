"""Streaming refresh of the games table from arriving schedule-page fetches.

Each micro-batch of fetches is parsed once, checked, and split: rejected
fetches go to a quarantine folder with their reason, accepted ones are added
to the games table.  Readers keep, per url, the rows of the fetch with the
greatest (fetched_at, fetch_id), so a late older fetch never replaces a newer
one and batches may arrive in any order.  Batch ``n`` writes quarantine part
``batch=n`` and table version ``n + 1``; a replayed batch rewrites exactly
those, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdcast.operators import pages as page_ops
from crowdcast.operators.pages import GAMES_BY_URL_SCHEMA, accepted_rows
from crowdcast.sources import versioned
from crowdcast.sources.tables import SCHEDULE_PAGES_SCHEMA

QUARANTINE_COLUMNS = ("fetch_id", "url", "fetched_at", "status_code", "reason")


def read_page_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEDULE_PAGES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def add_fetches(spark: SparkSession, table_root: str, rows: DataFrame, version: int) -> None:
    """Add the game rows of accepted fetches as a version of the games table; earlier ones stay as they are."""
    if version % versioned.MERGE_EVERY == 0:
        rows = page_ops.upsert_by_url(
            versioned.read_appended(spark, table_root, GAMES_BY_URL_SCHEMA, version - 1), rows)
    versioned.write_version(rows, table_root, version)


def current_games(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The games of each url's newest fetch."""
    table = versioned.read_appended(spark, table_root, GAMES_BY_URL_SCHEMA)
    return None if table is None else page_ops.listed_games(page_ops.upsert_by_url(None, table))


def run_page_refresh(spark: SparkSession, source_dir: str, table_root: str, quarantine_dir: str,
                     checkpoint: str, files_per_batch: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Start the page-refresh stream."""
    fetches = read_page_stream(spark, source_dir, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        checked = page_ops.with_rejection_reason(page_ops.extract_lists(batch)).drop("html").persist()
        (checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
         .write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}"))
        add_fetches(s, table_root, accepted_rows(checked), batch_id + 1)
        checked.unpersist()

    writer = fetches.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
