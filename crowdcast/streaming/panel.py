"""Streaming jobs over arriving game rows.

``run_season_panel`` keeps crowd sum and count per (season, home) in Spark's
state store.  There is no watermark: a row reported months after its game
still updates its old group, and the state holds one entry per team-season,
which grows with the number of teams, not with the number of rows.  After
every micro-batch the changed groups are merged into a published table
(a new version folder per batch), so readers always see a complete panel.

``run_outlier_alerts`` appends one alert per arriving row at or above the
cap to a file sink; the sink's log and the checkpoint together make every
alert appear exactly once, also across a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crowdcast.operators.cleaning import OUTLIER_CAP, drop_outliers
from crowdcast.sources import versioned
from crowdcast.sources.tables import GAME_RESULTS_SCHEMA

PANEL_STATE_SCHEMA = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("home", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("games", T.LongType()),
])

ALERT_COLUMNS = ("row_index", "season", "date", "home", "visitor", "attendance", "reported_at")


def read_game_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Game rows arriving as Parquet files in ``source_dir``, oldest file first."""
    reader = spark.readStream.schema(GAME_RESULTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def panel_updates(rows: DataFrame, cap: int = OUTLIER_CAP) -> DataFrame:
    """Running crowd sum and game count per (season, home) over clean rows."""
    clean = drop_outliers(rows, cap=cap)
    return clean.groupBy("season", "home").agg(F.sum("attendance").alias("total"),
                                                F.count(F.lit(1)).alias("games"))


def merge_panel(previous: DataFrame | None, changed: DataFrame) -> DataFrame:
    """The previous panel with the changed groups replaced (NULL home matches NULL)."""
    if previous is None:
        return changed
    keep = previous.join(changed, [previous["season"] == changed["season"],
                                   previous["home"].eqNullSafe(changed["home"])], "left_anti")
    return keep.unionByName(changed)


def published_panel(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The latest published panel: season, home, avg_attendance, games."""
    state = versioned.read_latest(spark, table_root, PANEL_STATE_SCHEMA)
    if state is None:
        return None
    return state.select("season", "home", (F.col("total") / F.col("games")).alias("avg_attendance"), "games")


def _previous_version(spark: SparkSession, table_root: str, batch_id: int) -> DataFrame | None:
    earlier = [v for v in versioned.versions(spark, table_root) if v <= batch_id]
    if not earlier:
        return None
    return spark.read.schema(PANEL_STATE_SCHEMA).parquet(versioned.version_path(table_root, earlier[-1]))


def run_season_panel(spark: SparkSession, source_dir: str, table_root: str, checkpoint: str,
                     files_per_batch: int | None = None, available_now: bool = True,
                     cap: int = OUTLIER_CAP) -> StreamingQuery:
    """Start the panel stream; each batch publishes version ``batch_id + 1``.

    Rerunning a batch after a failure rewrites the same version from the
    same predecessor, so a restart neither loses nor double-counts rows.
    """
    updates = panel_updates(read_game_stream(spark, source_dir, files_per_batch), cap)

    def publish(changed: DataFrame, batch_id: int) -> None:
        s = changed.sparkSession
        # the merge reads the batch twice; the state must be aggregated once
        changed = changed.select(*[f.name for f in PANEL_STATE_SCHEMA.fields]).persist()
        merged = merge_panel(_previous_version(s, table_root, batch_id), changed)
        versioned.write_version(merged, table_root, batch_id + 1)
        changed.unpersist()

    writer = (updates.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_outlier_alerts(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True,
                       cap: int = OUTLIER_CAP) -> StreamingQuery:
    """Start the alert stream: rows with attendance at or above ``cap`` go to ``sink_dir``."""
    rows = read_game_stream(spark, source_dir, files_per_batch)
    alerts = rows.where(F.col("attendance") >= F.lit(cap)).select(*ALERT_COLUMNS)
    writer = (alerts.writeStream.outputMode("append").format("parquet")
              .option("path", sink_dir).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_alerts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Alerts written so far (the sink's log lists only committed files)."""
    schema = T.StructType([f for f in GAME_RESULTS_SCHEMA.fields if f.name in ALERT_COLUMNS])
    return spark.read.schema(schema).parquet(sink_dir).select(*ALERT_COLUMNS)
