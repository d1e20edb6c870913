"""Streaming jobs survive a stop between arrivals and match the batch result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from crowdcast.operators import panel as panel_ops
from crowdcast.operators.cleaning import drop_outliers
from crowdcast.session import shared_path
from crowdcast.sources import versioned
from crowdcast.plans.pages import refresh_games_from_pages
from crowdcast.sources.tables import game_results, schedule_pages
from crowdcast.streaming import pages as page_stream
from crowdcast.streaming import panel as panel_stream
from tests.conftest import rows_equal


def _arrivals(spark, data_dir, folder):
    """Write the games as two waves of files, early and late reports."""
    games = game_results(spark, data_dir)
    stamps = games.select(F.unix_timestamp("reported_at").alias("s"))
    mid = stamps.approxQuantile("s", [0.5], 0.001)[0]
    games.where(F.unix_timestamp("reported_at") <= mid).repartition(3).write.parquet(f"{folder}/wave1")
    games.where(F.unix_timestamp("reported_at") > mid).repartition(3).write.parquet(f"{folder}/wave2")


def test_panel_and_alerts_survive_a_restart(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    run = shared_path(spark, "test_streams", uuid.uuid4().hex)
    _arrivals(spark, data_dir, run)
    source = f"{run}/source"
    spark.read.parquet(f"{run}/wave1").write.parquet(f"{source}/part1")
    q = panel_stream.run_season_panel(spark, f"{source}/*", f"{run}/panel", f"{run}/ckpt", files_per_batch=1)
    q.awaitTermination()
    a = panel_stream.run_outlier_alerts(spark, f"{source}/*", f"{run}/alerts", f"{run}/ackpt", files_per_batch=1)
    a.awaitTermination()
    first = panel_stream.published_panel(spark, f"{run}/panel").count()
    assert first > 0
    spark.read.parquet(f"{run}/wave2").write.parquet(f"{source}/part2")
    panel_stream.run_season_panel(spark, f"{source}/*", f"{run}/panel", f"{run}/ckpt",
                                  files_per_batch=2).awaitTermination()
    panel_stream.run_outlier_alerts(spark, f"{source}/*", f"{run}/alerts", f"{run}/ackpt",
                                    files_per_batch=2).awaitTermination()
    games = game_results(spark, data_dir)
    want = panel_ops.season_panel(drop_outliers(games))
    got = panel_stream.published_panel(spark, f"{run}/panel")
    rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    alerts = panel_stream.read_alerts(spark, f"{run}/alerts")
    expect = games.where("attendance >= 25000").select("row_index")
    assert alerts.count() == expect.count()
    assert alerts.select("row_index").distinct().count() == expect.count()


def test_page_refresh_survives_a_restart_with_old_fetches_arriving_late(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    run = shared_path(spark, "test_streams", uuid.uuid4().hex)
    fetches = schedule_pages(spark, data_dir)
    stamps = fetches.select(F.unix_timestamp("fetched_at").alias("s"))
    mid = stamps.approxQuantile("s", [0.5], 0.0)[0]
    fetches.where(F.unix_timestamp("fetched_at") > mid).repartition(2).write.parquet(f"{run}/source/newer")
    q = page_stream.run_page_refresh(spark, f"{run}/source/*", f"{run}/games", f"{run}/quarantine",
                                     f"{run}/ckpt", files_per_batch=1)
    q.awaitTermination()
    fetches.where(F.unix_timestamp("fetched_at") <= mid).repartition(2).write.parquet(f"{run}/source/older")
    page_stream.run_page_refresh(spark, f"{run}/source/*", f"{run}/games", f"{run}/quarantine",
                                 f"{run}/ckpt", files_per_batch=1).awaitTermination()
    got = page_stream.current_games(spark, f"{run}/games")
    want = refresh_games_from_pages(spark, data_dir, table_root=f"{run}/batch_table")
    rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    rejected = spark.read.parquet(f"{run}/quarantine").select("fetch_id").distinct().count()
    assert rejected > 0


def test_refresh_leaves_earlier_versions_alone_and_merges_now_and_then(spark, monkeypatch):
    monkeypatch.setattr(versioned, "MERGE_EVERY", 3)
    root = shared_path(spark, "test_tables", uuid.uuid4().hex)
    schema = page_stream.GAMES_BY_URL_SCHEMA

    def rows(url, fetch, games):
        made_up = spark.createDataFrame([(url, p, fetch) for p in games], "url string, pos int, fetch_id long")
        return made_up.selectExpr("*", "timestamp_seconds(fetch_id) AS fetched_at").select(
            *[F.col(f.name) if f.name in ("url", "pos", "fetch_id", "fetched_at")
              else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])

    # the newest fetch of b lists no games; the fetch of a that arrives last is an old one
    batches = [("a", 5, (0, 1)), ("b", 1, (0,)), ("b", 2, (None,)), ("a", 3, (0, 1, 2)), ("c", 4, (0,))]
    sizes = []
    for i, batch in enumerate(batches):
        page_stream.add_fetches(spark, root, rows(*batch), i + 1)
        sizes.append(spark.read.schema(schema).parquet(versioned.version_path(root, i + 1)).count())
    assert sizes == [2, 1, 3, 3, 1]
    got = page_stream.current_games(spark, root).select("url", "fetch_id", "pos").collect()
    assert sorted(map(tuple, got)) == [("a", 5, 0), ("a", 5, 1), ("c", 4, 0)]
