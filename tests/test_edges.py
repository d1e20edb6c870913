"""Edge cases on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crowdcast.ml import features as feat
from crowdcast.operators import cleaning, matchups, panel, profile, volatility
from crowdcast.operators.ranking import with_position
from crowdcast.sources.tables import GAME_RESULTS_SCHEMA, RIVALRIES_SCHEMA

T0 = dt.datetime(2019, 1, 1, 12, 0)


def games(spark, rows):
    """rows: (row_index, season, home, visitor, attendance) with other columns filled in."""
    full = [(i, s, dt.date(s - 1, 11, 1), v, h, 1, 2, a, T0) for i, s, h, v, a in rows]
    return spark.createDataFrame(full, GAME_RESULTS_SCHEMA)


def test_cap_and_missing_crowds_are_removed(spark):
    g = games(spark, [(1, 2019, "A", "B", 24999), (2, 2019, "A", "B", 25000),
                      (3, 2019, "A", "B", 70000), (4, 2019, "A", "B", None)])
    assert [r.row_index for r in cleaning.drop_outliers(g).collect()] == [1]
    twice = cleaning.drop_outliers(cleaning.drop_outliers(g))
    assert twice.count() == 1
    reasons = {r.row_index: r.reason for r in cleaning.outlier_rows(g).collect()}
    assert reasons == {2: "at_or_above_cap", 3: "at_or_above_cap", 4: "missing"}
    counts = cleaning.row_counts(g).first()
    assert (counts.n_raw, counts.n_clean, counts.n_removed) == (4, 1, 3)


def test_league_mean_weights_games_not_teams(spark):
    g = games(spark, [(1, 2019, "A", "X", 10), (2, 2019, "A", "X", 20), (3, 2019, "B", "X", 60)])
    r = panel.league_trend(g).first()
    assert r.avg_attendance == 30.0 and r.games == 3


def test_single_game_deviations(spark):
    g = games(spark, [(1, 2019, "A", "X", 100)])
    v = volatility.volatility(g, ["home", "season"]).first()
    assert v.stddev_pop == 0.0
    prof = {(r.phase, r.column): r for r in profile.profile(g).collect()}
    assert prof[("raw", "attendance")].stddev is None
    assert prof[("raw", "attendance")].n == 1


def test_profile_of_no_clean_rows_is_null(spark):
    g = games(spark, [(1, 2019, "A", "X", 30000)])
    prof = {(r.phase, r.column): r for r in profile.profile(g).collect()}
    clean = prof[("clean", "attendance")]
    assert clean.n == 0 and clean.mean is None and clean.min is None and clean.max is None


def test_deviation_of_exactly_the_limit_is_not_steady(spark):
    g = games(spark, [(1, 2019, "A", "X", 9000), (2, 2019, "A", "X", 11000), (3, 2019, "B", "X", 5)])
    r = volatility.steady_share(g, 1000).first()
    assert (r.total, r.steady) == (2, 1) and r.share == 0.5


def test_steady_share_of_nothing_is_null(spark):
    g = games(spark, [(1, 2019, "A", "X", 30000)])
    r = volatility.steady_share(cleaning.drop_outliers(g)).first()
    assert (r.total, r.steady, r.share) == (0, 0, None)


def test_ordered_matchups(spark):
    g = games(spark, [(1, 2019, "A", "B", 1), (2, 2019, "A", "B", 1), (3, 2019, "B", "A", 1),
                      (4, 2019, None, "A", 1), (5, 2019, None, "A", 1)])
    got = {(r.home, r.visitor): r.n for r in matchups.matchup_counts(g).collect()}
    assert got == {("A", "B"): 2, ("B", "A"): 1, (None, "A"): 2}


def test_rival_that_never_visited_and_null_visitor(spark):
    g = games(spark, [(1, 2019, "H", "R1", 100), (2, 2019, "H", "R1", 200), (3, 2019, "H", "O", 50),
                      (4, 2019, "H", None, 7000)])
    rv = spark.createDataFrame([("H", "R1", "s1"), ("H", "R1", "s2"), ("H", "R2", "s1")], RIVALRIES_SCHEMA)
    means = {r.rival: (r.avg_attendance, r.games) for r in matchups.rival_means(g, rv, "H").collect()}
    assert means == {"R1": (150.0, 2), "R2": (None, 0)}
    other = matchups.non_rival_mean(g, rv, "H").first()
    assert (other.host, other.avg_attendance, other.games) == ("H", 50.0, 1)
    report = {r.rival: r for r in matchups.rivalry_report(g, rv).collect()}
    assert report["R1"].lift == 100.0 and report["R1"].other_games == 1
    assert report["R2"].rival_avg is None and report["R2"].lift is None and report["R2"].rival_games == 0


def test_gap_season_gives_no_lag_row_and_no_forecast(spark):
    rows = [(i, s, "Gap", "X", 1000 + s) for i, s in enumerate([2015, 2016, 2018, 2019])]
    rows += [(10 + i, s, "Full", "X", 2000 + s) for i, s in enumerate(range(2015, 2020))]
    p = panel.season_panel(games(spark, rows))
    lags = panel.lag_table(p).collect()
    assert sorted((r.home, r.target_season) for r in lags) == [("Full", 2018), ("Full", 2019)]
    r2019 = [r for r in lags if r.target_season == 2019][0]
    assert (r2019.year1, r2019.year2, r2019.year3, r2019.year4) == (4016.0, 4017.0, 4018.0, 4019.0)
    fc = panel.forecast_inputs(p).collect()
    assert [r.home for r in fc] == ["Full"]
    change = {(r.home, r.season) for r in panel.season_change(p).collect()}
    assert ("Gap", 2018) not in change and ("Gap", 2016) in change and ("Gap", 2019) in change


def test_lag_window_equals_joins_then_positional_union(spark):
    rows = [(i * 10 + k, s, f"T{i}", "X", 1000 * i + 7 * s + k)
            for i in range(6) for k in range(3) for s in range(2015 + (i % 3 == 0), 2020)]
    p = panel.season_panel(games(spark, rows))
    by_window = {(r.home, r.year1, r.year2, r.year3, r.year4) for r in panel.lag_table(p).collect()}
    stacked = panel.season_windows(p, [(2015, 2016, 2017, 2018), (2016, 2017, 2018, 2019)])
    by_union = {(r.home, r.year1, r.year2, r.year3, r.year4) for r in stacked.collect()}
    assert by_window == by_union


def test_equal_means_at_rank_five_go_to_the_earlier_name(spark):
    rows = [(i, 2019, name, "X", att) for i, (name, att) in
            enumerate([("E", 10), ("D", 20), ("C", 30), ("B", 40), ("Zed", 5), ("Amy", 5), ("Ann", 5)])]
    top = panel.rank_teams(panel.season_panel(games(spark, rows)), 2019, 5, ascending=False).collect()
    assert [(r.rank, r.home) for r in top] == [(1, "B"), (2, "C"), (3, "D"), (4, "E"), (5, "Amy")]
    bottom = panel.rank_teams(panel.season_panel(games(spark, rows)), 2019, 2, ascending=True).collect()
    assert [r.home for r in bottom] == ["Amy", "Ann"]


def test_season_report_ranks_match_a_window(spark):
    rows = [(i, 2015 + i % 5, f"T{i % 37}", "X", (i * 7919) % 20000) for i in range(2000)]
    rows.append((5000, 2019, None, "X", 99999 % 25000))
    report = panel.season_report(games(spark, rows))
    w = Window.partitionBy("season").orderBy(F.col("avg_attendance").desc(), F.col("home"))
    ref = report.where(F.col("home").isNotNull()).withColumn("ref", F.row_number().over(w))
    assert ref.where(F.col("ref") != F.col("rank_in_season")).count() == 0
    assert report.where(F.col("home").isNull()).first().rank_in_season is None


def test_with_position_matches_row_number_on_ties_and_nulls(spark):
    df = spark.createDataFrame([(i, ["a", "b", None][i % 3], (i * 37) % 11) for i in range(500)],
                               "k long, g string, v long")
    pos = with_position(df, [F.col("v").desc(), F.col("k")], groups=["g"], num_partitions=7)
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("k"))
    ref = pos.withColumn("ref", F.row_number().over(w) - 1)
    assert ref.where(F.col("ref") != F.col("pos")).count() == 0


def test_team_indices_and_one_hot(spark):
    rows = [(i, 2019, name, "VW"[i % 2], 100) for i, name in enumerate(["z", "z", "c", "b", "a"])]
    g = games(spark, rows)
    idx = {r.name: r.idx for r in feat.team_index_table(g).where("column = 'home'").collect()}
    assert idx == {"z": 0, "a": 1, "b": 2, "c": 3}
    encoded, _ = feat.matchup_features(g)
    vecs = {r.home: list(r.v) for r in encoded.select("home", feat.as_array("home_vec").alias("v")).collect()}
    assert vecs["z"] == [1.0, 0.0, 0.0] and vecs["c"] == [0.0, 0.0, 0.0]
    mlidx = {r.home: int(r.home_idx) for r in encoded.select("home", "home_idx").collect()}
    assert mlidx == idx


def test_scale_without_centring(spark):
    df = spark.createDataFrame([(1, 1), (2, 3), (3, 5)], "row_index long, attendance int")
    got = sorted(r.scaled for r in feat.scale_column(df).collect())
    assert got == pytest.approx([0.5, 1.5, 2.5])
    const = spark.createDataFrame([(1, 7), (2, 7)], "row_index long, attendance int")
    assert [r.scaled for r in feat.scale_column(const).collect()] == [0.0, 0.0]


def test_split_is_repeatable_and_independent_of_partitioning(spark):
    df = spark.range(20000).withColumnRenamed("id", "row_index")
    a = df.repartition(3).withColumn("t", feat.split_flag(["row_index"]))
    b = df.repartition(11).withColumn("t", feat.split_flag(["row_index"]))
    joined = a.join(b.withColumnRenamed("t", "u"), "row_index")
    assert joined.where(F.col("t") != F.col("u")).count() == 0
    share = a.where("t").count() / 20000
    assert abs(share - 0.7) < 3 * math.sqrt(0.21 / 20000)


def test_positions_over_all_rows_move_the_rows_once(spark):
    df = spark.range(1000).withColumn("v", F.col("id") % 7)
    pos = with_position(df, [F.col("v"), F.col("id")], num_partitions=5)
    assert "BroadcastHashJoin" in pos._jdf.queryExecution().sparkPlan().toString()
    assert [r["id"] for r in pos.orderBy("pos").collect()] == sorted(range(1000), key=lambda i: (i % 7, i))
