"""Model laws on the stored tables: least squares, forests and the search."""

from __future__ import annotations

import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdcast.ml import features as feat
from crowdcast.plans import models
from crowdcast.sources.tables import GAME_RESULTS_SCHEMA, game_results


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_matchup_linear_residuals_sum_to_zero(spark, small_dir):
    scored = models.matchup_crowd_model(spark, small_dir)
    train = scored.where("in_training").withColumn("r", F.col("actual") - F.col("prediction"))
    total = train.agg(F.sum("actual")).first()[0]
    assert abs(train.agg(F.sum("r")).first()[0]) / total < 1e-6
    for key in ("home", "visitor"):
        largest = train.groupBy(key).agg(F.abs(F.sum("r")).alias("s")).agg(F.max("s")).first()[0]
        assert largest / total < 1e-6
        share = F.abs(F.sum("r")) / F.sum("actual")
        worst = train.groupBy(key).agg(share.alias("s")).agg(F.max("s")).first()[0]
        assert worst < 1e-3
    per_pair = scored.groupBy("home", "visitor").agg(F.countDistinct(F.round("prediction", 6)).alias("k"))
    assert per_pair.agg(F.max("k")).first()[0] == 1


def test_lag_model_is_least_squares(spark, small_dir):
    coef = {r.term: r.value for r in models.lag_model_fit(spark, small_dir).collect()}
    rows = models.lag_rows(spark, small_dir).where("in_training").toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[["year1", "year2", "year3"]].to_numpy()])
    beta, *_ = np.linalg.lstsq(x, rows["year4"].to_numpy(), rcond=None)
    got = np.array([coef["intercept"], coef["year1"], coef["year2"], coef["year3"]])
    assert np.allclose(got, beta, rtol=1e-6, atol=1e-4)
    held = models.lag_model_holdout(spark, small_dir).toPandas()
    pred = beta[0] + held[["year1", "year2", "year3"]].to_numpy() @ beta[1:]
    assert np.allclose(held["prediction"], pred, rtol=1e-6)


def test_forecast_uses_2017_to_2019(spark, small_dir):
    fc = models.season_forecast(spark, small_dir)
    wide = models.panel_of(spark, small_dir).where("season = 2019 and home is not null")
    joined = fc.join(wide, "home")
    assert joined.where(F.abs(F.col("year3") - F.col("avg_attendance")) > 1e-9).count() == 0


def test_forest_beats_the_training_mean(spark, small_dir):
    held = models.matchup_forest(spark, small_dir)
    rows = models.matchup_rows(spark, small_dir)
    mean, lo, hi = rows.where("in_training").agg(F.avg("attendance"), F.min("attendance"),
                                                 F.max("attendance")).first()
    err = held.agg(F.avg((F.col("prediction") - F.col("actual")) ** 2)).first()[0]
    base = held.agg(F.avg((F.lit(mean) - F.col("actual")) ** 2)).first()[0]
    assert err < base
    assert held.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0


def test_small_search_scores_every_point_and_marks_the_best(spark, small_dir):
    grid = models.forest_tuning(spark, small_dir, depths=(2, 4), trees=(2, 3)).collect()
    assert len(grid) == 4 and all(r.rmse > 0 for r in grid)
    best = [r for r in grid if r.best]
    assert len(best) == 1 and best[0].rmse == min(r.rmse for r in grid)
    params = models.model_params(spark, small_dir, depths=(2, 4), trees=(2, 3))
    chosen = {r.param: r.value for r in params.where("model = 'best_forest'").collect()}
    assert (int(chosen["maxDepth"]), int(chosen["numTrees"])) == (best[0].max_depth, best[0].num_trees)


def test_index_table_matches_the_fitted_indexer(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    table = {(r.column, r.name): r.idx for r in models.index_teams(spark, data_dir).collect()}
    encoded, _ = feat.matchup_features(models.matchup_rows(spark, data_dir))
    fitted = set()
    for role in ("home", "visitor"):
        for r in encoded.select(role, f"{role}_idx").distinct().collect():
            fitted.add(((role, r[0]), int(r[1])))
    assert fitted == set(table.items())


def test_metrics_cover_all_three_models(spark, small_dir):
    got = {r["model"]: r for r in models.regression_metrics(spark, small_dir, depths=(2, 3), trees=(2,)).collect()}
    assert set(got) == {"season_linear", "matchup_linear", "matchup_forest"}
    scored = models.actual_vs_predicted(spark, small_dir).toPandas()
    error = scored["prediction"] - scored["actual"]
    assert got["matchup_linear"].n == len(scored)
    assert np.isclose(got["matchup_linear"].mse, (error ** 2).mean())
    assert np.isclose(got["matchup_linear"].mae, error.abs().mean())


def test_role_with_one_team_has_no_indicators(spark):
    rows = spark.createDataFrame([(1, "A", "X", 5), (2, "A", "Y", 6), (3, "A", "X", 7)],
                                 "row_index long, home string, visitor string, attendance int")
    encoded, _ = feat.matchup_features(rows)
    got = [tuple(r) for r in encoded.orderBy("row_index").select(
        feat.as_array("home_vec"), feat.as_array("visitor_vec"), feat.as_array("features")).collect()]
    assert got == [([], [1.0], [1.0]), ([], [0.0], [0.0]), ([], [1.0], [1.0])]


def test_categorical_forest_beats_the_training_mean(spark, small_dir):
    held = models.matchup_forest_categorical(spark, small_dir)
    mean = models.matchup_rows(spark, small_dir).where("in_training").agg(F.avg("attendance")).first()[0]
    ours, plain = held.agg(F.avg((F.col("prediction") - F.col("actual")) ** 2),
                           F.avg((F.lit(mean) - F.col("actual")) ** 2)).first()
    assert ours < plain


def test_linear_settings_count_the_indicators(spark, small_dir):
    got = {r["model"]: r for r in models.linear_model_settings(spark, small_dir).collect()}
    encoded = models.encoded_pairs(models.matchup_rows(spark, small_dir))[1].select(F.size(feat.as_array("features"))).first()[0]
    assert (got["season_linear"].features, got["matchup_linear"].features) == (3, encoded)


def test_backtest_learns_from_earlier_seasons_only(spark, small_dir):
    got = models.forecast_backtest(spark, small_dir).toPandas()
    rows = models.lag_rows(spark, small_dir).toPandas()
    train, tested = rows[rows["target_season"] < 2019], rows[rows["target_season"] == 2019]
    x = np.column_stack([np.ones(len(train)), train[["year1", "year2", "year3"]].to_numpy()])
    beta, *_ = np.linalg.lstsq(x, train["year4"].to_numpy(), rcond=None)
    assert sorted(got["home"]) == sorted(tested["home"])
    assert np.allclose(got["prediction"], beta[0] + got[["year1", "year2", "year3"]].to_numpy() @ beta[1:], rtol=1e-6)
    untrained = models.forecast_backtest(spark, small_dir, target=2018)
    assert untrained.count() > 0 and untrained.where("prediction is not null").count() == 0


def test_fixture_forecast_is_least_squares_over_all_clean_games(spark, small_dir):
    got = models.fixture_crowd_forecast(spark, small_dir).toPandas()
    rows = feat.model_rows(game_results(spark, small_dir)).select("home", "visitor", "attendance").toPandas()
    homes, visitors = ({n: i for i, n in enumerate(sorted(set(rows[c])))} for c in ("home", "visitor"))
    x = np.zeros((len(rows), len(homes) + len(visitors)))
    x[np.arange(len(rows)), rows["home"].map(homes)] = 1
    x[np.arange(len(rows)), len(homes) + rows["visitor"].map(visitors)] = 1
    beta, *_ = np.linalg.lstsq(x.T @ x, x.T @ rows["attendance"].to_numpy(float), rcond=None)
    expected = [beta[homes[h]] + beta[len(homes) + visitors[v]] if h in homes and v in visitors else np.nan
                for h, v in zip(got["home"], got["visitor"])]
    assert len(got) and np.isfinite(expected).any()
    assert np.allclose(got["prediction"].astype(float), expected, rtol=1e-4, equal_nan=True)


@pytest.fixture
def few_games(spark, tmp_path):
    """A function that writes a folder with made-up games of one season; each game has teams of its own."""

    def write(n):
        columns = ("row_index long, season int, date date, visitor string, home string, visitor_goals int, home_goals int, "
                   "attendance int, reported_at timestamp")
        rows = [(i, 2019, None, f"visitor {i}", f"host {i}", 1, 2, 9000 + 100 * i, None) for i in range(n)]
        spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/{n}/game_results.parquet")
        return f"{tmp_path}/{n}"

    return write


def test_categorical_forest_takes_more_teams_than_training_games(spark, few_games):
    held = models.matchup_forest_categorical(spark, few_games(60)).collect()
    assert 0 < len(held) < 60 and all(9000 <= r.prediction <= 14900 for r in held)


def test_models_without_training_rows_predict_nothing(spark, few_games):
    one_season, no_games = few_games(5), few_games(0)
    for folder in (one_season, no_games):
        assert [tuple(r) for r in models.lag_model_fit(spark, folder).collect()] == [
            (t, None) for t in ("intercept", "year1", "year2", "year3")]
        assert models.lag_model_holdout(spark, folder).count() == models.season_forecast(spark, folder).count() == 0
    for job in (models.matchup_crowd_model, models.matchup_forest, models.matchup_forest_categorical):
        assert job(spark, no_games).count() == 0


def test_indicators_nobody_reads_cost_the_linear_model_no_look_up(spark):
    """With very many teams, looking up each one's index would take longer than fitting its effect."""
    games = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 20.0), ("b", "x", 5.0)], "home string, visitor string, crowd double")
    encoded, encoder = feat.matchup_features(games)
    plan = encoded.select("home", "visitor", "crowd")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "UDF" not in plan
    got = {(r.home, r.visitor): (r.home_idx, r.visitor_idx, r.features.toArray().tolist()) for r in encoded.collect()}
    assert got == {("a", "x"): (0, 0, [1, 1]), ("a", "y"): (0, 1, [1, 0]), ("b", "x"): (1, 0, [0, 1])}
    new = spark.createDataFrame([("a", "x"), ("c", "x"), ("a", None)], "home string, visitor string")
    assert feat.matchup_features(new, replace(encoder, handle_invalid="skip"))[0].count() == 1
    with pytest.raises(Exception, match="was not there"):
        feat.matchup_features(new, encoder)[0].collect()


def test_indicator_rows_are_written_out_by_many_tasks(spark, tmp_path):
    """One short file of games becomes very wide rows, too many for the task that read it."""
    rows = [(i, 2019, None, f"v{i % 7}", f"h{i % 9}", 1, 0, 100 + i, None) for i in range(200)]
    spark.createDataFrame(rows, GAME_RESULTS_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/game_results.parquet")
    for job, width in ((models.one_hot_teams, 8), (models.assemble_features, 14)):
        got = job(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).collect()
        assert len(got) == 200 and {len(r[1]) for r in got} == {width} and len({r.task for r in got}) > 4
