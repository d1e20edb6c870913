"""Model jobs: encodings, the season forecast, matchup models and tuning.

Every job reads the games table of a folder and returns a lazy DataFrame.
Fitted models, training membership, coefficients and holdout metrics are
recorded under the shared work folder (``models/<name>``) so a run can be
audited.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdcast.ml import features as feat
from crowdcast.ml import metrics as met
from crowdcast.ml import models as mdl
from crowdcast.operators import panel as panel_ops
from crowdcast.operators.pages import fixtures_of
from crowdcast.operators.partitioning import spread
from crowdcast.plans.seasons import panel_of
from crowdcast.session import fresh_path, reliable_checkpoint, shared_path
from crowdcast.sources.tables import game_results, schedule_pages

log = logging.getLogger(__name__)

SPLIT_SEED = 42
SPLIT_SHARE = 0.7
FOLD_SEED = 7
FOREST_SEED = 42


# ---------------------------------------------------------------- shared inputs

def matchup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows with ``in_training`` (seeded hash of row_index) and a CV fold."""
    rows = feat.model_rows(game_results(spark, data_dir)).select("row_index", "home", "visitor", "attendance")
    return rows.withColumns({
        "in_training": feat.split_flag(["row_index"], SPLIT_SHARE, SPLIT_SEED),
        "fold": feat.fold_column(["row_index"], 3, FOLD_SEED),
    })


def encoded_pairs(rows: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Training totals of each home and visitor (and ``keys``) with ``features``, and the features of every pair.

    Team encoders are fitted on all rows, held-out ones included.
    """
    encoder = feat.fit_team_encoder(rows)
    train, _ = feat.matchup_features(spread(mdl.pair_totals(rows.where("in_training"), *keys), "home", "visitor"), encoder)
    pairs, _ = feat.matchup_features(rows.select("home", "visitor").distinct(), encoder)
    return train, pairs


def _input_key(rows: DataFrame, *parts: object) -> str:
    """A fingerprint of the model rows and settings, for naming recorded outputs."""
    h = F.xxhash64("row_index", "home", "visitor", "attendance")
    n, s = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(h.cast("decimal(38,0)")), F.lit(0))).first()
    raw = "|".join(str(x) for x in (n, s, *parts))
    return hashlib.sha1(raw.encode()).hexdigest()[:20]


def _record(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def split_sizes(rows: DataFrame) -> DataFrame:
    """Rows in the training and in the held-out part."""
    return rows.agg(F.count_if(F.col("in_training")).alias("training"),
                    F.count_if(~F.col("in_training")).alias("held_out"))


# ---------------------------------------------------------------- encodings

def index_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-role team index by descending game count, ties by name."""
    rows = feat.model_rows(game_results(spark, data_dir))
    return feat.team_index_table(rows)


def one_hot_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model row's home and visitor indicator vectors (last category dropped)."""
    encoded, _ = feat.matchup_features(feat.model_rows(game_results(spark, data_dir)))
    # a row is short until its indicators are written out, so rows are dealt out before
    return spread(encoded.select("row_index", "home_vec", "visitor_vec"), "row_index").select(
        "row_index", feat.as_array("home_vec").alias("home_vec"), feat.as_array("visitor_vec").alias("visitor_vec"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home then visitor indicators as one feature list, beside the label."""
    encoded, _ = feat.matchup_features(feat.model_rows(game_results(spark, data_dir)))
    return spread(encoded.select("row_index", "features", "attendance"), "row_index").select(
        "row_index", feat.as_array("features").alias("features"), F.col("attendance").cast("double").alias("label"))


def scale_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance divided by its sample deviation over model rows, not centred."""
    rows = feat.model_rows(game_results(spark, data_dir)).select("row_index", "attendance")
    return feat.scale_column(rows, "attendance", "scaled")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model row's part: training (about 70%) or held out, repeatably.

    Both parts stay cached for the fits that follow, and their sizes are
    logged and recorded under ``models/split/<input key>/split_sizes``.
    """
    rows = matchup_rows(spark, data_dir).persist()
    sizes = split_sizes(rows)
    base = shared_path(spark, "models", "split", _input_key(rows, "split", SPLIT_SHARE, SPLIT_SEED))
    _record(sizes, f"{base}/split_sizes")
    recorded = spark.read.parquet(f"{base}/split_sizes").first()
    log.info("training rows: %d, held-out rows: %d", recorded["training"], recorded["held_out"])
    return rows.select("row_index", "in_training")


# ---------------------------------------------------------------- matchup linear model

def _fit_matchup_linear(spark: SparkSession, data_dir: str):
    """The fitted model and all rows scored by it, written once."""
    rows = matchup_rows(spark, data_dir).persist()
    train, pairs = encoded_pairs(rows)
    model = mdl.fit_matchup_linear(train)
    scored = reliable_checkpoint(with_predictions(rows, model, pairs))
    rows.unpersist()
    return model, scored


def with_predictions(rows: DataFrame, model: PipelineModel | None, pairs: DataFrame) -> DataFrame:
    """Games with the prediction for their home and visitor beside the actual crowd."""
    predicted = mdl.predict(model, pairs).select("home", "visitor", "prediction")
    return rows.join(predicted, ["home", "visitor"]).select(
        "row_index", "home", "visitor", "in_training", "prediction", F.col("attendance").alias("actual"))


def matchup_crowd_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted crowd per model row from home and visitor, trained on about 70%.

    Records the training split sizes and holdout metrics next to the model.
    """
    model, scored = _fit_matchup_linear(spark, data_dir)
    key = _input_key(scored.withColumnRenamed("actual", "attendance"), "matchup_linear")
    base = shared_path(spark, "models", "matchup_linear", key)
    if model:
        _record(model.effects.withColumn("mean", F.lit(model.mean)), f"{base}/model")
    _record(split_sizes(scored), f"{base}/split_sizes")
    _record(met.regression_metrics(scored.where(~F.col("in_training")), "actual"), f"{base}/holdout_metrics")
    return scored


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out clean games: the matchup linear model's prediction beside the crowd."""
    _, scored = _fit_matchup_linear(spark, data_dir)
    return scored.where(~F.col("in_training")).select("row_index", "home", "visitor", "prediction", "actual")


# ---------------------------------------------------------------- forests

def _held_out(rows: DataFrame, model: PipelineModel | None, pairs: DataFrame) -> DataFrame:
    return with_predictions(rows.where(~F.col("in_training")), model, pairs).drop("in_training")


def matchup_forest(spark: SparkSession, data_dir: str, max_depth: int = 5, num_trees: int = 20) -> DataFrame:
    """Held-out crowds predicted by a random forest on the team indicators.

    The work of a tree level grows with the pairs of teams, not with the number of indicators.
    """
    rows = matchup_rows(spark, data_dir)
    train, pairs = encoded_pairs(rows)
    return _held_out(rows, mdl.fit_forest(train, max_depth=max_depth, num_trees=num_trees, seed=FOREST_SEED), pairs)


def matchup_forest_categorical(spark: SparkSession, data_dir: str, max_depth: int = 5,
                               num_trees: int = 20) -> DataFrame:
    """Held-out crowds predicted by a random forest on home and visitor as two categories.

    Each team is a category of its own, and a split can send any set of them to
    one side.  The cost of a tree level does not depend on the number of teams.
    """
    rows = matchup_rows(spark, data_dir)
    indexer = feat.team_encoder().fit(rows)

    def encode(df: DataFrame) -> DataFrame:
        return feat.assembler(["home_idx", "visitor_idx"]).transform(indexer.transform(df))

    train = encode(spread(mdl.pair_totals(rows.where("in_training")), "home", "visitor"))
    most = max(len(labels) for labels in indexer.stages[0].labelsArray)
    model = mdl.fit_categorical_forest(train, most, max_depth=max_depth, num_trees=num_trees, seed=FOREST_SEED)
    return _held_out(rows, model, encode(rows.select("home", "visitor").distinct()))


def tuned_forest(spark: SparkSession, data_dir: str, depths=mdl.FULL_DEPTHS,
                 trees=mdl.FULL_TREES) -> tuple[mdl.ForestSearch, DataFrame]:
    """The cross-validated forest search, and the held-out rows scored by its winner.

    The holdout metrics are recorded under ``models/forest_tuning``.
    """
    rows = matchup_rows(spark, data_dir)
    train, pairs = encoded_pairs(rows, "fold")
    base = fresh_path(spark, "models", "forest_tuning")
    search = mdl.tune_forest(train, f"{base}/nodes", depths, trees, fold_col="fold", seed=FOREST_SEED)
    held = _held_out(rows, search.model, pairs)
    _record(met.regression_metrics(held, "actual"), f"{base}/holdout_metrics")
    return search, held


def forest_tuning(spark: SparkSession, data_dir: str, depths=mdl.FULL_DEPTHS, trees=mdl.FULL_TREES) -> DataFrame:
    """Three-fold cross-validated RMSE for every (depth, tree count) pair, best marked.

    The best pair is refitted on all training rows and scores the held-out
    rows; those holdout metrics are recorded with the search.
    """
    search, _ = tuned_forest(spark, data_dir, depths, trees)
    return mdl.grid_scores(spark, search)


def model_params(spark: SparkSession, data_dir: str, depths=mdl.FULL_DEPTHS, trees=mdl.FULL_TREES) -> DataFrame:
    """Settings of the forest estimator searched over and of the winning forest."""
    search, _ = tuned_forest(spark, data_dir, depths, trees)
    estimator = mdl.forest(seed=FOREST_SEED)
    best = search.model.stages[-1]
    return mdl.param_rows(spark, [("estimator", estimator), ("best_forest", best)])


def linear_model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main settings of the season lag model and of the matchup linear model.

    Every setting of both, defaults included, is recorded under
    ``models/linear_settings``.
    """
    fitted = {"season_linear": mdl.linear(mdl.LAG_LABEL), "matchup_linear": mdl.matchup_linear()}
    _record(mdl.param_rows(spark, list(fitted.items())), f"{fresh_path(spark, 'models', 'linear_settings')}/params")
    teams = feat.team_index_table(feat.model_rows(game_results(spark, data_dir))).groupBy("column").count()
    indicators = sum(r["count"] - 1 for r in teams.collect())  # one row for each role
    features = {"season_linear": len(mdl.LAG_FEATURES), "matchup_linear": indicators}
    rows = [(name, m.getLabelCol(), features[name], m.getElasticNetParam(), m.getRegParam(), m.getFitIntercept())
            for name, m in fitted.items()]
    return spark.createDataFrame(rows, "model string, label string, features bigint, elastic_net double, "
                                       "regularisation double, fit_intercept boolean")


# ---------------------------------------------------------------- season lag model

def lag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag rows (2018 and 2019 targets) with ``in_training`` by hash of home and season."""
    lags = panel_ops.lag_table(panel_of(spark, data_dir), 2015, 2019, 3)
    key = F.concat(F.col("home"), F.lit(":"), F.col("target_season").cast("string"))
    return lags.withColumn("in_training", feat.split_flag([key], SPLIT_SHARE, SPLIT_SEED))


def _fit_lag(spark: SparkSession, data_dir: str):
    rows = reliable_checkpoint(lag_rows(spark, data_dir))
    model = mdl.fit_lag_model(rows.where(F.col("in_training")))
    return model, rows


def lag_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The season lag model's intercept and three weights, NULL if there are no rows to fit; training rows recorded."""
    model, rows = _fit_lag(spark, data_dir)
    base = shared_path(spark, "models", "season_linear", _lag_key(rows))
    _record(rows.where(F.col("in_training")).select("home", "target_season"), f"{base}/training_rows")
    return mdl.coefficients(spark, model)


def _lag_key(rows: DataFrame) -> str:
    n, s = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("home", "target_season", "year4")
                                                        .cast("decimal(38,0)")), F.lit(0))).first()
    return hashlib.sha1(f"{n}|{s}".encode()).hexdigest()[:20]


def lag_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out lag rows scored by the season lag model; no prediction if no rows were left to fit it on."""
    model, rows = _fit_lag(spark, data_dir)
    held = mdl.predict(model, rows.where(~F.col("in_training")))
    return held.select("home", "target_season", "year1", "year2", "year3", "year4", "prediction")


def season_forecast(spark: SparkSession, data_dir: str, target: int = 2020) -> DataFrame:
    """Each team's forecast mean for ``target`` from its three previous season means.

    Records the training rows, the weights and intercept, and the holdout
    metrics of the lag model; returns the forecast inputs with predictions.
    """
    model, rows = _fit_lag(spark, data_dir)
    base = shared_path(spark, "models", "season_linear", _lag_key(rows))
    _record(rows.where(F.col("in_training")).select("home", "target_season"), f"{base}/training_rows")
    _record(mdl.coefficients(spark, model), f"{base}/coefficients")
    held = mdl.predict(model, rows.where(~F.col("in_training")))
    _record(met.regression_metrics(held, "year4"), f"{base}/holdout_metrics")
    inputs = panel_ops.forecast_inputs(panel_of(spark, data_dir), target, 3)
    return mdl.predict(model, inputs).select("home", "year1", "year2", "year3", "prediction")


def forecast_backtest(spark: SparkSession, data_dir: str, target: int = 2019) -> DataFrame:
    """The season forecast for ``target``, learnt from earlier seasons only, beside the actual means.

    Records the error metrics of the model and of the simple forecast that the
    last season's mean repeats.  Without earlier seasons to learn from, the
    predictions are NULL.
    """
    rows = reliable_checkpoint(panel_ops.lag_table(panel_of(spark, data_dir), 2015, target, 3))
    earlier, tested = rows.where(F.col("target_season") < target), rows.where(F.col("target_season") == target)
    scored = mdl.predict(mdl.fit_lag_model(earlier), tested)
    errors = [met.regression_metrics(scored, "year4", by).select(F.lit(name).alias("forecast"), "*")
              for name, by in (("model", "prediction"), ("last_season", "year3"))]
    _record(errors[0].unionByName(errors[1]), f"{fresh_path(spark, 'models', 'forecast_backtest')}/metrics")
    return scored.select("home", "year1", "year2", "year3", "prediction", F.col("year4").alias("actual"))


# ---------------------------------------------------------------- fixtures

def fixture_crowd_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast crowds of the games that saved schedule pages list as not yet played.

    The matchup linear model is fitted on all clean games.  A game has no
    prediction if its home team never hosts or its visitor never visits in them.
    """
    fixtures = reliable_checkpoint(fixtures_of(schedule_pages(spark, data_dir)))
    games = mdl.pair_totals(feat.model_rows(game_results(spark, data_dir)))
    encoder = feat.fit_team_encoder(games)
    model = mdl.fit_matchup_linear(feat.matchup_features(spread(games, "home", "visitor"), encoder)[0])
    # unseen teams are skipped here and come back without a prediction
    pairs, _ = feat.matchup_features(fixtures.select("home", "visitor").distinct(), replace(encoder, handle_invalid="skip"))
    return fixtures.join(mdl.predict(model, pairs).select("home", "visitor", "prediction"), ["home", "visitor"], "left").select(
        *fixtures.columns, "prediction")


# ---------------------------------------------------------------- metrics

def regression_metrics(spark: SparkSession, data_dir: str, depths=mdl.FULL_DEPTHS,
                       trees=mdl.FULL_TREES) -> DataFrame:
    """Holdout metrics of the season lag model, the matchup linear model and the tuned forest."""
    lag_model, lag = _fit_lag(spark, data_dir)
    season = met.regression_metrics(mdl.predict(lag_model, lag.where(~F.col("in_training"))), "year4")
    _, scored = _fit_matchup_linear(spark, data_dir)
    matchup = met.regression_metrics(scored.where(~F.col("in_training")), "actual")
    _, held = tuned_forest(spark, data_dir, depths, trees)
    tuned = met.regression_metrics(held, "actual")
    parts = [season.select(F.lit("season_linear").alias("model"), "*"),
             matchup.select(F.lit("matchup_linear").alias("model"), "*"),
             tuned.select(F.lit("matchup_forest").alias("model"), "*")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
