"""The season panel and everything built on it.

The panel is the mean crowd per (season, home team) over clean games.  It
is small next to the games (one row per team-season), so every operator
here first aggregates -- with a map-side partial aggregate, which keeps the
neutral-site host's many rows from reaching one task -- and only then
shuffles, sorts or joins.

Per home team the panel has at most one row per season, and the season span
is fixed, so windows partitioned by ``home`` over the panel hold a handful
of rows each however many games there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdcast.operators.ranking import top_k, with_position

MEAN = "avg_attendance"


def season_panel(clean: DataFrame, keys: Sequence[str] = ("season", "home"),
                 value: str = "attendance") -> DataFrame:
    """Mean and count of ``value`` per group; a null key is its own group."""
    return clean.groupBy(*keys).agg(F.avg(value).alias(MEAN), F.count(F.lit(1)).alias("games"))


def league_trend(clean: DataFrame, value: str = "attendance") -> DataFrame:
    """League mean per season over games (every game weighs the same)."""
    return season_panel(clean, ["season"], value)


def rank_teams(panel: DataFrame, season: int = 2019, k: int = 5, ascending: bool = False) -> DataFrame:
    """The k best (or worst) teams of one season; ties go to the smaller name."""
    one = panel.where((F.col("season") == F.lit(season)) & F.col("home").isNotNull())
    mean = F.col(MEAN).asc() if ascending else F.col(MEAN).desc()
    ranked = top_k(one.select("home", MEAN), [mean, F.col("home").asc()], k)
    return ranked.select("rank", "home", MEAN)


def team_trend(panel: DataFrame, teams: Sequence[str]) -> DataFrame:
    """Season-by-season means of the listed teams (exact name match)."""
    return panel.where(F.col("home").isin(list(teams))).select("home", "season", MEAN)


def bounded_listing(df: DataFrame, n: int = 9999) -> DataFrame:
    """At most ``n`` rows, in no set order (an inspection view)."""
    return df.limit(n)


def season_slice(panel: DataFrame, season: int = 2019) -> DataFrame:
    """One season's means in a column named after the season."""
    return (panel.where((F.col("season") == F.lit(season)) & F.col("home").isNotNull())
            .select("home", F.col(MEAN).alias(str(season))))


def seasons_side_by_side(panel: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """One row per team: its mean in each listed season, null when absent.

    A single pivoting aggregate on ``home`` over the (small) panel.
    """
    seasons = list(seasons)
    teams = panel.where(F.col("home").isNotNull())
    wide = teams.groupBy("home").pivot("season", seasons).agg(F.first(MEAN))
    return wide.select("home", *[F.col(str(s)).cast("double").alias(str(s)) for s in seasons])


def align_seasons(panel: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Teams with a mean in every listed season, one column per season."""
    wide = seasons_side_by_side(panel, seasons)
    return wide.dropna(subset=[str(s) for s in seasons])


def stack_by_position(frames: Sequence[DataFrame], names: Sequence[str]) -> DataFrame:
    """UNION ALL by position after renaming every frame to ``names``."""
    renamed = [f.toDF(*names) for f in frames]
    out = renamed[0]
    for f in renamed[1:]:
        out = out.union(f)
    return out


def season_windows(panel: DataFrame, windows: Sequence[Sequence[int]]) -> DataFrame:
    """Stack several consecutive-season windows as ``home, year1..yearN``.

    Each window keeps the teams with a mean in all its seasons; windows are
    stacked by position, duplicates kept.
    """
    width = len(windows[0])
    names = ["home"] + [f"year{i + 1}" for i in range(width)]
    return stack_by_position([align_seasons(panel, w) for w in windows], names)


def _lagged(panel: DataFrame, lags: int) -> DataFrame:
    """Per team-season, the means of the ``lags`` previous seasons.

    Range frames look up exactly season - k; a missing season gives NULL,
    so gaps are never bridged (a row-based lag would bridge them).
    """
    teams = panel.where(F.col("home").isNotNull())
    by_team = Window.partitionBy("home").orderBy("season")
    cols = [F.max(MEAN).over(by_team.rangeBetween(-k, -k)).alias(f"lag{k}") for k in range(1, lags + 1)]
    return teams.select("home", "season", MEAN, *cols)


def lag_table(panel: DataFrame, first: int = 2015, last: int = 2019, lags: int = 3) -> DataFrame:
    """Training rows: ``lags`` consecutive past means and the next as label.

    Output ``home, target_season, year1..year{lags+1}``, ``year1`` oldest.
    """
    lagged = _lagged(panel, lags)
    feats = [F.col(f"lag{k}").alias(f"year{lags + 1 - k}") for k in range(lags, 0, -1)]
    label = F.col(MEAN).alias(f"year{lags + 1}")
    rows = lagged.where(F.col("season").between(first + lags, last)).select(
        "home", F.col("season").alias("target_season"), *feats, label)
    return rows.dropna(subset=[f"year{i}" for i in range(1, lags + 2)])


def forecast_inputs(panel: DataFrame, target: int = 2020, lags: int = 3) -> DataFrame:
    """The ``lags`` seasons before ``target`` under the training feature names."""
    wide = seasons_side_by_side(panel, list(range(target - lags, target)))
    names = ["home"] + [f"year{i + 1}" for i in range(lags)]
    return wide.toDF(*names).dropna(subset=names[1:])


def season_change(panel: DataFrame) -> DataFrame:
    """Change from the previous season, only where both seasons have games."""
    lagged = _lagged(panel, 1)
    return (lagged.where(F.col("lag1").isNotNull())
            .select("home", "season", MEAN, F.col("lag1").alias("prev_avg"),
                    (F.col(MEAN) - F.col("lag1")).alias("change")))


def league_delta(panel: DataFrame, league: DataFrame) -> DataFrame:
    """Each team-season's mean against the league mean of the season.

    ``league`` has one row per season and the season span is fixed, so it
    is broadcast; the panel is never shuffled for this join.
    """
    lg = F.broadcast(league.select("season", F.col(MEAN).alias("league_avg")))
    joined = panel.join(lg, "season")
    return joined.select("season", "home", MEAN, "league_avg",
                         (F.col(MEAN) - F.col("league_avg")).alias("delta"))


def season_report(clean: DataFrame, limit: float = 1000.0, value: str = "attendance") -> DataFrame:
    """Per team-season: count, mean, spread, extremes, rank and steadiness.

    ``rank_in_season`` numbers the non-null homes of each season by mean,
    highest first, ties by name; it is computed with ``with_position`` so
    that no season is funnelled into a single task.
    """
    stats = clean.groupBy("season", "home").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(value).alias(MEAN),
        F.stddev_pop(value).alias("stddev_pop"),
        F.min(value).alias("min_attendance"),
        F.max(value).alias("max_attendance"))
    named = stats.where(F.col("home").isNotNull())
    ranked = with_position(named.select("season", "home", MEAN),
                           [F.col(MEAN).desc(), F.col("home").asc()], groups=["season"], name="_pos")
    ranks = ranked.select("season", "home", (F.col("_pos") + 1).cast("int").alias("rank_in_season"))
    out = stats.join(ranks, ["season", "home"], "left")
    return out.select("season", "home", "games", MEAN, "stddev_pop", "min_attendance", "max_attendance",
                      "rank_in_season", (F.col("stddev_pop") < F.lit(limit)).alias("steady"))
