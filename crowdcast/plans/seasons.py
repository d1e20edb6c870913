"""Season-level jobs: the panel, rankings, trends, wide views and lag rows.

All of them start from clean games and the (season, home) panel.  The
``*_SQL`` constants state the same results in plain SQL for the tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crowdcast.operators import panel as panel_ops
from crowdcast.operators.cleaning import OUTLIER_CAP, drop_outliers
from crowdcast.session import folder_key, shared_path
from crowdcast.sources.tables import game_results

HOT_HOST = "Ironvale Centurions"

CLEAN_CTE = "clean AS (SELECT * FROM game_results WHERE attendance < 25000)"
PANEL_CTE = (CLEAN_CTE + ", panel AS (SELECT season, home, avg(attendance) AS avg_attendance, "
             "count(*) AS games FROM clean GROUP BY season, home)")


def clean_games(spark: SparkSession, data_dir: str, cap: int = OUTLIER_CAP) -> DataFrame:
    """Game rows with a known crowd strictly below ``cap`` (the input of every season job)."""
    return drop_outliers(game_results(spark, data_dir), cap=cap)


def panel_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (season, home) panel of clean games, for the jobs built on it."""
    return panel_ops.season_panel(clean_games(spark, data_dir).select("season", "home", "attendance"))


def season_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clean crowd and game count per (season, home)."""
    return panel_of(spark, data_dir).select("season", "home", "avg_attendance", "games")


SEASON_PANEL_SQL = f"WITH {PANEL_CTE} SELECT * FROM panel"


def league_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """League mean per season over clean games, each game weighted equally."""
    return panel_ops.league_trend(clean_games(spark, data_dir).select("season", "attendance"))


LEAGUE_TREND_SQL = f"""
WITH {CLEAN_CTE}
SELECT season, avg(attendance) AS avg_attendance, count(*) AS games FROM clean GROUP BY season
"""


def top_teams(spark: SparkSession, data_dir: str, season: int = 2019, k: int = 5) -> DataFrame:
    """The k home teams with the highest mean clean crowd in ``season``."""
    return panel_ops.rank_teams(panel_of(spark, data_dir), season, k, ascending=False)


def _ranked_sql(direction: str) -> str:
    return f"""
WITH {PANEL_CTE}
SELECT CAST(row_number() OVER (ORDER BY avg_attendance {direction}, home ASC) AS INTEGER) AS rank,
       home, avg_attendance
FROM panel WHERE season = 2019 AND home IS NOT NULL
ORDER BY avg_attendance {direction}, home ASC LIMIT 5
"""


TOP_TEAMS_SQL = _ranked_sql("DESC")


def bottom_teams(spark: SparkSession, data_dir: str, season: int = 2019, k: int = 5) -> DataFrame:
    """The k home teams with the lowest mean clean crowd in ``season``."""
    return panel_ops.rank_teams(panel_of(spark, data_dir), season, k, ascending=True)


BOTTOM_TEAMS_SQL = _ranked_sql("ASC")


def team_trend(spark: SparkSession, data_dir: str, teams: Sequence[str] = (HOT_HOST,)) -> DataFrame:
    """Season-by-season mean clean crowd of the listed home teams."""
    return panel_ops.team_trend(panel_of(spark, data_dir), teams)


TEAM_TREND_SQL = f"""
WITH {PANEL_CTE}
SELECT home, season, avg_attendance FROM panel WHERE home IN ('{HOT_HOST}')
"""


def bounded_listing(spark: SparkSession, data_dir: str, n: int = 9999) -> DataFrame:
    """At most ``n`` panel rows for inspection, in no set order."""
    return panel_ops.bounded_listing(season_panel(spark, data_dir), n)


BOUNDED_LISTING_SQL = SEASON_PANEL_SQL


REPORT_SCHEMA = T.StructType([
    T.StructField("home", T.StringType()),
    T.StructField("games", T.LongType()),
    T.StructField("avg_attendance", T.DoubleType()),
    T.StructField("stddev_pop", T.DoubleType()),
    T.StructField("min_attendance", T.IntegerType()),
    T.StructField("max_attendance", T.IntegerType()),
    T.StructField("rank_in_season", T.IntegerType()),
    T.StructField("steady", T.BooleanType()),
    T.StructField("season", T.IntegerType()),
])


def season_attendance_report(spark: SparkSession, data_dir: str, out_path: str | None = None,
                             limit: float = 1000.0) -> DataFrame:
    """Per team-season figures, written as a table partitioned by season.

    The table replaces any earlier output at ``out_path`` (by default a
    folder under the shared work folder) and is returned as read back.
    """
    out_path = out_path or shared_path(spark, "reports", "season_attendance", folder_key(data_dir))
    report = panel_ops.season_report(clean_games(spark, data_dir).select("season", "home", "attendance"), limit)
    report.write.mode("overwrite").partitionBy("season").parquet(out_path)
    back = spark.read.schema(REPORT_SCHEMA).parquet(out_path)
    return back.select("season", "home", "games", "avg_attendance", "stddev_pop", "min_attendance",
                       "max_attendance", "rank_in_season", "steady")


SEASON_ATTENDANCE_REPORT_SQL = f"""
WITH {CLEAN_CTE},
stats AS (
  SELECT season, home, count(*) AS games, avg(attendance) AS avg_attendance,
         stddev_pop(attendance) AS stddev_pop, min(attendance) AS min_attendance,
         max(attendance) AS max_attendance
  FROM clean GROUP BY season, home)
SELECT season, home, games, avg_attendance, stddev_pop, min_attendance, max_attendance,
       CASE WHEN home IS NULL THEN NULL ELSE CAST(row_number() OVER (
         PARTITION BY season, home IS NULL ORDER BY avg_attendance DESC, home ASC) AS INTEGER) END
         AS rank_in_season,
       stddev_pop < 1000 AS steady
FROM stats
"""


def home_vs_league_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team-season's mean against the league mean of that season."""
    clean = clean_games(spark, data_dir).select("season", "home", "attendance")
    return panel_ops.league_delta(panel_ops.season_panel(clean), panel_ops.league_trend(clean))


HOME_VS_LEAGUE_DELTA_SQL = f"""
WITH {PANEL_CTE},
league AS (SELECT season, avg(attendance) AS league_avg FROM clean GROUP BY season)
SELECT p.season, p.home, p.avg_attendance, l.league_avg, p.avg_attendance - l.league_avg AS delta
FROM panel p JOIN league l ON p.season = l.season
"""


def season_over_season_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of a team's mean from the previous season, where both have games."""
    return panel_ops.season_change(panel_of(spark, data_dir))


SEASON_OVER_SEASON_CHANGE_SQL = f"""
WITH {PANEL_CTE}
SELECT a.home, a.season, a.avg_attendance, b.avg_attendance AS prev_avg,
       a.avg_attendance - b.avg_attendance AS change
FROM panel a JOIN panel b ON a.home = b.home AND b.season = a.season - 1
"""


def season_slice(spark: SparkSession, data_dir: str, season: int = 2019) -> DataFrame:
    """One season's team means in a column named after the season."""
    return panel_ops.season_slice(panel_of(spark, data_dir), season)


SEASON_SLICE_SQL = f"""
WITH {PANEL_CTE}
SELECT home, avg_attendance AS "2019" FROM panel WHERE season = 2019 AND home IS NOT NULL
"""

DEFAULT_SEASONS = (2015, 2016, 2017, 2018, 2019)


def seasons_wide(spark: SparkSession, data_dir: str, seasons: Sequence[int] = DEFAULT_SEASONS) -> DataFrame:
    """Teams present in every listed season, one mean column per season."""
    return panel_ops.align_seasons(panel_of(spark, data_dir), seasons)


def _wide_sql(seasons: Sequence[int], names: Sequence[str]) -> str:
    cols = ", ".join(f"s{s}.avg_attendance AS \"{n}\"" for s, n in zip(seasons, names))
    joins = " ".join(f"JOIN panel s{s} ON s{s}.home = s{seasons[0]}.home AND s{s}.season = {s}"
                     for s in seasons[1:])
    return (f"SELECT s{seasons[0]}.home AS home, {cols} FROM panel s{seasons[0]} {joins} "
            f"WHERE s{seasons[0]}.season = {seasons[0]} AND s{seasons[0]}.home IS NOT NULL")


SEASONS_WIDE_SQL = f"WITH {PANEL_CTE} " + _wide_sql(DEFAULT_SEASONS, [str(s) for s in DEFAULT_SEASONS])

SEASON_WINDOWS = ((2015, 2016, 2017, 2018), (2016, 2017, 2018, 2019))


def stack_season_windows(spark: SparkSession, data_dir: str,
                         windows: Sequence[Sequence[int]] = SEASON_WINDOWS) -> DataFrame:
    """Two four-season windows stacked by position as ``home, year1..year4``."""
    return panel_ops.season_windows(panel_of(spark, data_dir), windows)


STACK_SEASON_WINDOWS_SQL = (
    f"WITH {PANEL_CTE} "
    + " UNION ALL ".join(_wide_sql(w, ["year1", "year2", "year3", "year4"]) for w in SEASON_WINDOWS))


def lag_training_table(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2019,
                       lags: int = 3) -> DataFrame:
    """Three consecutive past season means per team and the next one as label."""
    return panel_ops.lag_table(panel_of(spark, data_dir), first, last, lags)


LAG_TRAINING_TABLE_SQL = f"""
WITH {PANEL_CTE}
SELECT t.home, t.season AS target_season, a.avg_attendance AS year1, b.avg_attendance AS year2,
       c.avg_attendance AS year3, t.avg_attendance AS year4
FROM panel t
JOIN panel a ON a.home = t.home AND a.season = t.season - 3
JOIN panel b ON b.home = t.home AND b.season = t.season - 2
JOIN panel c ON c.home = t.home AND c.season = t.season - 1
WHERE t.season BETWEEN 2018 AND 2019 AND t.home IS NOT NULL
"""


def forecast_inputs(spark: SparkSession, data_dir: str, target: int = 2020, lags: int = 3) -> DataFrame:
    """Each team's means of the seasons before ``target`` as ``year1..year3``."""
    return panel_ops.forecast_inputs(panel_of(spark, data_dir), target, lags)


FORECAST_INPUTS_SQL = f"WITH {PANEL_CTE} " + _wide_sql((2017, 2018, 2019), ["year1", "year2", "year3"])
