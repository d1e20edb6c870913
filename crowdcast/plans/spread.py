"""Jobs on how crowds spread: deviations, quantiles and distinct visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdcast.operators import sketches, volatility as vol
from crowdcast.plans.seasons import CLEAN_CTE, clean_games
from crowdcast.sources.tables import game_results


def team_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population deviation of clean crowds per home team over all seasons."""
    return vol.volatility(clean_games(spark, data_dir), ["home"]).select("home", "stddev_pop", "games")


TEAM_VOLATILITY_SQL = f"""
WITH {CLEAN_CTE}
SELECT home, stddev_pop(attendance) AS stddev_pop, count(*) AS games FROM clean GROUP BY home
"""


def team_season_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population deviation of clean crowds per home team and season."""
    return (vol.volatility(clean_games(spark, data_dir), ["home", "season"])
            .select("home", "season", "stddev_pop", "games"))


TEAM_SEASON_VOLATILITY_SQL = f"""
WITH {CLEAN_CTE}
SELECT home, season, stddev_pop(attendance) AS stddev_pop, count(*) AS games
FROM clean GROUP BY home, season
"""


def steady_share(spark: SparkSession, data_dir: str, limit: float = 1000.0) -> DataFrame:
    """Team-seasons, how many are steady (deviation below ``limit``), and the share."""
    return vol.steady_share(clean_games(spark, data_dir), limit)


STEADY_SHARE_SQL = f"""
WITH {CLEAN_CTE},
g AS (SELECT home, season, stddev_pop(attendance) AS sd FROM clean GROUP BY home, season)
SELECT count(*) AS total, count(*) FILTER (WHERE sd < 1000) AS steady,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE sd < 1000) AS DOUBLE) / count(*) END AS share
FROM g
"""


def volatility_histogram(spark: SparkSession, data_dir: str, width: float = 250.0) -> DataFrame:
    """Histograms of the per-team and per-team-season deviations."""
    return vol.volatility_histogram(clean_games(spark, data_dir), width)


VOLATILITY_HISTOGRAM_SQL = f"""
WITH {CLEAN_CTE},
d AS (SELECT 'team' AS level, stddev_pop(attendance) AS sd FROM clean GROUP BY home
      UNION ALL
      SELECT 'team_season' AS level, stddev_pop(attendance) AS sd FROM clean GROUP BY home, season)
SELECT level, CAST(floor(sd / 250.0) * 250 AS BIGINT) AS bin_start, count(*) AS n
FROM d GROUP BY level, CAST(floor(sd / 250.0) * 250 AS BIGINT)
"""


def attendance_quantiles_approx(spark: SparkSession, data_dir: str,
                                accuracy: int = sketches.QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of clean crowds per home team.

    The rank error is at most 1/``accuracy`` of each team's game count.
    """
    return sketches.attendance_quantiles(clean_games(spark, data_dir), accuracy=accuracy)


def approx_distinct_visitors(spark: SparkSession, data_dir: str, rsd: float = sketches.DISTINCT_RSD) -> DataFrame:
    """Approximate number of distinct visitors per home team, all rows.

    ``rsd`` is the sketch's relative standard deviation; smaller values cost
    more memory per team and task.
    """
    return sketches.distinct_visitors(game_results(spark, data_dir), rsd=rsd)
