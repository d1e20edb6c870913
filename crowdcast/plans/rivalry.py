"""Matchup and rivalry jobs over clean games and the rival lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdcast.operators import matchups
from crowdcast.plans.seasons import CLEAN_CTE, clean_games
from crowdcast.sources.tables import rivalries

HOT_HOST = "Ironvale Centurions"


def matchup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean games per ordered (home, visitor) pair."""
    return matchups.matchup_counts(clean_games(spark, data_dir))


MATCHUP_COUNTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT home, visitor, count(*) AS n FROM clean GROUP BY home, visitor
"""


def matchup_attendance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum clean crowd per ordered pair."""
    return matchups.matchup_matrix(clean_games(spark, data_dir))


MATCHUP_ATTENDANCE_MATRIX_SQL = f"""
WITH {CLEAN_CTE}
SELECT home, visitor, count(*) AS games, avg(attendance) AS avg_attendance,
       min(attendance) AS min_attendance, max(attendance) AS max_attendance
FROM clean GROUP BY home, visitor
"""


def rival_means(spark: SparkSession, data_dir: str, host: str = HOT_HOST) -> DataFrame:
    """Mean clean crowd when ``host`` meets each of its listed rivals."""
    return matchups.rival_means(clean_games(spark, data_dir), rivalries(spark, data_dir), host)


RIVAL_MEANS_SQL = f"""
WITH {CLEAN_CTE},
r AS (SELECT DISTINCT rival FROM rivalries WHERE host = '{HOT_HOST}')
SELECT r.rival, avg(c.attendance) AS avg_attendance, count(c.attendance) AS games
FROM r LEFT JOIN clean c ON c.home = '{HOT_HOST}' AND c.visitor = r.rival
GROUP BY r.rival
"""


def non_rival_mean(spark: SparkSession, data_dir: str, host: str = HOT_HOST) -> DataFrame:
    """Mean clean crowd when ``host`` meets a named visitor that is not a listed rival."""
    return matchups.non_rival_mean(clean_games(spark, data_dir), rivalries(spark, data_dir), host)


NON_RIVAL_MEAN_SQL = f"""
WITH {CLEAN_CTE}
SELECT '{HOT_HOST}' AS host, avg(attendance) AS avg_attendance, count(*) AS games
FROM clean
WHERE home = '{HOT_HOST}' AND visitor IS NOT NULL
  AND visitor NOT IN (SELECT rival FROM rivalries WHERE host = '{HOT_HOST}')
"""


def rivalry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed (host, rival): mean against the rival, against others, and the lift."""
    return matchups.rivalry_report(clean_games(spark, data_dir), rivalries(spark, data_dir))


RIVALRY_REPORT_SQL = f"""
WITH {CLEAN_CTE},
pairs AS (SELECT DISTINCT host, rival FROM rivalries),
rv AS (SELECT p.host, p.rival, avg(c.attendance) AS rival_avg, count(c.attendance) AS rival_games
       FROM pairs p LEFT JOIN clean c ON c.home = p.host AND c.visitor = p.rival
       GROUP BY p.host, p.rival),
hosts AS (SELECT DISTINCT host FROM pairs),
ot AS (SELECT h.host, avg(c.attendance) AS other_avg, count(c.attendance) AS other_games
       FROM hosts h LEFT JOIN clean c ON c.home = h.host AND c.visitor IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM pairs q WHERE q.host = h.host AND q.rival = c.visitor)
       GROUP BY h.host)
SELECT rv.host, rv.rival, rv.rival_avg, rv.rival_games, ot.other_avg, ot.other_games,
       rv.rival_avg - ot.other_avg AS lift
FROM rv JOIN ot ON rv.host = ot.host
"""
