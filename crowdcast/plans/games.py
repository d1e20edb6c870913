"""Jobs over the flat games table: cleaning, profiling and row-level views.

Each job takes a Spark session and the folder holding the tables and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same results
in plain SQL over tables registered under their own names; the test suite
runs them in DuckDB and compares.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdcast.operators import cleaning, games as game_ops, names as name_ops, profile as profile_ops
from crowdcast.session import folder_key, fresh_path, shared_path
from crowdcast.sources import csv_games
from crowdcast.sources.tables import game_results

log = logging.getLogger(__name__)

HOT_HOST = "Ironvale Centurions"


def filter_outliers(spark: SparkSession, data_dir: str, cap: int = cleaning.OUTLIER_CAP) -> DataFrame:
    """Game rows with a known crowd strictly below ``cap``, columns unchanged."""
    return cleaning.drop_outliers(game_results(spark, data_dir), cap=cap)


FILTER_OUTLIERS_SQL = """
SELECT * FROM game_results WHERE attendance < 25000
"""


def outlier_games(spark: SparkSession, data_dir: str, cap: int = cleaning.OUTLIER_CAP) -> DataFrame:
    """Rows removed by cleaning, with ``reason`` missing or at_or_above_cap."""
    removed = cleaning.outlier_rows(game_results(spark, data_dir), cap=cap)
    return removed.select("row_index", "season", "date", "home", "visitor", "attendance", "reason")


OUTLIER_GAMES_SQL = """
SELECT row_index, season, date, home, visitor, attendance,
       CASE WHEN attendance IS NULL THEN 'missing' ELSE 'at_or_above_cap' END AS reason
FROM game_results WHERE attendance IS NULL OR attendance >= 25000
"""


def row_counts(spark: SparkSession, data_dir: str, cap: int = cleaning.OUTLIER_CAP) -> DataFrame:
    """Rows before and after cleaning and their difference, in one pass."""
    return cleaning.row_counts(game_results(spark, data_dir), cap=cap)


ROW_COUNTS_SQL = """
SELECT count(*) AS n_raw, count(*) FILTER (WHERE attendance < 25000) AS n_clean,
       count(*) - count(*) FILTER (WHERE attendance < 25000) AS n_removed
FROM game_results
"""


def describe_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the numeric columns, raw and clean."""
    return profile_ops.profile(game_results(spark, data_dir))


def _describe_sql() -> str:
    parts = []
    for phase, where in (("raw", ""), ("clean", " WHERE attendance < 25000")):
        for col in profile_ops.NUMERIC_COLUMNS:
            parts.append(
                f"SELECT '{phase}' AS phase, '{col}' AS \"column\", count({col}) AS n, "
                f"avg({col}) AS mean, stddev_samp({col}) AS stddev, "
                f"CAST(min({col}) AS BIGINT) AS min, CAST(max({col}) AS BIGINT) AS max "
                f"FROM game_results{where}")
    return "\nUNION ALL\n".join(parts)


DESCRIBE_GAMES_SQL = _describe_sql()


def total_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home plus visitor goals per game row, outliers included."""
    games = game_ops.with_total_goals(game_results(spark, data_dir))
    return games.select("row_index", "home_goals", "visitor_goals", "total_goals")


TOTAL_GOALS_SQL = """
SELECT row_index, home_goals, visitor_goals, home_goals + visitor_goals AS total_goals
FROM game_results
"""


def repeated_game_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game keys (season, date, home, visitor) held by more than one row."""
    return game_ops.repeated_game_keys(game_results(spark, data_dir))


REPEATED_GAME_KEYS_SQL = """
SELECT season, date, home, visitor, count(*) AS copies,
       count(DISTINCT attendance) AS distinct_attendance, min(row_index) AS first_row_index
FROM game_results GROUP BY season, date, home, visitor HAVING count(*) >= 2
"""


def team_game_log(spark: SparkSession, data_dir: str, teams: Sequence[str] = (HOT_HOST,)) -> DataFrame:
    """All home games of the listed teams, outliers and missing crowds included."""
    return game_ops.game_log(game_results(spark, data_dir), teams)


TEAM_GAME_LOG_SQL = f"""
SELECT * FROM game_results WHERE home IN ('{HOT_HOST}')
"""


def game_vs_season_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean game beside its (season, home) mean and its difference from it."""
    clean = cleaning.drop_outliers(game_results(spark, data_dir))
    out = game_ops.with_group_mean(clean.select("row_index", "season", "home", "attendance"))
    return out.select("row_index", "season", "home", "attendance", "avg_attendance", "diff")


GAME_VS_SEASON_AVG_SQL = """
WITH clean AS (SELECT * FROM game_results WHERE attendance < 25000),
means AS (SELECT season, home, avg(attendance) AS m FROM clean GROUP BY season, home)
SELECT c.row_index, c.season, c.home, c.attendance, m.m AS avg_attendance, c.attendance - m.m AS diff
FROM clean c JOIN means m ON c.season = m.season AND c.home IS NOT DISTINCT FROM m.home
"""


def export_game_csv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write all game rows as header CSV with a 0-based index and read them back.

    The index numbers rows by season, then date (NULL first), then row
    index; earlier output at ``out_path`` is replaced.
    """
    out_path = out_path or shared_path(spark, "exports", "game_csv", folder_key(data_dir))
    order = [F.col("season").asc(), F.col("date").asc_nulls_first(), F.col("row_index").asc()]
    games = game_results(spark, data_dir)
    csv_games.write_games_csv(games.select("row_index", *csv_games.GAME_COLUMNS), out_path, order=order,
                              columns=("row_index", *csv_games.GAME_COLUMNS))
    return csv_games.read_games_csv(spark, out_path, index_name="idx")


EXPORT_GAME_CSV_SQL = """
SELECT CAST(row_number() OVER (ORDER BY season, date NULLS FIRST, row_index) - 1 AS BIGINT) AS idx,
       season, date, visitor, home, visitor_goals, home_goals, attendance
FROM game_results
"""


def latest_game_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per game (season, date, home, visitor), keeping the copy reported last."""
    return game_ops.latest_reports(game_results(spark, data_dir))


LATEST_GAME_REPORTS_SQL = """
SELECT row_index, season, date, visitor, home, visitor_goals, home_goals, attendance, reported_at, copies
FROM (SELECT *, count(*) OVER (PARTITION BY season, date, home, visitor) AS copies,
             row_number() OVER (PARTITION BY season, date, home, visitor
                                ORDER BY reported_at DESC, row_index DESC) AS rn
      FROM game_results)
WHERE rn = 1
"""


def report_delays(spark: SparkSession, data_dir: str, late_days: float = 20.0) -> DataFrame:
    """Per season and home team: how many rows were reported more than ``late_days`` late."""
    return game_ops.report_delays(game_results(spark, data_dir), late_days)


REPORT_DELAYS_SQL = """
WITH d AS (SELECT season, home,
                  (epoch(reported_at) - epoch(CAST(date AS TIMESTAMP))) / 86400.0 AS delay
           FROM game_results)
SELECT season, home, count(*) AS games, count(*) FILTER (WHERE delay > 20) AS late,
       CAST(count(*) FILTER (WHERE delay > 20) AS DOUBLE) / count(*) AS late_share,
       max(delay) AS max_delay_days
FROM d GROUP BY season, home
"""


DESCRIBE_TEXT_COLUMNS_SQL = """
WITH long AS (
  SELECT p.phase, v.col AS "column", v.val
  FROM game_results g,
       (VALUES ('raw'), ('clean')) p(phase),
       LATERAL (VALUES ('date', CAST(g.date AS VARCHAR)), ('visitor', g.visitor), ('home', g.home)) v(col, val)
  WHERE p.phase = 'raw' OR g.attendance < 25000)
SELECT phase, "column", count(val), count(DISTINCT val), min(val), max(val)
FROM long GROUP BY ALL
"""


def describe_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, different values and extremes of the date and the team names, raw and clean."""
    return profile_ops.text_profile(game_results(spark, data_dir))


ATTENDANCE_BY_WEEKDAY_SQL = """
SELECT home, isodow(date)::INT AS weekday, avg(attendance) AS avg_attendance, count(*) AS games
FROM game_results WHERE attendance < 25000 GROUP BY ALL
"""


def attendance_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clean crowd per home team and weekday, 1 for Monday to 7 for Sunday."""
    clean = cleaning.drop_outliers(game_results(spark, data_dir))
    return clean.groupBy("home", (F.weekday("date") + 1).alias("weekday")).agg(
        F.avg("attendance").alias("avg_attendance"), F.count(F.lit(1)).alias("games"))


UNIFY_TEAM_NAMES_SQL = """
WITH names AS (SELECT home AS name FROM game_results UNION ALL SELECT visitor FROM game_results),
counts AS (SELECT name, count(*) AS n, lower(trim(name, concat(' ', chr(9), chr(10), chr(13), chr(160)))) AS team
           FROM names WHERE name IS NOT NULL GROUP BY name),
main AS (SELECT name, first_value(name) OVER (PARTITION BY team ORDER BY n DESC, name) AS best FROM counts)
SELECT g.row_index, g.season, g.date, v.best AS visitor, h.best AS home, g.visitor_goals, g.home_goals,
       g.attendance, g.reported_at
FROM game_results g LEFT JOIN main h ON g.home = h.name LEFT JOIN main v ON g.visitor = v.name
"""


def unify_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """All game rows with one spelling for each team, whatever its case and outer spaces.

    Writes the replaced spellings, with their main spelling and number of
    occurrences, as a table under ``reports/replaced_spellings``.
    """
    games = game_results(spark, data_dir)
    path = fresh_path(spark, "reports", "replaced_spellings")
    name_ops.replaced_spellings(games).write.parquet(path)
    log.info("replaced team spellings: %s", path)
    return name_ops.replace_spellings(games, spark.read.parquet(path))


RESULTS_AND_CROWDS_SQL = """
WITH latest AS (
  SELECT * FROM game_results
  QUALIFY row_number() OVER (PARTITION BY season, date, home, visitor ORDER BY reported_at DESC, row_index DESC) = 1),
sides AS (
  SELECT season, home AS team, home_goals AS own, visitor_goals AS other,
         CASE WHEN attendance < 25000 THEN attendance END AS crowd FROM latest
  UNION ALL SELECT season, visitor, visitor_goals, home_goals, NULL FROM latest)
SELECT season, team, count(own + other) AS played, count(*) FILTER (WHERE own > other) AS won,
       count(*) FILTER (WHERE own = other) AS drawn, count(*) FILTER (WHERE own < other) AS lost,
       coalesce(sum(own) FILTER (WHERE other IS NOT NULL), 0)::BIGINT AS goals_for,
       coalesce(sum(other) FILTER (WHERE own IS NOT NULL), 0)::BIGINT AS goals_against,
       avg(crowd) AS avg_home_attendance
FROM sides WHERE team IS NOT NULL GROUP BY season, team
"""


def results_and_crowds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's season results beside its mean clean home crowd; repeated games count once."""
    return game_ops.season_results(game_ops.latest_reports(game_results(spark, data_dir)))


VISITOR_DRAW_SQL = """
WITH clean AS (SELECT *, avg(attendance) OVER (PARTITION BY season, home) AS usual
               FROM game_results WHERE attendance < 25000 AND home IS NOT NULL)
SELECT visitor, count(*) AS games, avg(attendance) AS avg_attendance, avg(attendance - usual) AS lift
FROM clean WHERE visitor IS NOT NULL GROUP BY visitor
"""


def visitor_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far crowds differ from the hosts' usual crowd of the season when a team visits."""
    clean = cleaning.drop_outliers(game_results(spark, data_dir))
    return game_ops.visitor_draw(clean.select("season", "home", "visitor", "attendance"))
