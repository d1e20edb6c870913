"""Jobs over nested game documents, and between documents and flat rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdcast.operators import documents as doc_ops
from crowdcast.operators.cleaning import OUTLIER_CAP
from crowdcast.session import folder_key, shared_path
from crowdcast.sources import documents as doc_io
from crowdcast.sources.tables import GAME_DOCUMENTS_SCHEMA, game_documents, game_results, table_path

HOT_HOST = "Ironvale Centurions"

log = logging.getLogger(__name__)


def team_attendance_values(spark: SparkSession, data_dir: str, team: str = HOT_HOST) -> DataFrame:
    """One home team's crowd values from the documents, outliers included."""
    return doc_ops.team_values(game_documents(spark, data_dir), team)


TEAM_ATTENDANCE_VALUES_SQL = f"""
SELECT doc_id, attendence FROM game_documents WHERE teams.home = '{HOT_HOST}'
"""


def outlier_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per home team: documents and largest crowd, before and after cleaning.

    The total number of clean documents is logged and recorded under
    ``reports/outlier_review/<input key>/clean_documents``.
    """
    docs = game_documents(spark, data_dir)
    total = docs.agg(F.count_if(F.col("attendence") < F.lit(OUTLIER_CAP)).alias("clean_documents"))
    path = shared_path(spark, "reports", "outlier_review", folder_key(data_dir), "clean_documents")
    total.write.mode("overwrite").parquet(path)
    log.info("clean documents: %d", spark.read.parquet(path).first()["clean_documents"])
    return doc_ops.outlier_review(docs)


OUTLIER_REVIEW_SQL = """
SELECT teams.home AS home, count(*) AS n_raw,
       count(*) FILTER (WHERE attendence < 25000) AS n_clean,
       max(attendence) AS max_raw,
       max(attendence) FILTER (WHERE attendence < 25000) AS max_clean
FROM game_documents GROUP BY teams.home
"""


def role_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean raw crowd by home team, by visiting team and by pair."""
    return doc_ops.role_means(game_documents(spark, data_dir))


ROLE_MEANS_SQL = """
SELECT 'home' AS level, teams.home AS home, CAST(NULL AS VARCHAR) AS visitor,
       avg(attendence) AS avg_attendance, count(*) AS n
FROM game_documents GROUP BY teams.home
UNION ALL
SELECT 'visitor', NULL, teams.visitor, avg(attendence), count(*)
FROM game_documents GROUP BY teams.visitor
UNION ALL
SELECT 'pair', teams.home, teams.visitor, avg(attendence), count(*)
FROM game_documents GROUP BY teams.home, teams.visitor
"""


def attendance_histogram(spark: SparkSession, data_dir: str, team: str = HOT_HOST,
                         width: float = 1000) -> DataFrame:
    """Histogram of one home team's crowds, raw and clean."""
    return doc_ops.attendance_histogram(game_documents(spark, data_dir), team, width)


ATTENDANCE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT attendence FROM game_documents
           WHERE teams.home = '{HOT_HOST}' AND attendence IS NOT NULL),
p AS (SELECT 'raw' AS phase, attendence FROM v
      UNION ALL SELECT 'clean', attendence FROM v WHERE attendence < 25000)
SELECT phase, CAST(floor(attendence / 1000.0) * 1000 AS BIGINT) AS bin_start, count(*) AS n
FROM p GROUP BY phase, CAST(floor(attendence / 1000.0) * 1000 AS BIGINT)
"""


def nest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flat game row as a nested document, keyed by its row index."""
    return doc_io.to_documents(game_results(spark, data_dir), keep=("row_index",))


NEST_DOCUMENTS_SQL = """
SELECT row_index, season, strftime(date, '%Y-%m-%d') AS date,
       {'home': home, 'visitor': visitor} AS teams,
       {'home': home_goals, 'visitor': visitor_goals} AS score,
       attendance AS attendence
FROM game_results
"""


def ingest_game_documents(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Read documents with an explicit nested schema and write them flattened.

    Every document gives one row (repeated games included).  The flat table
    replaces earlier output at ``out_path`` and is returned as read back.
    """
    out_path = out_path or shared_path(spark, "tables", "games_from_documents", folder_key(data_dir))
    docs = doc_io.read_documents(spark, table_path(data_dir, "game_documents"), "parquet",
                                 GAME_DOCUMENTS_SCHEMA)
    flat = doc_io.flatten_documents(docs)
    flat.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(flat.schema).parquet(out_path)


INGEST_GAME_DOCUMENTS_SQL = """
SELECT doc_id, season, TRY_CAST(date AS DATE) AS date, teams.home AS home, teams.visitor AS visitor,
       score.home AS home_goals, score.visitor AS visitor_goals, attendence AS attendance
FROM game_documents
"""


def export_game_documents(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every game row as a JSON Lines document and read the documents back."""
    out_path = out_path or shared_path(spark, "exports", "game_documents", folder_key(data_dir))
    doc_io.write_documents(doc_io.to_documents(game_results(spark, data_dir)), out_path)
    return doc_io.read_documents(spark, out_path)


EXPORT_GAME_DOCUMENTS_SQL = """
SELECT season, strftime(date, '%Y-%m-%d') AS date,
       {'home': home, 'visitor': visitor} AS teams,
       {'home': home_goals, 'visitor': visitor_goals} AS score,
       attendance AS attendence
FROM game_results
"""


def document_team_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population deviation of clean crowds per home team, from the document store."""
    return doc_ops.document_volatility(game_documents(spark, data_dir))


DOCUMENT_TEAM_VOLATILITY_SQL = """
SELECT teams.home AS home, stddev_pop(attendence) AS stddev_pop, count(*) AS games
FROM game_documents WHERE attendence < 25000 GROUP BY teams.home
"""
