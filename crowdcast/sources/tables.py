"""Readers for the stored tables, always with an explicit schema.

A folder of tables holds one Parquet data set per table name
(``<folder>/<name>.parquet``).  Reading with a declared schema avoids a
schema-inference pass and pins the types every job relies on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GAME_RESULTS_SCHEMA = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("visitor", T.StringType()),
    T.StructField("home", T.StringType()),
    T.StructField("visitor_goals", T.IntegerType()),
    T.StructField("home_goals", T.IntegerType()),
    T.StructField("attendance", T.IntegerType()),
    T.StructField("reported_at", T.TimestampType()),
])

# The document format spells the crowd field "attendence".
TEAMS_TYPE = T.StructType([
    T.StructField("home", T.StringType()),
    T.StructField("visitor", T.StringType()),
])
SCORE_TYPE = T.StructType([
    T.StructField("home", T.IntegerType()),
    T.StructField("visitor", T.IntegerType()),
])
GAME_DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("date", T.StringType()),
    T.StructField("teams", TEAMS_TYPE),
    T.StructField("score", SCORE_TYPE),
    T.StructField("attendence", T.IntegerType()),
])

SCHEDULE_PAGES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

RIVALRIES_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("rival", T.StringType()),
    T.StructField("source", T.StringType()),
])

SCHEMAS = {
    "game_results": GAME_RESULTS_SCHEMA,
    "game_documents": GAME_DOCUMENTS_SCHEMA,
    "schedule_pages": SCHEDULE_PAGES_SCHEMA,
    "rivalries": RIVALRIES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_results")


def game_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_documents")


def schedule_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schedule_pages")


def rivalries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rivalries")
