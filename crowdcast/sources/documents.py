"""Nested game documents: build, flatten, write and read.

A document is ``season, date, teams{home, visitor}, score{home, visitor},
attendence`` (the format's own spelling).  Documents are stored as JSON
Lines -- one document per line -- so every file splits across tasks; the
older single-array layout is read with ``multiLine=True``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdcast.sources.tables import SCORE_TYPE, TEAMS_TYPE

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("date", T.StringType()),
    T.StructField("teams", TEAMS_TYPE),
    T.StructField("score", SCORE_TYPE),
    T.StructField("attendence", T.IntegerType()),
])


def to_documents(games: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Nest flat game rows; the structs are never NULL, their fields keep NULLs.

    ``keep`` names flat columns (such as a row key) to carry in front.
    """
    return games.select(
        *keep, "season",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.struct(F.col("home").alias("home"), F.col("visitor").alias("visitor")).alias("teams"),
        F.struct(F.col("home_goals").alias("home"), F.col("visitor_goals").alias("visitor")).alias("score"),
        F.col("attendance").alias("attendence"))


def flatten_documents(docs: DataFrame) -> DataFrame:
    """One typed game row per document; no document is dropped or merged."""
    return docs.select(
        "doc_id", "season",
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"),
        F.col("teams.home").alias("home"), F.col("teams.visitor").alias("visitor"),
        F.col("score.home").alias("home_goals"), F.col("score.visitor").alias("visitor_goals"),
        F.col("attendence").alias("attendance"))


def read_documents(spark: SparkSession, path: str, fmt: str = "json",
                   schema: T.StructType = DOCUMENT_SCHEMA, **options: str) -> DataFrame:
    """Read documents with an explicit nested schema.

    ``fmt`` is any Spark source name (``json``, ``parquet`` or a document
    store connector); ``options`` are passed through unchanged.
    """
    return spark.read.format(fmt).schema(schema).options(**options).load(path)


def write_documents(docs: DataFrame, path: str) -> None:
    """Write documents as JSON Lines, replacing earlier output at ``path``.

    NULL fields are written as JSON nulls so that a struct with NULL fields
    reads back as that struct rather than as a missing one.
    """
    docs.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
