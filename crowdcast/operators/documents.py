"""Reports over nested game documents.

Documents carry ``teams{home, visitor}``, ``score{home, visitor}`` and the
crowd under the format's own spelling ``attendence``.  Nested fields are
addressed directly, so Parquet scans read only the leaf columns used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdcast.operators.cleaning import OUTLIER_CAP
from crowdcast.operators.volatility import histogram

DOC_VALUE = "attendence"


def team_values(docs: DataFrame, team: str) -> DataFrame:
    """One team's crowd values, selected by the nested home field."""
    return docs.where(F.col("teams.home") == F.lit(team)).select("doc_id", DOC_VALUE)


def outlier_review(docs: DataFrame, cap: int = OUTLIER_CAP) -> DataFrame:
    """Per home team: document counts and largest crowd, raw and clean."""
    clean = F.col(DOC_VALUE) < F.lit(cap)
    return docs.groupBy(F.col("teams.home").alias("home")).agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(clean).alias("n_clean"),
        F.max(DOC_VALUE).alias("max_raw"),
        F.max(F.when(clean, F.col(DOC_VALUE))).alias("max_clean"))


def role_means(docs: DataFrame) -> DataFrame:
    """Mean raw crowd by home team, by visiting team and by pair.

    One grouping-sets aggregate; ``grouping_id`` tells a NULL name in the
    data apart from a column that is not part of the grouping.
    """
    flat = docs.select(F.col("teams.home").alias("home"), F.col("teams.visitor").alias("visitor"), DOC_VALUE)
    grouped = flat.groupingSets([["home"], ["visitor"], ["home", "visitor"]], "home", "visitor").agg(
        F.grouping_id().alias("_gid"), F.avg(DOC_VALUE).alias("avg_attendance"), F.count(F.lit(1)).alias("n"))
    level = (F.when(F.col("_gid") == 1, F.lit("home"))
             .when(F.col("_gid") == 2, F.lit("visitor"))
             .otherwise(F.lit("pair")))
    return grouped.select(level.alias("level"), "home", "visitor", "avg_attendance", "n")


def attendance_histogram(docs: DataFrame, team: str, width: float = 1000,
                         cap: int = OUTLIER_CAP) -> DataFrame:
    """Histogram of one team's crowds, raw and after removing outliers."""
    values = team_values(docs, team).where(F.col(DOC_VALUE).isNotNull())
    raw = values.select(F.lit("raw").alias("phase"), DOC_VALUE)
    clean = values.where(F.col(DOC_VALUE) < F.lit(cap)).select(F.lit("clean").alias("phase"), DOC_VALUE)
    return histogram(raw.unionByName(clean), DOC_VALUE, width, ["phase"])


def document_volatility(docs: DataFrame, cap: int = OUTLIER_CAP) -> DataFrame:
    """Population deviation of clean crowds per nested home team, with counts."""
    clean = docs.where(F.col(DOC_VALUE) < F.lit(cap))
    return clean.groupBy(F.col("teams.home").alias("home")).agg(
        F.stddev_pop(DOC_VALUE).alias("stddev_pop"), F.count(F.lit(1)).alias("games"))
