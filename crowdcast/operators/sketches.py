"""Approximate per-team statistics with mergeable sketches.

Both sketches combine partial results map-side, so a host with a large
share of all rows costs one small sketch per task, not one large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error of percentile_approx is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01


def attendance_quantiles(clean: DataFrame, value: str = "attendance",
                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile per home team, exact game count."""
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    grouped = clean.groupBy("home").agg(F.count(F.lit(1)).alias("games"), q.alias("_q"))
    return grouped.select("home", "games", F.col("_q")[0].cast("int").alias("p50"),
                          F.col("_q")[1].cast("int").alias("p90"))


def distinct_visitors(games: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate number of distinct named visitors per home team."""
    return games.groupBy("home").agg(F.count(F.lit(1)).alias("games"),
                                     F.approx_count_distinct("visitor", rsd).alias("visitors"))
