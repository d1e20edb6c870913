"""How steady crowds are: population deviations and their distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def volatility(clean: DataFrame, keys: Sequence[str] = ("home",), value: str = "attendance") -> DataFrame:
    """Population standard deviation (divisor n; 0 for one game) per group."""
    return clean.groupBy(*keys).agg(F.stddev_pop(value).alias("stddev_pop"),
                                    F.count(F.lit(1)).alias("games"))


def steady_share(clean: DataFrame, limit: float = 1000.0, value: str = "attendance") -> DataFrame:
    """Team-seasons, how many deviate strictly less than ``limit``, and the share."""
    groups = volatility(clean, ["home", "season"], value)
    counted = groups.agg(F.count(F.lit(1)).alias("total"),
                         F.count_if(F.col("stddev_pop") < F.lit(limit)).alias("steady"))
    return counted.select("total", "steady",
                          F.try_divide(F.col("steady").cast("double"), F.col("total")).alias("share"))


def histogram(df: DataFrame, col: str, width: float, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Counts per bin ``floor(col / width) * width``; nulls are not binned."""
    start = (F.floor(F.col(col) / F.lit(width)) * F.lit(width)).cast("bigint").alias("bin_start")
    return (df.where(F.col(col).isNotNull())
            .groupBy(*extra_keys, start).agg(F.count(F.lit(1)).alias("n")))


def volatility_histogram(clean: DataFrame, width: float = 250.0, value: str = "attendance") -> DataFrame:
    """Histograms of per-team and per-team-season deviations, by ``level``."""
    team = volatility(clean, ["home"], value).select(F.lit("team").alias("level"), "stddev_pop")
    team_season = (volatility(clean, ["home", "season"], value)
                   .select(F.lit("team_season").alias("level"), "stddev_pop"))
    return histogram(team.unionByName(team_season), "stddev_pop", width, ["level"])
