"""Typed summary statistics, before and after cleaning, in one scan.

``DataFrame.describe`` returns strings and needs one pass per input.  Here
every (phase, column) statistic is one aggregate expression of a single
global aggregation; the clean phase filters inside the aggregate.  The
result is unpivoted with ``inline`` into one row per (phase, column).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdcast.operators.cleaning import OUTLIER_CAP, is_clean

NUMERIC_COLUMNS = ("season", "visitor_goals", "home_goals", "attendance")


def _stats(phase: str, name: str, value: Column) -> Column:
    return F.struct(
        F.lit(phase).alias("phase"), F.lit(name).alias("column"),
        F.count(value).alias("n"), F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
        F.min(value).cast("bigint").alias("min"), F.max(value).cast("bigint").alias("max"))


def profile(games: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS,
            clean_col: str = "attendance", cap: int = OUTLIER_CAP) -> DataFrame:
    """Rows ``phase, column, n, mean, stddev, min, max`` for raw and clean rows.

    ``stddev`` is the sample deviation (NULL below two values); mean, min
    and max are NULL when no value is present.
    """
    keep = is_clean(clean_col, cap)
    parts = []
    for c in cols:
        parts.append(_stats("raw", c, F.col(c)))
        parts.append(_stats("clean", c, F.when(keep, F.col(c))))
    return games.select(*dict.fromkeys([*cols, clean_col])).agg(F.array(*parts).alias("_s")).select(F.inline("_s"))


def text_profile(games: DataFrame, cols: Sequence[str] = ("date", "visitor", "home"),
                 clean_col: str = "attendance", cap: int = OUTLIER_CAP) -> DataFrame:
    """Rows ``phase, column, n, distinct_values, min, max`` for raw and clean rows.

    Values are first counted per column and phase, so the exact number of
    different ones needs no set of them in memory.
    """
    values = games.select(F.coalesce(is_clean(clean_col, cap), F.lit(False)).alias("clean"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])))
    counted = values.where("value is not null").groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("raw"), F.count_if("clean").alias("clean"))
    phases = counted.select("column", "value", F.inline(F.array(*[
        F.struct(F.lit(p).alias("phase"), F.col(p).alias("n")) for p in ("raw", "clean")]))).where("n > 0")
    found = phases.groupBy("phase", "column").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_values"), F.min("value").alias("min"), F.max("value").alias("max"))
    every = games.sparkSession.createDataFrame([(p, c) for p in ("raw", "clean") for c in cols], "phase string, column string")
    return every.join(found, ["phase", "column"], "left").select(
        "phase", "column", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"), "min", "max")
