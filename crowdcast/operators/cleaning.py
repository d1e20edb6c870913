"""Outlier cleaning: special events at large venues and missing crowds.

A game is *clean* when its crowd is known and strictly below the cap.  The
cap itself is removed (the comparison is strict), and so is a missing crowd
because a comparison with NULL is never true.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTLIER_CAP = 25000


def is_clean(col: str = "attendance", cap: int = OUTLIER_CAP):
    """Column predicate: crowd known and strictly below ``cap``."""
    return F.col(col) < F.lit(cap)


def drop_outliers(df: DataFrame, col: str = "attendance", cap: int = OUTLIER_CAP) -> DataFrame:
    """Keep rows whose ``col`` is not null and strictly below ``cap``.

    A plain column predicate, so it is pushed into the Parquet scan.
    Applying it twice changes nothing.
    """
    return df.where(is_clean(col, cap))


def outlier_rows(df: DataFrame, col: str = "attendance", cap: int = OUTLIER_CAP) -> DataFrame:
    """The rows ``drop_outliers`` removes, with the reason.

    ``reason`` is ``missing`` for an unknown crowd and ``at_or_above_cap``
    otherwise; together with the clean rows they partition the input.
    """
    removed = df.where(F.col(col).isNull() | (F.col(col) >= F.lit(cap)))
    return removed.withColumn(
        "reason", F.when(F.col(col).isNull(), F.lit("missing")).otherwise(F.lit("at_or_above_cap")))


def row_counts(df: DataFrame, col: str = "attendance", cap: int = OUTLIER_CAP) -> DataFrame:
    """One row: rows before cleaning, after it, and removed; one pass."""
    counted = df.agg(F.count(F.lit(1)).alias("n_raw"),
                     F.count_if(is_clean(col, cap)).alias("n_clean"))
    return counted.select("n_raw", "n_clean", (F.col("n_raw") - F.col("n_clean")).alias("n_removed"))
