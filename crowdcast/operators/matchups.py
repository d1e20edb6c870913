"""Who plays whom, and whether rivals draw more than other visitors.

Every rivalry figure is derived from one pre-aggregated table: crowd sum
and game count per ordered (home, visitor) pair.  The partial aggregate
runs before the shuffle, so a host with a large share of all games sends
one small row per visitor and task instead of all its games.  Joins with
the rival lists then run on pair-level rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEAN = "avg_attendance"


def matchup_counts(clean: DataFrame) -> DataFrame:
    """Games per ordered (home, visitor) pair; a null name is its own value."""
    return clean.groupBy("home", "visitor").agg(F.count(F.lit(1)).alias("n"))


def matchup_matrix(clean: DataFrame, value: str = "attendance") -> DataFrame:
    """Count, mean, minimum and maximum crowd per ordered pair."""
    return clean.groupBy("home", "visitor").agg(
        F.count(F.lit(1)).alias("games"), F.avg(value).alias(MEAN),
        F.min(value).alias("min_attendance"), F.max(value).alias("max_attendance"))


def pair_totals(clean: DataFrame, value: str = "attendance") -> DataFrame:
    """Crowd sum and game count per ordered pair of named teams."""
    named = clean.where(F.col("home").isNotNull() & F.col("visitor").isNotNull())
    return named.groupBy("home", "visitor").agg(F.sum(value).alias("_sum"),
                                                F.count(F.lit(1)).alias("_n"))


def rival_pairs(rivalries: DataFrame) -> DataFrame:
    """Distinct (host, rival) pairs; a pair listed by several sources counts once."""
    return rivalries.select("host", "rival").distinct()


def _mean(total: str, count: str):
    return F.try_divide(F.col(total).cast("double"), F.col(count))


def rival_means(clean: DataFrame, rivalries: DataFrame, host: str) -> DataFrame:
    """Mean crowd when ``host`` meets each listed rival; NULL if it never visited."""
    rivals = rival_pairs(rivalries.where(F.col("host") == F.lit(host))).select("rival")
    games = pair_totals(clean.where(F.col("home") == F.lit(host)))
    joined = rivals.join(games, rivals["rival"] == games["visitor"], "left")
    return joined.select("rival", _mean("_sum", "_n").alias(MEAN),
                         F.coalesce(F.col("_n"), F.lit(0)).alias("games"))


def non_rival_mean(clean: DataFrame, rivalries: DataFrame, host: str, value: str = "attendance") -> DataFrame:
    """Mean crowd when ``host`` meets a named visitor that is not a listed rival."""
    rivals = rival_pairs(rivalries.where(F.col("host") == F.lit(host))).select("rival")
    games = clean.where((F.col("home") == F.lit(host)) & F.col("visitor").isNotNull())
    others = games.join(rivals, games["visitor"] == rivals["rival"], "left_anti")
    return others.agg(F.avg(value).alias(MEAN), F.count(F.lit(1)).alias("games")).select(
        F.lit(host).alias("host"), MEAN, "games")


def rivalry_report(clean: DataFrame, rivalries: DataFrame) -> DataFrame:
    """Per listed (host, rival): mean against the rival, against all others, and the lift.

    Both halves read the same pair totals; pairs are marked as listed with
    an outer join (not an anti join, which the optimizer would push below
    the aggregate and so scan the games twice).
    """
    pairs = rival_pairs(rivalries)
    totals = pair_totals(clean)
    on = (pairs["host"] == totals["home"]) & (pairs["rival"] == totals["visitor"])
    vs_rival = pairs.join(totals, on, "left").select("host", "rival", "_sum", "_n")
    marked = totals.join(pairs, on, "left")
    vs_other = (marked.where(F.col("host").isNull())
                .groupBy("home").agg(F.sum("_sum").alias("_osum"), F.sum("_n").alias("_on")))
    report = vs_rival.join(vs_other, vs_rival["host"] == vs_other["home"], "left")
    rival_avg = _mean("_sum", "_n")
    other_avg = _mean("_osum", "_on")
    return report.select(
        "host", "rival",
        rival_avg.alias("rival_avg"), F.coalesce(F.col("_n"), F.lit(0)).alias("rival_games"),
        other_avg.alias("other_avg"), F.coalesce(F.col("_on"), F.lit(0)).cast("bigint").alias("other_games"),
        (rival_avg - other_avg).alias("lift"))
