"""One spelling for each team.

Spellings mean the same team if they are equal without white space at both
ends and in lower case.  Accents, inner spaces and punctuation still count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTER_SPACE = r"(?U)\A\s+|\s+\z"  # Unicode white space, no-break spaces included


def same_team_key(name: Column) -> Column:
    """Equal for all spellings of one team."""
    return F.lower(F.regexp_replace(name, OUTER_SPACE, ""))


def replaced_spellings(games: DataFrame, cols: Sequence[str] = ("home", "visitor")) -> DataFrame:
    """``spelling, main_spelling, occurrences`` for every name that is not its team's main one.

    The main spelling is the most frequent one over all ``cols``; ties go to
    the first in code-point order.
    """
    names = games.select(F.explode(F.array(*cols)).alias("spelling")).where(F.col("spelling").isNotNull())
    counts = names.groupBy("spelling").agg(F.count(F.lit(1)).alias("occurrences"))
    counts = counts.withColumn("_team", same_team_key(F.col("spelling")))
    main = counts.groupBy("_team").agg(
        F.min_by("spelling", F.struct(-F.col("occurrences"), "spelling")).alias("main_spelling"))
    return (counts.join(main, "_team").where("spelling <> main_spelling")
            .select("spelling", "main_spelling", "occurrences"))


def replace_spellings(games: DataFrame, replaced: DataFrame, cols: Sequence[str] = ("home", "visitor")) -> DataFrame:
    """``games`` with the names listed in ``replaced`` exchanged; other names and NULL stay."""
    for c in cols:
        by = replaced.select(F.col("spelling").alias("_from"), F.col("main_spelling").alias("_to"))
        joined = games.join(by, games[c] == by["_from"], "left")
        games = joined.select(*[F.coalesce("_to", c).alias(c) if x == c else F.col(x) for x in games.columns])
    return games
