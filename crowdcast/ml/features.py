"""Model rows, team encodings, label scaling and a repeatable split.

*Model rows* are clean games with both team names present.  Team names
become category indices by descending frequency (ties by name), then
indicator vectors that drop the last category.  The indexers are fitted on
all model rows *before* the split, so no held-out team is unseen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdcast.operators.cleaning import drop_outliers
from crowdcast.operators.ranking import with_position
from crowdcast.session import reliable_checkpoint

TEAM_COLUMNS = ("home", "visitor")
SPLIT_BUCKETS = 10000


def model_rows(games: DataFrame) -> DataFrame:
    """Clean games whose home and visitor are both named."""
    return drop_outliers(games).where(F.col("home").isNotNull() & F.col("visitor").isNotNull())


def team_index_table(rows: DataFrame, cols: Sequence[str] = TEAM_COLUMNS) -> DataFrame:
    """``column, name, games, idx``: per-role index by descending frequency, ties by name.

    Computed entirely in Spark: counts per (role, name) with a partial
    aggregate, then positions per role with ``with_position``.
    """
    pairs = rows.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("name")) for c in cols])))
    counts = pairs.groupBy("column", "name").agg(F.count(F.lit(1)).alias("games"))
    ranked = with_position(counts, [F.col("games").desc(), F.col("name").asc()], groups=["column"], name="_pos")
    return ranked.select("column", "name", "games", F.col("_pos").cast("int").alias("idx"))


def team_encoder(cols: Sequence[str] = TEAM_COLUMNS, handle_invalid: str = "error") -> Pipeline:
    """Indexers from names to categories: ``<col>_idx`` per column.

    ``handle_invalid`` applies to names unseen when fitting ("error",
    "skip" or "keep").
    """
    cols = list(cols)
    indexer = StringIndexer(inputCols=cols, outputCols=[f"{c}_idx" for c in cols],
                            stringOrderType="frequencyDesc", handleInvalid=handle_invalid)
    return Pipeline(stages=[indexer])


@dataclass
class TeamEncoder:
    """Adds each team's index and indicators, looked up in a table, so that no task has to hold all names.

    ``names`` has the ``column``, ``name`` and ``idx`` of every team.  A team
    that it lacks is an error, or its rows are skipped if ``handle_invalid`` is "skip".
    """

    names: DataFrame
    indicators: PipelineModel
    cols: Sequence[str]
    handle_invalid: str = "error"

    def transform(self, rows: DataFrame) -> DataFrame:
        for c in self.cols:
            # grouped by name, so that Spark can leave the look-up out where only names are read
            known = self.names.where(F.col("column") == c).groupBy(F.col("name").alias(c)).agg(F.first("idx").cast("double").alias(f"{c}_idx"))
            idx = F.col(f"{c}_idx")
            if self.handle_invalid == "error":
                idx = F.coalesce(idx, F.raise_error(F.concat(F.lit(f"{c} was not there when the encoder was fitted: "), F.coalesce(c, F.lit("NULL")))).cast("double"))
            rows = rows.join(known, c, "left").select(*rows.columns, idx.alias(f"{c}_idx"))
            if self.handle_invalid == "skip":
                rows = rows.where(F.col(f"{c}_idx").isNotNull())
        return self.indicators.transform(rows)


def fit_team_encoder(rows: DataFrame, cols: Sequence[str] = TEAM_COLUMNS, handle_invalid: str = "error") -> TeamEncoder:
    """Number the teams as ``team_index_table`` does, with one indicator for each category but the last.

    A column with a single name has no indicators: its vectors are empty.
    """
    names = reliable_checkpoint(team_index_table(rows, cols))
    sizes = {r["column"]: r["count"] for r in names.groupBy("column").count().collect()}
    stages = []
    for c in cols:
        size = sizes.get(c, 0)
        if size > 1:
            last = rows.sparkSession.range(size - 1, size).select(F.col("id").cast("double").alias(f"{c}_idx"))
            stages.append(OneHotEncoder(inputCols=[f"{c}_idx"], outputCols=[f"{c}_vec"], dropLast=True, handleInvalid="error").fit(last))
        else:
            stages.append(VectorAssembler(inputCols=[], outputCol=f"{c}_vec"))
    return TeamEncoder(names, PipelineModel(stages), cols, handle_invalid)


def assembler(inputs: Sequence[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(inputs), outputCol=out)


def matchup_features(rows: DataFrame, encoder: TeamEncoder | None = None) -> tuple[DataFrame, TeamEncoder]:
    """Add ``features`` = home indicators followed by visitor indicators.

    Returns the encoded rows and the fitted encoder (fitted on ``rows``
    unless one is given).
    """
    encoder = encoder or fit_team_encoder(rows)
    encoded = encoder.transform(rows)
    return assembler(["home_vec", "visitor_vec"]).transform(encoded), encoder


def as_array(vector: Column | str) -> Column:
    """A vector column as ``array<double>``."""
    return vector_to_array(F.col(vector) if isinstance(vector, str) else vector)


def scale_column(rows: DataFrame, col: str = "attendance", out: str = "scaled") -> DataFrame:
    """Divide ``col`` by its sample standard deviation, without centring.

    A constant column scales to 0.  The deviation is fitted with MLlib's
    ``StandardScaler`` (one distributed pass) and the one-element vector is
    turned back into a plain number.
    """
    vec = VectorAssembler(inputCols=[col], outputCol="_v").transform(rows)
    scaler = StandardScaler(inputCol="_v", outputCol="_s", withStd=True, withMean=False).fit(vec)
    scaled = scaler.transform(vec)
    return scaled.withColumn(out, vector_to_array("_s")[0]).drop("_v", "_s")


def split_flag(keys: Sequence[Column | str], share: float = 0.7, seed: int = 42) -> Column:
    """True for training rows: a seeded hash of the row key falls below ``share``.

    Membership depends only on the key and the seed -- not on the
    partitioning, the order of rows or any other column.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    bucket = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(SPLIT_BUCKETS))
    return bucket < F.lit(int(round(share * SPLIT_BUCKETS)))


def fold_column(keys: Sequence[Column | str], folds: int = 3, seed: int = 7) -> Column:
    """A fold number in ``[0, folds)`` from a seeded hash of the row key."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(folds)).cast("int")
