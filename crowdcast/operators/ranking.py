"""Ordered positions and top-k without funnelling a group into one task.

``Window.partitionBy(g).orderBy(...)`` puts every row of a group into one
task.  Ranking all team-seasons of one season, or every row of an export,
would then run in as many tasks as there are groups.  ``with_position``
instead range-partitions the rows over many tasks, numbers them inside
each task, and adds the number of rows of the same group held by earlier
tasks.  The offset table has one row per (task, group) run, so it stays
small however large the input grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdcast.session import written_once

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the record number here


def _sort_keys(groups: Sequence[str], order: Sequence[Column]) -> list[Column]:
    return [F.col(g).asc_nulls_first() for g in groups] + list(order)


def with_position(df: DataFrame, order: Sequence[Column], groups: Sequence[str] = (),
                  name: str = "pos", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row inside its group.

    ``order`` must be a total order within a group (add a unique tie-break
    column) so that positions are repeatable.
    """
    keys = _sort_keys(groups, order)
    # Range bounds come from sampling, and each use of an unmaterialised
    # plan may sample anew; the tagged rows are therefore written once, so
    # that the offsets and the rows they are joined to agree.  Without a
    # fixed partition count, adaptive execution may coalesce small ranges.
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    tagged = (ranged
              .sortWithinPartitions(*keys)
              .withColumn("_task", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))))
    tagged = written_once(tagged)
    runs = (tagged.groupBy("_task", *groups)
            .agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy(*groups).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("_task").alias("_r_task"), *[F.col(g).alias(f"_r_{g}") for g in groups],
                       "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    cond = [F.col("_task") == F.col("_r_task")] + [F.col(g).eqNullSafe(F.col(f"_r_{g}")) for g in groups]
    # without groups there is one offset for each task, so the rows need not move again
    joined = tagged.join(runs if groups else F.broadcast(runs), cond, "inner")
    out = joined.select(*df.columns, (F.col("_before") + F.col("_local") - F.col("_first")).alias(name))
    return out


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as a take-ordered: each task keeps its
    own k best rows and only those are merged, so no full sort happens.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
