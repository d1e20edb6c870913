"""Fixed partitioning for CPU-heavy steps.

Page parsing and model fitting cost far more per row than moving the row does.
Rows are therefore always dealt out by a hash of their key, over as many
partitions as the session shuffles into (``spark.sql.shuffle.partitions``), and
sorted by the key within each.  Steps that draw random numbers row by row, such
as a forest's bootstrap, then see the same rows in the same order whatever the
input's files or the number of cores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` and sorted by them within each partition."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)
