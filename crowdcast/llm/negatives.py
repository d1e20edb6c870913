"""Mining hard negatives from labelled vectors.

A hard negative of an anchor has another label but scores nearly as well as one
of the anchor's positives.  Both searches run over all rows, in blocks: rows are
divided among pivots taken from a bounded sample, and those of each pivot into
blocks of limited size.  Each block becomes a cover tree in one task, through
which the anchors stream.  An anchor skips the pivots whose rows can't have a
score in its windows, and each tree skips further parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdcast.llm.cover_tree import NONE, Queries, Rows, augmented, bounds, build, compare, in_reach, nothing, search
from crowdcast.session import reliable_checkpoint

BLOCK_VALUES = 1 << 19  # components in a block
MAX_BLOCK = 8192  # rows
MAX_PIVOTS = 1024
MAX_TASKS = 10_000
LONGEST = float(1 << 24)  # norm up to which scores are exact
AT_ONCE = 256  # queries compared with a block at a time

QUERY = "id long, label long, vector array<long>, low array<double>, high array<double>"


class Space(NamedTuple):
    """Rows divided among pivots, and what tells which blocks a query needs."""

    rows: DataFrame      # id, label, vector, block
    sample: Rows         # the pivots
    norm: float
    radius: np.ndarray   # per pivot
    first: np.ndarray    # per pivot and one past the end: number of its first block


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of a matrix; short ones are filled up with zeros."""
    sizes = np.asarray(vectors.value_lengths())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = np.asarray(vectors.flatten())
    return out


def _rows(batch: pa.RecordBatch, width: int) -> Rows:
    return Rows(np.asarray(batch.column("id")), np.asarray(batch.column("label")), _matrix(batch.column("vector"), width))


def whole_vectors(df: DataFrame, id_col: str, label_col: str, vector_col: str, scale: float) -> DataFrame:
    """``id, label, vector`` with components ``floor(scale * x)``; see ``hard_negatives`` for rows left out."""
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    df = df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable)
    df = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"))
    # repeated ids leave the smallest row
    return df.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*").where(_norm() <= LONGEST)


def _norm() -> Column:
    return F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))


def divide(vectors: DataFrame) -> Space | None:
    """Give each row a block of rows near the same pivot; None without rows."""
    n, norm, width = vectors.agg(F.count("*"), F.max(_norm()), F.max(F.size("vector"))).first()
    if not n:
        return None
    size = min(MAX_BLOCK, max(256, BLOCK_VALUES // max(width, 1)))
    pivots = vectors.orderBy(F.xxhash64("id")).limit(min(MAX_PIVOTS, -(-n // size))).toArrow().combine_chunks()
    sample = _rows(pivots.sort_by("id").combine_chunks().to_batches()[0], width)
    points = augmented(sample.vectors, norm)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = augmented(_matrix(batch.column("vector"), width), norm)
            pivot = np.argmax(own @ points.T, axis=1)  # all have the same norm, so this is the nearest
            gap = np.linalg.norm(own - points[pivot], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivot), pa.array(gap)], names=[*batch.schema.names, "pivot", "gap"])

    near = reliable_checkpoint(vectors.mapInArrow(assign, "id long, label long, vector array<long>, pivot long, gap double"))
    radius, parts = np.zeros(len(points)), np.zeros(len(points), int)
    for r in near.groupBy("pivot").agg(F.max("gap").alias("gap"), F.count("*").alias("n")).collect():  # a row a pivot
        radius[r["pivot"]], parts[r["pivot"]] = r["gap"], -(-r["n"] // size)
    first = np.r_[0, np.cumsum(parts)]
    blocks = near.sparkSession.createDataFrame([(i, int(first[i]), int(p)) for i, p in enumerate(parts)], "pivot long, first long, parts long")
    block = F.col("first") + F.pmod(F.xxhash64("id"), F.greatest("parts", F.lit(1)))
    return Space(near.join(F.broadcast(blocks), "pivot").select("id", "label", "vector", block.alias("block")), sample, norm, radius, first)


def best_rows(space: Space, queries: DataFrame, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows for each window of each query: ``query, slot, id, score, rank``.

    ``queries`` has the columns of ``QUERY``; ``slot`` counts its windows from 0.
    """
    _, sample, norm, radius, first = space
    width = sample.vectors.shape[1]

    def load(batch: pa.RecordBatch) -> Queries:
        low = _matrix(batch.column("low"), len(batch.column("low")[0]))
        return Queries(_rows(batch, width), low, _matrix(batch.column("high"), low.shape[1]), same, k)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, AT_ONCE):
                batch = whole.slice(at, AT_ONCE)
                query = load(batch)
                found = nothing(query)
                compare(query, np.arange(batch.num_rows), sample, found)  # the best rows are no worse than those of the sample
                query = query._replace(low=np.maximum(query.low, found[0][:, :, -1]))
                owner, pivot = np.nonzero(in_reach(query, *bounds(query.rows, sample.vectors, radius)))
                parts = first[pivot + 1] - first[pivot]
                block = np.repeat(first[pivot] - np.r_[0, np.cumsum(parts)[:-1]], parts) + np.arange(parts.sum())
                for cut in range(0, len(block), 4096):
                    own = pa.array(np.repeat(owner, parts)[cut:cut + 4096])
                    yield pa.RecordBatch.from_arrays([c.take(own) for c in batch.columns] + [pa.array(block[cut:cut + 4096])],
                                                     names=[*batch.schema.names, "block"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows, tree = [], None, None
        for whole in batches:
            block, asks = np.asarray(whole.column("block")), np.asarray(whole.column("low").is_valid())
            cuts = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (asks[1:] != asks[:-1]), True])
            for a, b in zip(cuts[:-1], cuts[1:]):
                if not asks[a]:
                    parts = parts if parts and parts[0][0] == block[a] else []
                    parts.append((block[a], _rows(whole.slice(a, b - a), width)))
                    tree = None
                    continue
                if tree is None:
                    rows = Rows(*map(np.concatenate, zip(*(p for _, p in parts))))
                    tree = build(rows, norm)
                for at in range(a, b, AT_ONCE):
                    query = load(whole.slice(at, min(AT_ONCE, b - at)))
                    score, ids = search(tree, rows, query)
                    own, slot, place = np.nonzero(score != NONE)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query.rows.ids[own]), pa.array(slot.astype(np.int32)), pa.array(ids[own, slot, place]),
                         pa.array(score[own, slot, place])], names=["query", "slot", "id", "score"])

    asked = queries.mapInArrow(route, f"{QUERY}, block long")
    tasks = min(int(first[-1]), MAX_TASKS)
    # in each task, the rows of a block come first and then its queries
    dealt = space.rows.unionByName(asked, allowMissingColumns=True).repartitionById(tasks, (F.col("block") % tasks).cast("int"))
    found = dealt.sortWithinPartitions("block", F.col("low").isNotNull()).mapInArrow(visit, "query long, slot int, id long, score long")
    order = Window.partitionBy("query", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(df: DataFrame, anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                   scale: float = 256, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives for each anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchor`` tells from the columns ``id`` and ``label`` which rows are
    anchors.  Components become ``floor(scale * x)``, so that scores are whole
    numbers.  An anchor's positives are its ``positives`` best rows of the same
    label; the negatives of a positive are the ``negatives`` best rows of other
    labels that reach ``low`` to ``high`` percent of its score.  Ties go to the
    smaller id.  Anchors and positives without negatives have no rows.

    * Rows with a null id, label, vector or component, with a component that
      isn't finite, or with a scaled vector longer than 2**24 take no part.
    * Of rows with equal ids, the one with the smallest label and vector counts.
    * Short vectors count as filled up with zeros.  An empty table gives no rows.
    """
    vectors = reliable_checkpoint(whole_vectors(df, id_col, label_col, vector_col, scale))
    space = divide(vectors)
    if space is None:
        return df.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    anchors = vectors.where(anchor)
    ends = [F.array(F.lit(x)).alias(name) for x, name in ((float("-inf"), "low"), (float("inf"), "high"))]
    found = best_rows(space, anchors.select("*", *ends), True, positives)
    pairs = reliable_checkpoint(found.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")))
    # windows without a place are closed
    slots = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.get("positives", i)["score"])
    asked = anchors.join(pairs, F.col("id") == F.col("query")).select(
        "id", "label", "vector", F.transform(slots, lambda s: F.coalesce(s * low / 100, F.lit(1.0))).alias("low"),
        F.transform(slots, lambda s: F.coalesce(s * high / 100, F.lit(0.0))).alias("high"))
    found = best_rows(space, asked, False, negatives)
    positive = F.get("positives", F.col("slot"))
    return found.join(pairs, "query").select(
        F.col("query").alias("anchor_id"), positive["id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
