"""Mixing sources to target weights.

Every source has a share of the mix given by its weight, up to a number of
repeats of its texts.  Texts of a source are dealt into blocks by a seeded
hash, and the source's quota is a number of blocks, some of them repeated, and
one block in part, which makes the quota exact to the word.

A splitting tree deals the quotas out to the output shards: at each node the
blocks of all sources are divided between both halves by one draw from the
multivariate hypergeometric distribution, as if they had been shuffled
together.  Each shard then takes its own stretch of every source's permuted
blocks, and shuffles locally.  No step shuffles the corpus as a whole.

The driver handles one figure per source and block, never texts or ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crowdcast.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
BROADCAST_ROWS = 100_000  # rows of one source, one block and its shards each


class Quota(NamedTuple):
    size: int
    target: float
    blocks: np.ndarray     # blocks of the source that hold texts
    shards: list[list[int]]  # per block: the shards that take a whole copy
    part: tuple[int, int, int] | None  # block, words and shard of the copy taken in part


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], max_repeats: float) -> dict[str | None, float]:
    """Words to take from each source: the total shared by weight, within limits.

    Weights go to the sources by code point, null last, and repeat.  A source
    stops at ``max_repeats`` times its size; the rest is shared by weight again.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    rest, open_ = float(sum(sizes.values())), names
    while open_:
        unit = rest / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > max_repeats * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in open_}
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
            rest -= targets[s]
        open_ = [s for s in open_ if s not in targets]
    return targets


def split_quotas(counts: np.ndarray, shards: int, seed: Sequence[int]) -> np.ndarray:
    """Divide block counts per source among shards; row i is shard i's share."""
    if shards == 1:
        return counts[None, :]
    left = shards // 2
    rng = np.random.default_rng(seed)
    total = int(counts.sum())
    drawn = (rng.multivariate_hypergeometric(counts, total * left // shards, method="marginals")
             if total else np.zeros_like(counts))
    return np.vstack([split_quotas(drawn, left, [*seed, 0]), split_quotas(counts - drawn, shards - left, [*seed, 1])])


def _quotas(totals: dict[str | None, dict[int, int]], weights: Sequence[float], max_repeats: float,
            shards: int, seed: int) -> dict[str | None, Quota]:
    sizes = {s: sum(blocks.values()) for s, blocks in totals.items()}
    targets = source_targets(sizes, weights, max_repeats)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    plans = []
    for name in names:
        own = int.from_bytes(hashlib.sha256(repr(name).encode()).digest()[:8], "big")
        rng = np.random.default_rng([seed, own])
        blocks = np.array(sorted(b for b, n in totals[name].items() if n), np.int64)
        words = np.array([totals[name][b] for b in blocks.tolist()], np.int64)
        take = round(targets[name])
        copies, rest = divmod(take, sizes[name]) if sizes[name] else (0, 0)
        order = rng.permutation(len(blocks))
        reach = np.cumsum(words[order])
        whole = int(np.searchsorted(reach, rest, "right"))
        left = rest - (int(reach[whole - 1]) if whole else 0)
        units = np.r_[np.tile(np.arange(len(blocks)), copies), order[:whole]]
        part = int(order[whole]) if left else None
        plans.append((name, blocks, rng.permutation(np.r_[units, -1] if left else units).astype(np.int64), part, left))
    share = split_quotas(np.array([len(p[2]) for p in plans], np.int64), shards, [seed])
    out = {}
    for i, (name, blocks, units, part, left) in enumerate(plans):
        shard = np.repeat(np.arange(shards), share[:, i])
        taken: list[list[int]] = [[] for _ in blocks]
        cut = None
        for unit, to in zip(units.tolist(), shard.tolist()):
            if unit < 0:
                cut = (int(blocks[part]), int(left), to)
            else:
                taken[unit].append(to)
        out[name] = Quota(sizes[name], targets[name], blocks, taken, cut)
    return out


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, shards: int = 16, blocks: int = 512,
             seed: int = 11) -> DataFrame:
    """Decide how often, how much of and where each text goes.

    Returns a struct column ``row`` with the input row, its ``size`` in words,
    its source's ``source_size`` and ``target``, its ``ticket`` (a seeded hash
    that orders texts) and ``copies``: an array of (``shard``, ``words``).
    The same input and seed give the same plan.

    * Null texts and texts without words have size 0 and no copies.
    * A null source is a source of its own.
    * Rows equal in id and text share a ticket; where a quota ends within such
      rows, each gives an equal part.
    """
    text = F.col(text_col).cast("string")
    ticket = F.xxhash64(F.lit(seed), F.col(id_col).isNull(), id_col, text.isNull(), text)
    block = F.pmod(ticket, F.lit(blocks)).cast("int")
    dealt = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), ticket.alias("ticket"),
                        block.alias("block"), text.alias("text"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = dealt.select("row", "source", "ticket", "block", size.alias("size"))
    totals: dict[str | None, dict[int, int]] = {}
    for r in sized.groupBy("source", "block").agg(F.sum("size").alias("n")).collect():
        totals.setdefault(r["source"], {})[r["block"]] = r["n"]
    spark = docs.sparkSession
    quotas = _quotas(totals, weights, max_repeats, shards, seed)

    # where the quota ends within a block, find the text at which it ends
    partial = [(s, q.part[0], q.part[1]) for s, q in quotas.items() if q.part]
    ends = {}
    if partial:
        last = _rows(spark, partial, "of_source string, of_block int, quota long")
        # words are counted after the join, so only in the blocks at hand
        within = dealt.join(last, _same_block()).groupBy("source", "quota", "ticket").agg(
            F.sum(size).alias("n"), F.count("*").alias("rows"))
        ends = {r["source"]: (r["ticket"], r["words"]) for r in _where_quota_ends(reliable_checkpoint(within)).collect()}

    rows = []
    for s, q in quotas.items():
        for b, to in zip(q.blocks.tolist(), q.shards):
            cut = (q.part[2], *ends[s]) if q.part and q.part[0] == b else (None, None, None)
            rows.append((s, b, q.size, q.target, to, *cut))
        if not len(q.blocks):
            rows += [(s, b, q.size, q.target, [], None, None, None) for b in totals[s]]
        rows += [(s, b, q.size, q.target, [], None, None, None) for b, n in totals[s].items() if not n and len(q.blocks)]
    plan = _rows(spark, rows, "of_source string, of_block int, source_size long, target double, shards array<int>,"
                              " last_shard int, last_ticket long, last_words long")
    words = F.when(F.col("ticket") < F.col("last_ticket"), F.col("size")).when(
        F.col("ticket") == F.col("last_ticket"), F.least("size", "last_words"))
    copies = F.concat(F.transform("shards", lambda s: F.struct(s.alias("shard"), F.col("size").alias("words"))),
                      F.array(F.struct(F.col("last_shard").alias("shard"), words.alias("words"))))
    return sized.join(plan, _same_block()).select(
        "row", "size", "source_size", "target", "ticket",
        F.filter(copies, lambda c: c["words"] > 0).alias("copies"))


def _where_quota_ends(tickets: DataFrame) -> DataFrame:
    """The ticket at which each source's ``quota`` ends, and the ``words`` to take from each of its rows.

    Sums over 65,536 ranges of tickets find the range first, so that no task
    orders more than the tickets of one range.
    """
    tickets = tickets.withColumn("range", F.shiftright("ticket", 48))

    def reached(sums: DataFrame, order: str) -> DataFrame:
        so_far = F.sum("n").over(Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
        return sums.withColumn("before", so_far - F.col("n")).where("before < quota and before + n >= quota")

    ranges = reached(tickets.groupBy("source", "quota", "range").agg(F.sum("n").alias("n")), "range")
    ranges = ranges.select(F.col("source").alias("of_source"), F.col("range").alias("of_range"), F.col("before").alias("skipped"))
    within = tickets.join(F.broadcast(ranges), F.col("source").eqNullSafe(F.col("of_source"))  # one row a source
                          & (F.col("range") == F.col("of_range")))
    last = reached(within.withColumn("quota", F.col("quota") - F.col("skipped")), "ticket")
    return last.select("source", "ticket", F.ceil((F.col("quota") - F.col("before")) / F.col("rows")).alias("words"))


def _same_block() -> Column:
    return F.col("source").eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("of_block"))


def _rows(spark, rows: list[tuple], schema: str) -> DataFrame:
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= BROADCAST_ROWS else table


def draw_mix(plan: DataFrame, text_col: str = "text") -> DataFrame:
    """The mixed texts, shard by shard, in shuffled order.

    A shard is spread over as many tasks as its size needs, each of which
    shuffles its own part.  Adds ``shard`` to the input's columns (renamed if
    they have one).  A text taken in part ends after its last taken word and is
    unchanged up to there.
    """
    names = plan.schema["row"].dataType.names
    shard = "shard"
    while shard.lower() in (n.lower() for n in names):
        shard += "_"
    drawn = plan.select("row", "size", "ticket", F.posexplode("copies").alias("turn", "copy"))
    text = F.col("row")[text_col]
    # the spaces before each word, and the words
    pieces = (F.slice(x, F.lit(1), F.col("copy.words").cast("int"))
              for x in (F.split(text, WORD, -1), F.regexp_extract_all(text, F.lit(WORD), F.lit(0))))
    part = F.array_join(F.zip_with(*pieces, lambda gap, word: F.concat(gap, word)), "")
    columns = [F.when(F.col("copy.words") < F.col("size"), part).otherwise(text).alias(n) if n == text_col
               else F.col("row")[n].alias(n) for n in names]
    return (drawn.repartition(F.col("copy.shard"), F.col("ticket")).sortWithinPartitions("copy.shard", F.xxhash64("ticket", "turn"))
            .select(*columns, F.col("copy.shard").alias(shard)))
