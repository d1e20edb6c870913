"""Quality rules whose thresholds follow the corpus.

Each text is measured: length, symbols, repeated lines, repeated word triples
and more.  Quantile sketches of these measures are built for each language and
source; sketches merge, so the figures of a whole language or corpus come from
the same sketches.  A text is rejected if a measure lies far above what is usual
in its group.  Everything runs as DataFrame expressions.

Most texts have no symbols or repeats at all, so their plain shares don't tell
what is unusual.  The sketches therefore hold ``log((count + 1) / (size + 1))``,
which varies even then, and less in a group of long texts.  Limits are set from
the lower half of a group only, so junk can make up nearly half of it.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdcast.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
TWICE = math.log(2)
BROADCAST_ROWS = 50_000  # threshold rows, about 100 bytes each


class Rule(NamedTuple):
    """Reject texts in which ``part`` makes up too much of ``whole``.

    The limit lies ``reach`` times as far above the median of the group's
    logarithms as the lower quartile lies below it, or ``reach`` doublings above
    it in a group of nearly equal texts.
    """

    part: str
    whole: str
    reach: float


RULES = (
    Rule("n_symbols", "n_words", 5.0),
    Rule("n_repeat_words", "n_words", 7.0),
    Rule("n_dup_lines", "n_lines", 3.0),
    Rule("n_marked", "n_words", 5.0),
    Rule("n_capitals", "n_words", 5.0),
)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as a struct column ``row``, beside a struct column ``measures``."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    df = docs.select(F.struct("*").alias("row"), text.alias("text"))
    df = df.select("row", "text", F.regexp_extract_all("text", F.lit(WORD), 0).alias("words"),
                   F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)).alias("lines"))
    df = df.select("*", F.expr("""
        if(size(words) < 3, array(), transform(sequence(0, greatest(size(words) - 3, 0)),
           i -> xxhash64(get(words, i), get(words, i + 1), get(words, i + 2))))""").cast("array<bigint>").alias("triples"))
    # triples in order of their hash, so that equal ones are neighbours
    df = df.select("*", F.expr("""
        if(size(array_distinct(triples)) = size(triples), array(),
           sort_array(transform(triples, (h, i) -> struct(h, i))))""").cast("array<struct<h:bigint,i:int>>").alias("ranked"))
    df = df.select("*", F.expr("""
        sort_array(transform(filter(ranked, (x, i) -> x.h = get(ranked, i - 1).h or x.h = get(ranked, i + 1).h),
                             x -> x.i))""").alias("repeated"))
    n_words = F.size("words").cast("long")
    measures = {
        "n_words": n_words,
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL)).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        # a triple covers the words up to the next repeated triple, three at most
        "n_repeat_words": F.expr("""
            aggregate(transform(repeated, (x, i) -> least(3, coalesce(get(repeated, i + 1) - x, 3))),
                      0L, (a, x) -> a + x)"""),
        "n_lines": F.size("lines").cast("long"),
        "n_marked": F.regexp_count("text", F.lit(r"[!?]{2}")).cast("long"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}\p{Lu}+")).cast("long"),
    }
    df = df.select("row", *[v.alias(k) for k, v in measures.items()])
    return df.select("row", F.struct(*measures).alias("measures"))


def thresholds(measured: DataFrame, prior: int) -> DataFrame:
    """The largest share that each rule allows for each (``lang``, ``source``).

    A group's quantiles are averaged with those of its language, which count as
    ``prior`` texts, and these in turn with those of the corpus.
    """
    names = [r.part for r in RULES]
    logs = [F.log((F.col(f"measures.{r.part}") + 1.0) / (F.col(f"measures.{r.whole}") + 1.0)).alias(r.part) for r in RULES]
    sketches = reliable_checkpoint(measured.select("lang", "source", *logs).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(c).alias(c) for c in names]))

    def merged(level: str, *by: str) -> DataFrame:
        return sketches.groupBy(*by).agg(F.sum("n").alias(f"{level}_n"),
                                         *[F.kll_merge_agg_double(c).alias(f"{level}_{c}") for c in names])

    lang = merged("lang", "lang").withColumnRenamed("lang", "of_lang")
    joined = (sketches.join(lang, F.col("lang").eqNullSafe(F.col("of_lang")))
              .join(F.broadcast(merged("all")), F.lit(True)))  # a single row

    def quantile(part: str, q: float) -> Column:
        own, wider, all_ = (F.kll_sketch_get_quantile_double(F.col(level + part), F.lit(q)) for level in ("", "lang_", "all_"))
        wider = (F.col("lang_n") * wider + prior * all_) / (F.col("lang_n") + prior)
        return (F.col("n") * own + prior * wider) / (F.col("n") + prior)

    limits = []
    for r in RULES:
        usual = quantile(r.part, 0.5)
        spread = F.greatest(usual - quantile(r.part, 0.25), F.lit(TWICE))
        limits.append(F.exp(usual + r.reach * spread).alias(f"max_{r.part}"))
    return joined.select("lang", "source", *limits)


def judge(measured: DataFrame, lang_col: str = "lang", source_col: str = "source", min_words: int = 50,
          max_repeat_share: float = 0.5, prior: int = 1000) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the output of ``measure``.

    ``base_failed`` marks texts of fewer than ``min_words`` words and texts in
    which more than ``max_repeat_share`` of the words stand in repeated
    triples.  ``kept`` is false for these and for texts over a limit of their
    group, whose ``thresholds`` take ``prior``.  The input is read twice; pass a
    table or a checkpoint.

    * A null text counts as empty.  Empty texts are rejected if ``min_words`` is
      1 or more, and play no part in the limits.
    * Null languages and sources form groups of their own.
    * Texts exactly at a limit are kept, and one occurrence never exceeds a
      limit.  Repeated rows are judged alike.  Very long texts are judged whole.
    * An empty table gives no rows.
    """
    shares = measured.select("row", "measures", F.col(f"row.{lang_col}").alias("lang"), F.col(f"row.{source_col}").alias("source"))
    base_failed = (F.col("measures.n_words") < min_words) | (
        F.col("measures.n_repeat_words") > max_repeat_share * F.col("measures.n_words"))
    shares = shares.withColumn("base_failed", base_failed)
    limits = reliable_checkpoint(thresholds(shares.where("measures.n_words > 0"), prior))
    if limits.count() <= BROADCAST_ROWS:
        limits = F.broadcast(limits)
    limits = limits.withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    joined = shares.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                         & F.col("source").eqNullSafe(F.col("of_source")), "left")
    kept = ~F.col("base_failed")
    for r in RULES:
        most = 1 + F.col(f"max_{r.part}") * F.col(f"measures.{r.whole}")
        kept &= F.coalesce(F.col(f"measures.{r.part}") <= most, F.lit(True))
    return joined.select("row", "measures", "base_failed", kept.alias("kept"))
