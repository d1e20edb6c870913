"""Removing exact copies of texts.

Texts are compared by the digest of their words and the single spaces between
them.  A few texts can make up a large part of a corpus (error pages, licence
texts), so the digests are split in two.

Frequent digests are found by a Misra-Gries summary of each partition; these
summaries merge into one of the same size.  The first row of each frequent
digest is verified on all rows and broadcast, so that its copies are dropped
where they stand.  All other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdcast.session import reliable_checkpoint

COUNTERS = 8192  # finds every digest that makes up 1/2000 of all rows, and more
MAX_FREQUENT = 2000  # digests to broadcast, about 100 bytes each

EXACT_COPIES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS words FROM documents)
    SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id = min(doc_id) OVER same AS kept, sha256(words) AS text_sha256
    FROM texts WINDOW same AS (PARTITION BY words)"""


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row for each row of ``docs``: its ``keep`` columns as a struct ``row``, and its group of copies.

    ``keep_id`` is the id of the row that stays, ``group_size`` the number of
    rows with this text, ``kept`` marks the row that stays and ``text_sha256``
    is the digest of the text.  Texts are equal if they differ only in the white
    space between words: every run of it counts as one space.

    * A null text counts as empty; empty texts are copies of each other.
    * The smallest id stays and null ids come last.  Of rows equal in id and
      text, one stays.
    * Very long texts are compared in full.  An empty table gives no rows.
    """
    words = F.regexp_replace(F.coalesce(F.col(text_col).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    # the row number tells repeated rows apart; it is written out, so it stays the same
    place = F.struct(F.col(id_col).isNull().alias("unknown"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("n"))
    marked = reliable_checkpoint(docs.select(F.struct(*keep).alias("row"), place.alias("place"), F.sha2(words, 256).alias("text_sha256")))

    def groups(rows: DataFrame) -> DataFrame:
        return reliable_checkpoint(rows.groupBy("text_sha256").agg(F.min("place").alias("first"), F.count("*").alias("group_size"))
                                   .where("group_size > 1"))

    summary = marked.select(F.explode(F.expr(f"approx_top_k(text_sha256, {MAX_FREQUENT}, {COUNTERS})")).alias("top"))
    frequent = F.broadcast(summary.where("top.count > 1").select(F.col("top.item").alias("text_sha256")))
    winners = F.broadcast(groups(marked.join(frequent, "text_sha256")))
    rest = marked.join(winners, "text_sha256", "left_anti")
    # only digests of several rows come back from the shuffle, so most rows find no partner
    found = marked.join(winners, "text_sha256").unionByName(
        rest.join(groups(rest), "text_sha256", "left"))
    first = F.coalesce("first", "place")
    return found.select("row", first["id"].alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                        (first == F.col("place")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without copies of a text, with all their columns; see ``mark_copies``."""
    return mark_copies(docs, id_col, text_col, tuple(docs.columns)).where("kept").select("row.*")
