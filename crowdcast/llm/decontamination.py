"""Finding test items of a benchmark inside longer documents.

A text is seen as its set of five-word shingles.  A document contains an item
if it has at least a given share of the item's shingles, however long the
document is otherwise.

The search keeps the least shingle hashes of every item as its MinHash
signature.  Items are partitioned by size: the larger an item, the lower its
least hashes, so each partition has a bound above which a document's shingles
cannot matter.  Documents look up the shingles below the bounds, and items with
enough matches are verified on all shingles.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdcast.llm.exchange import row_key
from crowdcast.llm.rows import let
from crowdcast.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
SIGNATURE = 12      # least hashes kept of each item
MIN_MATCHES = 4     # of 12; an item contained to 80% has fewer with a chance below 1 in 10,000
BROADCAST_ROWS = 200_000  # rows of a few numbers each
BROADCAST_HASHES = 2_000_000  # hashes held by these rows, 16 MB


def _small(df: DataFrame, hashes: Column | None = None) -> DataFrame:
    """``df``, to be sent to every task if its rows, and the ``hashes`` they hold, are few enough for that."""
    rows, held = df.agg(F.count("*"), F.coalesce(F.sum(hashes if hashes is not None else F.lit(0)), F.lit(0))).first()
    return F.broadcast(df) if rows <= BROADCAST_ROWS and held <= BROADCAST_HASHES else df


def shingles(text: Column, words: int) -> Column:
    """Hashes of the distinct runs of ``words`` words in a text, in lower case."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(WORD), F.lit(0))

    def hashes(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - words, F.lit(0))),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(words)]))
        return F.when(F.size(w) >= words, F.array_distinct(runs)).otherwise(F.array().cast("array<bigint>"))

    return let(found, hashes)


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text", words: int = 5,
                    share: float = 0.8) -> DataFrame:
    """Documents that contain items, as ``text_key`` and ``items``.

    ``text_key`` is ``row_key(id_col, text_col)``; ``items`` lists (``item``,
    ``containment``) in order of item.  Words compare in lower case.

    * Null texts and texts or items of fewer words than a shingle never match.
    * Repeated documents have one row together, as they share a key; repeated
      items are listed once, with their best containment.
    """
    items = items.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text"))
    items = items.select("item", shingles(F.col("text"), words).alias("shingles")).distinct()
    items = reliable_checkpoint(items.select("*", F.xxhash64("item", "shingles").alias("item_key")))
    items = items.where("size(shingles) > 0")
    signature = items.select("item_key", F.size("shingles").alias("n"),
                             F.slice(F.array_sort("shingles"), 1, SIGNATURE).alias("least"))
    part = F.floor(F.log2("n")).cast("int")
    bounds = {r["part"]: r["bound"] for r in signature.groupBy(part.alias("part")).agg(
        F.max(F.element_at("least", -1)).alias("bound")).collect()}  # one row for each power of two
    spark = docs.sparkSession
    if not bounds:
        return spark.createDataFrame([], f"text_key long, items array<struct<item:{items.schema['item'].dataType.simpleString()},containment:double>>")

    keyed = docs.select(row_key(id_col, text_col).alias("text_key"), F.col(text_col).alias("text"))

    def in_reach(found: Column) -> Column:
        # a document can only hold items of up to 1/share times its own size
        reach = F.greatest(*[F.when(F.size(found) >= share * (1 << p), b) for p, b in bounds.items()],
                           F.lit(None).cast("long"))
        return let(reach, lambda most: F.filter(found, lambda h: h <= most))

    # explode_outer, as explode would evaluate the shingles a second time to test for empty arrays
    probes = keyed.select("text_key", F.explode_outer(let(shingles(F.col("text"), words), in_reach)).alias("hash"))
    index = signature.select("item_key", F.least(F.size("least"), F.lit(MIN_MATCHES)).alias("needed"),
                             F.explode("least").alias("hash"))
    found = (probes.join(_small(index), "hash").groupBy("text_key", "item_key")
             .agg(F.count("*").alias("matches"), F.first("needed").alias("needed"))
             .where("matches >= needed").select("text_key", "item_key"))
    found = reliable_checkpoint(found)

    wanted = _small(found.select("text_key").distinct())
    texts = keyed.join(wanted, "text_key", "left_semi").dropDuplicates(["text_key"]).select(
        "text_key", shingles(F.col("text"), words).alias("shingles"))
    both = found.join(texts, "text_key").join(
        _small(items.withColumnRenamed("shingles", "item_shingles"), F.size("item_shingles")), "item_key")
    containment = F.size(F.array_intersect("shingles", "item_shingles")) / F.size("item_shingles")
    verified = both.select("text_key", "item", containment.alias("containment")).where(F.col("containment") >= share)
    best = verified.groupBy("text_key", "item").agg(F.max("containment").alias("containment"))
    return best.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("item", "containment"))).alias("items"))
