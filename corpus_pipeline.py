"""From raw documents to a training mix.

Each stage takes the documents that the one before it kept and returns those
it keeps, with the same columns.  Between stages they are written as Parquet,
so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdcast.llm.decontamination import contained_items
from crowdcast.llm.exchange import row_key
from crowdcast.llm.lines import remove_repeated_lines
from crowdcast.llm.mixing import draw_mix, plan_mix
from crowdcast.llm.quality_rules import judge, measure
from crowdcast.llm.rows import spare_name
from crowdcast.llm.simhash import near_duplicates
from crowdcast.session import fresh_path, reliable_checkpoint


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; short ones stay if they have a word."""
    return judge(reliable_checkpoint(measure(docs)), min_words=1).where("kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut runs of lines that occur earlier, and documents of which nothing is left."""
    return remove_repeated_lines(docs, min_words=50).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near duplicates."""
    key = spare_name(docs, "row_key")
    keyed = docs.withColumn(key, row_key(*docs.columns))
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), F.col("doc_id").alias("id"), F.col(key).alias("key"))
    groups = near_duplicates(keyed.select(place.alias("place"), "text"), id_col="place", shingle=4, max_bits=4)
    kept = groups.where(F.col("place") == F.col("component_id")).select(F.col("place.key").alias(key)).distinct()
    # rows equal in all columns share a key
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    key = spare_name(docs, "text_key")
    leaks = contained_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    leaks = leaks.select(F.col("text_key").alias(key))
    return docs.withColumn(key, row_key("doc_id", "text")).join(leaks, key, "left_anti").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw the sources in their target shares, shuffled over output shards."""
    return draw_mix(plan_mix(docs, weights=(5, 2, 1), max_repeats=3))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
