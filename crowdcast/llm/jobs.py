"""Named jobs over a folder of corpus tables, one for each operator.

Each job reads its whole table, applies the operator with production settings
and returns a digest of the operator's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdcast.llm.brown import score_texts
from crowdcast.llm.classifier import in_fold, score, train
from crowdcast.llm.copies import mark_copies
from crowdcast.llm.decontamination import contained_items
from crowdcast.llm.exchange import row_key
from crowdcast.llm.lines import remove_repeated_lines
from crowdcast.llm.mixing import plan_mix
from crowdcast.llm.passages import remove_repeated_passages
from crowdcast.llm.quality_rules import judge, measure
from crowdcast.llm.secrets import describe_spans, find_secrets
from crowdcast.llm.simhash import near_duplicates
from crowdcast.session import reliable_checkpoint


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of 35 or more words that occur elsewhere."""
    kept = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without runs of lines of 50 or more words that occur earlier."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", F.length("text").alias("n_chars"))
    kept = remove_repeated_lines(docs, min_words=50)
    return kept.select("doc_id", "text", (F.col("n_chars") - F.length("text")).alias("removed_chars"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their SimHash fingerprint and group of near duplicates."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = near_duplicates(docs, shingle=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays of those with its text."""
    marked = mark_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return marked.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    measured = measure(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source"))
    measured = measured.withColumn("row", F.col("row").dropFields("text"))
    judged = judge(reliable_checkpoint(measured))
    return judged.select("row.doc_id", "measures.*", "base_failed", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    plan = plan_mix(spark.read.parquet(f"{data_dir}/documents.parquet"), weights=(5, 2, 1), max_repeats=3)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda n, c: n + c["words"])
    return plan.select("row.doc_id", "size", "source_size", "target", taken.alias("taken"),
                       F.transform("copies", lambda c: c["shard"]).alias("shards"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items they contain."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    leaks = contained_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    ids = docs.select("doc_id", row_key("doc_id", "text").alias("text_key"))
    return ids.join(leaks, "text_key").select(
        "doc_id", F.col("items.item").alias("item_ids"), F.col("items.containment").alias("containment"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of each pattern and all spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = F.filter("spans", lambda s: s["kind"] < 3)

    def count(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(describe_spans(base), 256).alias("base_sha256"), describe_spans(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; one in seven is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_texts(docs.withColumn("held_out", in_fold("doc_id", 7, 2)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; labels of one in five are kept from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = in_fold("doc_id", 5, 0)
    net = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return score(docs, net).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
