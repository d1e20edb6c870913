"""Jobs over saved schedule-page fetches: extraction, checks and ingestion.

The page extractor runs once per fetch.  Jobs that use its output more than
once (rejection reasons, quarantine, game rows, exports) first stage the parsed
lists -- without the page bodies -- as a checkpoint in the shared folder,
so later steps neither parse again nor depend on a long lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdcast.functions.counts import parse_count
from crowdcast.functions.html import DATE_PATH, SCHEDULE_FIELDS, cell_field, page_extractor
from crowdcast.operators import pages as page_ops
from crowdcast.operators.pages import accepted_rows
from crowdcast.session import folder_key, reliable_checkpoint, shared_path
from crowdcast.sources import csv_games, documents as doc_io, versioned
from crowdcast.sources.tables import schedule_pages
from crowdcast.streaming.pages import add_fetches, current_games

COUNT_CELLS = ("attendance", "home_goals", "visitor_goals")


def read_season_pages(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2019) -> DataFrame:
    """Fetches of an inclusive season range, each tagged with its season."""
    return page_ops.read_pages(schedule_pages(spark, data_dir), first, last)


READ_SEASON_PAGES_SQL = """
SELECT fetch_id, url, CAST(regexp_extract(url, '(\\d{4})_games\\.html$', 1) AS INTEGER) AS season,
       coalesce(status_code, 200) AS status_code, html
FROM schedule_pages
WHERE TRY_CAST(regexp_extract(url, '(\\d{4})_games\\.html$', 1) AS INTEGER) BETWEEN 2015 AND 2019
"""


def html_select_text(spark: SparkSession, data_dir: str, path: str = DATE_PATH) -> DataFrame:
    """Text of every element on a descendant path of each page, in document order."""
    pages = page_ops.spread_pages(
        schedule_pages(spark, data_dir).where(F.col("html").isNotNull()).select("fetch_id", "html"))
    extract = page_extractor(path, "td", "data-stat", ())
    parsed = pages.select("fetch_id", extract(F.col("html")).getField("path").alias("_t"))
    return parsed.select("fetch_id", F.posexplode("_t").alias("pos", "text")).select(
        "fetch_id", F.col("pos").cast("int").alias("pos"), "text")


def _cells(spark: SparkSession, data_dir: str, values, tag: str = "td", attr: str = "data-stat") -> DataFrame:
    values = list(values)
    pages = page_ops.spread_pages(
        schedule_pages(spark, data_dir).where(F.col("html").isNotNull()).select("fetch_id", "html"))
    extract = page_extractor("", tag, attr, values)
    parsed = pages.select("fetch_id", extract(F.col("html")).alias("_x"))
    per_field = parsed.select("fetch_id", F.inline(F.array(*[
        F.struct(F.lit(v).alias("field"), cell_field(F.col("_x"), values, v).alias("texts"))
        for v in values])))
    return per_field.select("fetch_id", "field", F.posexplode("texts").alias("pos", "text")).select(
        "fetch_id", "field", F.col("pos").cast("int").alias("pos"), "text")


def html_cells_by_attr(spark: SparkSession, data_dir: str, values=SCHEDULE_FIELDS, tag: str = "td",
                       attr: str = "data-stat") -> DataFrame:
    """Text of every ``tag`` element whose ``attr`` is one of ``values``, per value in document order."""
    return _cells(spark, data_dir, values, tag, attr)


def parse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal and attendance cell texts beside their integer values (NULL if not an integer)."""
    cells = _cells(spark, data_dir, COUNT_CELLS)
    return cells.withColumn("value", parse_count(F.col("text")))


def check_page_status(spark: SparkSession, data_dir: str, on_error: str = "flag") -> DataFrame:
    """Each fetch with ``ok`` = status 200 or missing; ``fail`` mode stops on a bad one."""
    pages = schedule_pages(spark, data_dir).select("fetch_id", "url", "status_code")
    return page_ops.check_status(pages, on_error)


CHECK_PAGE_STATUS_SQL = """
SELECT fetch_id, url, status_code, coalesce(status_code, 200) = 200 AS ok FROM schedule_pages
"""


def check_field_counts(spark: SparkSession, data_dir: str, on_error: str = "flag") -> DataFrame:
    """Per fetch with a body: the six list lengths and whether they are equal."""
    pages = schedule_pages(spark, data_dir).select("fetch_id", "html")
    return page_ops.check_counts(page_ops.extract_lists(pages), on_error)


def staged_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetch with its parsed lists and rejection reason, checkpointed without bodies."""
    pages = schedule_pages(spark, data_dir)
    checked = page_ops.with_rejection_reason(page_ops.extract_lists(pages))
    return reliable_checkpoint(checked.drop("html"))


def page_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected fetch with the first failed check as its reason."""
    pages = schedule_pages(spark, data_dir)
    checked = page_ops.with_rejection_reason(page_ops.extract_lists(pages))
    return checked.where(F.col("reason").isNotNull()).select(
        "fetch_id", "url", "fetched_at", "status_code", "reason")


GAMES_FROM_PAGES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("visitor", T.StringType()),
    T.StructField("home", T.StringType()),
    T.StructField("visitor_goals", T.IntegerType()),
    T.StructField("home_goals", T.IntegerType()),
    T.StructField("attendance", T.IntegerType()),
])


def ingest_season_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saved fetches -> validated games, quarantine, documents and indexed CSV.

    Writes under ``out_dir`` (by default a folder of the shared work folder
    keyed by the input folder), each output replacing earlier output:
    ``games`` (Parquet), ``quarantine`` (rejected fetches with reasons),
    ``documents`` (JSON Lines) and ``csv`` (header, 0-based index).  Every
    output is a deterministic function of the input, so a rerun after a stop
    writes the same files.  Returns the games as read back.
    """
    out_dir = out_dir or shared_path(spark, "ingest", folder_key(data_dir))
    staged = staged_fetches(spark, data_dir)
    (staged.where(F.col("reason").isNotNull())
     .select("fetch_id", "url", "fetched_at", "status_code", "reason")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    games = page_ops.game_rows(staged.where(F.col("reason").isNull()))
    games.write.mode("overwrite").parquet(f"{out_dir}/games")
    stored = spark.read.schema(GAMES_FROM_PAGES_SCHEMA).parquet(f"{out_dir}/games")
    doc_io.write_documents(doc_io.to_documents(stored, keep=("fetch_id", "pos")), f"{out_dir}/documents")
    csv_games.write_games_csv(stored, f"{out_dir}/csv",
                              order=[F.col("season").asc(), F.col("url").asc(), F.col("fetch_id").asc(),
                                     F.col("pos").asc()])
    return stored.select(*[f.name for f in GAMES_FROM_PAGES_SCHEMA.fields])


def refresh_table(spark: SparkSession, table_root: str, staged: DataFrame) -> DataFrame:
    """Add the accepted rows of ``staged`` to the games table and return its current games."""
    found = versioned.versions(spark, table_root)
    add_fetches(spark, table_root, accepted_rows(staged), (found[-1] + 1) if found else 1)
    return current_games(spark, table_root)


def refresh_games_from_pages(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Bring the games table up to date with the fetches in ``data_dir``.

    Each url's rows come from its latest accepted fetch; older or rejected
    fetches never replace newer rows, and rerunning on the same input
    leaves the table's content unchanged.
    """
    table_root = table_root or shared_path(spark, "tables", "games_by_url", folder_key(data_dir))
    return refresh_table(spark, table_root, staged_fetches(spark, data_dir))
