"""Flat game rows as header CSV files with a leading unnamed index column.

Columns are always bound by their header name, never by position: export
files do not agree on a column order.  Cells are read as text and cast by
name, which also avoids a schema-inference pass over the files.  White
space is kept exactly on both write and read, and an empty cell is NULL.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdcast.operators.ranking import with_position

GAME_COLUMNS = {
    "season": "int",
    "date": "date",
    "visitor": "string",
    "home": "string",
    "visitor_goals": "int",
    "home_goals": "int",
    "attendance": "int",
}
INDEX_HEADER = ""  # the index column has an empty header name
_READ_INDEX = "_index"
# Spark writes an empty string as "" and NULL as nothing, but its reader
# folds both into NULL.  Quoted empty cells are read as this marker instead
# and turned back into empty strings.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"

_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _typed(col: str, kind: str) -> Column:
    text = F.when(F.col(col) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(col))
    if kind == "date":
        return F.try_to_date(text, "yyyy-MM-dd")
    if kind == "string":
        return text
    return text.try_cast(kind)


def _csv_files(spark: SparkSession, path: str) -> list[str]:
    """Data files under ``path`` (a file, folder or glob), hidden files skipped."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    found, todo = [], list(fs.globStatus(root) or [])
    while todo:
        status = todo.pop()
        name = status.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        if status.isDirectory():
            todo.extend(fs.listStatus(status.getPath()))
        else:
            found.append(status.getPath().toString())
    return sorted(found)


def _header(spark: SparkSession, file: str) -> list[str]:
    """The column names in the first line of one CSV file."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(file)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(p.getFileSystem(conf).open(p), "UTF-8"))
    try:
        line = reader.readLine() or ""
    finally:
        reader.close()
    return next(csv.reader([line]))


def read_games_csv(spark: SparkSession, path: str, index_name: str = "row_index",
                   columns: dict[str, str] = GAME_COLUMNS) -> DataFrame:
    """Read every CSV file under ``path`` into typed game rows, by header name.

    Spark's CSV reader binds columns by position, so files are grouped by
    their header line (one small read per file); each group is scanned in
    parallel with a positional schema of text columns, renamed from its
    header and cast by name, and the groups are appended by name.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for file in _csv_files(spark, path):
        groups.setdefault(tuple(_header(spark, file)), []).append(file)
    if not groups:
        raise ValueError(f"no CSV files under {path}")
    frames = []
    for header, files in sorted(groups.items()):
        missing = [c for c in columns if c not in header]
        if INDEX_HEADER not in header or missing:
            raise ValueError(f"CSV files {files[:3]} lack columns {missing or ['<index>']}")
        schema = T.StructType([T.StructField(f"_h{i}", T.StringType()) for i in range(len(header))])
        raw = spark.read.options(**_TEXT_OPTIONS, emptyValue=_EMPTY_MARK, multiLine=True).schema(schema).csv(files)
        named = raw.toDF(*[_READ_INDEX if h == INDEX_HEADER else h for h in header])
        frames.append(named.select(_typed(_READ_INDEX, "bigint").alias(index_name),
                                   *[_typed(c, k).alias(c) for c, k in columns.items()]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_games_csv(games: DataFrame, path: str, order: Sequence[Column] | None = None,
                    index_col: str | None = None, columns: Sequence[str] = tuple(GAME_COLUMNS)) -> None:
    """Write game rows with a header and a leading unnamed index, replacing ``path``.

    The index is either an existing column (``index_col``) or the 0-based
    position of each row in ``order``, numbered without funnelling the rows
    through one task.
    """
    if index_col is None:
        if order is None:
            raise ValueError("give an order for the index or an index column")
        games = with_position(games.select(*columns), order, name="_idx")
        index_col = "_idx"
    out = games.select(F.col(index_col).alias(INDEX_HEADER), *columns)
    out.write.mode("overwrite").options(**_TEXT_OPTIONS).option("dateFormat", "yyyy-MM-dd").csv(path)
