"""Round trips through the CSV and document formats, with odd text."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F
from crowdcast.session import shared_path
from crowdcast.sources import csv_games, documents as doc_io
from crowdcast.sources.tables import GAME_RESULTS_SCHEMA

T0 = dt.datetime(2019, 1, 1, 12, 0)

# Made-up team names that stress CSV quoting and white space.
ODD_NAMES = ["Plain Team", " Leading", "Trailing ", "Trailing ", 'Quote "Q" Club', "Comma, City",
             "Évry Éclairs", "", None, "Line Sep", "semi;colon", "Line\nBreak", "007"]


def _games(spark):
    rows = []
    for i, name in enumerate(ODD_NAMES):
        rows.append((i, 2015 + i % 5, dt.date(2018, 1, 1 + i) if i % 4 else None, ODD_NAMES[-1 - i], name,
                     i % 3 if i % 5 else None, 2, 1000 * i if i % 6 else None, T0))
    return spark.createDataFrame(rows, GAME_RESULTS_SCHEMA)


def test_csv_round_trip_in_two_column_orders(spark):
    games = _games(spark)
    folder = shared_path(spark, "test_io", uuid.uuid4().hex)
    cols = list(csv_games.GAME_COLUMNS)
    csv_games.write_games_csv(games.where("row_index % 2 = 0"), f"{folder}/natural", index_col="row_index",
                              columns=cols)
    csv_games.write_games_csv(games.where("row_index % 2 = 1"), f"{folder}/alphabetical",
                              index_col="row_index", columns=sorted(cols))
    back = csv_games.read_games_csv(spark, folder)
    want = games.select("row_index", *cols)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_csv_export_index_follows_the_order(spark):
    games = _games(spark)
    folder = shared_path(spark, "test_io", uuid.uuid4().hex)
    order = [F.col("season").asc(), F.col("date").asc_nulls_first(), F.col("row_index").asc()]
    csv_games.write_games_csv(games.select("row_index", *csv_games.GAME_COLUMNS), folder, order=order,
                              columns=("row_index", *csv_games.GAME_COLUMNS))
    back = csv_games.read_games_csv(spark, folder, index_name="idx").orderBy("idx").collect()
    assert [r.idx for r in back] == list(range(len(ODD_NAMES)))
    keys = [(r.season, r.date is not None, r.date) for r in back]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2] or dt.date.min))


def test_documents_round_trip_keeps_null_fields(spark):
    games = _games(spark)
    folder = shared_path(spark, "test_io", uuid.uuid4().hex)
    docs = doc_io.to_documents(games)
    doc_io.write_documents(docs, folder)
    back = doc_io.read_documents(spark, folder)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, docs.collect()))
    assert back.where(F.col("teams").isNull() | F.col("score").isNull()).count() == 0


def test_single_array_documents_read_with_multiline(spark, tmp_path):
    # A made-up document file in the indented single-array layout.
    text = ('[\n  {"season": 2019, "date": "2018-10-06",\n   "teams": {"home": "B", "visitor": "A"},\n'
            '   "score": {"home": 2, "visitor": 1},\n   "attendence": 1234}\n]\n')
    (tmp_path / "games.json").write_text(text, encoding="utf-8")
    docs = doc_io.read_documents(spark, str(tmp_path / "games.json"), multiLine="true").collect()
    assert [(d.season, d.teams.home, d.score.home, d.attendence) for d in docs] == [(2019, "B", 2, 1234)]
