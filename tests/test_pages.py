"""HTML extraction, page checks and ingestion on pages built here.

All page bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import html as html_lib
import re

import pytest
from pyspark.sql import functions as F

from crowdcast.functions.counts import parse_count
from crowdcast.sources.tables import SCHEDULE_PAGES_SCHEMA


def row(date, visitor, vg, home, hg, att):
    return (f'<tr><th scope="row" data-stat="date_game"><a href="/b/1.html">{date}</a></th>'
            f'<td data-stat="visitor_team_name"><a href="/t/v">{visitor}</a></td>'
            f'<td data-stat="visitor_goals">{vg}</td>'
            f'<td data-stat="home_team_name"><a href="/t/h">{home}</a></td>'
            f'<td data-stat="home_goals">{hg}</td><td data-stat="attendance">{att}</td>'
            f'<td data-stat="game_remarks"></td></tr>')


HEADER = ('<tr><th data-stat="date_game">Date</th><th data-stat="visitor_team_name">Visitor</th>'
          '<th data-stat="attendance">Att.</th></tr>')


def page(*tables, prefix=""):
    body = "".join(f'<table id="t{i}"><thead>{HEADER}</thead><tbody>{t}{HEADER}</tbody></table>'
                   for i, t in enumerate(tables))
    return (f"<html><head><script>if(a<b&&c){{x('<td data-stat=\"attendance\">9</td>')}}</script></head>"
            f'<body><ul><li><a href="/">Home</a><li><a href="/x">X &amp; Y</a></ul>{prefix}{body}</body></html>')


def _pages_df(spark, rows):
    return spark.createDataFrame(rows, SCHEDULE_PAGES_SCHEMA)


def test_parse_count_lenient_and_strict(spark):
    df = spark.createDataFrame([("15,420",), ("",), (None,), ("1.5",), ("7",)], "t string")
    got = [r.v for r in df.select(parse_count(F.col("t")).alias("v")).collect()]
    assert got == [15420, None, None, None, 7]
    with pytest.raises(Exception):
        df.select(parse_count(F.col("t"), strict=True)).collect()
