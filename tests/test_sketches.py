"""Approximate statistics against exact ones, within their stated error."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from crowdcast.plans import spread
from crowdcast.plans.seasons import clean_games
from crowdcast.sources.tables import game_results


def test_quantiles_within_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    approx = {r.home: r for r in spread.attendance_quantiles_approx(spark, data_dir).collect()}
    values: dict = {}
    for r in clean_games(spark, data_dir).select("home", "attendance").collect():
        values.setdefault(r.home, []).append(r.attendance)
    assert set(approx) == set(values)
    for home, vals in values.items():
        got = approx[home]
        assert got.games == len(vals)
        for q, v in ((0.5, got.p50), (0.9, got.p90)):
            assert v in vals
            # v holds the ranks count(< v) + 1 .. count(<= v); with repeated
            # values (sell-outs) one of them must lie within q +- 1%.
            under = sum(1 for x in vals if x < v)
            upto = sum(1 for x in vals if x <= v)
            lo = math.floor((q - 0.01) * len(vals))
            hi = math.ceil((q + 0.01) * len(vals))
            assert under <= hi and upto >= lo, (home, q, v, under, upto, len(vals))


def test_distinct_visitors_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    approx = {r.home: r for r in spread.approx_distinct_visitors(spark, data_dir).collect()}
    exact = (game_results(spark, data_dir).groupBy("home")
             .agg(F.count(F.lit(1)).alias("games"), F.countDistinct("visitor").alias("visitors")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        got = approx[r.home]
        assert got.games == r.games
        assert abs(got.visitors - r.visitors) <= 0.05 * r.visitors
