"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import os

from crowdcast.plans import games, pages, rivalry, seasons


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.collect()
    return _plan(df)


def test_flagship_pushes_filters_prunes_columns_and_takes_top_k(spark, data_root):
    plan = _plan(seasons.top_teams(spark, os.path.join(data_root, "sf0.01")))
    assert "LessThan(attendance,25000)" in plan and "EqualTo(season,2019)" in plan
    assert "ReadSchema: struct<season:int,home:string,attendance:int>" in plan
    assert "TakeOrderedAndProject" in plan
    assert "partial_avg" in plan


def test_group_means_aggregate_before_the_join(spark, data_root):
    plan = _plan(games.game_vs_season_avg(spark, os.path.join(data_root, "sf0.01")))
    assert "partial_avg" in plan
    assert "Window" not in plan


def test_pages_are_parsed_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    for job in (pages.html_select_text, pages.page_quarantine_report, pages.html_cells_by_attr):
        assert _plan(job(spark, data_dir)).count("ArrowEvalPython") == 1, job.__name__


def test_rivalry_report_scans_the_games_once(spark, data_root):
    plan = _final_plan(rivalry.rivalry_report(spark, os.path.join(data_root, "sf0.01")))
    final = plan.split("+- == Initial Plan ==")[0]
    assert final.count("game_results.parquet") == 1
    assert "ReusedExchange" in final
