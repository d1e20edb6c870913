"""The command line runs a job by name."""

from __future__ import annotations

import os
import uuid

from crowdcast.__main__ import jobs, main
from crowdcast.session import shared_path


def test_every_listed_job_is_found():
    names = set(jobs())
    assert {"top_teams", "rivalry_report", "ingest_season_pages", "forest_tuning"} <= names
    assert "clean_games" in names and "_cells" not in names


def test_cli_writes_a_job_result(spark, data_root, capsys):
    out = shared_path(spark, "test_cli", uuid.uuid4().hex)
    assert main(["top_teams", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    assert [r["rank"] for r in spark.read.parquet(out).orderBy("rank").collect()] == [1, 2, 3, 4, 5]
    assert main(["--list"]) == 0
    assert "top_teams:" in capsys.readouterr().out
