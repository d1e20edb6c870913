"""Special events, the rivalry effect, similar names and page changes against plain versions."""

from __future__ import annotations

import datetime as dt
import os
from functools import cache

import numpy as np
import pandas as pd
import pytest
from crowdcast.operators import studies as study_operators
from crowdcast.operators.studies import compare_stores, similar_names


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def names_stay(spark, monkeypatch):
    """Fails a test that fetches whole tables, such as those of all team names, to the driver."""

    def refuse(_):
        raise AssertionError("a table was fetched")

    monkeypatch.setattr(type(spark.range(1)), "toPandas", refuse)


def test_similar_names_are_all_those_within_two_edits(spark):
    names = ["Ab", "B", "Kelton Foxes", " kelton foxes\xa0", "Keltón Foxes", "Kelton Fox", "Kleton Foxes", "Kelton Foxess ", "Other", None]

    @cache
    def distance(a, b):
        if not a or not b:
            return len(a) + len(b)
        return min(distance(a[1:], b) + 1, distance(a, b[1:]) + 1, distance(a[1:], b[1:]) + (a[0] != b[0]))

    games = [(a, b) for a in names for b in names]
    clean = [tuple(x and x.strip().lower() for x in g) for g in games]
    plain = sorted({x for g in clean for x in g if x})
    expected = {(a, b, distance(a, b), sum(a in g for g in clean), sum(b in g for g in clean), sum(set(g) == {a, b} for g in clean))
                for a in plain for b in plain if a < b and distance(a, b) <= 2}
    got = similar_names(spark.createDataFrame(games, "home string, visitor string")).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_stores_are_compared_by_their_sets_of_values_without_sorting_before_the_shuffle(spark):
    day = dt.date(2019, 1, 1)
    # made-up games: a has equal sets in another order, b differs in a result, c only in a crowd, d has no score
    flat = spark.createDataFrame([(2019, day, h, "x", *rest) for h, *rest in (
        ("a", 1, 2, 10), ("a", 2, 1, 20), ("a", 1, 2, 10), ("b", 1, 2, 10), ("b", 3, 3, 10), ("c", 1, 1, None), ("d", None, None, 5))],
        "season int, date date, home string, visitor string, home_goals int, visitor_goals int, attendance int")
    documents = spark.createDataFrame([(2019, "2019-01-01", (h, "x"), score, crowd) for h, score, crowd in (
        ("a", (2, 1), 10), ("a", (1, 2), 20), ("b", (1, 2), 10), ("c", (1, 1), 7), ("d", None, 5), ("e", (0, 0), 1))],
        "season int, date string, teams struct<home: string, visitor: string>, score struct<home: int, visitor: int>, attendence int")
    out = compare_stores(flat, documents)
    before_shuffle = out._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)[1]
    assert "Aggregate" not in before_shuffle
    got = {r["home"]: tuple(r)[4:] for r in out.collect()}
    assert got == {"a": (3, 2, True, True), "b": (2, 1, False, True), "c": (1, 1, True, False), "d": (1, 1, True, True), "e": (0, 1, None, None)}


def test_form_is_found_by_moving_results_twice(spark, monkeypatch):
    """Results move once to their day and once to their team; the second game's result is not known."""
    written = []
    monkeypatch.setattr(study_operators, "written_once", lambda df, keep=study_operators.written_once: (written.append(df), keep(df))[1])
    games = spark.createDataFrame([(i, 2019, dt.date(2019, 1, i), *g) for i, g in enumerate((
        ("a", "b", 1, 0), ("b", "a", None, None), ("a", "b", 2, 2), ("a", "c", 0, 3), ("b", "a", 1, 1)), 1)],
        "row_index long, season int, date date, home string, visitor string, home_goals int, visitor_goals int")
    figures = [f"{side}_{c}" for side in ("home", "visitor") for c in ("played", "won", "goal_diff")]
    got = {r.row_index: tuple(r[c] for c in figures) for r in study_operators.form_before(games, 2).collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0), 2: (1, 0, -1, 1, 1, 1), 3: (1, 1, 1, 1, 0, -1), 4: (2, 1, 1, 0, 0, 0), 5: (2, 0, -1, 2, 0, -3)}
    assert written[1]._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
