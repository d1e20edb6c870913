"""Exact copies, spelling variants and hard negatives against plain versions, on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdcast.llm.copies import EXACT_COPIES_SQL, drop_copies, mark_copies
from crowdcast.llm.cover_tree import NONE, Queries, Rows, build, search
from crowdcast.llm.negatives import hard_negatives
from crowdcast.llm.spelling import LETTERS, letter_runs, near_words, spelling_variants

SPACE = re.compile(r"[\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: one makes up a third of all rows, others occur a few times or once."""
    rng = random.Random(5)
    rows = [(i, "the  page was\nnot found" if i % 3 == 0 else f"text {rng.randrange(150)}\t{'x' * rng.randrange(3)}") for i in range(600)]
    rows += [(600, None), (601, ""), (602, " \n"), (603, " "), (604, "a\xa0b"), (605, "a b"), (606, "word " * 200_000)]
    return [*rows, rows[4], rows[4], (None, "text 1"), (None, None), (3, "the page was not found")]


def test_copies_match_plain_grouping(spark, texts):
    groups = defaultdict(list)
    for i, text in texts:
        groups[SPACE.sub(" ", text or "")].append(i)
    least = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = Counter()
    for i, text in texts:
        words = SPACE.sub(" ", text or "")
        expected[i, least[words], len(groups[words]), hashlib.sha256(words.encode()).hexdigest()] += 1
    df = spark.createDataFrame([(*r, 1) for r in texts], "doc_id int, text string, kept int").repartition(7)
    marked = mark_copies(df).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in marked) == expected
    kept = Counter(r.text_sha256 for r in marked if r.kept)
    assert len(kept) == len(groups) and set(kept.values()) == {1}
    assert all(r.doc_id == r.keep_id for r in marked if r.kept)
    left = drop_copies(df)
    assert left.columns == df.columns and left.count() == len(groups)
    assert mark_copies(df.limit(0)).count() == 0


def test_copies_match_sql(spark, texts):
    unique = {i: t for i, t in texts if i is not None}
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [(i, t) for i, t in unique.items() if len(t or "") < 1000])
    df = spark.createDataFrame([(i, t) for i, t in unique.items() if len(t or "") < 1000], "doc_id long, text string")
    got = mark_copies(df).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(con.execute(EXACT_COPIES_SQL).fetchall())


def test_letter_runs(spark):
    rows = [("Über-MASS 4x été×ß",), ("",), (None,), ("12",)]
    got = spark.createDataFrame(rows, "text string").select(letter_runs(F.col("text"))).collect()
    assert [r[0] for r in got] == [["Über", "mass", "x", "été×ß"], [], [], []]


def test_near_words_are_all_those_at_one_edit(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("abcdiéÿ") for _ in range(rng.randrange(1, 7))) for _ in range(700)} | {"a-b", "a😀b", "ab", "z" * 5000, "z" * 5001}

    def edits(w):
        return {w[:i] + c + w[i + cut:] for i in range(len(w) + 1) for c in [*LETTERS, "-", "😀", ""] for cut in (0, 1)} - {w}

    expected = {(w, x) for w in words if len(w) < 9 for x in edits(w) & words} | {("z" * 5000, "z" * 5001), ("z" * 5001, "z" * 5000)}
    vocabulary = spark.createDataFrame([(w, 5) for w in words], "word string, n long").repartition(4)
    got = near_words(vocabulary).select("word", "near").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_forms_lead_to_a_root(spark):
    # made-up misspellings of misspellings
    counts = {"kitten": 700, "kittn": 140, "kitt": 28, "mitten": 700, "mittens": 141, "itten": 7, "sitting": 50, None: 40, "": 30, "dog": 9}
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)]
    found = spelling_variants(spark.createDataFrame(rows, "word string, n int"), min_chars=4, min_count=7, ratio=5)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()}
    assert got == {
        "kitten": (None, "kitten", 700, 3, None), "kittn": ("kitten", "kitten", 140, 2, 700), "kitt": ("kittn", "kitten", 28, 1, 140),
        "mitten": (None, "mitten", 700, 3, None), "mittens": (None, "mittens", 141, 1, None), "itten": ("kitten", "kitten", 7, 2, 700),
        "sitting": (None, "sitting", 50, 0, None)}
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def clustered(rng, n, width):
    """Made-up vectors in clusters within clusters, some of them repeated."""
    centre = rng.normal(0, 300, (6, width))[rng.integers(0, 6, n)] + rng.normal(0, 60, (40, width))[rng.integers(0, 40, n)]
    vectors = np.floor(centre + rng.normal(0, 5, (n, width)))
    vectors[: n // 4] = vectors[0]
    return vectors


def test_cover_tree_finds_the_best_rows_of_each_window():
    rng = np.random.default_rng(3)
    rows = Rows(rng.permutation(3000), rng.integers(0, 4, 3000), clustered(rng, 3000, 6))
    tree = build(rows, float(np.linalg.norm(rows.vectors, axis=1).max()))
    assert len(tree.leaves) > 20 and sorted(np.concatenate([own for *_, own in tree.leaves])) == list(range(3000))
    at = rng.integers(0, 3000, 60)
    asked = Rows(*(c[at] for c in rows))
    low = rng.normal(0, 2e5, (60, 2))
    for same in (True, False):
        queries = Queries(asked, low, low + [[3e4, np.inf]], same, 4)
        score, ids = search(tree, rows, queries)
        for i in range(60):
            exact = (rows.vectors @ asked.vectors[i]).astype(int)
            for w in range(2):
                fits = np.flatnonzero(((rows.labels == asked.labels[i]) == same) & (rows.ids != asked.ids[i])
                                      & (exact >= queries.low[i, w]) & (exact <= queries.high[i, w]))
                best = sorted((-exact[j], rows.ids[j]) for j in fits)[:4]
                assert [(-s, x) for s, x in zip(score[i, w], ids[i, w]) if s != NONE] == best


def test_hard_negatives_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    vectors = clustered(rng, 900, 5) / 16
    rows = [(i, int(i * 7 % 3), [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    odd = [(2000, None, [1.0] * 5, "x"), (2001, 1, None, "x"), (2002, 1, [1.0, None], "x"), (None, 1, [1.0] * 5, "x"),
           (2010, 1, [float("nan")] * 5, "x"), (2020, 1, [float("inf")] * 5, "x"), (2030, 2, [1e30] * 5, "x"), (2040, 0, [3.0, 4.0], "x"), (2050, 0, [], "x")]
    df = spark.createDataFrame([*rows, *odd, rows[20], rows[20]], "vec_id int, label int, embedding array<double>, block string").repartition(5)
    got = hard_negatives(df, F.col("id") % 10 == 0, scale=16, positives=4, negatives=2, low=60, high=90).collect()
    used = [(i, label, np.floor(16 * np.array((v + [0.0] * 5)[:5])).astype(int)) for i, label, v, _ in [*rows, odd[7], odd[8]]]
    expected = set()
    for a, label, v in used:
        if a % 10:
            continue
        scored = sorted((-int(v @ x), i, own == label) for i, own, x in used if i != a)
        for ps, p, _ in [r for r in scored if r[2]][:4]:
            fits = [r for r in scored if not r[2] and 60 * -ps <= 100 * -r[0] <= 90 * -ps][:2]
            expected |= {(a, p, rank, i, -ps, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert hard_negatives(df.limit(0), F.lit(True)).count() == 0
