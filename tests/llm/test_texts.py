"""Text operators against plain Python on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest
import xxhash
from pyspark.sql import functions as F

from crowdcast.llm.brown import score_texts
from crowdcast.llm.decontamination import contained_items
from crowdcast.llm.exchange import pack_undecided, row_key, unpack
from crowdcast.llm.lines import remove_repeated_lines
from crowdcast.llm.passages import _occurs_again, remove_repeated_passages
from crowdcast.llm.secrets import ACCESS, ASSIGN, HEX, TOKEN, describe_spans, find_secrets, length_limits, randomness
from crowdcast.llm.simhash import near_duplicates
from crowdcast.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, text_key string, shard int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: shared passages and lines, copies, nulls, blanks and odd spaces."""
    rng = random.Random(5)

    def prose(n):
        return " ".join(rng.choice(("été", "ab", "Cd", "efg", "h,", "ij.", "klm")) + str(rng.randrange(40)) for _ in range(n))

    passage, line = prose(60), prose(55)
    texts = [f"{prose(30)} {passage} {prose(10)}", f"{prose(7)} {passage}", f"{prose(20)}\n{line}\n{prose(5)}",
             f"{line}\n{prose(30)}", f"{line}\n\n{line}", prose(4000), "", " \n\t ", None, "one", "one", "x " * 90, prose(34), prose(35)]
    texts += [texts[0], texts[5]]
    # the last two columns clash with names that operators use inside
    out = [(i, t, ("en", None)[i % 2], "s", "k", 1) for i, t in enumerate(texts)]
    return out + [out[3], (None, passage, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_passages_match_brute_force(docs, rows):
    length = 35
    counts = Counter(tuple(w[i:i + length]) for w in (words(r[1]) for r in rows) for i in range(len(w) - length + 1))
    expected = []
    for doc_id, text, *_ in rows:
        w = words(text)
        gone = set()
        for i in range(len(w) - length + 1):
            if counts[tuple(w[i:i + length])] > 1:
                gone.update(range(i, i + length))
        expected.append((doc_id, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    got = [tuple(r) for r in remove_repeated_passages(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert any(r[3] for r in expected)


def test_hashes_of_a_common_passage_are_sent_once_a_group():
    texts, positions = np.repeat(np.arange(1000, dtype=np.uint64), 3), np.tile(np.arange(3), 1000)
    hashes = np.where(positions == 1, 7 << 40, (np.arange(3000) + 1) << 20).astype(np.uint64)
    packed = list(pack_undecided(texts, positions, hashes, np.uint64, _occurs_again, 4))
    sent = unpack([b.filter(pc.greater(pc.binary_length(b["hashes"]), 0)) for b in packed], np.uint64)[2]
    known = unpack([b.filter(pc.equal(pc.binary_length(b["hashes"]), 0)) for b in packed], None)
    assert sorted(sent.tolist()) == sorted(set(hashes.tolist()))
    assert sorted(known[0].tolist()) == list(range(1000)) and set(known[1].tolist()) == {1}


def test_lines_keep_the_first_run_only(docs, rows):
    got = remove_repeated_lines(docs)
    assert got.columns == docs.columns
    texts = {r.doc_id: r.text for r in got.where("doc_id <> 3").collect()}
    line = rows[3][1].split("\n")[0]
    assert texts[2] == rows[2][1]
    assert texts[4] == ""
    assert sum((r.text or "").count(line) for r in got.collect()) == 1
    assert texts[8] is None and texts[6] == "" and texts[12] == rows[12][1]
    assert got.count() == len(rows)


def test_lines_are_removed_to_the_end_of_a_run(spark):
    rng = random.Random(3)
    long, middle, short = (" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n)) for n in (55, 45, 3))
    run = f"{long}\n{middle}\n\n{short}"
    rows = [(1, f"{run}\n\n"), (2, f"{run}\n\n"), (3, f"before\n{run}\nafter"), (4, f"{middle}\n\n{short}\nafter"),
            (5, f"{middle}\n\n{short}")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    # the last two hold fewer than 50 words
    assert got == {1: rows[0][1], 2: "", 3: "before\nafter", 4: rows[3][1], 5: rows[4][1]}


def test_line_runs_match_brute_force(spark):
    rng = random.Random(8)
    lines = ["", "", *(" ".join(f"v{i}w{j}" for j in range(rng.randrange(1, 9))) for i in range(12))]
    texts = ["\n".join(rng.choice(lines[:rng.choice((4, 14))]) for _ in range(rng.randrange(1, 30))) for _ in range(40)]
    texts += ["\n".join(texts[i].split("\n")[k:] + [texts[i + 1]]) for k in range(3) for i in range(0, 30, 3)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        rows = text.split("\n")
        gone = set()
        for a in range(len(rows)):
            for b in range(a + 1, len(rows) + 1):
                run = tuple(rows[a:b])
                if rows[a] and len(words(" ".join(run))) >= 12:
                    gone.update(range(a, b) if run in seen else ())
                    seen.add(run)
        expected[i] = "\n".join(x for j, x in enumerate(rows) if j not in gone)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    assert {r.doc_id: r.text for r in remove_repeated_lines(df, min_words=12).collect()} == expected


def test_lines_of_equal_rows_stay_equal(spark):
    line = "some words " * 30
    rows = [(1, f"{line}\n{line}\nend")] * 50 + [(2, line), (None, line)]
    got = Counter(tuple(r) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect())
    assert got == {(1, f"{line}\nend"): 50, (2, ""): 1, (None, ""): 1}


def test_fingerprints_and_groups_match_brute_force(docs, rows):
    def fingerprint(text):
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    got = Counter((r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in near_duplicates(docs).collect())
    assert got == Counter((r[0], p, least[g]) for r, p, g in zip(rows, prints, group))


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(51)} | {100: 100, 101: 100, 102: 100}


def test_items_are_found_inside_long_texts(spark, docs, rows):
    items = [(1, " ".join(words(rows[5][1])[700:740]).upper()), (2, "never " * 30), (3, None), (4, "one two"),
             (5, " ".join([*words(rows[5][1])[100:140], "other", "ending", "here"]))]
    items = spark.createDataFrame(items, "item_id int, text string")
    leaks = contained_items(docs, items)
    got = docs.select("doc_id", row_key("doc_id", "text").alias("text_key")).join(leaks, "text_key").collect()
    assert {r.doc_id: [i["item"] for i in r["items"]] for r in got} == {5: [1, 5], 15: [1, 5]}
    assert contained_items(docs, items.limit(0)).count() == 0


def test_secrets_match_python_patterns(spark):
    # made-up credentials
    texts = ['é token = "abcdefghijkl" token=token=abcdefghijklmnop', "token=secret: abcdefghijkl", "AKIAABCDEFGHIJKLMN xAKIA12",
             "API_KEY: 0123456789abcdef0123", "deadbeef" * 4 + "g" + "ab" * 7, "", None, "passwd:short"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    patterns = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "AKIA[A-Z0-9]+", "[0-9a-f]+")
    keep = (lambda m: len(m[2]) >= 12, lambda m: len(m[0]) >= 18, lambda m: len(m[0]) >= 16)
    expected = {}
    for i, text in enumerate(texts):
        found = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text or "") if keep[k](m))
        expected[i] = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in found)
    got = find_secrets(df).select("doc_id", describe_spans(F.filter("spans", lambda s: s["kind"] < 3)))
    assert {r[0]: r[1] for r in got.collect()} == expected


def test_random_tokens_are_reported_and_identifiers_are_not(spark):
    rng = random.Random(1)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    rows = [(i, "key " + "".join(rng.choice(alphabet) for _ in range(40))) for i in range(200)]  # made-up keys
    rows += [(1000 + i, f"see aaaaaaaaaa-bbbbbbbbbbbb-cccccccccc-{i:05d}") for i in range(200)]
    got = find_secrets(spark.createDataFrame(rows, "doc_id int, text string"))
    hits = Counter(r.doc_id >= 1000 for r in got.where("size(spans) > 0").collect())
    assert hits[False] > 150 and hits[True] < 10


def test_random_tokens_of_rare_lengths_are_reported(spark):
    rng = random.Random(4)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    # made-up keys, each the only one of its length
    rows = [(i, "key " + "".join(rng.choice(alphabet) for _ in range(int(24 * 2 ** (i / 2))))) for i in range(12)]
    ordinary = [(100 + i, f"see aaaaaaaaaa-bbbbbbbbbbbb-cccccccccc-{i:05d}") for i in range(300)]
    likely = randomness(F.substring("text", 5, 2000)) >= 0.05
    expected = {r.doc_id for r in spark.createDataFrame(rows, "doc_id int, text string").where(likely).collect()}
    assert len(expected) == 10
    for table in (rows, rows + ordinary):
        found = find_secrets(spark.createDataFrame(table, "doc_id int, text string")).where("size(spans) > 0")
        assert {r.doc_id for r in found.collect()} == expected


def test_limits_of_rare_lengths_follow_their_neighbours():
    def bins(**counts):
        return [counts.get(f"b{i}", 0) for i in range(20)]

    lone = bins(b6=1)
    assert length_limits({9: lone}, 0.05) == {9: 0.05}
    assert length_limits({9: lone, 10: bins(b0=5000)}, 0.05)[9] == 0.05
    # most tokens of the next length that look as random as this one are ordinary
    assert length_limits({9: lone, 10: bins(b0=5000, b3=900, b7=900)}, 0.05)[9] == 0.4
    assert length_limits({9: [100] * 20, 10: bins(b0=50)}, 0.05) == {9: 0.05, 10: 0.05}


def test_word_scores_match_plain_counts(docs, rows):
    marked = docs.withColumn("held_out", F.col("doc_id") % 3 == 0)
    lower = {i: [*words(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")), None] for i, r in enumerate(rows)}
    counts = Counter(w for i, r in enumerate(rows) if r[0] is None or r[0] % 3 for w in lower[i])
    n, v = sum(counts.values()), len(counts)
    expected = sorted((str(r[0]), len(lower[i]), sum(counts[w] > 0 for w in lower[i]),
                       round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in lower[i]), 4)) for i, r in enumerate(rows))
    got = score_texts(marked).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == expected
    assert all(r.train_tokens == n and r.score < 0 for r in got)


def test_empty_tables(docs):
    none = docs.limit(0)
    for operator in (remove_repeated_passages, remove_repeated_lines, near_duplicates, find_secrets):
        assert operator(none).count() == 0
    assert score_texts(none.withColumn("held_out", F.lit(False))).count() == 0


def test_kept_text_digest_is_of_utf8(docs):
    row = remove_repeated_passages(docs).where("doc_id = 12").select("text", F.sha2("text", 256).alias("digest")).first()
    assert row.digest == hashlib.sha256(row.text.encode()).hexdigest()


def test_limits_do_not_jump_with_the_number_of_tokens():
    def limit(n):
        return length_limits({9: [5 * n, *[n] * 19], 10: [5000, *[300] * 5, *[0] * 14]}, 0.05)[9]

    steps = [limit(n) for n in range(1, 200)]
    assert steps == sorted(steps, reverse=True) and max(a - b for a, b in zip(steps, steps[1:])) < 0.11


def test_secrets_of_a_text_with_very_many_matches(spark):
    # made-up hexadecimal strings and tokens, some of which touch or overlap
    rng = random.Random(6)
    parts = [rng.choice(("deadbeef01234567", "token=abcdefghijkl", "é x", "AbCdEfGh0123456789-_xyzQRS", "AbCdEfGh0123456789zzzzdeadbeefdeadbeef")) for _ in range(120_000)]
    text = " ".join(parts)
    patterns = (ASSIGN, ACCESS, HEX)
    base = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if k or len(m[2]) >= 12)
    begun = time.monotonic()
    row = find_secrets(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert time.monotonic() - begun < 60
    spans = [tuple(s) for s in row.spans]
    assert [s for s in spans if s[1] < 3] == base
    taken = [False] * len(text)
    for a, _, b in base:
        taken[a:b] = [True] * (b - a)
    free = {(m.start(), 3, m.end()) for m in re.finditer(TOKEN, text) if not any(taken[m.start():m.end()])}
    assert {s for s in spans if s[1] == 3} <= free
