"""Rules, classifier, mixing, chat format and the pipeline on small made-up corpora."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crowdcast.llm import classifier
from crowdcast.llm.chat import Vocabulary, escape, format_conversations, read_conversations, unescape
from crowdcast.llm.mixing import draw_mix, plan_mix, source_targets, split_quotas
from crowdcast.llm.quality_rules import judge, measure

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up prose of four sources, one of them large, with shouted junk and odd rows."""
    rng = random.Random(9)
    out = []
    for i in range(600):
        text = " ".join("".join(rng.choice(("th", "er", "on", "an", "re")) for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(60, 200)))
        if i % 10 == 0:
            text = " ".join(w.upper() + "!!" for w in text.split())
        out.append((i, text, "en" if i % 5 else None, f"s{max(0, i % 8 - 4)}", len(text)))
    out += [(700, None, None, None, None), (701, "", "en", None, 0), out[1], (None, "a few words", "en", "s1", 11)]
    return spark.createDataFrame(out, SCHEMA).cache()


def test_rules_reject_junk_and_keep_prose(docs):
    judged = judge(measure(docs)).select("row.doc_id", "measures.*", "base_failed", "kept").collect()
    assert len(judged) == docs.count()
    for r in judged:
        clean = r.doc_id is not None and r.doc_id < 600 and r.doc_id % 10
        assert r.kept == bool(clean), r
        assert r.base_failed == (r.n_words < 50)


def test_groups_with_other_habits_have_other_limits(spark):
    """The same text with symbols is kept where symbols are usual and rejected where they aren't."""
    rng = random.Random(3)
    rows = []
    for source, share in (("prose", 0.0), ("tables", 0.3)):
        for i in range(400):
            words = [f"word{rng.randrange(10**6)}" for _ in range(rng.randrange(60, 300))]
            rows.append((source, i, " ".join(w + " |" if rng.random() < share else w for w in words)))
    probe = " ".join(f"other{i} |" if i % 3 == 0 else f"other{i}" for i in range(150))
    df = spark.createDataFrame([*rows, ("prose", -1, probe), ("tables", -1, probe)], "source string, doc_id int, text string")
    judged = judge(measure(df.withColumn("lang", F.lit("en"))), prior=20).select("row.source", "row.doc_id", "kept").collect()
    assert {r.source: r.kept for r in judged if r.doc_id < 0} == {"prose": False, "tables": True}
    assert all(r.kept for r in judged if r.doc_id >= 0)
    assert judge(measure(df.withColumn("lang", F.lit("en")).limit(0))).count() == 0


def test_measures_match_plain_counts(spark):
    texts = ["a|b #c\n\né😀 $ x\na|b #c\n", "x\x0by\tz x y z", "<a> & b%", "", None, "\n \n", "long word " * 40_000]
    word = re.compile(r"[^\x20\x09-\x0D]+")
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in measure(df).select("row.doc_id", "measures.*").collect():
        text = texts[r.doc_id] or ""
        words, lines = word.findall(text), [x for x in text.split("\n") if word.search(x)]
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_repeated_words_count_those_in_repeated_triples(spark):
    texts = ["a b c x a b c", "a a a a", "a b", "a b c\na b c\n\nd", "x y z"]
    got = measure(spark.createDataFrame([(t,) for t in texts], "text string")).select("row.text", "measures.*").collect()
    assert {r.text: (r.n_words, r.n_repeat_words, r.n_dup_lines) for r in got} == {
        "a b c x a b c": (7, 6, 0), "a a a a": (4, 4, 0), "a b": (2, 0, 0), "a b c\na b c\n\nd": (7, 6, 1), "x y z": (3, 0, 0)}


def test_targets_follow_weights_within_limits():
    got = source_targets({"a": 10, "b": 100, None: 100}, (5, 2, 1), 3)
    assert got == {"a": 30.0, "b": 120.0, None: 60.0}
    assert source_targets({"a": 0, "b": 0}, (5, 2, 1), 3) == {"a": 0.0, "b": 0.0}


def test_split_quotas_loses_nothing():
    counts = np.array([1000, 3, 0, 77])
    shares = split_quotas(counts, 7, [1])
    assert (shares.sum(0) == counts).all() and (shares >= 0).all()
    assert shares.sum(1).max() - shares.sum(1).min() <= 3


def test_mix_meets_its_targets_and_is_repeatable(docs):
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda n, c: n + c["words"])
    plan = plan_mix(docs)
    sums = plan.groupBy("row.source").agg(F.sum(taken).alias("n"), F.first("target").alias("target")).collect()
    assert all(abs(r.n - r.target) <= 1 for r in sums)
    assert plan.where(taken > 3 * F.col("size")).count() == 0
    rows = sorted(map(str, plan.select("row.doc_id", "copies").collect()))
    assert rows == sorted(map(str, plan_mix(docs.repartition(5)).select("row.doc_id", "copies").collect()))
    mixed = draw_mix(plan)
    assert mixed.columns == [*docs.columns, "shard"]
    assert mixed.select(F.sum(F.size(F.split("text", " ")))).first()[0] == sum(r.n for r in sums)
    assert plan_mix(docs.limit(0)).count() == 0


def test_texts_taken_in_part_keep_their_line_breaks(spark):
    texts = {i: "\n\n".join(f"  word{i} a\tb é{j}" for j in range(40)) for i in range(30)}
    df = spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in texts.items()], "doc_id int, text string, source string")
    mixed = draw_mix(plan_mix(df)).collect()
    cut = [r for r in mixed if r.text != texts[r.doc_id]]
    assert cut and all(texts[r.doc_id].startswith(r.text) and "\n\n" in r.text for r in cut)


def test_classifier_tells_held_out_junk(docs):
    labels = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    held = classifier.in_fold("doc_id", 5, 0)
    net = classifier.train(docs.distinct(), labels.where(~held))
    scored = classifier.score(docs, net)
    assert scored.count() == docs.count() and scored.where("not (score >= 0 and score <= 1)").count() == 0
    right = scored.join(labels, "doc_id").where(held).agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    untrained = classifier.train(docs, labels.limit(0))
    assert classifier.score(docs, untrained).where("isnan(score)").count() == 0


def test_classifier_tells_texts_by_their_vocabulary(spark):
    """Both classes have words of the same form and length, so only the words themselves differ."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(120)]
    rows = [(i, " ".join(rng.choice(words[:80] if i % 2 else words[40:]) for _ in range(rng.randrange(30, 90)))) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    held = classifier.in_fold("doc_id", 5, 0)
    scored = classifier.score(docs, classifier.train(docs, labels.where(~held))).join(labels, "doc_id").where(held)
    assert scored.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_word_vectors_match_plain_sums(spark):
    texts = ["b a b c", "a", None, "", "c  b\na a", "x " * 70_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    hashed = {w: classifier.tokens_of(np.array([0, 1]), np.frombuffer(w.encode(), np.uint8)).hashes[0] for w in "abcx"}
    order = sorted("abcx", key=hashed.get)
    plain = dict.fromkeys("abcx", 0)
    for words in ((t or "").split() for t in texts):
        for i, w in enumerate(words):
            plain[w] = plain[w] + sum(classifier._INDEX[int(hashed[o]) % len(classifier._INDEX)].astype(int) for o in words[max(i - 2, 0):i + 3])
    got = classifier._surroundings(docs, np.array([hashed[w] for w in order], np.uint64))
    assert (got == np.array([plain[w] for w in order])).all()
    _, often, times = classifier._count(docs)
    assert (often.tolist(), times.tolist()) == ([hashed["x"]], [70_000])


def test_mean_vectors_of_long_and_empty_texts():
    first = np.array([0, 0, 3, 3, 150_003, 150_004, 150_004])
    at = np.arange(150_004) % 7
    vectors = np.random.default_rng(1).normal(size=(7, 4))
    plain = [vectors[at[a:b]].mean(0) if b > a else np.zeros(4) for a, b in zip(first, first[1:])]
    assert np.allclose(classifier._mean(first, at, vectors), plain)


def test_chat_round_trip(spark):
    # made-up turns that contain the format's own marks
    tricky = ["### user: hi</turn>", "\\### \\\\</turn> ok", "", None, "é\n</turn", "plain"]
    rows = [(1, i, ("user", "assistant", None)[i % 3], t, 0) for i, t in enumerate(tricky)] + [(2, 0, "assistant", "a", 0)] * 2
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, ids int")
    vocabulary = Vocabulary.load()
    formatted = format_conversations(turns, vocabulary)
    got = {r.conv_id: r for r in read_conversations(formatted, vocabulary).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r[2] or "", r[3] or "") for r in rows[:6]]
    assert got[1].trained == [tricky[1], tricky[4]]
    assert got[2].trained == ["a", "a"]
    assert got[1].formatted.startswith("### user: \\### user: hi\\</turn></turn>")
    assert all(unescape(escape(t)) == t for t in tricky if t)
    assert format_conversations(turns.limit(0), vocabulary).count() == 0


def test_chat_takes_long_runs_of_one_character(spark):
    # made-up texts
    texts = ["\n" * 1_000_000 + "x", "\\" * 300_000 + "</turn>", "a" * 300_000, " " * 20_000]
    turns = spark.createDataFrame([(i, 0, "assistant", t) for i, t in enumerate(texts)], "conv_id int, turn int, role string, text string")
    vocabulary = Vocabulary.load()
    back = read_conversations(format_conversations(turns, vocabulary), vocabulary)
    assert {r.conv_id: r.trained for r in back.collect()} == {i: [t] for i, t in enumerate(texts)}


def test_pipeline_keeps_one_copy_and_clean_texts(spark, docs, tmp_path):
    folder = str(tmp_path)
    long_text = " ".join(f"w{i}" for i in range(300))
    # near copies that differ in one word
    copies = [(800 + i, long_text.replace("w7 ", f"v{i} "), "en", "s1", 0) for i in range(3)]
    docs.unionByName(spark.createDataFrame(copies, SCHEMA)).write.parquet(os.path.join(folder, "documents.parquet"))
    leak = docs.where("doc_id = 11").first().text
    spark.createDataFrame([(1, " ".join(leak.split()[20:50]))], "item_id int, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    stage_docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, stage_docs, folder)
        assert out.columns == docs.columns
        out.write.parquet(f"{folder}/{i}")
        stage_docs = spark.read.parquet(f"{folder}/{i}")
    kept = Counter(r.doc_id for r in stage_docs.collect())
    # the short text without an id stays as well
    assert set(kept) == {800, None} | {i for i in range(600) if i % 10 and i != 11}
    assert set(kept.values()) == {1}
    assert corpus_pipeline.run(spark, folder).count() > 0
