"""Class-based bigram language model with Brown word classes.

The probability of a word is that of its class after the previous word's class,
times that of the word within its class.  Classes are found by exchange: each
word moves to the class that raises the likelihood of the corpus most.

Words with at least one in ``2**14`` of all tokens are exchanged one by one; there
are at most ``2**14`` of them in a corpus of any size.  All other words move
together with those that share their ending.  Counts cover every word: the
table of word counts stays distributed, and rare words are looked up in it.

The driver holds one row of class counts for each exchanged unit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdcast.llm import exchange
from crowdcast.llm.hashing import hash_spans, mix, split_words, text_groups
from crowdcast.llm.simhash import lower_ascii
from crowdcast.session import reliable_checkpoint

FREQUENT = 1 << 14
ENDINGS = 1 << 11
CLASSES = 32
SWEEPS = 3
END = np.uint64(0x5EED0E2D)  # stands for the end of a text

SUMS = np.dtype([("log", "<f8"), ("known", "<f8"), ("all", "<f8")])


class Tokens(NamedTuple):
    first: np.ndarray   # per text and one past the end: index of its first token
    hashes: np.ndarray
    ending: np.ndarray  # group of words with the same last letters


def tokenize(offsets: np.ndarray, data: np.ndarray) -> Tokens:
    """Lower-case words, each text followed by an end."""
    words = split_words(offsets, lower_ascii(data))
    hashes = hash_spans(words.data, words.start, words.end)
    tail = np.zeros(len(hashes), np.uint64)
    for back in (1, 2, 3):
        at = words.end - back
        tail = tail * np.uint64(257) + np.where(at >= words.start, words.data[np.maximum(at, 0)] + np.uint64(1), np.uint64(0))
    ending = (mix(tail) % np.uint64(ENDINGS)).astype(np.int64)
    ends = words.first[1:]
    return Tokens(words.first + np.arange(len(words.first)), np.insert(hashes, ends, END), np.insert(ending, ends, 0))


class Model(NamedTuple):
    words: np.ndarray       # hashes of frequent words, sorted
    counts: np.ndarray      # their counts
    unit_class: np.ndarray  # class of each frequent word, then of each ending
    unit_log: np.ndarray    # log10 probability of each unit within its class, without the rare word's own count
    step_log: np.ndarray    # log10 probability of a class after another
    n_tokens: int
    n_words: int


def units(tokens: Tokens, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit of each token, and whether it is a frequent word."""
    at = np.minimum(np.searchsorted(words, tokens.hashes), max(len(words) - 1, 0))
    frequent = words[at] == tokens.hashes if len(words) else np.zeros(len(tokens.hashes), bool)
    return np.where(frequent, at, len(words) + tokens.ending), frequent


def _word_counts(texts: DataFrame) -> DataFrame:
    """Packed (hash, count) of all words, each partition holding its own hashes."""
    n = exchange.partitions(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, data in text_groups(batch.column("text")):
                tokens = tokenize(offsets, data)
                words, at, times = np.unique(tokens.hashes, return_index=True, return_counts=True)
                # the place of a text key holds the ending, which rare words are counted by
                yield exchange.pack(exchange.to_bucket(words, n), tokens.ending[at].astype(np.uint64), times, words)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings, times, words = exchange.unpack(batches, np.uint64)
        if len(words):
            unique, at, back = np.unique(words, return_index=True, return_inverse=True)
            sums = np.bincount(back, times).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(exchange.to_bucket(unique[:1], n)[0])], pa.int32()),
                 *[pa.array([x.tobytes()], pa.binary()) for x in (unique, sums, endings[at].astype(np.int64))]],
                names=["bucket", "words", "counts", "endings"])

    return texts.mapInArrow(count, exchange.PACKED).repartitionById(n, "bucket").mapInArrow(
        total, "bucket int, words binary, counts binary, endings binary")


def _vocabulary(table: DataFrame) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
    """Token and word totals, frequent words with counts, and per ending its rare tokens and words."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c in batch.column("counts").to_pylist():
                counts = np.frombuffer(c, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([int(counts.sum())]), pa.array([len(counts)])], names=["n", "v"])

    row = table.mapInArrow(totals, "n long, v long").agg(F.sum("n"), F.sum("v")).first()
    n_tokens, n_words = row[0] or 0, row[1] or 0

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w, c, e in zip(*(batch.column(x).to_pylist() for x in ("words", "counts", "endings"))):
                words, counts, endings = (np.frombuffer(x, np.int64) for x in (w, c, e))
                often = counts * FREQUENT >= n_tokens
                rare = ~often
                tokens = np.bincount(endings[rare], counts[rare], ENDINGS).astype(np.int64)
                kinds = np.bincount(endings[rare], minlength=ENDINGS).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.r_[words[often], np.arange(ENDINGS)]), pa.array(np.r_[counts[often], tokens]),
                     pa.array(np.r_[np.full(often.sum(), -1), kinds])], names=["unit", "tokens", "kinds"])

    stats = table.mapInArrow(split, "unit long, tokens long, kinds long")
    stats = stats.groupBy("unit", (F.col("kinds") < 0).alias("word")).agg(F.sum("tokens"), F.sum("kinds")).collect()
    words = np.array([r[0] for r in stats if r[1]], np.int64).view(np.uint64)
    counts = np.array([r[2] for r in stats if r[1]], np.int64)
    order = np.argsort(words)
    rare = np.zeros((2, ENDINGS), np.int64)
    for r in stats:
        if not r[1]:
            rare[:, r[0]] = r[2], r[3]
    return n_tokens, n_words, words[order], counts[order], rare


def _class_counts(texts: DataFrame, words: np.ndarray, unit_class: np.ndarray) -> np.ndarray:
    """How often each unit follows and precedes each class: an array (2, units, classes)."""
    n = exchange.partitions(texts.sparkSession)
    size = len(unit_class)
    rows = -(-size // n)  # units are summed in n stretches

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size * CLASSES), np.int64)
        for batch in batches:
            for _, offsets, data in text_groups(batch.column("text")):
                tokens = tokenize(offsets, data)
                unit, _ = units(tokens, words)
                cls = unit_class[unit]
                before = np.r_[0, cls[:-1]]
                before[tokens.first[:-1]] = cls[tokens.first[1:] - 1]  # a text begins after an end
                total[0] += np.bincount(unit * CLASSES + before, minlength=size * CLASSES)
                after = np.r_[cls[1:], 0]
                after[tokens.first[1:] - 1] = cls[tokens.first[:-1]]
                total[1] += np.bincount(unit * CLASSES + after, minlength=size * CLASSES)
        both = total.reshape(2, size, CLASSES)
        stretches = [both[:, i * rows:(i + 1) * rows] for i in range(n)]
        yield pa.RecordBatch.from_arrays([pa.array(range(n), pa.int32()), pa.array([_planes(s) for s in stretches], pa.binary())],
                                         names=["bucket", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, bucket = None, 0
        for batch in batches:
            for b, c in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part, bucket = _numbers(c), b
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([_planes(total)], pa.binary())],
                                             names=["bucket", "counts"])

    schema = "bucket int, counts binary"
    parts = texts.mapInArrow(count, schema).repartitionById(n, "bucket").mapInArrow(add, schema).collect()
    out = np.zeros((2, size, CLASSES), np.int64)
    for r in parts:
        part = _numbers(r["counts"]).reshape(2, -1, CLASSES)
        out[:, r["bucket"] * rows:r["bucket"] * rows + part.shape[1]] = part
    return out


def _planes(values: np.ndarray) -> bytes:
    """Numbers with bytes of equal significance side by side, which compress well."""
    return np.ascontiguousarray(values).reshape(-1).view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).reshape(-1).view(np.int64)


def exchange_classes(unit_class: np.ndarray, follows: np.ndarray, precedes: np.ndarray) -> np.ndarray:
    """One sweep of exchange over all units, most frequent first.

    ``follows[u, c]`` counts how often unit u comes after class c, and
    ``precedes[u, c]`` how often before it, under the classes of the sweep's
    start.  A unit moves if that raises the sum of n log n over class pairs
    less that over classes, which is the likelihood of the corpus.
    """
    unit_class = unit_class.copy()
    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs.T, unit_class, follows)
    size = np.zeros(CLASSES)
    weight = follows.sum(1)
    np.add.at(size, unit_class, weight)

    def nlogn(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1.0))

    for u in np.argsort(-weight, kind="stable"):
        if not weight[u]:
            break
        own, left, right = unit_class[u], follows[u].astype(float), precedes[u].astype(float)
        pairs[:, own] -= left
        pairs[own] -= right
        size[own] -= weight[u]
        np.maximum(pairs, 0, out=pairs)
        gain = ((nlogn(pairs + left[:, None]) - nlogn(pairs)).sum(0) + (nlogn(pairs + right) - nlogn(pairs)).sum(1)
                - 2 * (nlogn(size + weight[u]) - nlogn(size)))
        best = int(np.argmax(gain))
        if gain[best] <= gain[own]:
            best = own
        unit_class[u] = best
        pairs[:, best] += left
        pairs[best] += right
        size[best] += weight[u]
    return unit_class


def train(texts: DataFrame) -> tuple[Model, DataFrame]:
    """Fit the model on the column ``text``; also returns the table of word counts."""
    table = reliable_checkpoint(_word_counts(texts))
    n_tokens, n_words, words, counts, rare = _vocabulary(table)
    weight = np.r_[counts, rare[0]]
    unit_class = np.empty(len(weight), np.int64)
    unit_class[np.argsort(-weight, kind="stable")] = np.arange(len(weight)) % CLASSES
    for _ in range(SWEEPS):
        follows, precedes = _class_counts(texts, words, unit_class)
        unit_class = exchange_classes(unit_class, follows, precedes)
    follows, _ = _class_counts(texts, words, unit_class)
    steps = np.zeros((CLASSES, CLASSES))
    np.add.at(steps.T, unit_class, follows)
    steps = (steps + 1) / (steps.sum(1, keepdims=True) + CLASSES)
    inside = np.bincount(unit_class, weight + 1, CLASSES)
    unit_log = np.log10((weight + 1) / inside[unit_class])
    unit_log[len(words):] -= np.log10(rare.sum(0) + 1)  # one more kind for words never seen
    return Model(words, counts, unit_class, unit_log, np.log10(steps), n_tokens, n_words), table


def _lookups(texts: DataFrame, table: DataFrame, model: Model) -> DataFrame:
    """For each text with rare words: sums over them of log10(count + 1), of known ones and of all."""
    n = exchange.partitions(texts.sparkSession)
    frequent = model.words

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column("text_key")).view(np.uint64)
            for at, offsets, data in text_groups(batch.column("text")):
                tokens = tokenize(offsets, data)
                rare = np.flatnonzero(~units(tokens, frequent)[1])
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(tokens.first))[rare]
                if len(rare):
                    hashes = tokens.hashes[rare]
                    yield exchange.pack(exchange.to_bucket(hashes, n), keys[at + text], np.ones(len(rare), np.uint8), hashes)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, words, counts = [], np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            own = np.asarray(batch.column("words").is_valid())
            for i in np.flatnonzero(own).tolist():
                words = np.frombuffer(batch.column("words")[i].as_py(), np.uint64)
                counts = np.frombuffer(batch.column("own_counts")[i].as_py(), np.int64)
            asked.append(batch.filter(pa.array(~own)))
        texts_, _, hashes = exchange.unpack(asked, np.uint64)
        if not len(hashes):
            return
        at = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
        found = np.where(words[at] == hashes, counts[at], 0) if len(words) else np.zeros(len(hashes), np.int64)
        yield _pack_sums(texts_, np.log10(found + 1.0), (found > 0).astype(float), np.ones(len(hashes)), n)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, _, sums = exchange.unpack(batches, SUMS)
        if len(keys):
            unique, back = np.unique(keys, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(unique.view(np.int64)), *[pa.array(np.bincount(back, sums[c])) for c in SUMS.names]],
                names=["rare_key", "log_sum", "known", "asked"])

    asked = texts.mapInArrow(ask, exchange.PACKED)
    both = asked.unionByName(table.select("bucket", "words", F.col("counts").alias("own_counts")), allowMissingColumns=True)
    return (both.repartitionById(n, "bucket").mapInArrow(answer, exchange.PACKED)
            .repartitionById(n, "bucket").mapInArrow(gather, "rare_key long, log_sum double, known double, asked double"))


def _pack_sums(texts: np.ndarray, logs: np.ndarray, known: np.ndarray, asked: np.ndarray, n: int) -> pa.RecordBatch:
    unique, back = np.unique(texts, return_inverse=True)
    sums = np.empty(len(unique), SUMS)
    for name, values in zip(SUMS.names, (logs, known, asked)):
        sums[name] = np.bincount(back, values)
    return exchange.pack(exchange.to_bucket(unique, n), unique, np.zeros(len(unique), np.uint8), sums)


def score_texts(docs: DataFrame, held_out: str = "held_out", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the rows where ``held_out`` is false and score all of them.

    Returns ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under smoothed
    word frequencies) and ``score`` (log10 probability under the class model).

    * Null and empty texts consist of their end alone.
    * A null ``held_out`` counts as false.  Repeated rows are all counted.
    * With nothing to train on, every word is unseen and scores are finite.
    * Only the named columns are read.
    """
    source = docs.select(exchange.row_key(id_col, text_col).alias("text_key"), F.col(id_col).alias("id"),
                         F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    model, table = train(source.where("not held_out").select("text"))

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, offsets, data in text_groups(batch.column("text")):
                n = len(offsets) - 1
                tokens = tokenize(offsets, data)
                unit, frequent = units(tokens, model.words)
                cls = model.unit_class[unit]
                before = np.r_[0, cls[:-1]]
                before[tokens.first[:-1]] = cls[tokens.first[1:] - 1]
                score = model.step_log[before, cls] + model.unit_log[unit]
                counts = np.log10(model.counts + 1.0)[np.where(frequent, unit, 0)] if len(model.counts) else 0.0
                first = tokens.first[:-1]
                sums = [np.add.reduceat(x, first) for x in
                        (np.where(frequent, counts, 0.0), score, frequent.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(at, n) for c in ("text_key", "id", "held_out")],
                     pa.array(np.diff(tokens.first)), *[pa.array(s) for s in sums]],
                    names=["text_key", "id", "held_out", "n_tokens", "log_sum", "score", "n_frequent"])

    kind = source.schema["id"].dataType.simpleString()
    own = source.mapInArrow(local, f"text_key long, id {kind}, held_out boolean, n_tokens long, log_sum double,"
                                   " score double, n_frequent long")
    rare = _lookups(source.select("text_key", "text"), table, model)
    rare = rare.select("rare_key", F.col("log_sum").alias("rare_log"), "known", "asked")
    joined = own.join(rare, own["text_key"] == rare["rare_key"], "left")
    # equal rows share a key, so their sums came together and are divided again
    part = F.coalesce((F.col("n_tokens") - F.col("n_frequent")) / F.col("asked"), F.lit(0.0))
    rare_log = F.coalesce(F.col("rare_log") * part, F.lit(0.0))
    total = float(np.log10(model.n_tokens + model.n_words + 1))
    return joined.select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_frequent") + F.round(F.coalesce(F.col("known") * part, F.lit(0.0)))).cast("long").alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_sum") + rare_log - F.col("n_tokens") * total).alias("base_score"),
        (F.col("score") + rare_log).alias("score"))
