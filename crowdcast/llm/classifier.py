"""A quality classifier on word vectors.

Random indexing gives words fixed sparse random vectors, and the vector of a
word is the sum of those around it.  A text is seen in two ways:

* by its words: each word with at least 1/16384 of all tokens has a vector of
  its own, summed over its surroundings in all documents;
* by the forms of its words, which also cover rare ones: the kinds of characters
  in order (``Aa,`` for a capitalised word with a comma) and whether the word
  repeats the one before.

The means of both kinds of vectors are scored by a small two-layer network whose
probabilities are calibrated by a temperature.  The network learns from a
bounded sample of labelled texts; word counts, vectors and scores cover all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdcast.llm.hashing import hash_spans, split_words, text_groups
from crowdcast.session import reliable_checkpoint

FORMS = 1 << 10
FREQUENT = 1 << 14  # a word with this part of all tokens has its own vector, so there are no more such words
REACH = 2  # neighbours on each side that count as a word's surroundings
STRETCH = 1 << 16  # words handled at a time, which bounds the memory that a very long text takes
DIMENSIONS = 48
HIDDEN = 24
MAX_SAMPLE = 20_000  # labelled texts to learn from; each costs the driver about 1 KB

_INDEX = np.random.default_rng(29).choice(np.array([-1, 0, 1], np.int8), (1 << 13, DIMENSIONS), p=[0.1, 0.8, 0.1])
_KIND = np.arange(256).astype(np.uint8)  # other characters stand for themselves
_KIND[ord("a"):ord("z") + 1] = ord("a")
_KIND[ord("A"):ord("Z") + 1] = ord("A")
_KIND[ord("0"):ord("9") + 1] = ord("0")
_KIND[128:] = ord("a")


class Vectors(NamedTuple):
    forms: np.ndarray   # vector of each form
    words: np.ndarray   # hashes of the frequent words, ascending
    values: np.ndarray  # their vectors, and zeros for all other words


class Network(NamedTuple):
    vectors: Vectors
    mean: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float
    temperature: float


class Tokens(NamedTuple):
    first: np.ndarray   # per text and one past the end: index of its first word
    forms: np.ndarray   # per word: its form
    hashes: np.ndarray  # per word: hash of its spelling


def tokens_of(offsets: np.ndarray, data: np.ndarray) -> Tokens:
    words = split_words(offsets, data)
    if not len(words.start):
        return Tokens(words.first, np.zeros(0, np.int64), np.zeros(0, np.uint64))
    kinds = _KIND[data]
    turn = np.r_[True, kinds[1:] != kinds[:-1]]
    turn[words.start] = True
    place = np.r_[0, np.cumsum(turn)]
    shape = hash_spans(kinds[turn], place[words.start], place[words.end])
    hashes = hash_spans(data, words.start, words.end)
    repeats = np.r_[False, hashes[1:] == hashes[:-1]]
    return Tokens(words.first, (shape % np.uint64(FORMS // 2)).astype(np.int64) * 2 + repeats, hashes)


def _places(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Position of each hash in ``words``; ``len(words)`` for those not in it."""
    if not len(words):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, at, len(words))


def _count(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each form stands within two words of another; the frequent words in hash order, with counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, data in text_groups(batch.column("text")):
                first, forms, hashes = tokens_of(offsets, data)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                pairs = np.concatenate([(forms[:-d] * FORMS + forms[d:])[text[d:] == text[:-d]] for d in range(1, REACH + 1)])
                for word, keys in ((False, pairs), (True, hashes.view(np.int64))):
                    unique, times = np.unique(keys, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([word] * len(unique), pa.bool_()), pa.array(unique), pa.array(times)],
                                                     names=["word", "key", "n"])

    counts = reliable_checkpoint(texts.select("text").mapInArrow(count, "word boolean, key long, n long")
                                 .groupBy("word", "key").agg(F.sum("n").alias("n")))
    total = counts.where("word").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    near = np.zeros((FORMS, FORMS))
    for r in counts.where("NOT word").collect():
        a, b = divmod(r["key"], FORMS)
        near[a, b] += r["n"]
        near[b, a] += r["n"]
    often = counts.where(F.col("word") & (F.col("n") * FREQUENT >= total)).toPandas()
    words, times = often["key"].to_numpy(np.int64).view(np.uint64), often["n"].to_numpy(np.int64)
    order = np.argsort(words)
    return near, words[order], times[order]


def _surroundings(texts: DataFrame, words: np.ndarray) -> np.ndarray:
    """For each of ``words``, the sum of the random vectors of itself and its neighbours in all texts."""
    names = [f"d{i}" for i in range(DIMENSIONS)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(words), DIMENSIONS), np.int64)
        for batch in batches:
            for _, offsets, data in text_groups(batch.column("text")):
                first, _, hashes = tokens_of(offsets, data)
                place, rows = _places(hashes, words), (hashes % np.uint64(len(_INDEX))).astype(np.int64)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                known = np.flatnonzero(place < len(words))
                for at in range(0, len(known), STRETCH):
                    here = known[at:at + STRETCH]
                    here = here[np.argsort(place[here], kind="stable")]
                    around = np.zeros((len(here), DIMENSIONS), np.int8)
                    for d in range(-REACH, REACH + 1):
                        other = np.clip(here + d, 0, len(text) - 1)
                        around += _INDEX[rows[other]] * ((text[other] == text[here]) & (other == here + d))[:, None]
                    unique, start = np.unique(place[here], return_index=True)
                    total[unique] += np.add.reduceat(around, start, axis=0, dtype=np.int64)
        seen = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(c) for c in total[seen].T)], names=["word", *names])

    parts = texts.select("text").mapInArrow(add, "word long, " + ", ".join(f"{c} long" for c in names))
    sums = parts.groupBy("word").agg(*[F.sum(c).alias(c) for c in names]).toPandas()
    out = np.zeros((len(words), DIMENSIONS))
    out[sums["word"].to_numpy(np.int64)] = sums[names].to_numpy(float)
    return out


def word_vectors(texts: DataFrame) -> Vectors:
    """Vectors of word forms and frequent words from all of ``texts``."""

    def unit(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    near, words, times = _count(texts)
    forms = np.log1p(near) @ np.random.default_rng(17).choice([-1.0, 0.0, 1.0], (FORMS, DIMENSIONS), p=[0.1, 0.8, 0.1])
    sums = _surroundings(texts, words)
    # what all words have around them tells nothing about one of them
    values = unit(sums / times[:, None] - sums.sum(0) / max(times.sum(), 1))
    return Vectors(unit(forms), words, np.vstack([values, np.zeros(DIMENSIONS)]))


def _mean(first: np.ndarray, at: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean over each text's words of ``vectors[at]``; zeros for texts without words."""
    n = np.diff(first)
    out = np.zeros((len(n), vectors.shape[1]))
    for low in range(0, len(at), STRETCH):
        high = min(low + STRETCH, len(at))
        texts = np.arange(np.searchsorted(first, low, "right") - 1, np.searchsorted(first, high))
        texts = texts[n[texts] > 0]
        out[texts] += np.add.reduceat(vectors[at[low:high]], np.maximum(first[texts], low) - low, axis=0)
    return out / np.maximum(n, 1)[:, None]


def pool(tokens: Tokens, vectors: Vectors) -> np.ndarray:
    """One row for each text: the mean vector of its forms, then that of its words."""
    return np.hstack([_mean(tokens.first, tokens.forms, vectors.forms),
                      _mean(tokens.first, _places(tokens.hashes, vectors.words), vectors.values)])


def logits(net: Network, pooled: np.ndarray) -> np.ndarray:
    hidden = np.tanh((pooled - net.mean) / net.scale @ net.first + net.first_bias)
    return (hidden @ net.second + net.second_bias) / net.temperature


def fit_network(vectors: Vectors, pooled: np.ndarray, labels: np.ndarray, seed: int = 3) -> Network:
    """Train on four fifths of the rows and fit the temperature on the rest."""
    rng = np.random.default_rng(seed)
    mean, scale = (pooled.mean(0), pooled.std(0) + 1e-6) if len(pooled) else (np.zeros(2 * DIMENSIONS), np.ones(2 * DIMENSIONS))
    weights = [rng.normal(0, len(mean) ** -0.5, (len(mean), HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    x, check = (pooled - mean) / scale, rng.random(len(pooled)) < 0.2
    train = np.flatnonzero(~check)
    step, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    updates = 1500 if len(train) else 0
    for t in range(1, updates + 1):
        at = rng.choice(train, 256)
        hidden = np.tanh(x[at] @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-(hidden @ weights[2] + weights[3][0]))) - labels[at]) / len(at)
        back = np.outer(error, weights[2]) * (1 - hidden ** 2)
        slopes = [x[at].T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
        for w, m, v, g in zip(weights, step, square, slopes):  # Adam
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    net = Network(vectors, mean, scale, weights[0], weights[1], weights[2], float(weights[3][0]), 1.0)
    if check.any():
        z, y = logits(net, pooled[check]), labels[check]
        options = np.geomspace(0.25, 8, 41)
        losses = [np.mean(np.logaddexp(0, z / t) - y * z / t) for t in options]
        net = net._replace(temperature=float(options[int(np.argmin(losses))]))
    return net


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_sample: int = MAX_SAMPLE) -> Network:
    """Word vectors from all of ``docs``, and a network from at most ``max_sample`` labelled rows, picked by a hash of their id.

    Labels that are null, or whose row is not in ``docs``, are left out.  Without
    labels, or without documents, every text gets the same kind of undecided score.
    """
    picked = (labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_sample))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")
    vectors = word_vectors(docs.select(F.col(text_col).alias("text")))

    def pool_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, offsets, data in text_groups(batch.column("text")):
                pooled = pool(tokens_of(offsets, data), vectors)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(pooled)), batch.column("label").slice(at, len(pooled)),
                                                  pa.array(list(pooled), pa.list_(pa.float64()))], names=["id", "label", "pooled"])

    kind = texts.schema["id"].dataType.simpleString()
    rows = texts.mapInArrow(pool_all, f"id {kind}, label double, pooled array<double>").toPandas()
    rows = rows.sort_values("id", kind="stable")
    pooled = np.array(rows["pooled"].tolist()).reshape(len(rows), 2 * DIMENSIONS)
    return fit_network(vectors, pooled, rows["label"].to_numpy(float))


def score(docs: DataFrame, net: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, the probability of label 1, for every row.

    * Null, empty and blank texts all get the score of a text without words.
    * Repeated rows get equal scores.  Nothing but the text is looked at.
    """
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, offsets, data in text_groups(batch.column("text")):
                z = logits(net, pool(tokens_of(offsets, data), net.vectors))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(z)), pa.array(1 / (1 + np.exp(-np.clip(z, -500, 500))))],
                                                 names=[id_col, "score"])

    return chosen.mapInArrow(rate, f"`{id_col}` {chosen.schema['id'].dataType.simpleString()}, score double")


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of an id as text falls into one of ``folds`` equal parts; false for null ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))
