"""Grouping spelling variants of words.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  Comparing all words of a vocabulary is out of the question, so
words are first reduced: each letter becomes one of a few symbols.  One edit of
a word is at most one edit of its reduced word, and over so few symbols all
edits of a reduced word can be listed.  These neighbourhoods are joined with the
reduced vocabulary, and every match is verified on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdcast.llm.hashing import powers
from crowdcast.session import reliable_checkpoint

LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0xC0, 0x100)]))
RUN = r"[A-Za-zÀ-ÿ]+"
SYMBOLS = "01234567"
_BASE = 0x9FB21C651E98DF25


def letter_runs(text: Column) -> Column:
    """The longest runs of letters of a text, with A-Z in lower case; none for a null text."""
    runs = F.regexp_extract_all(F.translate(text, LETTERS[26:52], LETTERS[:26]), F.lit(RUN), F.lit(0))
    return F.coalesce(runs, F.array().cast("array<string>"))


def reduced(word: Column) -> Column:
    """The word with each character replaced by one of ``SYMBOLS``; those other than letters share the first."""
    symbols = F.translate(word, LETTERS, "".join(SYMBOLS[ord(c) % len(SYMBOLS)] for c in LETTERS))
    return F.regexp_replace(symbols, f"[^{SYMBOLS}]", SYMBOLS[0])


def _codes(text: np.ndarray, edits: bool) -> np.ndarray:
    """64-bit codes of reduced words of one length, one word a row of ``text``.

    A code is a polynomial in the symbols, so an edit only shifts the part behind
    it.  With ``edits``, each row holds the word itself and all words that differ
    from it by one inserted, deleted or replaced symbol.
    """
    n, length = text.shape
    power = powers(_BASE, length + 1)
    before = np.zeros((n, length + 1), np.uint64)
    np.cumsum((text - ord(SYMBOLS[0]) + 1) * power[:-1], axis=1, out=before[:, 1:])
    if not edits:
        return before[:, -1:]
    behind = before[:, -1:] - before
    symbols = np.arange(1, len(SYMBOLS) + 1, dtype=np.uint64)[:, None, None]
    inserted = before + symbols * power + behind * np.uint64(_BASE)
    replaced = before[:, :-1] + symbols * power[:-1] + behind[:, 1:]
    deleted = before[:, :-1] + behind[:, 1:] * np.uint64(pow(_BASE, -1, 1 << 64))
    return np.concatenate([*inserted, *replaced, deleted], axis=1)


def coded(vocabulary: DataFrame, edits: bool) -> DataFrame:
    """``word, n, code`` for each code of each word; a word has no code twice."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 4096):
                batch = whole.slice(at, 4096)
                texts = batch.column("reduced").to_pylist()
                lengths = np.array(list(map(len, texts)))
                for length in np.unique(lengths):
                    rows = np.flatnonzero(lengths == length)
                    text = np.frombuffer("".join(texts[i] for i in rows).encode(), np.uint8).reshape(len(rows), length)
                    codes = np.sort(_codes(text.astype(np.uint64), edits), axis=1)
                    new = np.ones(codes.shape, bool)
                    new[:, 1:] = codes[:, 1:] != codes[:, :-1]
                    own = pa.array(np.repeat(rows, new.sum(axis=1)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("word").take(own), batch.column("n").take(own), pa.array(codes[new].view(np.int64))],
                        names=["word", "n", "code"])

    return vocabulary.select("word", "n", reduced(F.col("word")).alias("reduced")).mapInArrow(encode, "word string, n long, code long")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All near words of each word: ``word, near, near_n``, every pair in both orders.

    ``vocabulary`` has one row for each ``word`` with its count ``n``.
    """
    table = coded(vocabulary, edits=False).select(F.col("word").alias("near"), F.col("n").alias("near_n"), "code")
    probes = coded(vocabulary, edits=True).select("word", "code")
    one_edit = F.levenshtein("word", "near", 1) == 1
    return probes.join(table, (probes["code"] == table["code"]) & one_edit).select("word", "near", "near_n")


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for each row of ``forms`` (``word, form``), following forms to the last.

    Each round doubles the steps taken, so chains end after few rounds.
    """
    known = reliable_checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = known.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        moved = reliable_checkpoint(known.join(ahead, "root", "left"))
        known = moved.select("word", F.coalesce("ahead", "root").alias("root"))
        if moved.where("ahead IS NOT NULL").isEmpty():
            return known


def spelling_variants(words: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the words of a corpus with their usual spelling.

    ``words`` has a row with a ``word`` for each occurrence.  Returns each word
    of at least ``min_chars`` characters and ``min_count`` occurrences (``n``)
    with the number of its near words ``n_near``.  ``form`` is the most frequent
    near word (ties: first in code-point order), with count ``form_n``, if it
    occurs at least ``ratio`` times as often; else both are null.  ``root`` is
    the last word reached over forms, the word itself if it has none.

    * Null and empty words are left out.  An empty table gives no rows.
    * Other columns are not read.
    """
    counted = words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = reliable_checkpoint(counted.where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = (near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")))
    usual = -F.col("best.n") >= ratio * F.col("n")
    found = reliable_checkpoint(vocabulary.join(near, "word", "left").select(
        "word", "n", "n_near", F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")))
    found = found.join(roots(found.where("form IS NOT NULL")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
