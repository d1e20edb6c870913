"""Removing passages that occur more than once in a corpus.

A window is ``length`` consecutive words of one text.  Every word that lies in
a window whose word sequence also starts anywhere else, in another text or the
same one, is removed.

Cutting each text into non-overlapping blocks of half a window guarantees that
every window holds one whole block.  The blocks form the index, and every
rolling span of block length probes it.  A hit is then extended in both
directions: the windows around it are compared as wholes, and matching windows
that overlap or touch form one maximal repeat.

Comparisons use 64-bit hashes of whole word sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdcast.llm import exchange
from crowdcast.llm.hashing import hash_spans, hash_windows, split_words, text_groups, window_fits

CELL = 32  # hits are reported to this many words; extension settles the exact bounds


def _marked(size: int, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A mask of ``size`` items that is true within any span ``first .. stop - 1``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, stop, -1)
    return np.cumsum(change[:-1]) > 0


def _spans(batch: pa.RecordBatch, at: int, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of texts ``at .. at + n - 1`` of a batch: text number, first, last."""
    first, last = batch.column("first").slice(at, n), batch.column("last").slice(at, n)
    counts = np.asarray(first.value_lengths().fill_null(0))
    return (np.repeat(np.arange(n), counts), np.asarray(first.flatten()).astype(np.int64),
            np.asarray(last.flatten()).astype(np.int64))


def _probes(docs: DataFrame, block: int) -> DataFrame:
    n = exchange.partitions(docs.sparkSession)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column("text_key")).view(np.uint64)
            for at, offsets, data in text_groups(batch.column("text")):
                words = split_words(offsets, data)
                hashes = hash_windows(hash_spans(data, words.start, words.end), block)
                fits = np.flatnonzero(window_fits(words.first, block))
                if not len(fits):
                    continue
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))[fits]
                position = fits - words.first[text]
                # the lowest bit tells the blocks of the index from other spans
                hashes = (hashes[fits] & ~np.uint64(1)) | (position % block == 0).astype(np.uint64)
                yield from exchange.pack_undecided(keys[at + text], position // CELL, hashes, np.uint32, _in_index, n)

    return docs.select("text_key", "text").mapInArrow(probe, exchange.PACKED)


def _in_index(hashes: np.ndarray) -> np.ndarray:
    """Which spans equal a block other than themselves."""
    one = hashes.dtype.type(1)
    is_block, span = hashes & one, hashes >> one
    blocks, times = np.unique(span[is_block == 1], return_counts=True)
    if not len(blocks):
        return np.zeros(len(hashes), bool)
    # a small table of lower bits settles most spans before the search
    mask = hashes.dtype.type((1 << 22) - 1)
    table = np.zeros(1 << 22, bool)
    table[blocks & mask] = True
    maybe = np.flatnonzero(table[span & mask])
    found = np.minimum(np.searchsorted(blocks, span[maybe]), len(blocks) - 1)
    hit = np.zeros(len(hashes), bool)
    hit[maybe] = (blocks[found] == span[maybe]) & (times[found] > is_block[maybe])
    return hit


def _extensions(near_hits: DataFrame, length: int, block: int) -> DataFrame:
    n = exchange.partitions(near_hits.sparkSession)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column("text_key")).view(np.uint64)
            for at, offsets, data in text_groups(batch.column("text")):
                words = split_words(offsets, data)
                hashes = hash_windows(hash_spans(data, words.start, words.end), length)
                text, first, last = _spans(batch, at, len(offsets) - 1)
                start, stop = words.first[text], words.first[text + 1]
                near = _marked(int(words.first[-1]),
                               np.clip(start + first * CELL - (length - block), start, stop),
                               np.minimum(start + (last + 1) * CELL, stop))
                fits = np.flatnonzero(near[:len(hashes)] & window_fits(words.first, length))
                if len(fits):
                    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))[fits]
                    yield from exchange.pack_undecided(keys[at + text], fits - words.first[text], hashes[fits],
                                                       np.uint64, _occurs_again, n)

    return near_hits.mapInArrow(extend, exchange.PACKED)


def _occurs_again(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    again = np.zeros(len(hashes), bool)
    again[order] = np.r_[False, same] | np.r_[same, False] if len(hashes) else False
    return again


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 35) -> DataFrame:
    """Texts without the words of any passage that occurs elsewhere.

    Returns one row for each input row: ``doc_id``, ``text`` (the kept words
    joined by single spaces), ``n_words`` (in the input) and ``n_removed``.

    * Null and empty texts, and texts of spaces only, have no words: the result
      is an empty text with zero counts.
    * Texts shorter than a window keep all their words.
    * Repeated rows, and rows with equal or null ids, each count as a text of
      their own, so a passage in two equal rows is removed from both.
    * Only the two named columns are read, whatever else the table holds.
    """
    block = (length + 1) // 2
    if block < 2:
        raise ValueError("length must be at least 3 words")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    docs = docs.select(exchange.row_key("doc_id", "text").alias("text_key"), "doc_id", "text")
    hits = exchange.runs_by_text(exchange.choose(_probes(docs, block), np.uint32, _in_index))
    near_hits = docs.join(hits, "text_key")
    repeats = exchange.runs_by_text(
        exchange.choose(_extensions(near_hits, length, block), np.uint64, _occurs_again))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, offsets, data in text_groups(batch.column("text")):
                n = len(offsets) - 1
                words = split_words(offsets, data)
                text, first, last = _spans(batch, at, n)
                start = words.first[text]
                gone = _marked(int(words.first[-1]), start + first, start + last + length)
                gone_before = np.r_[0, np.cumsum(gone)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, n), _join_words(words, ~gone),
                     pa.array(np.diff(words.first)), pa.array(np.diff(gone_before[words.first]))],
                    names=["doc_id", "text", "n_words", "n_removed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(repeats, "text_key", "left").mapInArrow(
        keep, f"doc_id {kind}, text string, n_words long, n_removed long")


def _join_words(words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    start, end = words.start[kept], words.end[kept]
    sizes = end - start + 1  # each word brings one space, the last one's is cut off
    before = np.r_[0, np.cumsum(sizes)]
    source = np.repeat(start - before[:-1], sizes) + np.arange(before[-1])
    joined = words.data[np.minimum(source, max(0, len(words.data) - 1))] if len(source) else np.zeros(0, np.uint8)
    joined[before[1:] - 1] = 0x20
    kept_before = np.r_[0, np.cumsum(kept)][words.first]
    bounds, blob = before[kept_before], joined.tobytes()
    return pa.array([blob[a:max(a, b - 1)].decode() for a, b in zip(bounds[:-1], bounds[1:])], pa.string())
