"""Removing runs of lines that already occurred earlier in a corpus.

A window takes in as many lines as it needs to hold ``min_words`` words, so a
single long line can be a window of its own.  One window starts at every line
that has words, and one ends at every line; so those within a run of that many
words cover it from its first such line to its last line, however short.

Winnowing picks the least line hash of every window as its fingerprint: two
texts that share a window pick the same one, and a fingerprint picked only
once rules all its windows out.  Positions with a shared fingerprint are then
extended to whole windows in both directions; windows that match an earlier
one, and overlap or touch, make up a repeated run, which is deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdcast.llm.exchange import row_key
from crowdcast.llm.hashing import hash_spans, mix, powers, split_words, text_groups
from crowdcast.llm.rows import spare_name
from crowdcast.session import reliable_checkpoint

NEWLINE = 0x0A
_LINE_BASE = 0xA0761D6478BD642F


def _lines(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line of each text and one past the end; start and end byte of each line."""
    breaks = np.flatnonzero(data == NEWLINE)
    owner = np.searchsorted(offsets, breaks, "right") - 1
    n_lines = 1 + np.bincount(owner, minlength=len(offsets) - 1)
    first = np.r_[0, np.cumsum(n_lines)]
    start = np.empty(first[-1], np.int64)
    end = np.empty(first[-1], np.int64)
    line = np.arange(len(breaks)) + owner  # each text before adds a last line without a break
    start[first[:-1]] = offsets[:-1]
    start[line + 1] = breaks + 1
    end[line] = breaks
    end[first[1:] - 1] = offsets[1:]
    return first, start, end


def _windows(offsets: np.ndarray, data: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Text, first line, last line, hash, fingerprint and first-pick flag of each window."""
    first, start, end = _lines(offsets, data)
    words = split_words(offsets, data)
    before = np.r_[np.searchsorted(words.start, start), len(words.start)]
    hashes = hash_spans(data, start, end)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    filled = before[1:] > before[:-1]
    ahead = np.searchsorted(before, before[:-1] + min_words)  # one past the last line
    starts = np.flatnonzero(filled & (ahead <= first[text + 1]))
    back = np.searchsorted(before, before[1:] - min_words, "right") - 1
    ends = np.flatnonzero(back >= first[text])
    n = len(hashes)
    # a window that needs both its first and its last line is found from either end
    spans = np.unique(np.r_[starts * (n + 1) + ahead[starts], back[ends] * (n + 1) + ends + 1])
    begin, stop = np.divmod(spans, n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(_LINE_BASE, n), out=total[1:])
    reverse = powers(pow(_LINE_BASE, -1, 1 << 64), n + 1)
    window = mix((total[stop] - total[begin]) * reverse[begin] + (stop - begin).astype(np.uint64))
    # lines are ranked by hash, and equal ones by place, so each pick is one line;
    # blank lines never stand for a window, and are passed over
    full = np.flatnonzero(filled)
    order = full[np.argsort(hashes[full], kind="stable")]
    rank = np.zeros(n, np.int64)
    rank[order] = np.arange(len(full))
    rank = np.r_[rank[full], 0]
    place = np.r_[0, np.cumsum(filled)]
    pick = order[np.minimum.reduceat(rank, place[np.stack([begin, stop], 1).ravel()])[::2]] if len(begin) else begin
    picked = np.zeros(len(begin), bool)
    picked[np.unique(pick, return_index=True)[1]] = True
    text = text[begin]
    return text, begin - first[text], stop - 1 - first[text], window, hashes[pick], picked


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_words: int = 50) -> DataFrame:
    """The rows of ``docs`` without runs of lines that occur earlier.

    A run is removed if it holds ``min_words`` words or more and the same lines
    stand earlier: in a row with a smaller id, or further up in the same text.
    All columns keep their place; only the text changes.

    * Null texts stay null; empty texts and texts of few words are unchanged.
    * Null ids come last.  Among rows with equal ids, one keeps the run; rows
      equal in id and text count as one and stay equal.
    * A text can become empty if all of it occurs earlier.  No row is dropped.
    """
    key, first, last = (spare_name(docs, x) for x in ("text_key", "first_lines", "last_lines"))
    docs = docs.withColumn(key, row_key(id_col, text_col))
    source = docs.select(F.col(key).alias("text_key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, offsets, data in text_groups(batch.column("text")):
                text, begin, end, window, least, picked = _windows(offsets, data, min_words)
                rows = pa.array(at + text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_key").take(rows), batch.column("id").take(rows),
                     pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32)),
                     pa.array(window.view(np.int64)), pa.array(least.view(np.int64)), pa.array(picked.astype(np.int8))],
                    names=["text_key", "id", "begin", "end", "window", "fingerprint", "picked"])

    kind = source.schema["id"].dataType.simpleString()
    windows = reliable_checkpoint(source.mapInArrow(
        find, f"text_key long, id {kind}, begin int, end int, window long, fingerprint long, picked byte"))
    # written out, so that the join below is free to split a very common fingerprint
    shared = reliable_checkpoint(
        windows.groupBy("fingerprint").agg(F.sum("picked").alias("n")).where("n > 1").select("fingerprint"))
    place = F.struct(F.col("id").isNull().alias("unknown"), "id", "text_key", "begin")
    # written out for the same reason: one window may stand in a tenth of all texts
    earliest = reliable_checkpoint(windows.join(shared, "fingerprint").groupBy("window")
                                   .agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n"))
    later = windows.join(earliest, "window").where(place != F.col("earliest"))
    # a set, as rows equal in id and text report the same windows
    runs = later.groupBy("text_key").agg(F.collect_set(F.struct("begin", "end")).alias("runs"))
    runs = runs.select(F.col("text_key").alias(key), F.col("runs.begin").alias(first), F.col("runs.end").alias(last))
    joined = docs.join(runs, key, "left").select(*docs.columns, first, last)
    kept = [c for c in docs.columns if c != key]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in kept]
            texts = batch.column(text_col).to_pylist()
            hit = np.flatnonzero(np.asarray(batch.column(first).is_valid()))
            for i in hit.tolist():
                lines = texts[i].split("\n")
                change = np.zeros(len(lines) + 1, np.int64)
                np.add.at(change, np.array(batch.column(first)[i].as_py()), 1)
                np.add.at(change, np.array(batch.column(last)[i].as_py()) + 1, -1)
                texts[i] = "\n".join(x for x, gone in zip(lines, np.cumsum(change[:-1]) > 0) if not gone)
            columns[kept.index(text_col)] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=kept)

    return joined.mapInArrow(cut, docs.drop(key).schema)
