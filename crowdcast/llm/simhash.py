"""Near-duplicate texts by SimHash fingerprints.

A text's fingerprint has 64 bits; each is set if it is set in over half the
hashes of the text's word shingles.  Texts whose fingerprints differ in few
bits are linked, and linked texts form groups.

Links are found by multi-index hashing.  A fingerprint is cut into three
segments, and each segment has a table from its value to fingerprints.  Two
fingerprints that differ in at most four bits differ in at most one bit of the
first or of the second segment, or agree in the third: the smallest such
Hamming ball of each segment is enumerated and looked up, and every match is
verified over all 64 bits.  Other distances widen the balls accordingly.

Equal fingerprints are merged before the search, so copies add no work, and
the distinct fingerprints around one text are limited by its Hamming ball.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdcast.llm.hashing import SPACES, split_words, text_groups
from crowdcast.operators.components import connected_components
from crowdcast.session import reliable_checkpoint

SEED = 42
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and width
_BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def fingerprints(texts: pa.Array, shingle: int) -> Iterator[tuple[int, np.ndarray]]:
    """SimHash values of a string column, group by group: (first text, values)."""
    # small groups, as every shingle takes 64 counters
    for at, offsets, data in text_groups(texts, 1 << 19):
        words = split_words(offsets, lower_ascii(data))
        # one space between words, so that a shingle is one slice of the bytes
        keep = ~SPACES[words.data]
        gap = np.zeros(len(data), bool)
        gap[words.end[words.end < len(data)]] = True
        single = np.where(keep, words.data, 0x20).astype(np.uint8)
        chosen = keep | (gap & ~keep)
        place = np.r_[0, np.cumsum(chosen)]
        blob, start, end = single[chosen].tobytes(), place[words.start], place[words.end]
        n_words = np.diff(words.first)
        n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
        head = np.repeat(words.first[:-1] - np.r_[0, np.cumsum(n_shingles)[:-1]], n_shingles) + np.arange(n_shingles.sum())
        tail = np.minimum(head + shingle, np.repeat(words.first[1:], n_shingles)) - 1
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(blob[a:b], SEED) for a, b in zip(start[head].tolist(), end[tail].tolist())),
                             np.uint64, len(head))
        out = np.zeros(len(n_words), np.uint64)
        filled = np.flatnonzero(n_shingles)
        if len(filled):
            bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones = np.add.reduceat(bits, np.r_[0, np.cumsum(n_shingles[filled])[:-1]], axis=0, dtype=np.int64)
            out[filled] = ((2 * ones > n_shingles[filled, None]) * _BIT).sum(axis=1, dtype=np.uint64)
        yield at, out


def simhash(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``id_col`` and the 64-bit ``fingerprint`` of each row's text.

    A-Z count as lower case.  A text with fewer words than a shingle is one
    shingle; a null text or one without words has fingerprint zero.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, values in fingerprints(batch.column(1), shingle):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(values)), pa.array(values.view(np.int64))],
                                                 names=["id", "fingerprint"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(compute, f"id {chosen.schema['id'].dataType.simpleString()}, fingerprint long")


def _radii(max_bits: int) -> list[int]:
    """Ball radius per segment, -1 for none: one segment must be within its radius."""
    share, rest = divmod(max_bits + 1, len(SEGMENTS))
    return [share + (i < rest) - 1 for i in range(len(SEGMENTS))]


def _entry(segment: int, value: Column) -> Column:
    return value + F.lit(segment << 32)


def _value(segment: int) -> Column:
    first, width = SEGMENTS[segment]
    return F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1))


def _ball(segment: int, radius: int) -> list[int]:
    """Bit patterns with at most ``radius`` ones within a segment."""
    width, found = SEGMENTS[segment][1], {0}
    for _ in range(radius):
        found |= {x | 1 << b for x in found for b in range(width)}
    return sorted(found)


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of fingerprints that differ in 1 to ``max_bits`` bits, as ``a`` < ``b``."""
    radii = _radii(max_bits)
    used = [i for i, r in enumerate(radii) if r >= 0]
    table = distinct.select(F.col("fingerprint").alias("b"),
                            F.explode(F.array(*[_entry(i, _value(i)) for i in used])).alias("entry"))
    probes = F.array(*[_entry(i, _value(i).bitwiseXOR(F.lit(x).cast("long"))) for i in used for x in _ball(i, radii[i])])
    probed = distinct.select(F.col("fingerprint").alias("a"), F.explode(probes).alias("entry"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return probed.join(table, (probed["entry"] == table["entry"]) & (F.col("a") < F.col("b")) & close).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group texts that are reachable over links of at most ``max_bits`` differing bits.

    Returns one row for each input row: ``id_col``, ``fingerprint`` and
    ``component_id``, the smallest id of the row's group.

    * Null, empty and blank texts all have fingerprint zero and are linked like
      any others.
    * Repeated rows and ids are kept; a group whose ids are all null has a null
      ``component_id``.
    * Only the two named columns are read, whatever else the table holds.
    """
    marked = reliable_checkpoint(simhash(docs, id_col, text_col, shingle))
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("least"))
    roots = connected_components(links(distinct, max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    # written out, so that the join below is free to split a very large group
    least = reliable_checkpoint(rooted.groupBy("root").agg(F.min("least").alias("component_id")))
    groups = rooted.join(least, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
