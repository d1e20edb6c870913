"""Moving hashed positions between tasks in packed form.

Matching every window of words in a corpus means shuffling one record per
word.  As plain rows these would outgrow the texts themselves, so a task packs
the records bound for one partition into a single row of byte strings: the key
of each text once, then its positions and hashes.  Bytes of equal significance
lie together, which lets the shuffle's own compression remove the zeros.

Partitions are numbered from 0 to ``spark.sql.shuffle.partitions`` - 1, so
partition size follows that setting; a partition must fit in a task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PACKED = "bucket int, texts binary, counts binary, positions binary, hashes binary"


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's values.

    Rows with equal values share a key, which is harmless here: equal texts
    have equal positions.  Nulls count as values of their own.
    """
    parts = [part for name in columns for part in (F.col(name).isNull(), F.col(name))]
    return F.xxhash64(*parts)


def _to_bytes(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_bytes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def pack(bucket: np.ndarray, texts: np.ndarray, positions: np.ndarray, hashes: np.ndarray | None) -> pa.RecordBatch:
    """One row for each bucket that occurs; records keep their order within it."""
    small = bucket.astype(np.uint16 if len(bucket) and bucket.max() < 1 << 16 else np.int64)
    order = np.argsort(small, kind="stable")
    small, texts, positions = small[order], texts[order], positions[order].astype(np.uint32)
    hashes = None if hashes is None else hashes[order]
    cuts = np.flatnonzero(np.r_[True, small[1:] != small[:-1]]) if len(small) else np.zeros(0, int)
    rows: list[list] = [[], [], [], [], []]
    for a, b in zip(cuts, np.r_[cuts[1:], len(small)]):
        own = texts[a:b]
        heads = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        rows[0].append(int(small[a]))
        rows[1].append(_to_bytes(own[heads]))
        rows[2].append(_to_bytes(np.diff(np.r_[heads, b - a]).astype(np.uint32)))
        rows[3].append(_to_bytes(positions[a:b]))
        rows[4].append(b"" if hashes is None else _to_bytes(hashes[a:b]))
    kinds = [pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows, kinds)],
                                      names=["bucket", "texts", "counts", "positions", "hashes"])


def unpack(batches: Iterable[pa.RecordBatch], kind: type | None) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """All records of a partition: text keys, positions and hashes."""
    texts, positions, hashes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)], [np.zeros(0, kind or np.uint8)]
    for batch in batches:
        for t, c, p, h in zip(*(batch.column(i).to_pylist() for i in range(1, 5))):
            texts.append(np.repeat(_from_bytes(t, np.uint64), _from_bytes(c, np.uint32)))
            positions.append(_from_bytes(p, np.uint32))
            if kind:
                hashes.append(_from_bytes(h, kind))
    return np.concatenate(texts), np.concatenate(positions), np.concatenate(hashes) if kind else None


def to_bucket(hashes: np.ndarray, n: int) -> np.ndarray:
    """The partition of each 64-bit hash, taken from its upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def _distinct(texts: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((positions, texts))
    texts, positions = texts[order], positions[order]
    new = np.r_[True, (texts[1:] != texts[:-1]) | (positions[1:] != positions[:-1])][:len(texts)]
    return texts[new], positions[new]


def pack_undecided(texts: np.ndarray, positions: np.ndarray, hashes: np.ndarray, kind: type,
                   keep: Callable[[np.ndarray], np.ndarray], n: int) -> Iterator[pa.RecordBatch]:
    """Pack the records of a group of texts for ``choose``, after a first choice within the group.

    Records that ``keep`` marks here travel without their hashes.  One for each
    hash also goes to the hash's partition, to be matched with other groups.  A
    hash that very many texts share so costs a record a group, not one a text.
    """
    kept = keep(hashes)
    at = np.flatnonzero(kept)
    if len(at):
        known = _distinct(texts[at], positions[at])
        yield pack(to_bucket(known[0], n), *known, None)
        kept[at[np.unique(hashes[at], return_index=True)[1]]] = False
    left = np.flatnonzero(~kept)
    yield pack(to_bucket(hashes[left], n), texts[left], positions[left], hashes[left].astype(kind))


def choose(packed: DataFrame, kind: type, keep: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Keep the records that ``keep`` marks among all hashes of a partition.

    Records without hashes are kept already.  The kept positions travel on to
    the partition of their text.
    """
    n = partitions(packed.sparkSession)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: list[pa.RecordBatch] = []

        def undecided() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                decided = pc.equal(pc.binary_length(batch.column("hashes")), 0)
                known.append(batch.filter(decided))
                yield batch.filter(pc.invert(decided))

        texts, positions, hashes = unpack(undecided(), kind)
        kept = np.flatnonzero(keep(hashes))
        known_texts, known_positions, _ = unpack(known, None)
        texts, positions = _distinct(np.r_[texts[kept], known_texts], np.r_[positions[kept], known_positions])
        if len(texts):
            yield pack(to_bucket(texts, n), texts, positions, None)

    return packed.repartitionById(n, "bucket").mapInArrow(decide, PACKED)


def runs_by_text(packed: DataFrame) -> DataFrame:
    """One row for each text: its positions as runs ``first[i] .. last[i]``."""

    def regroup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, positions, _ = unpack(batches, None)
        if not len(texts):
            return
        order = np.lexsort((positions, texts))
        texts, positions = texts[order], positions[order].astype(np.int64)
        # positions of one text may repeat, so a run goes on while the step is 0 or 1
        new = np.r_[True, (texts[1:] != texts[:-1]) | (np.diff(positions) > 1)]
        heads = np.flatnonzero(new)
        tails = np.r_[heads[1:], len(texts)] - 1
        owner = texts[heads]
        cuts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        offsets = pa.array(np.r_[cuts, len(heads)], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(owner[cuts].view(np.int64)),
             pa.ListArray.from_arrays(offsets, pa.array(positions[heads].astype(np.int32))),
             pa.ListArray.from_arrays(offsets, pa.array(positions[tails].astype(np.int32)))],
            names=["text_key", "first", "last"])

    n = partitions(packed.sparkSession)
    return packed.repartitionById(n, "bucket").mapInArrow(
        regroup, "text_key long, first array<int>, last array<int>")
