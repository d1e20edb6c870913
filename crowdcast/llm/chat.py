"""Conversations as token sequences with a loss mask.

A turn is laid out as

    ### role: text</turn>

Each of the marks ``### ``, ``: `` and ``</turn>`` is one reserved token id
above the vocabulary.  Roles and texts are encoded on their own and spliced
between the marks, so no text can produce a mark.  For readers of the plain
string, marks that occur in a text get a backslash in front, after any that
are there already; removing one backslash restores the text.

The loss mask covers the text tokens of the trained role.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, SAYS, CLOSE = "### ", ": ", "</turn>"
# a match takes in all backslashes before the mark, so none starts within a run of them
_ESCAPE = re.compile(r"(?<!\\)(\\*)(### |</turn>)")
_UNESCAPE = re.compile(r"(?<!\\)\\(\\*)(### |</turn>)")
# how the vocabulary splits text before merging bytes
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# the split needs stack space for every character of white space in a row
_LONG_SPACE = re.compile(r"\s{10000}")

_encodings: dict[int, tiktoken.Encoding] = {}


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text of any length; white space is cut every 10,000 characters."""
    cuts = [m.end() for m in _LONG_SPACE.finditer(text)]
    return [i for a, b in zip([0, *cuts], [*cuts, len(text)]) for i in encoding.encode_ordinary(text[a:b])]


class Vocabulary:
    """A byte-level vocabulary, read on the driver and sent to the tasks (under 1 MB)."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks
        self.reserved = 1 + max(int(line.split()[1]) for line in ranks.splitlines() if line)

    @classmethod
    def load(cls, folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> Vocabulary:
        """From ``folder``, by default the one that TOKENIZER_DIR names."""
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            return cls(f.read())

    @property
    def marks(self) -> tuple[int, int, int]:
        """The reserved ids of ``OPEN``, ``SAYS`` and ``CLOSE``."""
        return self.reserved, self.reserved + 1, self.reserved + 2

    @property
    def encoding(self) -> tiktoken.Encoding:
        key = hash(self.ranks)
        if key not in _encodings:
            pairs = (line.split() for line in self.ranks.splitlines() if line)
            ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
            _encodings[key] = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        return _encodings[key]


def format_conversations(turns: DataFrame, vocabulary: Vocabulary, trained_role: str = "assistant",
                         conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row for each conversation: ``conv_col``, ``ids`` and ``mask`` (1 where the loss counts).

    Turns are encoded where they lie; only token ids are shuffled.

    * Null roles and texts count as empty; an empty text has no tokens.
    * Null conversation ids form one conversation.  Turns are in order of their
      number, null first; equal numbers are ordered by a hash of role and text, and
      repeated rows are all kept.
    * Other columns are not read.
    """
    opened, says, closed = vocabulary.marks
    shared = turns.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = shared.value.encoding
        for batch in batches:
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            ids, start, stop = [], [], []
            for role, text in zip(roles, texts):
                head = [opened, *encode_text(encoding, escape(role)), says]
                body = encode_text(encoding, escape(text))
                ids.append([*head, *body, closed])
                start.append(len(head) if role == trained_role else 0)
                stop.append(len(head) + len(body) if role == trained_role else 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv"), batch.column("turn"), batch.column("order"), pa.array(ids, pa.list_(pa.int32())),
                 pa.array(start, pa.int32()), pa.array(stop, pa.int32())],
                names=["conv", "turn", "order", "ids", "start", "stop"])

    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    source = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"),
                          F.xxhash64(role, text).alias("order"))
    kinds = {f.name: f.dataType.simpleString() for f in source.schema}
    encoded = source.mapInArrow(encode, f"conv {kinds['conv']}, turn {kinds['turn']}, order long, ids array<int>, start int, stop int")
    ordered = encoded.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("turn", "order", "ids", "start", "stop"))).alias("turns"))
    parts = ordered.select("conv", F.flatten("turns.ids").alias("ids"), F.transform("turns", lambda t: F.size(t["ids"])).alias("sizes"),
                           F.col("turns.start").alias("start"), F.col("turns.stop").alias("stop"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, start, stop = (np.asarray(batch.column(c).flatten()).astype(np.int64) for c in ("sizes", "start", "stop"))
            place = np.r_[0, np.cumsum(sizes)]
            change = np.zeros(place[-1] + 1, np.int64)
            np.add.at(change, place[:-1] + start, 1)
            np.add.at(change, place[:-1] + stop, -1)
            ids = batch.column("ids")
            bounds = np.r_[0, np.cumsum(np.asarray(ids.value_lengths()))]
            mask = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.cumsum(change[:-1]).astype(np.int8)))
            yield pa.RecordBatch.from_arrays([batch.column("conv"), ids, mask], names=[conv_col, "ids", "mask"])

    return parts.mapInArrow(mark, f"`{conv_col}` {kinds['conv']}, ids array<int>, mask array<byte>")


def read_conversations(formatted: DataFrame, vocabulary: Vocabulary, conv_col: str = "conv_id") -> DataFrame:
    """Turn the output of ``format_conversations`` back into text.

    Returns ``conv_col``, ``turns`` (role and text of each), ``trained`` (the
    texts under the loss mask) and ``formatted``, the conversation as a string.
    """
    marks = vocabulary.marks
    shared = formatted.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_ids = shared.value.encoding.decode
        opened, says, closed = marks
        for batch in batches:
            turns, trained, strings = [], [], []
            for ids, mask in zip(batch.column("ids"), batch.column("mask")):
                ids, mask = np.asarray(ids.values), np.asarray(mask.values)
                own, learned, string = [], [], []
                for a, b, c in zip(*(np.flatnonzero(ids == m) for m in (opened, says, closed))):
                    role, text = decode_ids(ids[a + 1:b].tolist()), decode_ids(ids[b + 1:c].tolist())
                    own.append({"role": unescape(role), "text": unescape(text)})
                    string += [OPEN, role, SAYS, text, CLOSE]
                edges = np.flatnonzero(np.diff(np.r_[0, mask, 0]))
                for a, b in zip(edges[::2], edges[1::2]):
                    learned.append(unescape(decode_ids(ids[a:b].tolist())))
                turns.append(own)
                trained.append(learned)
                strings.append("".join(string))
            yield pa.RecordBatch.from_arrays(
                [batch.column(conv_col), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                 pa.array(trained, pa.list_(pa.string())), pa.array(strings, pa.string())],
                names=[conv_col, "turns", "trained", "formatted"])

    kind = formatted.schema[conv_col].dataType.simpleString()
    return formatted.select(conv_col, "ids", "mask").mapInArrow(
        decode, f"`{conv_col}` {kind}, turns array<struct<role:string,text:string>>, trained array<string>, formatted string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return counts and digests of what was read."""
    vocabulary = Vocabulary.load()
    back = read_conversations(format_conversations(turns, vocabulary), vocabulary)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
