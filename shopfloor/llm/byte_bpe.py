"""Byte-level BPE encoding and decoding by reduction up a tree.

A piece of text is encoded by encoding its halves, each in the same way, and
joining them.  Encodings form a monoid under this join: only tokens next to the
seam can change, so a window around it is encoded anew and grows until its
outermost tokens come out as they were.  A sequence of tokens is the encoding
of its bytes exactly when every two neighbours are, so from then on nothing
outside the window can change either.  A piece of any length, such as a line
without spaces, therefore takes near-linear time.  Decoding concatenates the
bytes of halves up the same tree.

Texts are cut into pieces by the pattern that comes with the vocabulary.  Most
pieces are words, which are single leaves; a task merges the new ones of a text
all at once in numpy, and remembers them because words recur.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"

# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes of a leaf, which is merged directly, and how many pieces a task
# remembers before it starts its list afresh, and how many texts it takes at once.
LEAF_BYTES = 32
REMEMBERED = 600_000
BATCH_ROWS = 500

# Stand-ins for the end of a piece and for the rank of two tokens that don't merge.
PAD = 2**30
NO_PAIR = 2**40


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file of a vocabulary; its folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def parse_ranks(file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


class TreeCodec:
    """Encodes and decodes single pieces with the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        # For leaves: which two tokens make which third, sorted by the two.
        pairs = sorted((ranks[token[:i]] << 32 | ranks[token[i:]], rank)
                       for token, rank in ranks.items() for i in range(1, len(token))
                       if token[:i] in ranks and token[i:] in ranks)
        self.pairs, self.made = np.array(pairs + [(2**63 - 1, 0)], dtype=np.int64).T.copy()
        self.bytes = np.array([ranks.get(bytes([i]), -1) for i in range(256)], dtype=np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.made[at], NO_PAIR)

    def merge_leaves(self, leaves: list[bytes]) -> list[bytes]:
        """The encodings of many short pieces, each as little-endian 32-bit integers."""
        width = max(map(len, leaves), default=0) + 1
        ids = self.bytes[np.frombuffer(b"".join([leaf.ljust(width, b"\0") for leaf in leaves]),
                                       np.uint8)].reshape(-1, width)
        lengths = np.fromiter(map(len, leaves), np.int64, len(leaves))
        columns = np.arange(width)
        ids[columns >= lengths[:, None]] = PAD
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        live = np.arange(len(leaves))
        while True:
            at = ranks[live].argmin(axis=1) if len(live) else live
            best = ranks[live, at]
            live, at, best = (x[best < NO_PAIR] for x in (live, at, best))
            if not len(live):
                break
            # The pair becomes one token, and everything behind it moves up by one.
            row, pick = np.arange(len(live)), columns + (columns > at[:, None])
            pick[:, -1] = width - 1
            here = ids[live[:, None], pick]
            here[row, at] = best
            near = ranks[live[:, None], np.minimum(pick[:, :-1], width - 2)]
            near[row, at] = self.pair_ranks(best, here[row, at + 1])
            before = np.flatnonzero(at > 0)
            near[before, at[before] - 1] = self.pair_ranks(here[before, at[before] - 1], best[before])
            ids[live], ranks[live] = here, near
        filled = ids != PAD
        flat, ends = ids[filled].astype("<u4").tobytes(), 4 * np.cumsum(filled.sum(axis=1))
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def merge(self, data: bytes) -> list[int]:
        """The encoding by the definition: of all neighbours, the lowest-ranked pair merges first."""
        parts: list[bytes | None] = [data[i:i + 1] for i in range(len(data))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(rank, i, 2) for i in range(len(parts) - 1)
                if (rank := self.ranks.get(data[i:i + 2])) is not None]
        heapq.heapify(heap)

        def offer(i: int) -> None:
            if i >= 0 and (j := after[i]) < len(parts):
                pair = parts[i] + parts[j]
                if (rank := self.ranks.get(pair)) is not None:
                    heapq.heappush(heap, (rank, i, len(pair)))

        while heap:
            _, i, size = heapq.heappop(heap)
            if parts[i] is None or (j := after[i]) >= len(parts) or len(parts[i]) + len(parts[j]) != size:
                continue  # one of the two has merged otherwise meanwhile
            parts[i], parts[j] = parts[i] + parts[j], None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [self.ranks[part] for part in parts if part is not None]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the bytes of ``left`` and ``right`` together."""
        tokens, i, j = self.tokens, 1, 1
        while True:
            i, j = min(i, len(left)), min(j, len(right))
            window = self.merge(b"".join([tokens[t] for t in left[len(left) - i:] + right[:j]]))
            left_holds = i == len(left) or window[0] == left[-i]
            right_holds = j == len(right) or window[-1] == right[j - 1]
            if left_holds and right_holds:
                return left[:len(left) - i] + window + right[j:]
            i, j = i if left_holds else 2 * i, j if right_holds else 2 * j

    def encode(self, data: bytes) -> list[int]:
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        half = len(data) // 2
        return self.join(self.encode(data[:half]), self.encode(data[half:]))

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= 4096:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


class TextEncoder:
    """Whole texts to ids, held as little-endian 32-bit integers."""

    def __init__(self, ranks: bytes):
        self.codec, self.pattern = TreeCodec(parse_ranks(ranks)), regex.compile(PATTERN)
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The encodings of whole texts; pieces not seen before are encoded together."""
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        cut = [self.pattern.findall(text) for text in texts]
        new = [piece for piece in set(chain.from_iterable(cut)) if piece not in self.pieces]
        data = {piece: piece.encode() for piece in new}
        leaves = [piece for piece in new if len(data[piece]) <= LEAF_BYTES]
        self.pieces.update(zip(leaves, self.codec.merge_leaves([data[piece] for piece in leaves])))
        self.pieces.update((piece, array("I", self.codec.encode(data[piece])).tobytes())
                           for piece in new if len(data[piece]) > LEAF_BYTES)
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in cut]


def encode_texts(docs: DataFrame, ranks: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, ids) of every row of ``docs``: its text as token ids.

    A NULL text counts as empty and has no ids.  NULL and repeated row ids are
    kept as they come; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(ranks)
        for whole in batches:
            for start in range(0, len(whole), BATCH_ROWS):
                batch = whole.slice(start, BATCH_ROWS)
                ids = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]) // 4
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)],
                    ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col))


def decode_ids(ids: Column, ranks: bytes) -> Column:
    """The bytes that a column of token ids stands for."""
    made: list[TreeCodec] = []

    def run(column: pd.Series) -> pd.Series:
        if not made:
            made.append(TreeCodec(parse_ranks(ranks)))
        return column.map(made[0].decode)

    return F.pandas_udf(run, "binary")(ids)


def id_bytes(ids: Column) -> Column:
    """A column of token ids as little-endian unsigned 32-bit integers."""
    def run(column: pd.Series) -> pd.Series:
        return column.map(lambda values: np.asarray(values, "<u4").tobytes())

    return F.pandas_udf(run, "binary")(ids)


def document_token_digests(spark: SparkSession, source_dir: str,
                           tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of their decoding."""
    ranks = read_ranks(tokenizer_dir)
    encoded = encode_texts(read_table(spark, source_dir, "documents"), ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), id_bytes(F.col("ids")).alias("packed"),
        decode_ids(F.col("ids"), ranks).alias("decoded")).select(
        "doc_id", "n_tokens", F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
