"""Packing tokenised documents into fixed-length sequences by column generation.

Documents are cut into full sequences and a rest.  The rests pose a cutting-
stock problem: which patterns of lengths fill sequences best, and how often is
each used?  Lengths are gathered in classes, so the problem has one row per
class however many documents there are.  A linear program over patterns is
solved by column generation, where a knapsack by dynamic programming finds the
pattern that the current prices make most worth adding.  Its solution is
rounded down and what is left is packed largest first.  Documents are then
ranked within their length class, and a document's rank says which sequence it
belongs to; only the small table of patterns is broadcast.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.byte_bpe import PATTERN, read_ranks
from shopfloor.llm.tables import read_table, written

CAPACITY = 2048
END_TOKEN = 1

# Lengths are rounded up to a multiple of this for choosing patterns.
CLASS_WIDTH = 8
# Rows of one length class that one task ranks, on average at most.
RANKED_ROWS = 20_000


def tokenized_pieces(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = CAPACITY) -> DataFrame:
    """Every text as token ids and an end token, cut into pieces of at most ``capacity``.

    Rows are (id, start, length, doc_tokens, ids), where ``start`` counts the
    tokens before the piece and ``ids`` holds little-endian unsigned 32-bit
    integers.  A NULL text is empty and still has its end token.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=vocabulary,
                                     special_tokens={})
        for whole in batches:
            for first in range(0, len(whole), 1000):
                batch = whole.slice(first, 1000)
                rows, starts, lengths, totals, ids = [], [], [], [], []
                for row, text in enumerate(batch.column("text").to_pylist()):
                    tokens = np.append(encoding.encode_to_numpy(text or "", disallowed_special=()),
                                       END_TOKEN).astype("<u4")
                    for start in range(0, len(tokens), capacity):
                        piece = tokens[start:start + capacity]
                        rows.append(row)
                        starts.append(start)
                        lengths.append(len(piece))
                        totals.append(len(tokens))
                        ids.append(piece.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "start", "length", "doc_tokens", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, start long, length long, doc_tokens long, ids binary")
            .withColumnRenamed("id", id_col))


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each size so that the sizes fit and their prices sum to most."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fitting = np.searchsorted(sizes, room, side="right")
        if fitting:
            values = best[room - sizes[:fitting]] + prices[:fitting]
            if values[pick := int(values.argmax())] > best[room] + 1e-12:
                best[room], taken[room] = values[pick], pick
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return pattern


def cutting_plan(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns over ascending ``sizes`` and how often to use each, to meet ``demand`` exactly."""
    basis = np.diag(capacity // sizes).astype(float)
    inverse, amounts = np.diag(1 / np.diag(basis)), demand / np.diag(basis)
    for _ in range(20 * len(sizes)):  # every step keeps a valid solution, so it may end at any
        prices = inverse.sum(axis=0)
        column = best_pattern(sizes, np.maximum(prices, 0), capacity)
        if prices @ column <= 1 + 1e-6:
            break
        change = inverse @ column
        steps = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        out = int(steps.argmin())
        amounts = np.maximum(amounts - steps[out] * change, 0)
        amounts[out] = steps[out]
        basis[:, out] = column
        inverse[out] /= change[out]
        change[out] = 0
        inverse -= np.outer(change, inverse[out])
    plan, left = [], demand.copy()
    for pattern, amount in zip(basis.T.astype(np.int64), amounts):
        used = pattern > 0
        if (times := min(int(amount + 1e-6), int((left[used] // pattern[used]).min()))) > 0:
            plan.append((pattern, times))
            left -= times * pattern
    while left.any():  # a few sequences' worth, largest first
        pattern, room = np.zeros_like(left), capacity
        for i in range(len(sizes) - 1, -1, -1):
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, times))
        left -= times * pattern
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each goes to and its ``offset`` there.

    ``pieces`` has a column ``length`` from 1 to ``capacity`` and is read
    several times, so it should be a written table.  Sequences are filled
    without gaps from offset 0.  Pieces without rows give no sequences.
    """
    given = [F.col(name) for name in pieces.columns]
    pieces = pieces.select(F.struct(*given).alias("piece"), "length",
                           F.ceil(F.col("length") / CLASS_WIDTH).cast("int").alias("size"),
                           F.xxhash64(*given).alias("tie"))
    found = sorted((r["size"], r["n"]) for r in
                   pieces.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect())  # one row a class
    sizes, demand = np.array(found or [(1, 0)], dtype=np.int64).T
    slots, taken, sequences = [], np.zeros(len(sizes), np.int64), 0
    for pattern, times in cutting_plan(sizes, demand, capacity // CLASS_WIDTH):
        for i in np.flatnonzero(pattern).tolist():
            n = int(pattern[i])
            slots.append((int(sizes[i]), int(taken[i]), int(taken[i]) + n * times, n, sequences))
            taken[i] += n * times
        sequences += times
    plan = pieces.sparkSession.createDataFrame(
        slots, "size int, begin long, end long, each long, first_sequence long")

    # Ranks within a class: ranks within bounded parts of it, after the sizes of earlier parts.
    parts = max(1, int(demand.max()) // RANKED_ROWS)
    pieces = pieces.withColumn("part", F.pmod("tie", F.lit(parts)))
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (pieces.groupBy("size", "part").agg(F.count(F.lit(1)).alias("n"))
              .select("size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("size", "part").orderBy("tie")
    ranked = (pieces.withColumn("rank", F.row_number().over(within) - 1)
              .join(before, ["size", "part"]).withColumn("rank", F.col("rank") + F.col("before")))
    placed = (ranked.join(F.broadcast(plan), "size")  # a few rows for each class
              .where((F.col("rank") >= F.col("begin")) & (F.col("rank") < F.col("end")))
              .withColumn("sequence_id", F.col("first_sequence")
                          + F.floor((F.col("rank") - F.col("begin")) / F.col("each"))))
    earlier = (Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
               .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select("piece.*", "sequence_id",
                         F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))


def packed_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The pieces of all texts with their token ids and their places in sequences."""
    pieces = written(tokenized_pieces(docs, ranks, id_col, text_col)
                     .withColumn("piece_id", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.select("piece_id", "length")).drop("length")
    return pieces.join(places, "piece_id").drop("piece_id")


def document_packing(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document goes, with a checksum of the piece's token ids."""
    pieces = tokenized_pieces(read_table(spark, source_dir, "documents"), read_ranks(tokenizer_dir))
    return pack(written(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                      "doc_tokens"), "piece-checksums"))
