"""Near-duplicate texts by SimHash fingerprints, linked through vantage-point trees.

A fingerprint is 64 bits; two texts are linked when theirs differ in at most
``max_distance`` bits.  Distances over all 64 bits are too alike to prune by,
so the bits are cut into blocks, few enough to be long and many enough that a
linked pair differs by at most one bit in at least one of them.  Every block
has a tree of vantage points.  At each level fingerprints nearer to the vantage
point than half the block go one way and the others the other way, so a path
through the tree names a shard.  By the triangle inequality a partner one bit
away can lie in another shard only across a split that the fingerprint's own
distance touches; those overlapping shards are the only ones it is also sent
to.  Inside a shard all distances are computed, so every link is found.

All nodes of a level share one vantage point, drawn from a fixed seed.  The
tree therefore needs no training, no broadcast and no sample, and has as many
levels as the number of different fingerprints asks for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.tables import numbered, read_table, written
from shopfloor.operators.components import connected_components
from shopfloor.session import shared_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Different fingerprints that a shard holds on average, and the most that one
# task compares with each other; larger shards are compared piece by piece.
SHARD_SIZE = 4096
PIECE_SIZE = 16384


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased word shingles of ``text``, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts[:len(words) - size + 1].tolist(),
                                       ends[size - 1:].tolist())], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[part:part + 4096].view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of every row; the 64 bits are held in a signed long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": prints.view(np.int64)})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(run, f"id {kind}, fingerprint long")


def bit_blocks(max_distance: int) -> list[np.ndarray]:
    """Bit numbers of each block: a pair within ``max_distance`` differs by one bit at most in one."""
    return np.array_split(np.arange(64), max_distance // 2 + 1)


def shards(prints: np.ndarray, bits: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """The own shard of each fingerprint, and those of its neighbours one bit away (a row each)."""
    points = np.random.default_rng([int(bits[0]), len(bits)]).integers(
        0, 2**64, levels, dtype=np.uint64)
    mask = np.bitwise_or.reduce(np.uint64(1) << bits.astype(np.uint64))

    def path(values: np.ndarray) -> np.ndarray:
        code = np.zeros(len(values), np.int64)
        for level, point in enumerate(points):
            far = np.bitwise_count((values ^ point) & mask) > len(bits) // 2
            code |= far.astype(np.int64) << level
        return code

    return path(prints), np.array([path(prints ^ (np.uint64(1) << np.uint64(b))) for b in bits])


def linked(a: np.ndarray, b: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (in ``a``, in ``b``) of all pairs within ``max_distance``, a bounded part at a time."""
    step = max(1, 4_000_000 // max(1, len(b)))
    for start in range(0, len(a), step):
        near = np.bitwise_count(a[start:start + step, None] ^ b[None, :]) <= max_distance
        i, j = np.nonzero(near)
        yield i + start, j


def spanning_links(prints: np.ndarray, ids: np.ndarray, left: np.ndarray, right: np.ndarray,
                   max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs of ``left`` and ``right`` positions do.

    Instead of every pair, each member of a connected set gets one link to the
    set's smallest id.
    """
    order = np.argsort(ids, kind="stable")  # the smallest position of a set is its smallest id
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    root = np.arange(len(ids))
    for i, j in linked(prints[left], prints[right], max_distance):
        a, b = root[place[left[i]]], root[place[right[j]]]
        pairs = np.unique((np.minimum(a, b) * len(ids) + np.maximum(a, b))[a != b])
        if not pairs.size:
            continue
        for x, y in zip((pairs // len(ids)).tolist(), (pairs % len(ids)).tolist()):
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            root[max(x, y)] = min(x, y)
        while (above := root[root]).tobytes() != root.tobytes():
            root = above
    moved = np.flatnonzero(root != np.arange(len(root)))
    return ids[order[moved]], ids[order[root[moved]]]


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (src, dst) that connect all ids whose fingerprints are within ``max_distance``.

    ``prints`` has one row per different ``fingerprint`` with an ``id``.
    """
    levels = max(0, math.ceil(math.log2(max(1, prints.count()) / SHARD_SIZE)))
    blocks = bit_blocks(max_distance)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for number, bits in enumerate(blocks):
                own, others = shards(values, bits, levels)
                # A pair in two shards meets in the lower one, so only lower shards are visited.
                others = np.sort(np.where(others < own, others, own), axis=0)
                new = others != own
                new[1:] &= others[1:] != others[:-1]
                _, rows = np.nonzero(new)
                at = np.concatenate((np.arange(len(batch)), rows))
                yield pd.DataFrame({
                    "block": number, "shard": np.concatenate((own, others[new])),
                    "home": np.arange(len(at)) < len(batch),
                    "id": batch["id"].to_numpy()[at], "fingerprint": batch["fingerprint"].to_numpy()[at]})

    sent = written(prints.select("id", "fingerprint").mapInPandas(
        send, "block int, shard long, home boolean, id long, fingerprint long"), "shards")
    # A shard too large for one task is cut into pieces, and every two pieces meet in a cell.
    large = (sent.groupBy("block", "shard").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > PIECE_SIZE)
             .select("block", "shard", F.ceil(F.col("n") / PIECE_SIZE).alias("pieces")))
    cells = (sent.join(written(large, "large-shards"), ["block", "shard"], "left")
             .withColumn("pieces", F.coalesce("pieces", F.lit(1)))
             .withColumn("piece", F.pmod(F.xxhash64("fingerprint"), "pieces"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
             .withColumn("low", F.least("piece", "other"))
             .withColumn("high", F.greatest("piece", "other")))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        values, ids = cell["fingerprint"].to_numpy().view(np.uint64), cell["id"].to_numpy()
        home, piece = cell["home"].to_numpy(), cell["piece"].to_numpy()
        low, high = cell["low"].iat[0], cell["high"].iat[0]
        sides = [(home & (piece == low), piece == high)]
        if low != high:
            sides.append((home & (piece == high), piece == low))
        found = [spanning_links(values, ids, np.flatnonzero(a), np.flatnonzero(b), max_distance)
                 for a, b in sides]
        return pd.DataFrame({"src": np.concatenate([f[0] for f in found]),
                             "dst": np.concatenate([f[1] for f in found])})

    return (cells.groupBy("block", "shard", "low", "high")
            .applyInPandas(compare, "src long, dst long").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(id, fingerprint, component_id) of every row with an id.

    ``component_id`` is the smallest id reachable over links, the row itself
    included; ids are integers.  The fingerprint is printed as 16 hexadecimal
    digits.  NULL and empty texts have fingerprint zero and are linked like any
    other.  Rows with a NULL id can't be referred to and are left out.  Repeated
    ids are kept as they come.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)  # where the search for components keeps its checkpoints
    rows = written(fingerprints(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle),
                   "fingerprints")
    prints = written(rows.groupBy("fingerprint").agg(F.min("id").cast("long").alias("id")),
                     "different-fingerprints")
    links = written(near_links(prints, max_distance), "links").withColumn("g", F.lit(0))
    reached = connected_components(links).select(F.col("vertex").alias("id"), "component")
    classes = written(prints.join(reached, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")), "fingerprint-groups")
    return rows.join(classes, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest id.

    Rows are told apart by more than their id, which may be NULL (then others go first) or repeat.
    """
    rows = numbered(docs, id_col, text_col)
    groups = near_duplicate_groups(rows.select("row", "text"), "row", "text", shingle, max_distance)
    first = F.min(F.struct(F.col("id").isNull(), F.col("id"), F.col("row")))["row"]
    kept = rows.select("id", "row").join(groups, "row").groupBy("component_id").agg(first.alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"))
