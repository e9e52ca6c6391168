"""The prefix trie of a set of conversations: how much of them is shared, and where they part.

A node is a distinct sequence of first turns, known by a digest.  What belongs to
single nodes comes from plain aggregates.  Sums over subtrees are taken in shards
of whole conversations.  A shard numbers the prefixes of its conversations by a
minimal perfect hash, scatters the nodes' counts into flat arrays, and adds them
up from the deepest level through the parents' slots.  Every node is counted in
one shard only, that of its smallest conversation, so that adding the shards
gives the whole, however unevenly the conversations branch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.tables import written

# Turns in one shard, on average.
SHARD_TURNS = 50_000

# A node with more than this share of all nodes as children; there are at most 1 / share.
CROWDED_SHARE = 0.001

NODE = ["node_a", "node_b"]
PARENT = ["parent_a", "parent_b"]


def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place below ``size`` for every key, drawn anew at every level."""
    mixed = (keys[:, 0] ^ (keys[:, 0] >> np.uint64(29))) * np.uint64(2 * level + 0x9E3779B97F4A7C15)
    mixed = (mixed ^ keys[:, 1] ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers distinct keys (two 64-bit halves each) from 0 without gaps.

    Keys that share their place with no other get their number from it; the
    rest go to a smaller table at the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, self.keys, rest, used = [], np.empty_like(keys), keys, 0
        while len(rest):
            at = places(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(at, minlength=2 * len(rest)) == 1
            self.levels.append(np.where(alone, used + np.cumsum(alone) - 1, -1))
            used += int(alone.sum())
            rest = rest[~alone[at]]
        self.keys[self.slots(keys, check=False)] = keys

    def slots(self, keys: np.ndarray, check: bool = True) -> np.ndarray:
        """The number of every key; -1 for keys that the table doesn't have."""
        found = np.full(len(keys), -1)
        for level, table in enumerate(self.levels):
            left = np.flatnonzero(found < 0)
            found[left] = table[places(keys[left], level, len(table))]
        if check and len(self.keys):
            found[(self.keys[found] != keys).any(axis=1)] = -1
        return found


def subtree_sums(prefixes: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
    """Sums of ``leaves`` and ``saved`` of the ``counted`` nodes below each distinct prefix."""
    prefixes = prefixes.drop_duplicates(NODE)
    keys = prefixes[NODE].to_numpy(np.int64).view(np.uint64)
    table = PerfectHash(keys)
    slots = table.slots(keys)
    parents, depths = np.full(len(keys), -1), np.zeros(len(keys), np.int64)
    parents[slots] = table.slots(prefixes[PARENT].to_numpy(np.int64).view(np.uint64))
    depths[slots] = prefixes["depth"]
    sums = np.zeros((len(keys), 2), np.int64)
    sums[table.slots(counted[NODE].to_numpy(np.int64).view(np.uint64))] = counted[["leaves", "saved"]]
    order = np.argsort(-depths, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
        if len(level) and depths[level[0]]:
            np.add.at(sums, parents[level], sums[level])
    halves = table.keys.view(np.int64)
    return pd.DataFrame({"node_a": halves[:, 0], "node_b": halves[:, 1], "leaves": sums[:, 0], "saved": sums[:, 1]})


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                          turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every prefix of every conversation, the empty one included.

    Rows are (conv_id, depth, chars, last, node_a, node_b, parent_a, parent_b):
    the digests of the prefix and of the one before it, the length of its last
    text, and whether the conversation ends there.  ``conversations`` may list
    further ids, of conversations without turns.  Turns go by number, NULL first;
    those with equal numbers go by their content.  A NULL role or text is empty.
    Rows without an id belong to no conversation.  Other columns are ignored.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    rows = turns.select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        F.unhex(F.sha2(F.concat_ws(":", F.char_length(role), role, text), 256)).alias("digest"),
        F.char_length(text).alias("chars"))
    starts = (turns if conversations is None else conversations).select(
        F.col(id_col).cast("long").alias("conv_id")).distinct()
    rows = (rows.unionByName(starts, allowMissingColumns=True).where(F.col("conv_id").isNotNull())
            .repartition("conv_id").sortWithinPartitions("conv_id", F.col("digest").isNotNull(), "turn", "digest")
            .select("conv_id", "digest", F.coalesce("chars", F.lit(0)).alias("chars")))

    def as_frame(done: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(done, columns=["conv_id", "depth", "chars", "node", "parent", "last"])
        for name in ("node", "parent"):
            halves = np.array([np.frombuffer(digest, np.int64) for digest in frame.pop(name)]).reshape(-1, 2)
            frame[f"{name}_a"], frame[f"{name}_b"] = halves.T
        return frame

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            done = []
            for conv, digest, chars in batch.itertuples(index=False, name=None):
                if digest is None:  # comes first in every conversation
                    if held:
                        done.append((*held, True))
                    state = hashlib.blake2b(digest_size=16)
                    held = (conv, 0, 0, state.digest(), bytes(16))
                else:
                    done.append((*held, False))
                    state.update(digest)
                    held = (conv, held[1] + 1, chars, state.digest(), held[3])
            yield as_frame(done)
        if held:
            yield as_frame([(*held, True)])

    return rows.mapInPandas(chain, "conv_id long, depth long, chars long, last boolean, "
                                   "node_a long, node_b long, parent_a long, parent_b long")


def prefix_trie(prefixes: DataFrame) -> DataFrame:
    """One row per node of the trie of ``conversation_prefixes``, whose result should be a written table.

    Columns: node_a, node_b (the digest), conv_id (the smallest conversation that
    starts with the node), depth, parent_conv_id (the parent's conv_id; NULL for
    the root), n_convs, n_children, n_leaves (childless nodes in the subtree, the
    node included) and saved_chars: what the subtree saves by storing each turn
    once.  No conversations give no rows.
    """
    nodes = written(prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *[F.first(name).alias(name) for name in ("depth", "chars", *PARENT)]), "trie-nodes")
    children = nodes.groupBy(*[F.col(p).alias(n) for p, n in zip(PARENT, NODE)]).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = written(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "trie-counts")

    shards = 1 + prefixes.count() // SHARD_TURNS
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard")
    counted = nodes.select(shard, *NODE, (F.col("n_children") == 0).cast("long").alias("leaves"),
                           ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    sums = (prefixes.select(shard, "depth", *NODE, *PARENT).groupBy("shard").cogroup(counted.groupBy("shard"))
            .applyInPandas(subtree_sums, "node_a long, node_b long, leaves long, saved long")
            .groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_chars")))

    # Many nodes may have the same parent.  The few such parents are broadcast.
    owners = nodes.select(*[F.col(n).alias(p) for p, n in zip(PARENT, NODE)],
                          F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings"))
    crowded = F.broadcast(owners.where(F.col("siblings") > nodes.count() * CROWDED_SHARE).drop("siblings"))
    rest = nodes.join(crowded, PARENT, "left_anti").join(owners.drop("siblings"), PARENT, "left")
    return nodes.join(crowded, PARENT).unionByName(rest).join(sums, NODE).select(
        *NODE, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")


def ending_conversations(prefixes: DataFrame) -> DataFrame:
    """(key, part) for ``joined_digests``: the conversations that end at each node, in ascending order.

    Ids are joined in blocks first, so that a node where very many end has few rows to sort.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda conv: conv.cast("string"))
    return (prefixes.where("last").groupBy(*NODE, F.shiftright("conv_id", 10).alias("block"))
            .agg(F.array_join(ids, ",").alias("part"))
            .repartition(*NODE).sortWithinPartitions(*NODE, "block")
            .select(node_key().alias("key"), "part"))


def node_key() -> Column:
    """A node's digest as one text."""
    return F.concat_ws(":", *NODE)
