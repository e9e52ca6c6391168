"""Exact deduplication that treats very frequent texts apart from the rest.

Texts are equal when they are identical without white space.  A Misra-Gries
summary of the digests finds every text that may hold more than a given share
of all rows.  Those few candidates are counted exactly, and the verified ones
are broadcast, so their rows get their answer where they lie and are never
shuffled.  All other digests are grouped by an ordinary shuffle, in which no
group is large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.tables import numbered, read_table, written

WHITE_SPACE = " \t\n\x0b\x0c\r"

# A text counts as frequent from this share of all rows on; there can be at
# most 1 / HEAVY_SHARE of them, whatever the size of the corpus.
HEAVY_SHARE = 0.001


def without_white_space(text: Column) -> Column:
    """``text`` (NULL: empty) without ASCII white space."""
    text = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def frequent_candidates(digests: DataFrame, share: float) -> DataFrame:
    """A superset of the digests that hold at least ``share`` of all rows.

    Every partition keeps a Misra-Gries summary of ``2 / share`` counters; a
    counter is short by at most what its partition took off.  A digest whose
    summed counters and summed shortfalls stay below the share cannot be
    frequent, so the result has at most ``2 / share`` rows.
    """
    counters = math.ceil(2 / share)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, int] = {}
        taken = rows = 0
        for batch in batches:
            rows += len(batch)
            for digest, n in batch["digest"].value_counts().items():
                held[digest] = held.get(digest, 0) + int(n)
            if len(held) > counters:
                cut = sorted(held.values(), reverse=True)[counters]
                held = {digest: n - cut for digest, n in held.items() if n > cut}
                taken += cut
        yield pd.DataFrame({"digest": [None, *held], "n": [0, *held.values()],
                            "taken": [taken] + [0] * len(held), "rows": [rows] + [0] * len(held)})

    parts = written(digests.select("digest").mapInPandas(
        summarise, "digest string, n long, taken long, rows long"), "frequent-digests")
    whole = parts.agg(F.sum("taken").alias("taken"), F.sum("rows").alias("rows"))
    return (parts.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.sum("n").alias("n"))
            .join(F.broadcast(whole))  # one row
            .where(F.col("n") + F.col("taken") >= F.greatest(F.lit(2), F.col("rows") * share))
            .select("digest"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the one with the most code points stays, then the one with
    the smallest id.  A NULL text counts as empty.  A row with a NULL id takes
    part like any other and comes first among ties.  Other columns are ignored.
    """
    text = F.col(text_col)
    rows = written(docs.select(
        F.col(id_col).alias("id"),
        F.sha2(without_white_space(text).cast("binary"), 256).alias("digest"),
        (-F.char_length(F.coalesce(text, F.lit("")))).alias("rank")), "digests")

    def groups(members: DataFrame) -> DataFrame:
        best = F.min(F.struct("rank", "id"))["id"]
        return members.groupBy("digest").agg(best.alias("keep_id"),
                                             F.count(F.lit(1)).alias("group_size"))

    candidates = F.broadcast(frequent_candidates(rows, heavy_share))
    frequent = written(groups(rows.join(candidates, "digest", "left_semi")), "frequent-texts")
    common = rows.join(F.broadcast(frequent), "digest")
    rest = rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
    rest = rest.join(written(groups(rest), "text-groups"), "digest")
    return common.unionByName(rest).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, as ``duplicate_groups`` chooses it.

    Rows are told apart by more than their id, which may be NULL or repeat.
    """
    rows = numbered(docs, id_col, text_col)
    groups = duplicate_groups(rows.select(F.struct("id", "row").alias("key"), "text"), "key", "text")
    copies = groups.where(~F.col("kept")).select("key.row")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which one of it stays."""
    return duplicate_groups(read_table(spark, source_dir, "documents"))
