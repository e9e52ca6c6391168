"""Texts joined per group: order, NULLs and sums, with a group cut into many runs."""

from __future__ import annotations

import json
import time

from pyspark.sql import functions as F

from shopfloor.operators import nesting


def test_runs_are_joined_in_order(spark, monkeypatch):
    monkeypatch.setattr(nesting, "RUN_WIDTH", 3)
    rows = spark.createDataFrame([(1, i, None if i in (3, 4, 5, 7) else f"t{i}", 2) for i in range(20, 0, -1)]
                                 + [(2, 9, None, 5)], "k long, id long, t string, n int")
    got = {r.k: (r.texts, r.n) for r in nesting.join_texts(
        rows.repartition(5), "k", "id", F.col("t"), "texts", "|", {"n": F.col("n")}).collect()}
    assert got == {1: ("|".join(f"t{i}" for i in range(1, 21) if i not in (3, 4, 5, 7)), 40), 2: ("", 5)}
