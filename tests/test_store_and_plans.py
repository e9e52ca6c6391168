"""Versioned publishing, export refusal and the shape of the physical plans."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from shopfloor.plans.load import published_load
from shopfloor.sources.store import Warehouse


def test_publish_is_all_or_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.publish({"A": spark.range(3), "B": spark.range(5)})
    first = wh.tables()
    staged = wh.stage("A", spark.range(10))
    assert wh.read("A").count() == 3          # staged but not yet published
    with pytest.raises(Exception):
        wh.stage("B", spark.range(2).select((F.col("id") / F.lit(0)).cast("int")
                                            .alias("id")).where(F.raise_error("boom").isNull()))
    assert wh.tables() == first               # a failed run changes nothing
    wh.commit({"A": staged})
    assert wh.read("A").count() == 10 and wh.read("B").count() == 5
    fork = wh.fork("f")
    fork.commit({"B": fork.stage("B", spark.range(1))})
    assert wh.read("B").count() == 5 and fork.read("B").count() == 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
