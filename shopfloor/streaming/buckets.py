"""Hash-bucketed tables that a micro-batch updates bucket by bucket.

A streaming batch usually touches a small share of the keys.  Tables the
streams maintain are therefore split into ``n`` buckets by a hash of their
key, one folder per bucket, and the manifest lists the folders.  A batch
reads only the buckets its keys fall in, writes new folders for those, and
publishes a list that keeps every other bucket's folder as it was; append-only
logs just add folders.  So a batch costs what it touches, not the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.sources.store import Warehouse

BUCKETS_CONF = "spark.shopfloor.stream.buckets"
BUCKET = "_bucket"


def bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKETS_CONF, "64"))


def bucket_of(cols: list[str], n: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(n)).cast("int")


def bucket_no(path: str) -> int | None:
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    return int(tail.split("=", 1)[1]) if tail.startswith(BUCKET + "=") else None


def touched_buckets(rows: DataFrame, cols: list[str], n: int) -> set[int]:
    """The buckets ``rows`` fall in (at most ``n`` small values reach the driver)."""
    return {r[0] for r in rows.select(bucket_of(cols, n)).distinct().collect()}


def _read(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.option("recursiveFileLookup", "true").schema(schema).parquet(*paths)


def ensure_bucketed(wh: Warehouse, table: str, key: list[str], n: int, schema) -> None:
    """Split ``table`` into ``n`` buckets by ``key`` once (an empty table if it is missing)."""
    if wh.meta().get("buckets", {}).get(table) == n and wh.has(table):
        return
    df = wh.read(table) if wh.has(table) else wh.spark.createDataFrame([], schema)
    folders = wh.stage_buckets(table, df.withColumn(BUCKET, bucket_of(key, n)), BUCKET,
                               sort_within=key)
    paths = list(folders.values()) or [wh.stage(table, wh.spark.createDataFrame([], schema))]
    wh.commit({table: paths}, {"buckets": {table: n}})


def read_buckets(wh: Warehouse, table: str, buckets: set[int], schema) -> DataFrame:
    """The rows of ``table`` in ``buckets`` only."""
    return _read(wh.spark, [p for p in wh.paths(table) if bucket_no(p) in buckets], schema)


def replace_buckets(wh: Warehouse, table: str, rows: DataFrame, key: list[str], buckets: set[int],
                    n: int) -> list[str]:
    """Stage ``rows`` as the new content of ``buckets``; returns the table's new folder list."""
    keep = [p for p in wh.paths(table) if bucket_no(p) not in buckets]
    new = wh.stage_buckets(table, rows.withColumn(BUCKET, bucket_of(key, n)), BUCKET,
                           sort_within=key)
    return keep + list(new.values())


def append_buckets(wh: Warehouse, table: str, rows: DataFrame, key: list[str], n: int) -> list[str]:
    """Stage ``rows`` as additional folders of an append-only table; returns the new list."""
    new = wh.stage_buckets(table, rows.withColumn(BUCKET, bucket_of(key, n)), BUCKET,
                           sort_within=key)
    return wh.paths(table) + list(new.values())


def read_paths(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    return _read(spark, paths, schema)
