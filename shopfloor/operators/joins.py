"""Join helpers that keep NULL keys from piling into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_SPREAD = 4096


def spread_null_key(key: Column, salt: list[Column] | None = None,
                    spread: int = NULL_SPREAD) -> Column:
    """``key``, or for a NULL key a negative stand-in that matches nothing.

    Hash partitioning sends every NULL key to the same task; valid keys here are
    never negative, so spreading NULL rows over ``spread`` negative values keeps
    them unmatched while scattering them across tasks.
    """
    h = F.pmod(F.xxhash64(*(salt or [F.rand(17)])), F.lit(spread))
    return F.coalesce(key, (-(h + 1)).cast("bigint"))


def flag_matches(df: DataFrame, key: str, parents: DataFrame, parent_key: str,
                 flag: str, salt: list[str] | None = None,
                 bounded_parents: bool = False) -> DataFrame:
    """Add boolean ``flag``: whether ``df[key]`` occurs among ``parents[parent_key]``.

    A left join against the distinct parent keys; NULL keys are spread so they
    do not form one hot partition, and never match.  ``bounded_parents`` says
    the parent keys come from a domain of fixed size, which makes broadcasting
    them safe at any data size; otherwise the planner and adaptive execution
    choose, splitting skewed partitions at run time.
    """
    keys = parents.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()) \
        .distinct().withColumn(flag, F.lit(True))
    salt_cols = [F.col(c) for c in (salt or df.columns)]
    probe = df.withColumn("_jk", spread_null_key(F.col(key).cast("bigint"), salt_cols))
    keys = keys.withColumn("_pk", F.col("_pk").cast("bigint"))
    if bounded_parents:
        # Only for key domains with a fixed size (such as five-digit zips).
        keys = F.broadcast(keys)
    out = probe.join(keys, probe["_jk"] == keys["_pk"], "left").drop("_jk", "_pk")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def attach_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: how many rows of ``df`` share its non-NULL ``key`` (NULL for NULL keys).

    Counting is an aggregate (partially combined before the shuffle) joined
    back, rather than a window, so one very common key is not sorted in a
    single task.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("bigint").alias("_ck")) \
        .agg(F.count(F.lit(1)).alias(name))
    probe = df.withColumn("_jk", spread_null_key(F.col(key).cast("bigint"),
                                                 [F.col(c) for c in df.columns]))
    return probe.join(counts, probe["_jk"] == counts["_ck"], "left").drop("_jk", "_ck")
