"""Operators over rows ordered by a unique sequence number (commit order).

Change feeds are ordered by ``seq``.  Several jobs need, per key, the previous
row, the earliest arrival among later rows, or a running id in ``seq`` order.
A plain window partitioned by the key would sort all of a hot key's rows in one
task.  Instead rows are cut into ``seq`` ranges ("buckets") that hold a bounded
number of rows: windows run per (key, bucket), and a small per-(key, bucket)
summary carries values across bucket edges.  Because ``seq`` is unique, a
bucket of width ``w`` holds at most ``w`` rows, whatever the key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target rows per seq bucket: large enough that small feeds use one bucket.
BUCKET_ROWS = 2_000_000


def drop_copies(df: DataFrame, seq: str = "seq") -> DataFrame:
    """Keep one row per ``seq``: redelivered rows are exact copies."""
    return df.dropDuplicates([seq])


def bucket_width(df: DataFrame, seq: str = "seq", rows_per_bucket: int = BUCKET_ROWS) -> int:
    """Width of ``seq`` ranges that hold about ``rows_per_bucket`` rows (one small aggregate)."""
    stats = df.agg(F.min(seq).alias("lo"), F.max(seq).alias("hi"),
                   F.count(F.lit(1)).alias("n")).first()
    if stats is None or stats["n"] == 0 or stats["lo"] is None:
        return 1
    span = stats["hi"] - stats["lo"] + 1
    buckets = max(1, math.ceil(stats["n"] / rows_per_bucket))
    return max(1, math.ceil(span / buckets))


def _bucket(seq: str, width: int) -> Column:
    return F.expr(f"`{seq}` div {int(width)}").cast("bigint")


def latest_per_key(df: DataFrame, keys: list[str], seq: str, cols: list[str]) -> DataFrame:
    """Per key, the ``cols`` of the row with the largest ``seq``.

    ``max`` of a struct led by ``seq`` is combined inside each task before the
    shuffle, so a hot key costs one row per task, not one task.
    """
    best = F.max(F.struct(F.col(seq).alias(seq), *[F.col(c).alias(c) for c in cols]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in [seq] + cols])


def previous_value(df: DataFrame, keys: list[str], seq: str, value: str, out: str,
                   width: int) -> DataFrame:
    """Add ``out``: per key, ``value`` of the row just before in ``seq`` order (NULL for the first)."""
    b = df.withColumn("_b", _bucket(seq, width))
    inside = Window.partitionBy(*keys, "_b").orderBy(seq)
    b = (b.withColumn("_lag_in", F.lag(value).over(inside))
         .withColumn("_first", F.row_number().over(inside) == 1))
    last = (b.groupBy(*keys, "_b")
            .agg(F.max(F.struct(F.col(seq), F.col(value).alias("v")))["v"].alias("_last")))
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_b")))
    return (b.join(carry.select(*keys, "_b", "_carry"), [*keys, "_b"], "left")
            .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag_in")))
            .drop("_b", "_lag_in", "_first", "_carry"))


def later_minimum(df: DataFrame, keys: list[str], seq: str, value: str, out: str,
                  width: int) -> DataFrame:
    """Add ``out``: per key, the smallest ``value`` among rows with a larger ``seq``."""
    b = df.withColumn("_b", _bucket(seq, width))
    inside = Window.partitionBy(*keys, "_b").orderBy(F.desc(seq)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in", F.min(value).over(inside))
    per_bucket = b.groupBy(*keys, "_b").agg(F.min(value).alias("_bmin"))
    later_buckets = Window.partitionBy(*keys).orderBy(F.desc("_b")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_after", F.min("_bmin").over(later_buckets))
    return (b.join(carry.select(*keys, "_b", "_after"), [*keys, "_b"], "left")
            .withColumn(out, F.least("_in", "_after"))
            .drop("_b", "_in", "_after"))


def sequence_ids(df: DataFrame, seq: str, out: str, start: Column | int, width: int) -> DataFrame:
    """Add ``out``: start + 1, start + 2, ... in ``seq`` order across the whole frame.

    Rows are numbered inside each seq bucket; each bucket's offset is the
    number of rows in earlier buckets, computed on the per-bucket counts (one
    row per bucket), so no task ever numbers the whole frame.
    """
    b = df.withColumn("_b", _bucket(seq, width))
    counts = b.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_b").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = b.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy(seq)))
    return (numbered.join(offsets.select("_b", "_off"), "_b")
            .withColumn(out, (start_col + F.col("_off") + F.col("_rn")).cast("bigint"))
            .drop("_b", "_rn", "_off"))


def running_sum_and_max(df: DataFrame, pos: str, add: str, peak: str, width: int,
                        sum_out: str, max_out: str) -> DataFrame:
    """Add running ``sum(add)`` and ``max(peak)`` over rows up to each one in ``pos`` order.

    Like ``sequence_ids``: per-bucket totals (one row per bucket) give each
    bucket's starting sum and max, and a window inside each bucket does the rest.
    """
    b = df.withColumn("_b", _bucket(pos, width))
    inside = Window.partitionBy("_b").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_s", F.sum(add).over(inside)).withColumn("_m", F.max(peak).over(inside))
    per_bucket = b.groupBy("_b").agg(F.sum(add).alias("_bs"), F.max(peak).alias("_bm"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("_b", F.coalesce(F.sum("_bs").over(before), F.lit(0)).alias("_so"),
                                F.max("_bm").over(before).alias("_mo"))
    return (b.join(offsets, "_b")
            .withColumn(sum_out, F.col("_s") + F.col("_so"))
            .withColumn(max_out, F.greatest("_m", "_mo"))
            .drop("_b", "_s", "_m", "_so", "_mo"))


def value_as_of(df: DataFrame, events: DataFrame, key: str, at: str, seq: str, value: str, out: str,
                width: int) -> DataFrame:
    """Add ``out``: ``value`` of the key's latest event at or before each row's time ``at``.

    Events at the same time follow ``seq``; a row before its key's first event
    gets NULL.  ``width`` is that of the time ranges, in microseconds.  Rows and
    events are merged in time order within each range, so a busy key is spread
    over as many tasks as it has ranges.
    """
    event = F.struct(F.unix_micros(at).alias("_at"), F.col(seq).alias("seq"), F.col(value).alias("value"))
    both = df.select(key, F.unix_micros(at).alias("_at"), F.struct(*df.columns).alias("_row")).unionByName(
        events.select(key, F.unix_micros(at).alias("_at"), event.alias("_event")), allowMissingColumns=True)
    both = both.withColumn("_b", _bucket("_at", width))
    # Ordering by time alone lets a row see the events of its own moment.
    both = both.withColumn("_in", F.max("_event").over(Window.partitionBy(key, "_b").orderBy("_at")))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (both.groupBy(key, "_b").agg(F.max("_event").alias("_last"))
             .select(key, "_b", F.max("_last").over(earlier).alias("_before")))
    return (both.where(F.col("_row").isNotNull()).join(carry, [key, "_b"], "left")
            .select("_row.*", F.coalesce("_in", "_before")["value"].alias(out)))
