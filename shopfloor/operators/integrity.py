"""Key and reference checks as table jobs.

Parquet tables accept duplicate keys, NULLs and dangling references, so these
checks run as aggregations and anti-joins over whole tables, before a load is
published.  Each returns small result tables (one row per offending value or
per rule), never the offending rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.formatting import key_text


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """(table_name, key_value, rows) for every non-NULL key held by more than one row."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
            .select(F.lit(table_name).alias("table_name"), key_text(key).alias("key_value"),
                    F.col("rows").cast("bigint").alias("rows")))


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_key: str,
                relation: str) -> DataFrame:
    """(relation, missing_key, child_rows) for each non-NULL child value with no parent row.

    Child values are counted first (combined inside each task), then anti-joined
    with the distinct parent keys, so only distinct values cross the shuffle.
    """
    values = (child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v"))
              .agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(parent_key).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return values.join(parents, "_v", "left_anti").select(
        F.lit(relation).alias("relation"), key_text("_v").alias("missing_key"),
        F.col("child_rows").cast("bigint").alias("child_rows"))


def count_rules(df: DataFrame, rules: list[tuple[str, str, Column]], table_name: str) -> DataFrame:
    """One pass over ``df`` counting rows per (column, rule); rows with a count above zero.

    ``rules`` holds (column_name, rule, condition).  All counts come from a
    single aggregation, then are unpivoted into rows.
    """
    aggs = [F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(rules)]
    counts = df.agg(*aggs)
    names = F.create_map(*[x for i, (col, rule, _) in enumerate(rules)
                           for x in (F.lit(f"c{i}"), F.struct(F.lit(col).alias("column_name"),
                                                                F.lit(rule).alias("rule")))])
    long = counts.unpivot([], [f"c{i}" for i in range(len(rules))], "_k", "rows")
    return (long.where(F.col("rows") > 0)
            .select(F.lit(table_name).alias("table_name"),
                    names[F.col("_k")]["column_name"].alias("column_name"),
                    names[F.col("_k")]["rule"].alias("rule"),
                    F.col("rows").cast("bigint").alias("rows")))
