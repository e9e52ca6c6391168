"""Ordered nesting: collecting child rows into sorted arrays or joined strings.

Both collect (sort key, value) structs, sort the array and drop the key, so
the order never depends on how rows arrived.  Collection runs as a partial
aggregate in each task and a final merge per group; callers deduplicate and
pre-aggregate before calling, which keeps the shuffled data small.

A group can hold a large share of all rows (a best-seller's order history).
``join_texts`` and ``nested_docs`` therefore sort and join runs of neighbouring keys first, each in
whatever task it falls to; the task that has the group only puts the runs together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.formatting import json_doc

RUN_WIDTH = 1 << 20  # ids in one run: some tens of MB of text at most


def ordered_array(value: Column, *sort_keys: Column) -> Column:
    """Aggregate: the ``value`` structs of a group as an array sorted by ``sort_keys``."""
    keyed = F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(sort_keys)], value.alias("_v"))
    return F.sort_array(F.collect_list(keyed)).getField("_v")


def ordered_string_agg(label: Column, sort_key: Column, separator: str = ", ") -> Column:
    """Aggregate: non-NULL ``label`` values joined by ``separator`` in ``sort_key`` order.

    Feed it distinct (key, label) rows; the sort key need not be printed.
    """
    keyed = F.when(label.isNotNull(), F.struct(sort_key.alias("_k"), label.alias("_v")))
    # concat_ws measures a long string before it builds it; array_join would grow it by doubling.
    return F.concat_ws(separator, F.sort_array(F.collect_list(keyed)).getField("_v"))


def text_runs(rows: DataFrame, key: str, sort_key: str, text: Column, separator: str,
              sums: dict[str, Column]) -> DataFrame:
    """Per ``key`` and run of ``sort_key``: ``_text``, its texts in order, each after ``separator``; and ``sums``."""
    # A column of its own, as the aggregates below would each build the text again.
    rows = rows.select(key, sort_key, F.concat(F.lit(separator), text).alias("_text"),
                       *[c.alias(n) for n, c in sums.items()])
    return rows.groupBy(key, F.floor(F.col(sort_key) / RUN_WIDTH).alias("_run")).agg(
        F.when(F.count("_text") > 0, ordered_string_agg(F.col("_text"), F.col(sort_key), "")).alias("_text"),
        *[F.sum(n).alias(n) for n in sums])


def joined_runs(separator: str, before: Column | str = "", after: str = "") -> Column:
    """Aggregate: the ``text_runs`` of a group in order, between ``before`` and ``after``.

    All parts are put together in one step, as a text may be so long that every
    copy of it counts.
    """
    keyed = F.when(F.col("_text").isNotNull(), F.struct("_run", "_text"))
    runs = F.sort_array(F.collect_list(keyed)).getField("_text")
    first = F.substring(F.get(runs, F.lit(0)), len(separator) + 1, 2**31 - 1)
    before = F.lit(before) if isinstance(before, str) else before
    return F.concat_ws("", before, first, F.slice(runs, 2, 2**31 - 1), F.lit(after))


def join_texts(rows: DataFrame, key: str, sort_key: str, text: Column, name: str,
               separator: str = ", ", sums: dict[str, Column] | None = None) -> DataFrame:
    """Per ``key``, the non-NULL ``text`` values joined in ``sort_key`` order, as column ``name``.

    ``sort_key`` is a numeric id.  ``sums`` are added up per key in the same pass.
    """
    sums = sums or {}
    return text_runs(rows, key, sort_key, text, separator, sums).groupBy(key).agg(
        joined_runs(separator).alias(name), *[F.sum(n).alias(n) for n in sums])


def nested_docs(parents: DataFrame, key: str, head: Column, name: str, rows: DataFrame, sort_key: str,
                item: Column, sums: dict[str, Column] | None = None) -> DataFrame:
    """(key, doc): per parent a JSON object with the fields of ``head`` and, last, the list ``name``.

    The list holds the JSON texts ``item`` of the parent's ``rows`` in ``sort_key`` order.
    ``head`` is made of first values of the columns of ``parents``, which has one row per
    ``key``, and of ``sums`` over ``rows``.  Parents and runs meet as rows of one group:
    a join would copy each long text several times.
    """
    runs = text_runs(rows, key, sort_key, item, ",", sums or {}).unionByName(parents, allowMissingColumns=True)
    start = F.regexp_replace(json_doc(head), r"\}$", f',"{name}":[')
    return runs.groupBy(key).agg(joined_runs(",", start, "]}").alias("doc"))


def empty_if_null(arr: Column) -> Column:
    """An array column with ``[]`` in place of NULL (a parent with no children)."""
    return F.coalesce(arr, F.array())
