"""Loading the four raw feeds into the six typed tables.

Two loads share the parsers in ``normalize``:

* the quarantining load (``run_quarantine_load``) sets aside every row that
  would break a key or a reference, with the first reason that applies, and
  publishes the rest;
* the strict load (``strict_load_violations``) publishes only when no rule is
  broken at all and otherwise reports what is broken.

Rows are classified once and written once: each table version is split into a
``load_status=published`` part and a ``load_status=quarantined`` part, and the
next table reads the published part of its parent from disk, so no plan is
recomputed and lineage stays short.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.formatting import key_text
from shopfloor.model import CITY, LOAD_REQUIRED, PRICE_HISTORY, TABLES
from shopfloor.operators.joins import attach_counts, flag_matches
from shopfloor.plans.normalize import (city_rows, parse_customers, parse_orderline_units,
                                       parse_orders, parse_products)
from shopfloor.plans.sql import over_published
from shopfloor.session import describe, warehouse_base
from shopfloor.sources import fs
from shopfloor.sources.csvtext import read_pieces, whole_records
from shopfloor.sources.feeds import (CUSTOMER_FEED, ORDER_FEED, ORDERLINE_FEED, PRODUCT_FEED,
                                     RAW_FEEDS, SCHEMAS, feed_path, read_feed)
from shopfloor.sources.store import Warehouse

LOADED_TABLES = ("City", "Customer", "Product", "Order", "Orderline", "PriceHistory")
QUARANTINED = ("City", "Customer", "Product", "Order", "Orderline")
STATUS = "load_status"


def _reason(*rules: tuple[Column, str]) -> Column:
    out = None
    for cond, name in rules:
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def _any_null(cols: tuple[str, ...]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def classify_cities(customer_feed: DataFrame) -> DataFrame:
    """City candidates with ``_reason`` (NULL when publishable) and ``_rows``.

    Every zip with more than one spelling is set aside; so is zip 0.
    """
    rows = city_rows(customer_feed)
    # The zip domain has at most 100,000 values, so this side is small by construction.
    spellings = rows.groupBy("zip").agg(F.count(F.lit(1)).alias("_spellings"))
    rows = rows.join(F.broadcast(spellings), "zip")
    return rows.select(
        *CITY.columns,
        _reason((F.col("zip") == 0, "bad_key"),
                (F.col("_spellings") > 1, "zip_conflict")).alias("_reason"),
        F.col("feed_rows").alias("_rows"),
        key_text("zip").alias("_key_value"))


def classify_records(parsed: DataFrame, spec_name: str, parent: tuple | None = None,
                     held: list | None = None) -> DataFrame:
    """Distinct parsed rows of Customer, Product or Order with ``_reason`` and ``_rows``.

    Exact repeats count once (``_rows`` says how many feed rows they stood
    for).  Reasons, first that applies: ``bad_key`` (id NULL or 0),
    ``conflicting_key`` (the id has several distinct rows; all of them go),
    ``missing_value`` (a required column is NULL), ``missing_parent`` (the
    referenced parent is absent or set aside).  ``parent`` is
    ``(column, published parent frame, parent key, bounded)``.  Persisted
    intermediate frames are appended to ``held`` for the caller to release.
    """
    spec = TABLES[spec_name]
    # Distinct rows feed both sides of the key count; keep them rather than parse twice.
    distinct = parsed.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("_rows")).persist()
    if held is not None:
        held.append(distinct)
    distinct = attach_counts(distinct, "id", "_versions")
    rules = [((F.col("id").isNull()) | (F.col("id") == 0), "bad_key"),
             (F.col("_versions") > 1, "conflicting_key"),
             (_any_null(LOAD_REQUIRED[spec_name]), "missing_value")]
    if parent is not None:
        column, parents, parent_key, bounded = parent
        distinct = flag_matches(distinct, column, parents, parent_key, "_has_parent",
                                salt=spec.columns, bounded_parents=bounded)
        rules.append((~F.col("_has_parent"), "missing_parent"))
    return distinct.select(*spec.columns, _reason(*rules).alias("_reason"), "_rows",
                           key_text("id").alias("_key_value"))


def classify_orderlines(units: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order-line id pairs with their unit counts, kept only when both parents are published.

    Unit rows are counted per pair first (combined inside each task), so the
    reference checks join pairs, not raw units.
    """
    pairs = units.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("_rows"))
    pairs = flag_matches(pairs, "order_id", orders, "id", "_has_order",
                         salt=["order_id", "product_id"])
    pairs = flag_matches(pairs, "product_id", products, "id", "_has_product",
                         salt=["order_id", "product_id"])
    bad_key = (F.col("order_id").isNull() | F.col("product_id").isNull()
               | (F.col("order_id") == 0) | (F.col("product_id") == 0))
    return pairs.select(
        "order_id", "product_id", F.col("_rows").cast("int").alias("quantity"),
        _reason((bad_key, "bad_key"),
                (~(F.col("_has_order") & F.col("_has_product")), "missing_parent"))
        .alias("_reason"),
        "_rows",
        F.concat(key_text("order_id"), F.lit(","), key_text("product_id")).alias("_key_value"))


def _stage_split(wh: Warehouse, name: str, classified: DataFrame,
                 sort_key: list[str]) -> dict[str, str]:
    """Write one classified table once, split into published and set-aside parts."""
    out = classified.withColumn(
        STATUS, F.when(F.col("_reason").isNull(), "published").otherwise("quarantined"))
    path = wh.stage(name, out, sort_within=sort_key, partition_by=[STATUS])
    staged = {name: f"{path}/{STATUS}=published", f"quarantine/{name}": f"{path}/{STATUS}=quarantined"}
    for key, p in list(staged.items()):
        if not fs.exists(wh.spark, p):
            empty = wh.spark.createDataFrame([], classified.schema)
            staged[key] = wh.stage(key, empty)
    return staged


def published(wh: Warehouse, name: str) -> DataFrame:
    """A published table with exactly its declared columns."""
    return wh.read(name).select(*TABLES[name].columns)


def run_quarantine_load(spark: SparkSession, source_dir: str, wh: Warehouse) -> int:
    """Load the raw feeds into ``wh`` and publish all six tables in one manifest."""
    return wh.commit(stage_quarantine_load(spark, source_dir, wh), {"source": source_dir})


def stage_quarantine_load(spark: SparkSession, source_dir: str, wh: Warehouse) -> dict[str, str]:
    """Write the tables of the feeds in ``source_dir`` as unpublished versions."""
    return stage_feeds({name: read_feed(spark, source_dir, name) for name in RAW_FEEDS}, wh)


def load_csv_files(spark: SparkSession, files: dict[str, str], wh: Warehouse) -> int:
    """Load CSV files into ``wh`` and publish all six tables in one manifest.

    ``files`` names the file, or the folder of files, of each of the four feeds.
    Fields are bound by position; see ``sources.csvtext`` for the format.
    """
    feeds = {}
    for name in RAW_FEEDS:
        columns = [column.split(" ")[0] for column in SCHEMAS[name].split(", ")]
        staged = wh.stage(f"csv/{name}", read_pieces(spark, files[name]))
        feeds[name] = whole_records(spark.read.parquet(staged), columns)
    return wh.commit(stage_feeds(feeds, wh), {"source": "csv"})


def stage_feeds(feeds: dict[str, DataFrame], wh: Warehouse) -> dict[str, str]:
    """Write the six tables and their set-aside rows as unpublished versions; returns their paths."""
    spark, customer_feed = wh.spark, feeds[CUSTOMER_FEED]
    staged: dict[str, str] = {}

    describe(spark, "load: City")
    staged.update(_stage_split(wh, "City", classify_cities(customer_feed), ["zip"]))
    cities = spark.read.parquet(staged["City"])

    held: list[DataFrame] = []
    customers = classify_records(parse_customers(customer_feed), "Customer",
                                 ("zip", cities, "zip", True), held)
    describe(spark, "load: Customer")
    staged.update(_stage_split(wh, "Customer", customers, ["id"]))

    products = classify_records(parse_products(feeds[PRODUCT_FEED]),
                                "Product", held=held)
    describe(spark, "load: Product")
    staged.update(_stage_split(wh, "Product", products, ["id"]))

    orders = classify_records(parse_orders(feeds[ORDER_FEED]), "Order",
                              ("customer_id", spark.read.parquet(staged["Customer"]), "id",
                               False), held)
    describe(spark, "load: Order")
    staged.update(_stage_split(wh, "Order", orders, ["id"]))

    lines = classify_orderlines(
        parse_orderline_units(feeds[ORDERLINE_FEED]),
        spark.read.parquet(staged["Order"]), spark.read.parquet(staged["Product"]))
    describe(spark, "load: Orderline")
    staged.update(_stage_split(wh, "Orderline", lines, ["order_id", "product_id"]))
    for frame in held:
        frame.unpersist()
    describe(spark, None)

    staged["PriceHistory"] = wh.stage("PriceHistory",
                                      spark.createDataFrame([], PRICE_HISTORY.schema))
    return staged


def quarantined(wh: Warehouse, name: str) -> DataFrame:
    return wh.read(f"quarantine/{name}")


def quarantine_rows_of(wh: Warehouse) -> DataFrame:
    """Every set-aside row: table_name, key_value, reason, rows."""
    parts = [quarantined(wh, name).select(
        F.lit(name).alias("table_name"), F.col("_key_value").alias("key_value"),
        F.col("_reason").alias("reason"), F.col("_rows").cast("bigint").alias("rows"))
        for name in QUARANTINED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_summary(wh: Warehouse) -> DataFrame:
    """Per table: rows published and rows set aside."""
    # One zero row per table, so a table with nothing in it is still listed.
    parts = [wh.spark.range(1).select(F.lit(name).alias("table_name"), F.lit(0).alias("p"),
                                      F.lit(0).alias("q")) for name in LOADED_TABLES]
    for name in LOADED_TABLES:
        parts.append(published(wh, name).select(
            F.lit(name).alias("table_name"), F.lit(1).alias("p"), F.lit(0).alias("q")))
        if name in QUARANTINED:
            weight = F.col("_rows") if name == "Orderline" else F.lit(1)
            parts.append(quarantined(wh, name).select(
                F.lit(name).alias("table_name"), F.lit(0).alias("p"), weight.alias("q")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.groupBy("table_name")
            .agg(F.sum("p").cast("bigint").alias("published"),
                 F.sum("q").cast("bigint").alias("quarantined")))


def source_fingerprint(spark: SparkSession, source_dir: str) -> str:
    sig = "\n".join(fs.file_signature(spark, feed_path(source_dir, n)) for n in RAW_FEEDS)
    return hashlib.sha1(sig.encode()).hexdigest()[:16]


def published_load(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse loaded from ``source_dir``, loading it first if these feeds are new.

    Loads are keyed by a fingerprint of the feed files, so jobs reading the same
    feeds share one published load, and a rerun on unchanged feeds reuses it.
    """
    wh = Warehouse(spark, f"{warehouse_base(spark)}/loads/{source_fingerprint(spark, source_dir)}")
    if not all(wh.has(t) for t in LOADED_TABLES):
        run_quarantine_load(spark, source_dir, wh)
    return wh


def working_copy(spark: SparkSession, source_dir: str, purpose: str) -> Warehouse:
    """A private branch of the published load for a job that writes new versions.

    It starts from the published tables without copying them; what the job
    commits there does not change what other jobs see as the published load.
    """
    return published_load(spark, source_dir).fork(f"{purpose}-{uuid.uuid4().hex[:12]}")


def fresh_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, f"{warehouse_base(spark)}/runs/{purpose}-{uuid.uuid4().hex[:12]}")


# -- query entry points ---------------------------------------------------

def etl_quarantine_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the quarantining load into a new warehouse; rows published and set aside per table."""
    wh = fresh_warehouse(spark, "load")
    run_quarantine_load(spark, source_dir, wh)
    return load_summary(wh)


def quarantine_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row the quarantining load sets aside, with its first reason."""
    return quarantine_rows_of(published_load(spark, source_dir))


# -- the same results in SQL (DuckDB, over the raw feeds) -------------------

ETL_QUARANTINE_LOAD_SQL = over_published("""
select table_name, sum(p)::bigint as published, sum(q)::bigint as quarantined from (
  select 'City' as table_name, count(*) filter (where reason is null) as p,
         count(*) filter (where reason is not null) as q from city_cls
  union all select 'Customer', count(*) filter (where reason is null),
         count(*) filter (where reason is not null) from cust_cls
  union all select 'Product', count(*) filter (where reason is null),
         count(*) filter (where reason is not null) from prod_cls
  union all select 'Order', count(*) filter (where reason is null),
         count(*) filter (where reason is not null) from ord_cls
  union all select 'Orderline', count(*) filter (where reason is null),
         coalesce(sum(feed_rows) filter (where reason is not null), 0) from ol_cls
  union all select 'PriceHistory', 0, 0)
group by table_name""")

QUARANTINE_ROWS_SQL = over_published("""
select 'City' as table_name, cast(zip as varchar) as key_value, reason, feed_rows::bigint as rows
  from city_cls where reason is not null
union all select 'Customer', cast(id as varchar), reason, feed_rows from cust_cls where reason is not null
union all select 'Product', cast(id as varchar), reason, feed_rows from prod_cls where reason is not null
union all select 'Order', cast(id as varchar), reason, feed_rows from ord_cls where reason is not null
union all select 'Orderline', cast(order_id as varchar) || ',' || cast(product_id as varchar), reason,
  feed_rows from ol_cls where reason is not null""")
