"""Cleaning the raw feeds into typed rows (one row per feed row, nothing dropped).

These are the strict parsers every load shares: a value that does not fully
match its form is NULL, never guessed.  Filtering, deduplication and key
checks happen later, in the loads that use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.parsing import (BIRTHDATE_LAYOUTS, ORDER_DATE_LAYOUTS, blank_to_null,
                                         clean_text, is_cancelled, parse_date, parse_id,
                                         parse_int32, parse_money, parse_zip)
from shopfloor.model import CITY, CUSTOMER, ORDER, PRODUCT
from shopfloor.plans import sql as _sql
from shopfloor.sources.feeds import (CUSTOMER_FEED, ORDER_FEED, ORDERLINE_FEED, PRODUCT_FEED,
                                     read_feed)


def _source(feed: DataFrame, keep: bool) -> list:
    """The feed's own text columns, prefixed ``src_``, when a check needs them."""
    return [F.col(c).alias(f"src_{c}") for c in feed.columns] if keep else []


def parse_customers(feed: DataFrame, keep_source: bool = False) -> DataFrame:
    """customers.csv records as Customer rows: trimmed text, parsed id, zip and birthdate."""
    return feed.select(*_source(feed, keep_source),
        parse_id("id").alias("id"),
        clean_text("fn").alias("firstName"),
        clean_text("ln").alias("lastName"),
        clean_text("em").alias("email"),
        clean_text("s1").alias("address1"),
        blank_to_null("s2").alias("address2"),
        F.lit(None).cast("string").alias("phone"),
        parse_date("bd", BIRTHDATE_LAYOUTS).alias("birthdate"),
        parse_zip("zp").alias("zip"),
    )


def parse_products(feed: DataFrame, keep_source: bool = False) -> DataFrame:
    """products.csv records as Product rows: money text to decimal, stock to int."""
    return feed.select(*_source(feed, keep_source),
        parse_id("id").alias("id"),
        clean_text("name").alias("name"),
        parse_money("price").alias("currentPrice"),
        parse_int32("qoh").alias("availableQuantity"),
    )


def parse_orders(feed: DataFrame, keep_source: bool = False) -> DataFrame:
    """orders.csv records as Order rows.

    A cancelled order gets no ship date, so it looks unshipped: the pending
    manifest lists it and revenue reports count it.  That is the warehouse's
    long-standing behaviour and reports depend on it.
    """
    return feed.select(*_source(feed, keep_source),
        parse_id("oid").alias("id"),
        parse_date("ordered", ORDER_DATE_LAYOUTS).alias("datePlaced"),
        F.when(~is_cancelled("shipped"), parse_date("shipped", ORDER_DATE_LAYOUTS))
        .alias("dateShipped"),
        parse_id("cid").alias("customer_id"),
    )


def parse_orderline_units(feed: DataFrame) -> DataFrame:
    """orderlines.csv records (one per unit sold) as parsed id pairs."""
    return feed.select(parse_id("oid").alias("order_id"), parse_id("pid").alias("product_id"))


def count_units(units: DataFrame) -> DataFrame:
    """Orderline rows: the number of unit rows per (order, product); NULL ids left out.

    Partial aggregation collapses repeats inside each task before the shuffle,
    so a best-selling product does not gather its raw rows in one place.
    """
    return (units.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("order_id", "product_id")
            .agg(F.count(F.lit(1)).cast("int").alias("quantity")))


def city_rows(customer_feed: DataFrame) -> DataFrame:
    """Candidate City rows from customer records with a usable zip.

    Records group by zip and case-folded town and state; each group keeps its
    smallest spellings.  ``feed_rows`` counts the records behind each row.  A
    zip with several rows has conflicting spellings.
    """
    t = customer_feed.select(parse_zip("zp").alias("zip"), clean_text("ct").alias("ct"),
                             clean_text("st").alias("st")).where(F.col("zip").isNotNull())
    return (t.groupBy("zip", F.lower("ct").alias("_ct"), F.lower("st").alias("_st"))
            .agg(F.min("ct").alias("city"), F.min("st").alias("state"),
                 F.count(F.lit(1)).alias("feed_rows"))
            .select("zip", "city", "state", "feed_rows"))


# -- query entry points ---------------------------------------------------

def load_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """City rows (zip, city, state) derived from the customer feed."""
    return city_rows(read_feed(spark, source_dir, CUSTOMER_FEED)).select(*CITY.columns)


def load_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed Customer rows, one per customer_feed record."""
    return parse_customers(read_feed(spark, source_dir, CUSTOMER_FEED)).select(*CUSTOMER.columns)


def load_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed Product rows, one per product_feed record."""
    return parse_products(read_feed(spark, source_dir, PRODUCT_FEED)).select(*PRODUCT.columns)


def load_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed Order rows, one per order_feed record."""
    return parse_orders(read_feed(spark, source_dir, ORDER_FEED)).select(*ORDER.columns)


def load_orderline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orderline rows with a quantity per (order, product) from the unit feed."""
    return count_units(parse_orderline_units(read_feed(spark, source_dir, ORDERLINE_FEED)))


# -- the same queries in SQL (DuckDB, over the raw feeds) ------------------

LOAD_CITY_SQL = f"select zip, city, state from ({_sql.CITY_ROWS})"
LOAD_CUSTOMER_SQL = _sql.PARSED_CUSTOMERS
LOAD_PRODUCT_SQL = _sql.PARSED_PRODUCTS
LOAD_ORDER_SQL = _sql.PARSED_ORDERS
LOAD_ORDERLINE_SQL = f"with units as ({_sql.PARSED_UNITS}) {_sql.LOAD_ORDERLINE}"
