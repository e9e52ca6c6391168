"""The building blocks of the loads and reports, each run alone over whole tables.

Every job in this package is assembled from a handful of steps: trimming and
parsing text, filtering, joining lookups, grouping, ordered nesting, printing
labels and building JSON.  Running a step alone over the feeds or the
published tables shows exactly what it contributes and lets it be checked and
timed in isolation.  Each function names the job it is taken from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.formatting import buyer_label, full_name, json_doc, zip5
from shopfloor.functions.parsing import (BIRTHDATE_LAYOUTS, ORDER_DATE_LAYOUTS, blank_to_null,
                                         clean_text, is_blank, is_cancelled, is_zero_date,
                                         parse_date, parse_id, parse_int32, parse_money,
                                         parse_zip)
from shopfloor.operators.nesting import empty_if_null, ordered_array
from shopfloor.operators.sequence import bucket_width, sequence_ids
from shopfloor.plans.buyers import buyer_pairs, buyers_strings, buyers_view, named_pairs
from shopfloor.plans.changes import affected_products, valid_changes
from shopfloor.plans.load import published_load
from shopfloor.plans.prices import valid_updates
from shopfloor.plans.reports import customer_docs, priced_lines, revenue_summary_of
from shopfloor.plans.tables import Tables, read_table, tables_of
from shopfloor.sources.feeds import (CUSTOMER_FEED, ORDER_FEED, ORDERLINE_CHANGES, PRICE_UPDATES,
                                     PRODUCT_FEED, read_feed)


def _published(spark: SparkSession, source_dir: str) -> Tables:
    return tables_of(published_load(spark, source_dir))


def map_columns(df: DataFrame, mapping: dict[str, Column]) -> DataFrame:
    """Assign columns from captured fields while loading, keeping the column order."""
    return df.select(*[mapping.get(c, F.col(c)).alias(c) for c in df.columns])


# -- loading steps ----------------------------------------------------------

def csv_column_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product records whose price is captured as text and assigned without ``$`` and thousands commas."""
    return map_columns(read_feed(spark, source_dir, PRODUCT_FEED),
                       {"price": F.translate(clean_text("price"), "$,", "")})


def filter_non_blank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer records whose zip is neither NULL, empty nor spaces (the City source rows)."""
    return read_feed(spark, source_dir, CUSTOMER_FEED).where(~is_blank("zp"))


def case_sentinel_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ship-date text with blanks, zero dates and 'Cancelled' turned into NULL."""
    feed = read_feed(spark, source_dir, ORDER_FEED)
    t = clean_text("shipped")
    return feed.select("oid", "shipped", F.when(is_blank(t) | is_zero_date(t) | is_cancelled(t),
                                                F.lit(None)).otherwise(t).alias("shipped_value"))


def clean_text_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer text fields trimmed, with a blank second address line as NULL."""
    feed = read_feed(spark, source_dir, CUSTOMER_FEED)
    return feed.select(clean_text("fn").alias("firstName"), clean_text("ln").alias("lastName"),
                       clean_text("em").alias("email"), clean_text("s1").alias("address1"),
                       blank_to_null("s2").alias("address2"))


def parse_integer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order and customer ids of the order feed, and product stock, read as integers."""
    orders = read_feed(spark, source_dir, ORDER_FEED).select(
        F.lit("order").alias("feed"), F.col("oid").alias("text"), parse_id("oid").alias("value"))
    stock = read_feed(spark, source_dir, PRODUCT_FEED).select(
        F.lit("product").alias("feed"), F.col("qoh").alias("text"),
        parse_int32("qoh").cast("bigint").alias("value"))
    return orders.unionByName(stock)


def parse_money_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product price text as exact decimal(6,2) money (NULL when it is not money)."""
    return read_feed(spark, source_dir, PRODUCT_FEED).select(
        "id", "price", parse_money("price").alias("currentPrice"))


def zip_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer zips read as numbers and printed back as five digits."""
    zips = read_feed(spark, source_dir, CUSTOMER_FEED).select("zp", parse_zip("zp").alias("zip"))
    return zips.withColumn("zip5", zip5("zip"))


def parse_date_multi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Birthdates from mixed month/day/year and year-month-day text."""
    return read_feed(spark, source_dir, CUSTOMER_FEED).select(
        "bd", parse_date("bd", BIRTHDATE_LAYOUTS).alias("birthdate"))


def parse_datetime_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order dates from date and date-time text in two layouts, time of day dropped."""
    return read_feed(spark, source_dir, ORDER_FEED).select(
        "ordered", parse_date("ordered", ORDER_DATE_LAYOUTS).alias("datePlaced"))


# -- relational steps over the published tables -----------------------------

def view_define(spark: SparkSession, source_dir: str) -> DataFrame:
    """The buyers view registered under a name and read back through it."""
    buyers_view(_published(spark, source_dir)).createOrReplaceTempView("v_ProductBuyers")
    return spark.table("v_ProductBuyers")


def filter_is_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with no ship date (unshipped or cancelled)."""
    return _published(spark, source_dir).order.where(F.col("dateShipped").isNull())


def filter_by_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines of the products that the valid changes name (a semi-join on a key set)."""
    t = _published(spark, source_dir)
    touched = affected_products(valid_changes(read_feed(spark, source_dir, ORDERLINE_CHANGES), t))
    return t.orderline.join(touched, "product_id", "left_semi")


def join_inner_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with their product's name and price."""
    return priced_lines(_published(spark, source_dir))


def join_inner_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines through their order to the customer: line, order, customer."""
    t = _published(spark, source_dir)
    orders = t.order.select(F.col("id").alias("order_id"), "customer_id")
    customers = t.customer.select(F.col("id").alias("customer_id"), "firstName", "lastName")
    return t.orderline.join(orders, "order_id").join(customers, "customer_id")


def join_left_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products outer-joined to lines, orders and customers; unsold products keep NULLs."""
    t = _published(spark, source_dir)
    lines = t.orderline.select("product_id", "order_id")
    orders = t.order.select(F.col("id").alias("order_id"), "customer_id")
    customers = t.customer.select(F.col("id").alias("customer_id"), "firstName", "lastName")
    return (t.product.select(F.col("id").alias("product_id"), "name")
            .join(lines, "product_id", "left").join(orders, "order_id", "left")
            .join(customers, "customer_id", "left"))


def join_left_preaggregated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product with its sales summary, grouped per product before the join."""
    t = _published(spark, source_dir)
    summary = revenue_summary_of(t)
    return t.product.withColumnRenamed("id", "product_id").join(summary, "product_id", "left")


def scalar_subquery_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's number of distinct buyers, as a correlated scalar subquery."""
    t = _published(spark, source_dir)
    suffix = uuid.uuid4().hex[:12]
    products, pairs = f"products_{suffix}", f"buyer_pairs_{suffix}"
    t.product.createOrReplaceTempView(products)
    buyer_pairs(t).createOrReplaceTempView(pairs)
    out = spark.sql(f"""
        SELECT p.id AS product_id,
               (SELECT count(*) FROM {pairs} b WHERE b.product_id = p.id) AS buyers
        FROM {products} p""")
    out.columns  # the plan is analysed now, so the names can go
    spark.catalog.dropTempView(products)
    spark.catalog.dropTempView(pairs)
    return out


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (product, customer) pairs of the order lines."""
    return buyer_pairs(_published(spark, source_dir)).select("product_id", "customer_id")


def group_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published lines counted per product (rows grouped by an expression)."""
    return _published(spark, source_dir).orderline.groupBy("product_id") \
        .agg(F.count(F.lit(1)).alias("n"))


def string_agg_distinct_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, distinct buyer labels ordered by customer id and joined by ', '."""
    return buyers_strings(_published(spark, source_dir))


def array_agg_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, an array of its buyers ordered by customer id."""
    pairs = named_pairs(_published(spark, source_dir))
    return pairs.groupBy("product_id").agg(ordered_array(
        F.struct(F.col("customer_id").alias("CustomerID"),
                 full_name("firstName", "lastName").alias("CustomerName")),
        F.col("customer_id")).alias("customers"))


def array_agg_unordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order, its items collected (then sorted by product so output repeats)."""
    lines = priced_lines(_published(spark, source_dir))
    return lines.groupBy("order_id").agg(F.array_sort(F.collect_list(
        F.struct(F.col("product_id").alias("ProductID"), F.col("quantity").alias("Quantity"),
                 F.col("product_name").alias("ProductName")))).alias("items"))


def nest_two_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, orders by id, each with its items by product: two nesting levels."""
    return customer_docs(_published(spark, source_dir))


def sort_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The buyers view ordered by product id."""
    return buyers_view(_published(spark, source_dir)).orderBy("productID")


def sort_oldest_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unshipped orders, oldest first, ties by order id."""
    orders = _published(spark, source_dir).order.where(F.col("dateShipped").isNull())
    return orders.orderBy(F.asc_nulls_first("datePlaced"), "id")


def concat_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer labels 'First Last' and 'id First Last' (NULL when a part is NULL)."""
    c = _published(spark, source_dir).customer
    return c.select("id", full_name("firstName", "lastName").alias("name"),
                    buyer_label("id", "firstName", "lastName").alias("label"))


def null_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyer strings and sales figures with '' and 0 for products that never sold."""
    t = _published(spark, source_dir)
    p = (t.product.withColumnRenamed("id", "product_id")
         .join(buyers_strings(t), "product_id", "left").join(revenue_summary_of(t), "product_id",
                                                             "left"))
    return p.select("product_id", F.coalesce("customers", F.lit("")).alias("customers"),
                    F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
                    F.coalesce("total_units_sold", F.lit(0)).alias("total_units_sold"),
                    F.coalesce("total_revenue", F.lit(0).cast("decimal(28,2)"))
                    .alias("total_revenue"))


def money_arithmetic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact price times quantity per line, and per-order sums rounded to cents."""
    lines = priced_lines(_published(spark, source_dir))
    return lines.groupBy("order_id").agg(F.sum("line_amount").alias("exact_total"),
                                         F.round(F.sum("line_amount"), 2).alias("order_total"))


def json_object(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product as a flat JSON object with its keys in a fixed order."""
    p = _published(spark, source_dir).product
    return p.select(F.col("id").alias("ProductID"), json_doc(F.struct(
        F.col("id").alias("ProductID"), F.col("currentPrice").alias("currentPrice"),
        F.col("name").alias("productName"))).alias("doc"))


def json_empty_array(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's buyer array as JSON, '[]' for products without buyers."""
    t = _published(spark, source_dir)
    arrays = array_agg_ordered(spark, source_dir)
    p = t.product.join(arrays, t.product["id"] == arrays["product_id"], "left")
    return p.select(F.col("id").alias("ProductID"),
                    F.to_json(empty_if_null(F.col("customers"))).alias("customers"))


def assign_ids_and_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid price updates numbered after the largest logged id, with a default timestamp.

    Ids follow commit order and are assigned per seq range with range offsets,
    so numbering never runs in a single task.
    """
    wh = published_load(spark, source_dir)
    products = read_table(wh, "Product")
    start = read_table(wh, "PriceHistory").agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    valid = valid_updates(read_feed(spark, source_dir, PRICE_UPDATES), products)
    numbered = sequence_ids(valid, "seq", "id", start, bucket_width(valid))
    return numbered.select("id", "product_id", "new_price",
                           F.coalesce("ts", F.current_timestamp()).alias("ts"))
