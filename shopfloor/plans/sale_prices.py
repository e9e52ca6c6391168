"""Newly ordered lines valued at the price in force when each was ordered.

The reports know only today's prices.  Here every line that the change feed
inserts is matched with the latest valid price update before it, whenever that
update arrived, and shown beside its value at today's price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.operators.sequence import bucket_width, latest_per_key, value_as_of
from shopfloor.plans.changes import CHANGE_CTES, deciding_changes, valid_changes
from shopfloor.plans.load import published_load
from shopfloor.plans.prices import UPDATE_CTES, logged_changes, new_prices, valid_updates
from shopfloor.plans.sql import over_published
from shopfloor.plans.tables import Tables, tables_of
from shopfloor.sources.feeds import ORDERLINE_CHANGES, PRICE_UPDATES, read_feed


def sale_prices_of(t: Tables, changes: DataFrame, updates: DataFrame) -> DataFrame:
    """Each inserted line with its price then, and its amount at that price and at today's.

    A product without an earlier update had its published price.
    """
    times = changes.select("ts").unionByName(updates.select("ts"))
    width = bucket_width(times.select(F.unix_micros("ts").alias("at")), "at")
    lines = deciding_changes(valid_changes(changes, t)).where(F.col("op") == "insert").select(
        "order_id", "product_id", F.col("quantity").cast("int").alias("quantity"), "ts")
    valid = valid_updates(updates, t.product)
    priced = value_as_of(lines, valid, "product_id", "ts", "seq", "new_price", "price_then", width)
    listed = t.product.select("id", F.col("currentPrice").alias("listed"))
    prices = new_prices(t.product, valid).join(listed, "id").select(
        F.col("id").alias("product_id"), "listed", F.col("currentPrice").alias("today"))
    return (priced.join(prices, "product_id")
            .withColumn("sale_price", F.coalesce("price_then", "listed"))
            .select("order_id", "product_id", "quantity", "ts", "sale_price",
                    (F.col("sale_price") * F.col("quantity")).cast("decimal(17,2)").alias("sale_amount"),
                    (F.col("today") * F.col("quantity")).cast("decimal(17,2)").alias("current_amount")))


def line_sale_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newly ordered lines at the price when ordered, beside today's price."""
    return sale_prices_of(tables_of(published_load(spark, source_dir)),
                          read_feed(spark, source_dir, ORDERLINE_CHANGES),
                          read_feed(spark, source_dir, PRICE_UPDATES))


def price_periods(t: Tables, updates: DataFrame) -> DataFrame:
    """(product_id, period, price, valid_from, valid_to): each product's time cut where its price changes.

    The first period has the published price and no beginning, the last no end.
    Of several updates at one time the last counts.
    """
    settled = latest_per_key(valid_updates(updates, t.product), ["product_id", "ts"], "seq", ["new_price"])
    starts = logged_changes(settled, t.product).select(
        "product_id", F.col("newPrice").alias("price"), F.col("ts").alias("valid_from"))
    first = t.product.select(F.col("id").alias("product_id"), F.col("currentPrice").alias("price"),
                             F.lit(None).cast("timestamp").alias("valid_from"))
    order = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("valid_from"))
    return first.unionByName(starts).select(
        "product_id", F.row_number().over(order).alias("period"), "price", "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"))


def period_sales(periods: DataFrame, sales: DataFrame) -> DataFrame:
    """``periods`` with the orders, units and revenue of the ``sales`` in each, 0 without any."""
    starts = periods.where(F.col("valid_from").isNotNull()).select(
        "product_id", F.col("valid_from").alias("ts"), F.col("period").alias("seq"), "period")
    width = bucket_width(sales.select(F.unix_micros("ts").alias("at")), "at")
    sold = (value_as_of(sales.select("product_id", "quantity", "sale_amount", "ts"), starts,
                        "product_id", "ts", "seq", "period", "period", width)
            .groupBy("product_id", F.coalesce("period", F.lit(1)).alias("period"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"),
                 F.sum("sale_amount").alias("revenue")))
    return periods.join(sold, ["product_id", "period"], "left").select(
        *periods.columns, F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"))


def sales_by_price_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each product sold at each of its prices, by newly ordered lines."""
    t = tables_of(published_load(spark, source_dir))
    updates = read_feed(spark, source_dir, PRICE_UPDATES)
    return period_sales(price_periods(t, updates),
                        sale_prices_of(t, read_feed(spark, source_dir, ORDERLINE_CHANGES), updates))


# line_sale_prices in SQL (DuckDB, over the raw feeds).
LINE_SALE_PRICES_SQL = over_published(CHANGE_CTES + UPDATE_CTES + """,
then_priced as (
  select d.order_id, d.product_id, d.quantity, d.ts, (
    select v.new_price from v where v.product_id = d.product_id and v.ts <= d.ts
    order by v.ts desc, v.seq desc limit 1) as price
  from dec d where d.op = 'insert'),
today as (select product_id, arg_max(new_price, seq) as price from v group by product_id)
select l.order_id, l.product_id, l.quantity, l.ts, coalesce(l.price, p.currentPrice) as sale_price,
  coalesce(l.price, p.currentPrice) * l.quantity as sale_amount,
  coalesce(today.price, p.currentPrice) * l.quantity as current_amount
from then_priced l join prod_pub p on p.id = l.product_id
left join today on today.product_id = l.product_id""")
