"""Handing out the stock on hand to unshipped orders, oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.plans.load import published_load
from shopfloor.plans.reports import pending_orders
from shopfloor.plans.sql import over_published
from shopfloor.plans.tables import Tables, tables_of


def allocation_of(t: Tables) -> DataFrame:
    """Every line of an unshipped order with the units it gets and whether its order is complete.

    What is left of a product's stock on each day follows from its totals per
    day; only within a day are its lines taken one by one, so a best-seller's
    lines never meet in one task.
    """
    orders = pending_orders(t).select(F.col("id").alias("order_id"), F.col("datePlaced").alias("order_date"))
    lines = t.orderline.join(orders, "order_id").select("order_id", "product_id", "order_date", "quantity")
    earlier = Window.partitionBy("product_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    days = (lines.groupBy("product_id", "order_date").agg(F.sum("quantity").alias("asked"))
            .withColumn("asked_before", F.coalesce(F.sum("asked").over(earlier), F.lit(0))))
    stock = t.product.select(F.col("id").alias("product_id"),
                             F.greatest("availableQuantity", F.lit(0)).alias("stock"))
    days = days.join(stock, "product_id").select(
        "product_id", "order_date", (F.col("stock") - F.col("asked_before")).alias("left"))
    same_day = (Window.partitionBy("product_id", "order_date").orderBy("order_id")
                .rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("left") - F.coalesce(F.sum("quantity").over(same_day), F.lit(0))
    handed = lines.join(days, ["product_id", "order_date"]).withColumn(
        "allocated", F.greatest(F.lit(0), F.least("quantity", left)).cast("int"))
    complete = F.bool_and(F.col("allocated") == F.col("quantity")).over(Window.partitionBy("order_id"))
    return handed.select("order_id", "product_id", "order_date", "quantity", "allocated",
                         complete.alias("order_complete"))


def allocate_pending_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """What to pick for unshipped orders, and which of them can ship complete."""
    return allocation_of(tables_of(published_load(spark, source_dir)))


# The same result in SQL (DuckDB, over the raw feeds).
ALLOCATE_PENDING_STOCK_SQL = over_published("""
, handed as (
  select ol.order_id, ol.product_id, o.datePlaced as order_date, ol.quantity,
    greatest(0, least(ol.quantity, greatest(p.availableQuantity, 0) - coalesce(sum(ol.quantity) over (
      partition by ol.product_id order by o.datePlaced, o.id
      rows between unbounded preceding and 1 preceding), 0))) as allocated
  from ol_pub ol join ord_pub o on o.id = ol.order_id join prod_pub p on p.id = ol.product_id
  where o.dateShipped is null)
select *, bool_and(allocated = quantity) over (partition by order_id) as order_complete from handed""")
