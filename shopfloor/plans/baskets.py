"""Which products customers order together, and how much more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.plans.load import published_load
from shopfloor.plans.tables import tables_of


def pairs_in_orders(orderline: DataFrame) -> DataFrame:
    """One row per pair of products that an order holds together, with its lift.

    ``orderline`` has one row per order and product, so counting rows counts
    orders.  A lift above 1 means together more often than by chance.
    """
    lines = orderline.select("order_id", "product_id")
    orders = lines.select("order_id").distinct().count()
    pairs = (lines.withColumnRenamed("product_id", "product_a")
             .join(lines.withColumnRenamed("product_id", "product_b"), "order_id")
             .where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    each = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(each.select(F.col("product_id").alias(f"product_{side}"),
                                       F.col("n").alias(f"orders_{side}")), f"product_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                        (F.col("orders_together").cast("double") * orders / chance).alias("lift"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of products ordered together."""
    return pairs_in_orders(tables_of(published_load(spark, source_dir)).orderline)
