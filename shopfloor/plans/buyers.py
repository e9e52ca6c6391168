"""Who bought each product: the buyers view, its flat form and its stored copy.

The view lists, per product, its distinct buyers as ``id first last`` sorted
by customer id and joined by ``, `` (``''`` for unsold products).  It is
computed from distinct (product, customer) pairs: lines meet their orders,
pairs are combined inside each task before the shuffle, and only then are
names attached, so a heavy buyer or a best-seller never drags raw lines into
one task.  The stored copy ``mv_ProductBuyers`` is written sorted by product
and refreshed for touched products only (see ``changes``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.formatting import buyer_label, full_name
from shopfloor.model import MV_PRODUCT_BUYERS
from shopfloor.operators.nesting import ordered_string_agg
from shopfloor.plans.load import published_load, working_copy
from shopfloor.plans.sql import over_published
from shopfloor.plans.tables import Tables, tables_of
from shopfloor.sources.store import Warehouse

MV = MV_PRODUCT_BUYERS.name


def buyer_pairs(t: Tables) -> DataFrame:
    """Distinct (product_id, customer_id) pairs with the number of the customer's orders."""
    lines = t.orderline.select("order_id", "product_id")
    orders = t.order.select(F.col("id").alias("order_id"), "customer_id")
    return (lines.join(orders, "order_id")
            .groupBy("product_id", "customer_id")
            .agg(F.count(F.lit(1)).alias("orders")))


def named_pairs(t: Tables) -> DataFrame:
    """Buyer pairs with the customer's first and last name."""
    customers = t.customer.select(F.col("id").alias("customer_id"), "firstName", "lastName")
    return buyer_pairs(t).join(customers, "customer_id")


def buyers_strings(t: Tables) -> DataFrame:
    """(product_id, customers) for every product with at least one buyer."""
    return (named_pairs(t).groupBy("product_id")
            .agg(ordered_string_agg(buyer_label("customer_id", "firstName", "lastName"),
                                    F.col("customer_id")).alias("customers")))


def buyers_view(t: Tables) -> DataFrame:
    """One row per product: productID, productName, customers ('' when unsold)."""
    strings = buyers_strings(t)
    products = t.product.select(F.col("id").alias("product_id"), "name")
    return (products.join(strings, "product_id", "left")
            .select(F.col("product_id").alias("productID"), F.col("name").alias("productName"),
                    F.coalesce("customers", F.lit("")).alias("customers")))


def buyers_flat(t: Tables) -> DataFrame:
    """One row per distinct product and buyer, with the buyer's name and order count."""
    return named_pairs(t).select(
        "product_id", "customer_id",
        full_name("firstName", "lastName").alias("customer_name"),
        F.col("orders").cast("bigint").alias("orders"))


def store_mv(wh: Warehouse, view: DataFrame) -> str:
    """Stage a new mv_ProductBuyers version, range-sorted by productID."""
    return wh.stage(MV, view.select(*MV_PRODUCT_BUYERS.columns), order_by=["productID"])


def build_mv(wh: Warehouse) -> DataFrame:
    """Snapshot the buyers view into mv_ProductBuyers and return the stored table."""
    path = store_mv(wh, buyers_view(tables_of(wh)))
    wh.commit({MV: path})
    return wh.read(MV)


# -- query entry points ---------------------------------------------------

def product_buyers_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's distinct buyers as 'id first last', in customer id order."""
    return buyers_view(tables_of(published_load(spark, source_dir)))


def product_buyers_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct product and buyer pair: the un-nested buyers view."""
    return buyers_flat(tables_of(published_load(spark, source_dir)))


def mv_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a new mv_ProductBuyers snapshot; readers keep the old one until it is complete."""
    return build_mv(working_copy(spark, source_dir, "mv-build"))


# -- the same results in SQL (DuckDB, over the raw feeds) -------------------

def buyers_sql(lines: str) -> str:
    """The buyers view over the line table named ``lines``."""
    return f"""
select p.id as productID, p.name as productName, coalesce((
  select string_agg(concat_ws(' ', c.id, c.firstName, c.lastName), ', ' order by c.id)
  from cust_pub c where c.id in (
    select o.customer_id from {lines} l join ord_pub o on o.id = l.order_id where l.product_id = p.id)), '')
  as customers
from prod_pub p"""


PRODUCT_BUYERS_VIEW_SQL = over_published(buyers_sql("ol_pub"))

PRODUCT_BUYERS_FLAT_SQL = over_published("""
select ol.product_id, c.id as customer_id, c.firstName || ' ' || c.lastName as customer_name,
       count(*)::bigint as orders
from ol_pub ol join ord_pub o on ol.order_id = o.id join cust_pub c on o.customer_id = c.id
group by all""")
