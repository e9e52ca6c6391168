"""Bringing the tables up to date from three logs: line changes, price updates and key requests.

Events apply in the order they happened; at equal times key requests go first,
then price updates, then line changes.  Commit numbers and request ids rise with
time.  Each event is judged against the tables as they then stand, but nothing is
replayed row by row except the key requests:

* Rows are known by the key they had at first.  A log of who held each key turns
  the keys in an event into the rows that it meant, with one join.
* Orders and customers depend on key requests alone.
* A product can be deleted only while it has no lines, and a line can be added only
  while its product exists.  So deletes are first taken as applied, the lines at
  the time of each are counted, and the requests are replayed with those deletes
  refused that had some.  Every pass settles at least the next delete of each
  chain of keys, and the passes end when none changes.
* A line's last event decides what it is, and a product's price updates form a
  sequence of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions.formatting import json_doc
from shopfloor.operators.sequence import drop_copies
from shopfloor.plans.changes import LINE_KEY
from shopfloor.plans.keys import (apply_replay, entity_keys, key_components, parsed_requests, publish_tables,
                                  replay_entity, replay_requests, table_documents)
from shopfloor.plans.load import working_copy
from shopfloor.plans.prices import new_prices, price_changes
from shopfloor.plans.tables import Tables, read_table, tables_of
from shopfloor.sources.feeds import KEY_REQUESTS, ORDERLINE_CHANGES, PRICE_UPDATES, read_feed
from shopfloor.sources.store import Warehouse


def key_log(replayed: DataFrame, requests: DataFrame) -> DataFrame:
    """(key, log): when applied requests gave a key to another row (``holder``) or freed it (NULL), in order."""
    applied = replayed.where((F.col("kind") == "request") & (F.col("outcome") == "applied")).select(
        "request_id", "identity").join(requests, "request_id")
    freed = applied.select(F.col("old").alias("key"), "request_id", "at", F.lit(None).cast("long").alias("holder"))
    taken = applied.where(F.col("action") == "rekey").select(
        F.col("new").alias("key"), "request_id", "at", F.col("identity").alias("holder"))
    return freed.unionByName(taken).groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("request_id", "at", "holder"))).alias("log"))


def with_holders(events: DataFrame, column: str, rows: DataFrame, log: DataFrame) -> DataFrame:
    """``events`` with the keys in ``column`` replaced by the rows that held them at ``ts``; none: left out."""
    joined = (events.join(rows.select(F.col("id").alias(column), F.lit(True).alias("_known")), column, "left")
              .join(log.withColumnRenamed("key", column), column, "left"))
    before = F.filter("log", lambda entry: entry["at"] <= F.col("ts"))
    holder = (F.when(F.coalesce(F.size(before), F.lit(0)) > 0, F.get(before, F.size(before) - 1)["holder"])
              .when(F.col("_known"), F.col(column)))
    return joined.withColumn(column, holder).where(F.col(column).isNotNull()).drop("_known", "log")


def deletes_with_lines(deletes: DataFrame, events: DataFrame, orders_gone: DataFrame) -> DataFrame:
    """request_id of the ``deletes`` (request_id, at, product_id) whose product had a line just before."""
    asked = events.join(deletes.select("product_id").distinct(), "product_id", "left_semi")
    order = Window.partitionBy(*LINE_KEY).orderBy(F.asc_nulls_first("ts"), "seq")
    lines = (asked.withColumn("until", F.lead("ts").over(order)).where(F.col("quantity").isNotNull())
             .join(orders_gone, "order_id", "left"))
    there = ((F.col("ts").isNull() | (F.col("ts") < F.col("at")))
             & (F.col("until").isNull() | (F.col("until") >= F.col("at")))
             & (F.col("gone").isNull() | (F.col("gone") > F.col("request_id"))))
    return lines.join(deletes, "product_id").where(there).select("request_id").distinct()


def replay_logs(wh: Warehouse, changes: DataFrame, updates: DataFrame, requests: DataFrame) -> None:
    """Apply the three logs to the tables of ``wh`` and publish all six together.

    Events that name no row, or that a key or reference forbids, change nothing.
    """
    t = tables_of(wh)
    times = parsed_requests(requests).join(
        requests.select("request_id", F.col("requested_at").alias("at")), "request_id")

    op = F.lower(F.trim("op"))
    changes = drop_copies(changes).where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
        & ((op == "delete") | ((op == "insert") & (F.col("quantity") >= 1)))).select(
        *LINE_KEY, "ts", "seq", F.when(op == "insert", F.col("quantity")).alias("quantity"))
    loaded = t.orderline.select(*LINE_KEY, F.lit(None).cast("timestamp").alias("ts"),
                                F.lit(None).cast("long").alias("seq"), "quantity")
    found: dict[str, DataFrame] = {}

    def replay_products(orders: DataFrame) -> DataFrame:
        gone = orders.where((F.col("kind") == "row") & F.col("deleted_at").isNotNull()).select(
            F.col("identity").alias("order_id"), F.col("deleted_at").alias("gone"))
        of_orders = with_holders(changes, "order_id", t.order, key_log(orders, times)).checkpoint()
        queue = parsed_requests(requests).where(
            (F.col("entity") == "product") & F.col("action").isin("delete", "rekey"))
        keys = entity_keys(t).where(F.col("entity") == "product")
        comp = key_components(queue)
        blocked = queue.where(F.col("action") == "delete").select("request_id").checkpoint()
        while True:
            flagged = queue.join(blocked.withColumn("blocked", F.lit(True)), "request_id", "left")
            products = replay_entity(flagged, keys, None, comp).checkpoint()
            found["log"] = key_log(products, times).checkpoint()
            found["events"] = loaded.unionByName(with_holders(of_orders, "product_id", t.product, found["log"]))
            deletes = (products.where((F.col("kind") == "request") & F.col("identity").isNotNull())
                       .select("request_id", F.col("identity").alias("product_id"))
                       .join(times.where(F.col("action") == "delete").select("request_id", "at"), "request_id"))
            now = deletes_with_lines(deletes, found["events"], gone).checkpoint()
            refused = blocked.join(deletes, "request_id", "left_semi")  # the others found no product
            if now.exceptAll(refused).isEmpty() and refused.exceptAll(now).isEmpty():
                return products
            blocked = now

    replayed = replay_requests(t, requests, ("delete", "rekey"), replay_products)
    lines = (found["events"].groupBy(*LINE_KEY).agg(F.max_by("quantity", F.struct("ts", "seq")).alias("quantity"))
             .where(F.col("quantity").isNotNull()))
    valid = with_holders(drop_copies(updates).where(F.col("new_price").isNotNull() & F.col("product_id").isNotNull()),
                         "product_id", t.product, found["log"]).checkpoint()
    history = read_table(wh, "PriceHistory")
    last_id = history.agg(F.coalesce(F.max("id"), F.lit(0)).alias("last")).first()["last"]
    history = history.unionByName(price_changes(valid, t.product, last_id))
    now = t.with_orderline(lines).with_product(new_prices(t.product, valid))
    publish_tables(wh, apply_replay(now, replayed, history))


def warehouse_documents(t: Tables, history: DataFrame) -> DataFrame:
    """(table_name, key_value, doc): every row of the six tables as a JSON object."""
    time = F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("ts")
    return table_documents(t).unionByName(history.select(
        F.lit("PriceHistory").alias("table_name"), F.col("id").cast("string").alias("key_value"),
        json_doc(F.struct("id", "oldPrice", "newPrice", time, "product_id")).alias("doc")))


def replay_change_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row of the six tables after line changes, price updates and key requests in order of time."""
    wh = working_copy(spark, source_dir, "replay")
    replay_logs(wh, *[read_feed(spark, source_dir, name) for name in (ORDERLINE_CHANGES, PRICE_UPDATES, KEY_REQUESTS)])
    return warehouse_documents(tables_of(wh), read_table(wh, "PriceHistory"))
