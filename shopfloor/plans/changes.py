"""Order-line change feed: validation, compaction, merge and buyers refresh.

A change is ``(seq, ts, op, order_id, product_id, quantity, received_at)``.
Redelivered rows repeat a ``seq`` and count once.  A change is *valid* when its
op (trimmed, any case) is insert or delete, both ids are present, and an
insert has a quantity of at least 1 and names a published order and product.
Per line key the valid change with the largest ``seq`` decides: an insert
upserts the line, a delete removes it.  Arrival order never matters, so a
batch, a stream split any way, or a replay all reach the same table.

The buyers table (``mv_ProductBuyers``) is refreshed only for the products
the changes name: their lines are re-read and their buyer strings recomputed;
every other stored row is kept as it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.model import MV_PRODUCT_BUYERS, ORDERLINE
from shopfloor.operators.joins import flag_matches
from shopfloor.operators.sequence import bucket_width, drop_copies, later_minimum, latest_per_key
from shopfloor.plans.buyers import MV, buyers_sql, buyers_strings, buyers_view, store_mv
from shopfloor.plans.load import published_load, working_copy
from shopfloor.plans.reports import REPORT_KEYS, report_docs
from shopfloor.plans.sql import over_published
from shopfloor.plans.tables import Tables, tables_of
from shopfloor.sources.feeds import ORDERLINE_CHANGES, read_feed
from shopfloor.sources.store import Warehouse

LINE_KEY = ["order_id", "product_id"]


def classify_changes(changes: DataFrame, t: Tables) -> DataFrame:
    """Distinct changes with ``op`` normalised and ``reason`` (NULL when valid).

    Reasons, first that applies: bad_op, null_key, bad_quantity (an insert
    without a quantity of at least 1), unknown_order, unknown_product (an
    insert naming an order or product that is not published).
    """
    c = drop_copies(changes).withColumn("op", F.lower(F.trim("op")))
    c = flag_matches(c, "order_id", t.order, "id", "_order_ok", salt=["seq"])
    c = flag_matches(c, "product_id", t.product, "id", "_product_ok", salt=["seq"])
    insert = F.col("op") == "insert"
    reason = (F.when(~F.col("op").isin("insert", "delete") | F.col("op").isNull(), "bad_op")
              .when(F.col("order_id").isNull() | F.col("product_id").isNull(), "null_key")
              .when(insert & (F.col("quantity").isNull() | (F.col("quantity") < 1)),
                    "bad_quantity")
              .when(insert & ~F.col("_order_ok"), "unknown_order")
              .when(insert & ~F.col("_product_ok"), "unknown_product"))
    return c.withColumn("reason", reason).drop("_order_ok", "_product_ok")


def valid_changes(changes: DataFrame, t: Tables) -> DataFrame:
    return classify_changes(changes, t).where(F.col("reason").isNull()).drop("reason")


def deciding_changes(valid: DataFrame) -> DataFrame:
    """Per line key, the valid change with the largest seq: op, quantity (NULL for deletes), seq, ts."""
    last = latest_per_key(valid, LINE_KEY, "seq", ["op", "quantity", "ts"])
    return last.select(*LINE_KEY, "op",
                       F.when(F.col("op") == "insert", F.col("quantity")).alias("quantity"),
                       "seq", "ts")


def merge_lines(orderline: DataFrame, decided: DataFrame) -> DataFrame:
    """Orderline after the deciding changes: untouched lines plus the upserted ones."""
    kept = orderline.join(decided.select(*LINE_KEY), LINE_KEY, "left_anti")
    upserts = decided.where(F.col("op") == "insert").select(
        *LINE_KEY, F.col("quantity").cast("int").alias("quantity"))
    return kept.unionByName(upserts)


def validation_report(changes: DataFrame, t: Tables) -> DataFrame:
    """(seq, reason) for every change that cannot be applied or arrived late.

    Late: received after some change with a larger seq on the same line key.
    """
    c = classify_changes(changes, t)
    keyed = c.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    width = bucket_width(keyed)
    keyed = later_minimum(keyed, LINE_KEY, "seq", "received_at", "_later_arrival", width)
    late = keyed.select("seq", (F.col("received_at") > F.col("_later_arrival")).alias("_late"))
    out = c.join(late, "seq", "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("_late"), F.lit("late")))
    return out.select("seq", reason.alias("reason")).where(F.col("reason").isNotNull())


def affected_products(valid: DataFrame) -> DataFrame:
    return valid.select("product_id").distinct()


def refresh_buyers(mv: DataFrame, t: Tables, products: DataFrame) -> DataFrame:
    """mv with ``customers`` recomputed from ``t`` for ``products`` only."""
    lines = t.orderline.join(products, "product_id", "left_semi")
    fresh = buyers_strings(t.with_orderline(lines))
    fresh = products.join(fresh, "product_id", "left").select(
        "product_id", F.coalesce("customers", F.lit("")).alias("_fresh"))
    return (mv.join(fresh, mv["productID"] == fresh["product_id"], "left")
            .select("productID", "productName",
                    F.coalesce("_fresh", "customers").alias("customers")))


def _mv_of(wh: Warehouse) -> DataFrame:
    """The stored buyers table, building the first snapshot if there is none yet."""
    if not wh.has(MV):
        wh.commit({MV: store_mv(wh, buyers_view(tables_of(wh)))})
    return wh.read(MV).select(*MV_PRODUCT_BUYERS.columns)


def apply_changes(wh: Warehouse, changes: DataFrame, refresh_mv: bool) -> None:
    """Merge ``changes`` into Orderline (and refresh the buyers table) in one commit."""
    t = tables_of(wh)
    mv = _mv_of(wh) if refresh_mv else None
    valid = valid_changes(changes, t)
    if refresh_mv:
        valid = valid.checkpoint()  # read by the merge and by the refresh
    staged = {"Orderline": wh.stage("Orderline", merge_lines(t.orderline, deciding_changes(valid)),
                                    sort_within=LINE_KEY)}
    if refresh_mv:
        new_lines = wh.spark.read.parquet(staged["Orderline"])
        staged[MV] = store_mv(wh, refresh_buyers(mv, t.with_orderline(new_lines),
                                                 affected_products(valid)))
    wh.commit(staged)


def _changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, ORDERLINE_CHANGES)


# -- query entry points ---------------------------------------------------

def apply_orderline_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orderline after merging the change feed (written as a new version)."""
    wh = working_copy(spark, source_dir, "orderline-changes")
    apply_changes(wh, _changes(spark, source_dir), refresh_mv=False)
    return wh.read("Orderline").select(*ORDERLINE.columns)


def compact_orderline_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one deciding change per line key."""
    t = tables_of(published_load(spark, source_dir))
    return deciding_changes(valid_changes(_changes(spark, source_dir), t))


def change_feed_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes that cannot be applied or that arrived late, with the first reason."""
    t = tables_of(published_load(spark, source_dir))
    return validation_report(_changes(spark, source_dir), t)


def _refresh_only(spark: SparkSession, source_dir: str, op: str) -> DataFrame:
    wh = working_copy(spark, source_dir, f"mv-{op}")
    t = tables_of(wh)
    mv = _mv_of(wh)
    valid = valid_changes(_changes(spark, source_dir), t).where(F.col("op") == op)
    if op == "insert":
        decided = deciding_changes(valid)
    else:
        decided = valid.select(*LINE_KEY).distinct().withColumn("op", F.lit("delete")) \
            .withColumn("quantity", F.lit(None).cast("int"))
    new_lines_path = wh.stage("Orderline", merge_lines(t.orderline, decided), sort_within=LINE_KEY)
    new_t = t.with_orderline(wh.spark.read.parquet(new_lines_path))
    mv_path = store_mv(wh, refresh_buyers(mv, new_t, affected_products(valid)))
    wh.commit({"Orderline": new_lines_path, MV: mv_path})
    return wh.read(MV)


def mv_refresh_on_insert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers table after the valid inserts, recomputing only the products they touch."""
    return _refresh_only(spark, source_dir, "insert")


def mv_refresh_on_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers table after the valid deletes, recomputing only the products they touch."""
    return _refresh_only(spark, source_dir, "delete")


def mv_apply_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers table brought up to date with all valid changes, with the new Orderline."""
    wh = working_copy(spark, source_dir, "mv-apply")
    apply_changes(wh, _changes(spark, source_dir), refresh_mv=True)
    return wh.read(MV)


def mv_drift_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose stored buyers differ from the buyers after the pending changes."""
    wh = working_copy(spark, source_dir, "mv-drift")
    t = tables_of(wh)
    stored = _mv_of(wh)
    valid = valid_changes(_changes(spark, source_dir), t)
    touched = affected_products(valid)
    new_t = t.with_orderline(merge_lines(t.orderline, deciding_changes(valid)))
    fresh = refresh_buyers(stored.join(touched, stored["productID"] == touched["product_id"],
                                       "left_semi"), new_t, touched)
    s = stored.select("productID", F.col("customers").alias("stored_customers"))
    f = fresh.select("productID", F.col("customers").alias("fresh_customers"))
    return s.join(f, "productID").where(~F.col("stored_customers").eqNullSafe(
        F.col("fresh_customers")))


def report_delta(t: Tables, valid: DataFrame) -> DataFrame:
    """(report, doc_key, doc) for report documents that the valid changes alter."""
    new_t = t.with_orderline(merge_lines(t.orderline, deciding_changes(valid)))
    products = affected_products(valid).withColumnRenamed("product_id", "id")
    orders = valid.select(F.col("order_id").alias("id")).distinct()
    customers = t.order.join(orders, "id", "left_semi").select(
        F.col("customer_id").alias("id")).distinct()

    def restrict(x: Tables, report: str) -> Tables:
        if report in ("prod", "custom2"):
            return Tables(x.city, x.customer, x.product.join(products, "id", "left_semi"),
                          x.order, x.orderline.join(products.withColumnRenamed("id", "product_id"),
                                                    "product_id", "left_semi"))
        if report == "cust":
            own_orders = x.order.join(customers.withColumnRenamed("id", "customer_id"),
                                      "customer_id", "left_semi")
            return Tables(x.city, x.customer.join(customers, "id", "left_semi"), x.product,
                          own_orders, x.orderline.join(own_orders.select(
                              F.col("id").alias("order_id")), "order_id", "left_semi"))
        touched = x.order.join(orders, "id", "left_semi")
        return Tables(x.city, x.customer, x.product, touched,
                      x.orderline.join(orders.withColumnRenamed("id", "order_id"), "order_id",
                                       "left_semi"))

    parts = []
    for report, key in REPORT_KEYS.items():
        before = report_docs(restrict(t, report), report).select(
            F.col(key).alias("doc_key"), F.col("doc").alias("_old"))
        after = report_docs(restrict(new_t, report), report).select(
            F.col(key).alias("doc_key"), "doc")
        parts.append(after.join(before, "doc_key", "full_outer")
                     .where(~F.col("doc").eqNullSafe(F.col("_old")))
                     .select(F.lit(report).alias("report"), "doc_key", "doc"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def report_delta_after_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report documents that the change batch alters, with their new content."""
    t = tables_of(published_load(spark, source_dir))
    return report_delta(t, valid_changes(_changes(spark, source_dir), t))


# -- the same results in SQL (DuckDB, over the raw feeds) -------------------

CHANGE_CTES = """
, ch as (select distinct on (seq) * from orderline_changes order by seq),
chc as (
  select seq, ts, lower(trim(op, ' ')) as op, order_id, product_id, quantity, received_at,
    case when op is null or lower(trim(op, ' ')) not in ('insert', 'delete') then 'bad_op'
      when order_id is null or product_id is null then 'null_key'
      when lower(trim(op, ' ')) = 'insert' and (quantity is null or quantity < 1) then 'bad_quantity'
      when lower(trim(op, ' ')) = 'insert'
        and not exists (select 1 from ord_pub o where o.id = ch.order_id) then 'unknown_order'
      when lower(trim(op, ' ')) = 'insert'
        and not exists (select 1 from prod_pub p where p.id = ch.product_id) then 'unknown_product'
    end as reason
  from ch),
dec as (
  select * from (select *, row_number() over (partition by order_id, product_id order by seq desc)
                 as rn from chc where reason is null) where rn = 1)"""

COMPACT_ORDERLINE_CHANGES_SQL = over_published(CHANGE_CTES + """
select order_id, product_id, op, case when op = 'insert' then quantity end as quantity, seq, ts
from dec""")

APPLY_ORDERLINE_CHANGES_SQL = over_published(CHANGE_CTES + """
select order_id, product_id, quantity from ol_pub l
where not exists (select 1 from dec where dec.order_id = l.order_id and dec.product_id = l.product_id)
union all select order_id, product_id, quantity from dec where op = 'insert'""")

CHANGE_FEED_VALIDATION_SQL = over_published(CHANGE_CTES + """
select seq, reason from (
  select seq, coalesce(reason, case when order_id is not null and product_id is not null
    and received_at > (select min(b.received_at) from chc b where b.order_id = chc.order_id
                       and b.product_id = chc.product_id and b.seq > chc.seq)
    then 'late' end) as reason
  from chc) where reason is not null""")


_AFTER_INSERTS = """,
ins as (select * from (select *, row_number() over (partition by order_id, product_id
                                                   order by seq desc) as rn2
                       from chc where reason is null and op = 'insert') where rn2 = 1),
ol_ins as (
  select order_id, product_id, quantity from ol_pub l
  where not exists (select 1 from ins where ins.order_id = l.order_id and ins.product_id = l.product_id)
  union all select order_id, product_id, quantity from ins)"""

_AFTER_DELETES = """,
ol_del as (
  select * from ol_pub l where not exists (
    select 1 from chc where reason is null and op = 'delete' and chc.order_id = l.order_id
      and chc.product_id = l.product_id))"""

_AFTER_ALL = """,
ol_new as (
  select order_id, product_id, quantity from ol_pub l
  where not exists (select 1 from dec where dec.order_id = l.order_id and dec.product_id = l.product_id)
  union all select order_id, product_id, quantity from dec where op = 'insert')"""

MV_REFRESH_ON_INSERT_SQL = over_published(CHANGE_CTES + _AFTER_INSERTS + buyers_sql("ol_ins"))
MV_REFRESH_ON_DELETE_SQL = over_published(CHANGE_CTES + _AFTER_DELETES + buyers_sql("ol_del"))
MV_APPLY_CHANGES_SQL = over_published(CHANGE_CTES + _AFTER_ALL + buyers_sql("ol_new"))
MV_DRIFT_CHECK_SQL = over_published(CHANGE_CTES + _AFTER_ALL + f""",
stored as ({buyers_sql("ol_pub")}),
fresh as ({buyers_sql("ol_new")})
select s.productID, s.customers as stored_customers, f.customers as fresh_customers
from stored s join fresh f on s.productID = f.productID where s.customers <> f.customers""")
