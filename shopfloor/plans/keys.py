"""Requested deletes and key changes, with restricting and cascading references.

Requests name an entity (city, customer, product, order), an action (delete,
rekey) and keys as text (a zip for a city).  References: Customer.zip ->
City, Order.customer_id -> Customer, Orderline.order_id -> Order (deleting
an order removes its lines) and Orderline.product_id -> Product.  A delete is
refused while rows still refer to the key; a rekey renames the key and every
reference to it.

Judged alone (``delete_restrict``, ``delete_cascade``) each request is a join
against the published tables.  Applied in order (``update_key_cascade``,
``apply_key_requests``) a request's outcome depends on earlier ones, so the
queue is cut into independent pieces: keys linked by rekeys form connected
components, each replayed in request order by a small state machine.  A task
reads its components sorted, one after another.  Entities are replayed
parents-last: orders first (their deletes never wait on anything), then
products and customers, which only need to know when lines or orders referring
to them disappear, then cities.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.formatting import json_doc, key_text
from shopfloor.functions.parsing import clean_text, parse_id, parse_zip
from shopfloor.model import TABLES
from shopfloor.operators.components import connected_components
from shopfloor.plans.load import published_load, working_copy
from shopfloor.plans.prices import apply_updates
from shopfloor.plans.sql import id_of, over_published, zip_of
from shopfloor.plans.tables import Tables, read_table, tables_of
from shopfloor.sources.feeds import KEY_REQUESTS, PRICE_UPDATES, read_feed
from shopfloor.sources.store import Warehouse

ENTITY_KEY = {"city": ("City", "zip"), "customer": ("Customer", "id"),
              "product": ("Product", "id"), "order": ("Order", "id")}
# Who refers to each entity: (child table, column).
REFERRERS = {"city": ("Customer", "zip"), "customer": ("Order", "customer_id"),
             "product": ("Orderline", "product_id")}


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Requests with entity and action normalised and keys read as numbers (NULL if unreadable)."""
    entity = F.lower(clean_text("entity"))

    def read_key(c):
        return F.when(entity == "city", parse_zip(c).cast("bigint")).otherwise(parse_id(c))

    return requests.select("request_id", entity.alias("entity"),
                           F.lower(clean_text("action")).alias("action"),
                           read_key("old_key").alias("old"), read_key("new_key").alias("new"))


def entity_keys(t: Tables) -> DataFrame:
    """(entity, key) for every published row."""
    frames = {"city": t.city, "customer": t.customer, "product": t.product, "order": t.order}
    return reduce(lambda a, b: a.unionByName(b), [
        frames[e].select(F.lit(e).alias("entity"), F.col(col).cast("bigint").alias("key"))
        for e, (_, col) in ENTITY_KEY.items()])


def reference_counts(t: Tables, keys: DataFrame) -> DataFrame:
    """(entity, key, refs): rows referring to each of ``keys`` (entity, key)."""
    frames = {"Customer": t.customer, "Order": t.order, "Orderline": t.orderline}
    parts = []
    for entity, (child, col) in REFERRERS.items():
        wanted = keys.where(F.col("entity") == entity).select(F.col("key").alias(col)).distinct()
        refs = frames[child].select(F.col(col).cast("bigint").alias(col)) \
            .join(wanted, col, "left_semi").groupBy(col).agg(F.count(F.lit(1)).alias("refs"))
        parts.append(refs.select(F.lit(entity).alias("entity"), F.col(col).alias("key"), "refs"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def judge_deletes(t: Tables, requests: DataFrame) -> DataFrame:
    """Each delete judged alone: request_id, entity, key, outcome, references."""
    deletes = parsed_requests(requests).where(F.col("action") == "delete") \
        .select("request_id", "entity", F.col("old").alias("key"))
    present = entity_keys(t).join(deletes.select("entity", "key").distinct(),
                                  ["entity", "key"], "left_semi").withColumn("_present", F.lit(True))
    refs = reference_counts(t, deletes.select("entity", "key"))
    j = deletes.join(present, ["entity", "key"], "left").join(refs, ["entity", "key"], "left")
    outcome = (F.when(F.col("_present").isNull(), "missing")
               .when(F.coalesce("refs", F.lit(0)) > 0, "refused").otherwise("allowed"))
    return j.select("request_id", "entity", "key", outcome.alias("outcome"),
                    F.when(outcome == "refused", F.col("refs")).otherwise(F.lit(0))
                    .cast("bigint").alias("references"))


# -- replay in request order ----------------------------------------------

# The replay runs in Python workers, which need not have this package installed:
# ship this module's functions by value rather than by import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_REPLAY_SCHEMA = ("kind string, entity string, request_id bigint, outcome string, "
                  "identity bigint, final_key bigint, deleted_at bigint, hops int")
_REPLAY_INPUT = ["entity", "component", "request_id", "action", "old", "new", "key", "present", "perm", "last_ref",
                 "blocked"]


class _Component:
    """The keys of one component while its requests are applied in order.

    Key rows carry whether the key is present at the start, and for the row
    there (its identity) whether it has references that never go away
    (``perm``) and when its last disappearing reference goes (``last_ref``).
    A delete that is ``blocked`` is refused; an outcome other than missing names its row.
    """

    def __init__(self):
        self.at = {}  # current key -> identity of the row holding it
        self.refs = {}  # identity -> (perm, last_ref)
        self.hops, self.deleted = {}, {}

    def add_key(self, key, present, perm, last_ref) -> None:
        if present:
            self.at[key] = key
            self.refs[key] = (perm, last_ref)

    def apply(self, request_id, action, old, new, blocked) -> tuple[str, int | None]:
        """The request's outcome and the row that it named."""
        at = self.at
        ident = at.get(old)
        if ident is None:
            return "missing", None
        if action == "delete":
            perm, last_ref = self.refs[ident]
            if blocked or perm or (last_ref is not None and last_ref > request_id):
                return "refused", ident
            self.deleted[ident] = request_id
            del at[old]
            return "applied", ident
        if action == "rekey":
            if new is None or new in at:
                return "collision", ident
            at[new] = at.pop(old)
            self.hops[ident] = self.hops.get(ident, 0) + 1
            return "applied", ident
        return "ignored", ident

    def changed_rows(self, entity: str) -> list[tuple]:
        final = {ident: key for key, ident in self.at.items() if ident in self.hops}
        return [("row", entity, None, None, ident, final.get(ident), self.deleted.get(ident), self.hops.get(ident, 0))
                for ident in self.hops.keys() | self.deleted.keys()]


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay components one after another; each one's keys come first, then its requests in order."""
    schema = pa.schema([("kind", pa.string()), ("entity", pa.string()), ("request_id", pa.int64()),
                        ("outcome", pa.string()), ("identity", pa.int64()), ("final_key", pa.int64()),
                        ("deleted_at", pa.int64()), ("hops", pa.int32())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)

    current, state = None, _Component()
    for batch in batches:
        out = []
        for entity, component, request_id, action, old, new, key, present, perm, last_ref, blocked in zip(
                *[column.to_pylist() for column in batch.columns]):
            if (entity, component) != current:
                if current:
                    out += state.changed_rows(current[0])
                current, state = (entity, component), _Component()
            if request_id is None:
                state.add_key(key, present, perm, last_ref)
            else:
                outcome, ident = state.apply(request_id, action, old, new, blocked)
                out.append(("request", entity, request_id, outcome, ident, None, None, None))
        if out:
            yield batch_of(out)
    if current and (rows := state.changed_rows(current[0])):
        yield batch_of(rows)


def key_components(reqs: DataFrame) -> DataFrame:
    """(entity, key, component): the keys that requests name, linked where a rekey leads from one to another."""
    edges = reqs.select(F.col("entity").alias("g"), F.col("old").alias("src"),
                        F.coalesce("new", "old").alias("dst")).where(F.col("src").isNotNull())
    return connected_components(edges).select(F.col("g").alias("entity"), F.col("vertex").alias("key"), "component")


def replay_entity(reqs: DataFrame, keys_now: DataFrame, refs: DataFrame | None,
                  comp: DataFrame | None = None) -> DataFrame:
    """Replay one entity's requests in order, component by component.

    ``reqs``: request_id, entity, action, old, new, and perhaps ``blocked`` for
    deletes that something outside refuses.  ``keys_now``: (entity, key)
    of the rows present at the start.  ``refs``: (entity, key, perm, last_ref)
    for rows with references, or None.  ``comp``: the requests' ``key_components``,
    where they are known already.  Returns replay rows (see ``_REPLAY_SCHEMA``).
    """
    if "blocked" not in reqs.columns:
        reqs = reqs.withColumn("blocked", F.lit(False))
    if comp is None:
        comp = key_components(reqs)
    keyed = reqs.join(comp.withColumnRenamed("key", "old"), ["entity", "old"], "left")
    keyed = keyed.withColumn("component", F.coalesce("component", -F.col("request_id") - 1))
    mentioned = comp.join(keys_now.withColumn("present", F.lit(True)), ["entity", "key"], "left")
    if refs is not None:
        mentioned = mentioned.join(refs, ["entity", "key"], "left")
    else:
        mentioned = mentioned.withColumn("perm", F.lit(None).cast("boolean")) \
            .withColumn("last_ref", F.lit(None).cast("bigint"))
    rows = mentioned.select("entity", "component", "key", F.coalesce("present", F.lit(False)).alias("present"),
                            "perm", "last_ref").unionByName(
        keyed.select("entity", "component", "request_id", "action", "old", "new", "blocked"), allowMissingColumns=True)
    # Most components hold one request, so a task replays many of them in one go.
    return (rows.select(*_REPLAY_INPUT).repartition("entity", "component")
            .sortWithinPartitions("entity", "component", F.asc_nulls_first("request_id"))
            .mapInArrow(_replay, _REPLAY_SCHEMA))


def _ref_summary(child_refs: DataFrame) -> DataFrame:
    """(entity, key, perm, last_ref) from (entity, key, removed_at) per referring row."""
    return child_refs.groupBy("entity", "key").agg(
        F.max(F.col("removed_at").isNull()).alias("perm"),
        F.max("removed_at").alias("last_ref"))


def replay_requests(t: Tables, requests: DataFrame, actions: tuple[str, ...],
                    replay_products: Callable[[DataFrame], DataFrame] | None = None) -> dict[str, DataFrame]:
    """Replay the queue (only ``actions``) in order; replay rows per entity.

    Orders go first; products then learn when their lines vanish with deleted
    orders, customers when their orders do, and cities when their customers do.
    Where lines also change otherwise, ``replay_products`` gives the products'
    rows from those of the orders.
    """
    reqs = parsed_requests(requests).where(F.col("action").isin(*actions))
    keys_now = entity_keys(t)
    out: dict[str, DataFrame] = {}

    def run(entity: str, refs: DataFrame | None) -> DataFrame:
        r = reqs.where(F.col("entity") == entity)
        k = keys_now.where(F.col("entity") == entity)
        res = replay_entity(r, k, refs)
        return res.checkpoint()

    out["order"] = run("order", None)
    order_gone = out["order"].where((F.col("kind") == "row") & F.col("deleted_at").isNotNull()) \
        .select(F.col("identity").alias("order_id"), F.col("deleted_at").alias("removed_at"))
    line_refs = t.orderline.select("order_id", "product_id").join(order_gone, "order_id", "left") \
        .select(F.lit("product").alias("entity"), F.col("product_id").alias("key"), "removed_at")
    out["product"] = replay_products(out["order"]) if replay_products else run("product", _ref_summary(line_refs))
    order_refs = t.order.select(F.col("id").alias("order_id"), "customer_id") \
        .join(order_gone, "order_id", "left") \
        .select(F.lit("customer").alias("entity"), F.col("customer_id").alias("key"), "removed_at")
    out["customer"] = run("customer", _ref_summary(order_refs))
    customer_gone = out["customer"].where((F.col("kind") == "row") & F.col("deleted_at").isNotNull()) \
        .select(F.col("identity").alias("id"), F.col("deleted_at").alias("removed_at"))
    city_refs = t.customer.select("id", F.col("zip").cast("bigint").alias("zip")) \
        .join(customer_gone, "id", "left") \
        .select(F.lit("city").alias("entity"), F.col("zip").alias("key"), "removed_at")
    out["city"] = run("city", _ref_summary(city_refs))
    return out


def _moves(replayed: DataFrame) -> DataFrame:
    return replayed.where(F.col("kind") == "row").select("identity", "final_key", "deleted_at", "hops")


def apply_replay(t: Tables, replayed: dict[str, DataFrame],
                 history: DataFrame) -> dict[str, DataFrame]:
    """The tables after the replayed deletes and renames (children follow their parents).

    ``history`` is the price log: its rows go with a deleted product and follow
    a renamed one.
    """
    def renamed(df, col, entity, cast=None, drop_deleted=False):
        m = _moves(replayed[entity]).withColumnRenamed("identity", "_ident")
        j = df.join(m, F.col(col).cast("bigint") == F.col("_ident"), "left")
        if drop_deleted:
            j = j.where(F.col("deleted_at").isNull())
        new = F.coalesce("final_key", F.col(col).cast("bigint"))
        j = j.withColumn(col, new.cast(cast) if cast else new)
        return j.drop("_ident", "final_key", "deleted_at", "hops")

    city = renamed(t.city, "zip", "city", "decimal(5,0)", True)
    customer = renamed(renamed(t.customer, "id", "customer", drop_deleted=True), "zip", "city",
                       "decimal(5,0)")
    product = renamed(t.product, "id", "product", drop_deleted=True)
    order = renamed(renamed(t.order, "id", "order", drop_deleted=True), "customer_id", "customer")
    # Lines of deleted orders go with them; the rest follow renamed orders and products.
    lines = renamed(renamed(t.orderline, "order_id", "order", drop_deleted=True),
                    "product_id", "product")
    return {"City": city, "Customer": customer, "Product": product, "Order": order,
            "Orderline": lines,
            "PriceHistory": renamed(history, "product_id", "product", drop_deleted=True)}


def publish_tables(wh: Warehouse, frames: dict[str, DataFrame]) -> None:
    wh.commit({name: wh.stage(name, df.select(*TABLES[name].columns),
                              sort_within=list(TABLES[name].key))
               for name, df in frames.items()})


def apply_queue(wh: Warehouse, requests: DataFrame) -> dict[str, DataFrame]:
    """Apply all requests in order and publish every changed table together; the replay rows."""
    t = tables_of(wh)
    replayed = replay_requests(t, requests, ("delete", "rekey"))
    publish_tables(wh, apply_replay(t, replayed, read_table(wh, "PriceHistory")))
    return replayed


def table_documents(t: Tables) -> DataFrame:
    """(table_name, key_value, doc): every row of the five tables as a JSON object."""
    frames = {"City": t.city, "Customer": t.customer, "Product": t.product, "Order": t.order,
              "Orderline": t.orderline}
    return reduce(lambda a, b: a.unionByName(b), [
        df.select(F.lit(name).alias("table_name"),
                  F.concat_ws(",", *[F.col(c).cast("string") for c in TABLES[name].key]).alias("key_value"),
                  json_doc(F.struct(*TABLES[name].columns)).alias("doc"))
        for name, df in frames.items()])


def _requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, KEY_REQUESTS)


def _outcomes(replayed: dict[str, DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [
        r.where(F.col("kind") == "request").select("request_id", "entity", "outcome")
        for r in replayed.values()])


# -- query entry points ---------------------------------------------------

def delete_restrict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requested deletes of cities, customers and products, each judged alone."""
    t = tables_of(published_load(spark, source_dir))
    reqs = _requests(spark, source_dir).where(
        F.lower(clean_text("entity")).isin("city", "customer", "product"))
    j = judge_deletes(t, reqs)
    return j.select("request_id", "entity", key_text("key").alias("key_value"), "outcome",
                    "references")


def delete_cascade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply allowed deletes (orders always cascade to their lines); the lines removed."""
    wh = working_copy(spark, source_dir, "delete-cascade")
    t = tables_of(wh)
    judged = judge_deletes(t, _requests(spark, source_dir))
    applied = judged.where(((F.col("entity") == "order") & (F.col("outcome") != "missing"))
                           | (F.col("outcome") == "allowed"))

    def gone(entity):
        return applied.where(F.col("entity") == entity).groupBy(F.col("key").alias("_k")) \
            .agg(F.min("request_id").alias("request_id"))

    orders_gone = gone("order")
    removed = t.orderline.join(orders_gone, t.orderline["order_id"] == orders_gone["_k"]) \
        .select("order_id", "product_id", "quantity", "request_id")
    frames = {
        "City": t.city.join(gone("city"), F.col("zip").cast("bigint") == F.col("_k"), "left_anti"),
        "Customer": t.customer.join(gone("customer"), F.col("id") == F.col("_k"), "left_anti"),
        "Product": t.product.join(gone("product"), F.col("id") == F.col("_k"), "left_anti"),
        "Order": t.order.join(orders_gone, F.col("id") == F.col("_k"), "left_anti"),
        "Orderline": t.orderline.join(orders_gone, F.col("order_id") == F.col("_k"), "left_anti"),
    }
    history = read_table(wh, "PriceHistory").join(gone("product"), F.col("product_id") == F.col("_k"),
                                                  "left_anti")
    staged = {name: wh.stage(name, df.select(*TABLES[name].columns),
                             sort_within=list(TABLES[name].key)) for name, df in frames.items()}
    staged["PriceHistory"] = wh.stage("PriceHistory", history.select(*TABLES["PriceHistory"].columns))
    staged["removed/Orderline"] = wh.stage("removed/Orderline", removed)
    wh.commit(staged)
    return wh.read("removed/Orderline")


def update_key_cascade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply rekeys in order, carrying new keys into every reference; each request's outcome."""
    wh = working_copy(spark, source_dir, "rekey")
    t = tables_of(wh)
    reqs = _requests(spark, source_dir)
    replayed = replay_requests(t, reqs, ("rekey",))
    publish_tables(wh, apply_replay(t, replayed, read_table(wh, "PriceHistory")))
    parsed = parsed_requests(reqs).where(F.col("action") == "rekey")
    return parsed.join(_outcomes(replayed).drop("entity"), "request_id").select(
        "request_id", "entity", key_text("old").alias("old_key"), key_text("new").alias("new_key"),
        "outcome")


def resolve_rekey_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every renamed key's final value after all applied rekeys, and how many hops it took."""
    t = tables_of(published_load(spark, source_dir))
    replayed = replay_requests(t, _requests(spark, source_dir), ("rekey",))
    parts = [r.where((F.col("kind") == "row") & (F.col("final_key") != F.col("identity")))
             .select("entity", key_text("identity").alias("original_key"),
                     key_text("final_key").alias("final_key"), F.col("hops").cast("int"))
             for r in replayed.values()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def apply_key_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the whole queue of deletes and rekeys in order; each request's outcome."""
    reqs = _requests(spark, source_dir)
    replayed = apply_queue(working_copy(spark, source_dir, "key-requests"), reqs)
    parsed = parsed_requests(reqs)
    out = parsed.join(_outcomes(replayed).drop("entity"), "request_id", "left")
    return out.select("request_id", "action", F.coalesce("outcome", F.lit("missing")).alias("outcome"))


def apply_key_requests_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row of the five tables after the whole queue of deletes and rekeys."""
    wh = working_copy(spark, source_dir, "key-requests")
    apply_queue(wh, _requests(spark, source_dir))
    return table_documents(tables_of(wh))


def price_history_after_key_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The price log after all price updates and then all key requests."""
    wh = working_copy(spark, source_dir, "price-log-keys")
    apply_updates(wh, read_feed(spark, source_dir, PRICE_UPDATES))
    apply_queue(wh, _requests(spark, source_dir))
    return read_table(wh, "PriceHistory")


# -- the same results in SQL (DuckDB, over the raw feeds) -------------------

DELETE_RESTRICT_SQL = over_published(f"""
, req as (
  select request_id, lower(trim(entity, ' ')) as entity,
    case when lower(trim(entity, ' ')) = 'city' then cast({zip_of('old_key')} as bigint)
         else {id_of('old_key')} end as k
  from key_requests where lower(trim(action, ' ')) = 'delete'
    and lower(trim(entity, ' ')) in ('city', 'customer', 'product')),
judged as (
  select req.*,
    case entity when 'city' then exists (select 1 from city_pub where zip = k)
                when 'customer' then exists (select 1 from cust_pub where id = k)
                else exists (select 1 from prod_pub where id = k) end as present,
    case entity when 'city' then (select count(*) from cust_pub where zip = k)
                when 'customer' then (select count(*) from ord_pub where customer_id = k)
                else (select count(*) from ol_pub where product_id = k) end as refs
  from req)
select request_id, entity, cast(k as varchar) as key_value,
  case when k is null or not present then 'missing' when refs > 0 then 'refused' else 'allowed' end
    as outcome,
  (case when k is not null and present and refs > 0 then refs else 0 end)::bigint as "references"
from judged""")
