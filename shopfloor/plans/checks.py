"""Checks of the parsed feeds before anything is published, and the strict load.

* ``check_primary_key``: key values held by more than one parsed row;
* ``check_foreign_key``: references with no parent row;
* ``check_column_domains``: missing required values, over-long text and text
  that does not parse;
* ``zip_spelling_conflicts``: zips whose records name several towns;
* ``etl_end_to_end``: the strict load, which publishes the six tables only when
  no key, required value or reference is broken, and otherwise reports counts
  per table and rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.lenient import leading_id, leading_int32, leading_money, truncated_text
from shopfloor.functions.parsing import is_blank, is_cancelled, is_zero_date
from shopfloor.model import (CITY, CUSTOMER, LOAD_REQUIRED, ORDER, PRICE_HISTORY, PRODUCT,
                             REFERENCES, TABLES)
from shopfloor.operators.integrity import count_rules, duplicate_keys, orphan_keys
from shopfloor.operators.joins import flag_matches
from shopfloor.plans import sql as _sql
from shopfloor.plans.load import fresh_warehouse
from shopfloor.session import run_together
from shopfloor.sources.store import Warehouse
from shopfloor.plans.normalize import (city_rows, count_units, parse_customers,
                                       parse_orderline_units, parse_orders, parse_products)
from shopfloor.sources import fs
from shopfloor.sources.feeds import (CUSTOMER_FEED, ORDER_FEED, ORDERLINE_FEED, PRODUCT_FEED,
                                     read_feed)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def parsed_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The feeds as the strict parsers read them, without repair or deduplication."""
    customer_feed = read_feed(spark, source_dir, CUSTOMER_FEED)
    return {
        "City": city_rows(customer_feed).select(*CITY.columns),
        "Customer": parse_customers(customer_feed),
        "Product": parse_products(read_feed(spark, source_dir, PRODUCT_FEED)),
        "Order": parse_orders(read_feed(spark, source_dir, ORDER_FEED)),
        "Orderline": count_units(parse_orderline_units(read_feed(spark, source_dir,
                                                                 ORDERLINE_FEED))),
    }


# The references a load must satisfy (PriceHistory starts empty, so it has none to check).
FOREIGN_KEYS = tuple((r.child, r.column, r.parent, r.parent_key) for r in REFERENCES
                     if r.child != "PriceHistory")


def primary_key_violations(t: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_keys(t[name], key, name) for name, key in
                   (("City", "zip"), ("Customer", "id"), ("Product", "id"), ("Order", "id"))])


def foreign_key_violations(t: dict[str, DataFrame]) -> DataFrame:
    return _union([orphan_keys(t[child], col, t[parent], pkey, f"{child}.{col}->{parent}.{pkey}")
                   for child, col, parent, pkey in FOREIGN_KEYS])


def _domain_rules(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    def unparsed(src: str, parsed: str):
        return (~is_blank(src) & ~is_zero_date(src) & ~is_cancelled(src)
                & F.col(parsed).isNull())

    def nulls(spec):
        return [(c, "null", F.col(c).isNull()) for c in spec.required]

    def too_long(spec):
        return [(c, "too_long", F.char_length(c) > n) for c, n in spec.limits.items()
                if c != "phone"]

    cf = read_feed(spark, source_dir, CUSTOMER_FEED)
    customers = parse_customers(cf, keep_source=True)
    products = parse_products(read_feed(spark, source_dir, PRODUCT_FEED), keep_source=True)
    orders = parse_orders(read_feed(spark, source_dir, ORDER_FEED), keep_source=True)
    cities = city_rows(cf)
    return [
        count_rules(customers, nulls(CUSTOMER) + too_long(CUSTOMER) + [
            ("id", "unparsed", unparsed("src_id", "id")),
            ("birthdate", "unparsed", unparsed("src_bd", "birthdate")),
            ("zip", "unparsed", unparsed("src_zp", "zip"))], "Customer"),
        count_rules(products, nulls(PRODUCT) + too_long(PRODUCT) + [
            ("id", "unparsed", unparsed("src_id", "id")),
            ("currentPrice", "unparsed", unparsed("src_price", "currentPrice")),
            ("availableQuantity", "unparsed", unparsed("src_qoh", "availableQuantity"))],
            "Product"),
        count_rules(orders, nulls(ORDER) + [
            ("id", "unparsed", unparsed("src_oid", "id")),
            ("customer_id", "unparsed", unparsed("src_cid", "customer_id")),
            ("datePlaced", "unparsed", unparsed("src_ordered", "datePlaced")),
            ("dateShipped", "unparsed", unparsed("src_shipped", "dateShipped"))], "Order"),
        count_rules(cities, nulls(CITY) + too_long(CITY), "City"),
    ]


def strict_load_violations(t: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, rows) for every key or reference that a strict load would break.

    duplicate_key counts rows whose non-NULL key is held by several rows (exact
    repeats included); orphan counts rows with a non-NULL reference that has no
    parent.
    """
    parts = []
    for name, key in (("City", "zip"), ("Customer", "id"), ("Product", "id"), ("Order", "id")):
        dup = (t[name].where(F.col(key).isNotNull()).groupBy(key)
               .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
        parts.append(dup.select(F.lit(name).alias("table_name"),
                                F.lit("duplicate_key").alias("rule"), F.col("n").alias("rows")))
    for child, col, parent, pkey in FOREIGN_KEYS:
        if child == "Orderline":
            continue
        given = t[child].select(col).where(F.col(col).isNotNull())
        flagged = flag_matches(given, col, t[parent], pkey, "_ok")
        parts.append(flagged.where(~F.col("_ok")).select(
            F.lit(child).alias("table_name"), F.lit("orphan").alias("rule"),
            F.lit(1).cast("bigint").alias("rows")))
    lines = t["Orderline"].select("order_id", "product_id")
    lines = flag_matches(lines, "order_id", t["Order"], "id", "_has_order")
    lines = flag_matches(lines, "product_id", t["Product"], "id", "_has_product")
    parts.append(lines.where(~(F.col("_has_order") & F.col("_has_product"))).select(
        F.lit("Orderline").alias("table_name"), F.lit("orphan").alias("rule"),
        F.lit(1).cast("bigint").alias("rows")))
    return (_union(parts).groupBy("table_name", "rule")
            .agg(F.sum("rows").cast("bigint").alias("rows")).where(F.col("rows") > 0))


def run_strict_load(spark: SparkSession, source_dir: str, wh: Warehouse) -> list:
    """Load the feeds without repair; publish the six tables only if no rule is broken.

    The parsed tables are written once as unpublished versions and checked from
    there; rows with a NULL key or required column (null_value) are counted while
    they are written.  When a rule is broken nothing is published and those
    versions are removed; otherwise one manifest publishes all six.  Returns the
    violations.
    """
    counts = {name: Observation(f"incomplete {name}") for name in LOAD_REQUIRED}

    def counted(name: str, df: DataFrame) -> DataFrame:
        if name not in counts:
            return df
        missing = reduce(Column.__or__, [F.col(c).isNull() for c in ("id", *LOAD_REQUIRED[name])])
        return df.observe(counts[name], F.count_if(missing).alias("rows"))

    def stage(name: str, df: DataFrame):
        spec = TABLES[name]
        return lambda: wh.stage(name, counted(name, df.select(*spec.columns)), sort_within=list(spec.key))

    tasks = {name: stage(name, df) for name, df in parsed_tables(spark, source_dir).items()}
    tasks["PriceHistory"] = stage("PriceHistory", spark.createDataFrame([], PRICE_HISTORY.schema))
    staged = run_together(tasks)
    written = {name: spark.read.parquet(path) for name, path in staged.items()}
    broken = [tuple(row) for row in strict_load_violations(written).collect()]  # a few for each table
    broken += [(name, "null_value", count.get["rows"]) for name, count in counts.items()]
    violations = sorted(row for row in broken if row[2])
    if violations:
        for path in staged.values():
            fs.delete_tree(spark, path)
    else:
        wh.commit(staged, {"source": source_dir, "load": "strict"})
    return violations


# -- query entry points ---------------------------------------------------

def etl_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict load of the four feeds; the broken rules, or no rows when it published."""
    rows = run_strict_load(spark, source_dir, fresh_warehouse(spark, "strict-load"))
    return spark.createDataFrame(rows, "table_name string, rule string, rows bigint")


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held by more than one parsed City, Customer, Product or Order row."""
    return primary_key_violations(parsed_tables(spark, source_dir))


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child values with no parent row, per reference."""
    return foreign_key_violations(parsed_tables(spark, source_dir))


def check_column_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of missing required values, over-long text and unparsed text per column."""
    return _union(_domain_rules(spark, source_dir))


def zip_spelling_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zips whose customer records name more than one town or state beyond case."""
    rows = city_rows(read_feed(spark, source_dir, CUSTOMER_FEED))
    label = F.concat(F.coalesce("city", F.lit("")), F.lit(", "), F.coalesce("state", F.lit("")))
    return (rows.groupBy("zip")
            .agg(F.count(F.lit(1)).alias("spellings"),
                 F.array_join(F.array_sort(F.collect_list(label)), " | ").alias("variants"))
            .where(F.col("spellings") > 1)
            .select("zip", F.col("spellings").cast("bigint").alias("spellings"), "variants"))


def coerce_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product records forced into their column domains as a non-strict load would."""
    feed = read_feed(spark, source_dir, PRODUCT_FEED)
    return feed.select(leading_id("id").alias("id"),
                       truncated_text("name", 128).alias("name"),
                       leading_money("price").alias("currentPrice"),
                       leading_int32("qoh").alias("availableQuantity"))


# -- the same results in SQL (DuckDB, over the raw feeds) -------------------

_PARSED = f"""with pc as ({_sql.PARSED_CUSTOMERS}), pp as ({_sql.PARSED_PRODUCTS}),
po as ({_sql.PARSED_ORDERS}), units as ({_sql.PARSED_UNITS}), city_rows as ({_sql.CITY_ROWS}),
ol as ({_sql.LOAD_ORDERLINE})"""

CHECK_PRIMARY_KEY_SQL = _PARSED + """
select 'City' as table_name, cast(zip as varchar) as key_value, count(*)::bigint as rows
  from city_rows group by zip having count(*) > 1
union all select 'Customer', cast(id as varchar), count(*) from pc where id is not null
  group by id having count(*) > 1
union all select 'Product', cast(id as varchar), count(*) from pp where id is not null
  group by id having count(*) > 1
union all select 'Order', cast(id as varchar), count(*) from po where id is not null
  group by id having count(*) > 1"""

CHECK_FOREIGN_KEY_SQL = _PARSED + """
select 'Customer.zip->City.zip' as relation, cast(zip as varchar) as missing_key,
       count(*)::bigint as child_rows
  from pc where zip is not null and zip not in (select zip from city_rows) group by zip
union all select 'Order.customer_id->Customer.id', cast(customer_id as varchar), count(*) from po
  where customer_id is not null
    and customer_id not in (select id from pc where id is not null) group by customer_id
union all select 'Orderline.order_id->Order.id', cast(order_id as varchar), count(*) from ol
  where order_id not in (select id from po where id is not null) group by order_id
union all select 'Orderline.product_id->Product.id', cast(product_id as varchar), count(*) from ol
  where product_id not in (select id from pp where id is not null) group by product_id"""

ZIP_SPELLING_CONFLICTS_SQL = _PARSED + """
select zip, count(*)::bigint as spellings,
  string_agg(coalesce(city, '') || ', ' || coalesce(state, ''), ' | '
             order by coalesce(city, '') || ', ' || coalesce(state, '')) as variants
from city_rows group by zip having count(*) > 1"""

ETL_END_TO_END_SQL = _PARSED + """
select table_name, rule, sum(n)::bigint as rows from (
  select 'City' as table_name, 'duplicate_key' as rule, n from
    (select count(*) as n from city_rows group by zip having count(*) > 1)
  union all select 'Customer', 'duplicate_key', n from
    (select count(*) as n from pc where id is not null group by id having count(*) > 1)
  union all select 'Product', 'duplicate_key', n from
    (select count(*) as n from pp where id is not null group by id having count(*) > 1)
  union all select 'Order', 'duplicate_key', n from
    (select count(*) as n from po where id is not null group by id having count(*) > 1)
  union all select 'Customer', 'null_value', 1 from pc where id is null or firstName is null
    or lastName is null or email is null or address1 is null or zip is null
  union all select 'Product', 'null_value', 1 from pp where id is null or name is null
    or currentPrice is null or availableQuantity is null
  union all select 'Order', 'null_value', 1 from po where id is null or datePlaced is null
    or customer_id is null
  union all select 'Customer', 'orphan', 1 from pc where zip is not null
    and zip not in (select zip from city_rows)
  union all select 'Order', 'orphan', 1 from po where customer_id is not null
    and customer_id not in (select id from pc where id is not null)
  union all select 'Orderline', 'orphan', 1 from ol
    where order_id not in (select id from po where id is not null)
       or product_id not in (select id from pp where id is not null))
group by table_name, rule having sum(n) > 0"""


def _unparsed(src: str, parsed: str) -> str:
    t = _sql.trimmed(src)
    return (f"{t} is not null and {t} <> '' and not regexp_full_match({t}, '0000-00-00( 00:00:00)?') "
            f"and not {_sql.cancelled(src)} and {parsed} is null")


_DOMAIN_RULES = {
    "Customer": ("customer_feed", _sql.PARSED_CUSTOMERS.replace(
        "select ", "select id as src_id, bd as src_bd, zp as src_zp, ", 1), [
        ("id", "null", "id is null"), ("firstName", "null", "firstName is null"),
        ("lastName", "null", "lastName is null"), ("email", "null", "email is null"),
        ("address1", "null", "address1 is null"), ("zip", "null", "zip is null"),
        ("firstName", "too_long", "length(firstName) > 32"),
        ("lastName", "too_long", "length(lastName) > 30"),
        ("email", "too_long", "length(email) > 128"),
        ("address1", "too_long", "length(address1) > 100"),
        ("address2", "too_long", "length(address2) > 50"),
        ("id", "unparsed", _unparsed("src_id", "id")),
        ("birthdate", "unparsed", _unparsed("src_bd", "birthdate")),
        ("zip", "unparsed", _unparsed("src_zp", "zip"))]),
    "Product": ("product_feed", _sql.PARSED_PRODUCTS.replace(
        "select ", "select id as src_id, price as src_price, qoh as src_qoh, ", 1), [
        ("id", "null", "id is null"), ("name", "null", "name is null"),
        ("currentPrice", "null", "currentPrice is null"),
        ("availableQuantity", "null", "availableQuantity is null"),
        ("name", "too_long", "length(name) > 128"),
        ("id", "unparsed", _unparsed("src_id", "id")),
        ("currentPrice", "unparsed", _unparsed("src_price", "currentPrice")),
        ("availableQuantity", "unparsed", _unparsed("src_qoh", "availableQuantity"))]),
    "Order": ("order_feed", _sql.PARSED_ORDERS.replace(
        "select ", "select oid as src_oid, cid as src_cid, ordered as src_ordered, "
                   "shipped as src_shipped, ", 1), [
        ("id", "null", "id is null"), ("datePlaced", "null", "datePlaced is null"),
        ("customer_id", "null", "customer_id is null"),
        ("id", "unparsed", _unparsed("src_oid", "id")),
        ("customer_id", "unparsed", _unparsed("src_cid", "customer_id")),
        ("datePlaced", "unparsed", _unparsed("src_ordered", "datePlaced")),
        ("dateShipped", "unparsed", _unparsed("src_shipped", "dateShipped"))]),
    "City": ("customer_feed", _sql.CITY_ROWS, [
        ("zip", "null", "zip is null"), ("city", "null", "city is null"),
        ("state", "null", "state is null"), ("city", "too_long", "length(city) > 32"),
        ("state", "too_long", "length(state) > 4")]),
}

CHECK_COLUMN_DOMAINS_SQL = " union all ".join(
    f"select * from (select '{table}' as table_name, '{col}' as column_name, '{rule}' as rule, "
    f"count(*) filter (where {cond})::bigint as rows from ({query})) where rows > 0"
    for table, (_, query, rules) in _DOMAIN_RULES.items() for col, rule, cond in rules)
