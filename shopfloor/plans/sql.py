"""DuckDB statements of what the load computes, shared by the queries' SQL statements.

Each query that can be stated in SQL carries a ``*_SQL`` constant beside its
code, written over the raw tables (registered as views under their names).
These helpers spell the parsing rules once, so every statement reads the
feeds exactly the same way; tests run the statements and compare.
"""

from __future__ import annotations


def trimmed(c: str) -> str:
    return f"trim({c}, ' ')"


def id_of(c: str) -> str:
    t = trimmed(c)
    return f"(case when regexp_full_match({t}, '[0-9]{{1,18}}') then cast({t} as bigint) end)"


def zip_of(c: str) -> str:
    t = trimmed(c)
    return f"(case when regexp_full_match({t}, '[0-9]{{1,5}}') then cast({t} as decimal(5,0)) end)"


def money_of(c: str) -> str:
    t = f"replace(replace({trimmed(c)}, '$', ''), ',', '')"
    return (f"(case when regexp_full_match({t}, '-?[0-9]+([.][0-9]{{1,2}})?') "
            f"and abs(try_cast({t} as decimal(38,2))) <= 9999.99 "
            f"then cast({t} as decimal(6,2)) end)")


def int32_of(c: str) -> str:
    t = trimmed(c)
    return f"(case when regexp_full_match({t}, '-?[0-9]+') then try_cast({t} as integer) end)"


_LAYOUT = {
    "M/d/y": (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})", 3, 1, 2, None),
    "y-M-d": (r"([0-9]{4}|[0-9]{2})-([0-9]{1,2})-([0-9]{1,2})", 1, 2, 3, None),
    "y-M-d H:m:s": (r"([0-9]{4}|[0-9]{2})-([0-9]{1,2})-([0-9]{1,2}) "
                    r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", 1, 2, 3, 4),
    "M/d/y H:m:s": (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) "
                    r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", 3, 1, 2, 4),
}


def _layout(t: str, name: str) -> str:
    pattern, yi, mi, di, hi = _LAYOUT[name]
    y = f"regexp_extract({t}, '^{pattern}$', {yi})"
    year = (f"(case when length({y}) = 2 then (case when cast({y} as int) < 70 "
            f"then 2000 + cast({y} as int) else 1900 + cast({y} as int) end) else cast({y} as int) end)")
    m = f"regexp_extract({t}, '^{pattern}$', {mi})"
    d = f"regexp_extract({t}, '^{pattern}$', {di})"
    ok = f"regexp_full_match({t}, '{pattern}') and {year} >= 1"
    if hi:
        parts = [f"cast(regexp_extract({t}, '^{pattern}$', {hi + k}) as int)" for k in range(3)]
        ok += f" and {parts[0]} <= 23 and {parts[1]} <= 59 and {parts[2]} <= 59"
    made = f"cast(try_strptime(lpad(cast({year} as varchar), 4, '0') || '-' || {m} || '-' || {d}, '%Y-%m-%d') as date)"
    return f"(case when {ok} then {made} end)"


def date_of(c: str, layouts: tuple[str, ...]) -> str:
    t = trimmed(c)
    parts = ", ".join(_layout(t, n) for n in layouts)
    return (f"(case when {t} is null or {t} = '' or regexp_full_match({t}, '0000-00-00( 00:00:00)?') "
            f"then null else coalesce({parts}) end)")


def cancelled(c: str) -> str:
    return f"coalesce(lower({trimmed(c)}) = 'cancelled', false)"


BIRTH = ("M/d/y", "y-M-d")
ORDERED = ("y-M-d H:m:s", "y-M-d", "M/d/y H:m:s", "M/d/y")

PARSED_CUSTOMERS = f"""select {id_of('id')} as id, {trimmed('fn')} as firstName,
  {trimmed('ln')} as lastName, {trimmed('em')} as email, {trimmed('s1')} as address1,
  nullif({trimmed('s2')}, '') as address2, cast(null as varchar) as phone,
  {date_of('bd', BIRTH)} as birthdate, {zip_of('zp')} as zip
from customer_feed"""

PARSED_PRODUCTS = f"""select {id_of('id')} as id, {trimmed('name')} as name,
  {money_of('price')} as currentPrice, {int32_of('qoh')} as availableQuantity
from product_feed"""

PARSED_ORDERS = f"""select {id_of('oid')} as id, {date_of('ordered', ORDERED)} as datePlaced,
  case when {cancelled('shipped')} then null else {date_of('shipped', ORDERED)} end as dateShipped,
  {id_of('cid')} as customer_id
from order_feed"""

PARSED_UNITS = f"""select {id_of('oid')} as order_id, {id_of('pid')} as product_id from orderline_feed"""

CITY_ROWS = f"""select zip, min(ct) as city, min(st) as state, count(*) as feed_rows
from (select {zip_of('zp')} as zip, {trimmed('ct')} as ct, {trimmed('st')} as st from customer_feed)
where zip is not null group by zip, lower(ct), lower(st)"""

LOAD_ORDERLINE = """select order_id, product_id, cast(count(*) as integer) as quantity
from units where order_id is not null and product_id is not null group by order_id, product_id"""

# Parsed feeds, classified rows and the published tables of the quarantining load.
PUBLISHED_CTES = f"""with
pc as ({PARSED_CUSTOMERS}),
pp as ({PARSED_PRODUCTS}),
po as ({PARSED_ORDERS}),
units as ({PARSED_UNITS}),
city_rows as ({CITY_ROWS}),
city_cls as (
  select c.*, case when c.zip = 0 then 'bad_key' when n.spellings > 1 then 'zip_conflict' end as reason
  from city_rows c join (select zip, count(*) as spellings from city_rows group by zip) n using (zip)),
city_pub as (select zip, city, state from city_cls where reason is null),
cust_d as (select *, count(*) over (partition by id) as versions
           from (select id, firstName, lastName, email, address1, address2, phone, birthdate, zip,
                        count(*) as feed_rows from pc group by all)),
cust_cls as (
  select *, case when id is null or id = 0 then 'bad_key'
    when versions > 1 then 'conflicting_key'
    when firstName is null or lastName is null or email is null or address1 is null or zip is null
      then 'missing_value'
    when not exists (select 1 from city_pub c where c.zip = cust_d.zip) then 'missing_parent' end as reason
  from cust_d),
cust_pub as (select id, firstName, lastName, email, address1, address2, phone, birthdate, zip
             from cust_cls where reason is null),
prod_d as (select *, count(*) over (partition by id) as versions
           from (select id, name, currentPrice, availableQuantity, count(*) as feed_rows
                 from pp group by all)),
prod_cls as (
  select *, case when id is null or id = 0 then 'bad_key' when versions > 1 then 'conflicting_key'
    when name is null or currentPrice is null or availableQuantity is null then 'missing_value' end
    as reason
  from prod_d),
prod_pub as (select id, name, currentPrice, availableQuantity from prod_cls where reason is null),
ord_d as (select *, count(*) over (partition by id) as versions
          from (select id, datePlaced, dateShipped, customer_id, count(*) as feed_rows
                from po group by all)),
ord_cls as (
  select *, case when id is null or id = 0 then 'bad_key' when versions > 1 then 'conflicting_key'
    when datePlaced is null or customer_id is null then 'missing_value'
    when not exists (select 1 from cust_pub c where c.id = ord_d.customer_id) then 'missing_parent' end
    as reason
  from ord_d),
ord_pub as (select id, datePlaced, dateShipped, customer_id from ord_cls where reason is null),
pairs as (select order_id, product_id, count(*) as feed_rows from units group by all),
ol_cls as (
  select *, case when order_id is null or product_id is null or order_id = 0 or product_id = 0
      then 'bad_key'
    when not exists (select 1 from ord_pub o where o.id = pairs.order_id)
      or not exists (select 1 from prod_pub p where p.id = pairs.product_id) then 'missing_parent' end
    as reason
  from pairs),
ol_pub as (select order_id, product_id, cast(feed_rows as integer) as quantity from ol_cls
           where reason is null)"""


def over_published(select: str) -> str:
    """A statement reading the published tables (city_pub, cust_pub, prod_pub, ord_pub, ol_pub)."""
    return PUBLISHED_CTES + "\n" + select
