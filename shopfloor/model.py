"""Table specifications of the order warehouse.

Each typed table has a schema, a key, the columns that may not be NULL, text
length limits and its references.  Jobs read these instead of repeating them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Column order of the raw feeds, bound by position.
CUSTOMER_FEED_COLUMNS = ["id", "fn", "ln", "ct", "st", "zp", "s1", "s2", "em", "bd"]
PRODUCT_FEED_COLUMNS = ["id", "name", "price", "qoh"]
ORDER_FEED_COLUMNS = ["oid", "cid", "ordered", "shipped"]
ORDERLINE_FEED_COLUMNS = ["oid", "pid"]

MONEY = T.DecimalType(6, 2)
ZIP = T.DecimalType(5, 0)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    limits: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


CITY = TableSpec(
    "City",
    _schema(("zip", ZIP), ("city", T.StringType()), ("state", T.StringType())),
    key=("zip",), required=("zip", "city", "state"),
    limits={"city": 32, "state": 4})

CUSTOMER = TableSpec(
    "Customer",
    _schema(("id", T.LongType()), ("firstName", T.StringType()), ("lastName", T.StringType()),
            ("email", T.StringType()), ("address1", T.StringType()), ("address2", T.StringType()),
            ("phone", T.StringType()), ("birthdate", T.DateType()), ("zip", ZIP)),
    key=("id",), required=("id", "firstName", "lastName", "email", "address1", "zip"),
    limits={"firstName": 32, "lastName": 30, "email": 128, "address1": 100, "address2": 50,
            "phone": 32})

PRODUCT = TableSpec(
    "Product",
    _schema(("id", T.LongType()), ("name", T.StringType()), ("currentPrice", MONEY),
            ("availableQuantity", T.IntegerType())),
    key=("id",), required=("id", "name", "currentPrice", "availableQuantity"),
    limits={"name": 128})

ORDER = TableSpec(
    "Order",
    _schema(("id", T.LongType()), ("datePlaced", T.DateType()), ("dateShipped", T.DateType()),
            ("customer_id", T.LongType())),
    key=("id",), required=("id", "datePlaced", "customer_id"))

ORDERLINE = TableSpec(
    "Orderline",
    _schema(("order_id", T.LongType()), ("product_id", T.LongType()),
            ("quantity", T.IntegerType())),
    key=("order_id", "product_id"), required=("order_id", "product_id", "quantity"))

PRICE_HISTORY = TableSpec(
    "PriceHistory",
    _schema(("id", T.LongType()), ("oldPrice", MONEY), ("newPrice", MONEY),
            ("ts", T.TimestampType()), ("product_id", T.LongType())),
    key=("id",), required=("id", "oldPrice", "newPrice", "ts", "product_id"))

MV_PRODUCT_BUYERS = TableSpec(
    "mv_ProductBuyers",
    _schema(("productID", T.LongType()), ("productName", T.StringType()),
            ("customers", T.StringType())),
    key=("productID",))

TABLES = {s.name: s for s in (CITY, CUSTOMER, PRODUCT, ORDER, ORDERLINE, PRICE_HISTORY)}

# Columns a quarantining load insists on (the key is always required too).
LOAD_REQUIRED = {
    "Customer": ("firstName", "lastName", "email", "address1", "zip"),
    "Product": ("name", "currentPrice", "availableQuantity"),
    "Order": ("datePlaced", "customer_id"),
}


@dataclass(frozen=True)
class Reference:
    child: str
    column: str
    parent: str
    parent_key: str
    on_delete: str  # "restrict" or "cascade"

    @property
    def label(self) -> str:
        return f"{self.child}.{self.column}->{self.parent}.{self.parent_key}"


REFERENCES = (
    Reference("Customer", "zip", "City", "zip", "restrict"),
    Reference("Order", "customer_id", "Customer", "id", "restrict"),
    Reference("Orderline", "order_id", "Order", "id", "cascade"),
    Reference("Orderline", "product_id", "Product", "id", "restrict"),
    Reference("PriceHistory", "product_id", "Product", "id", "cascade"),
)
