"""The published tables a job reads, gathered in one place."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shopfloor.model import TABLES
from shopfloor.sources.store import Warehouse


@dataclass(frozen=True)
class Tables:
    city: DataFrame
    customer: DataFrame
    product: DataFrame
    order: DataFrame
    orderline: DataFrame

    def with_orderline(self, orderline: DataFrame) -> "Tables":
        return replace(self, orderline=orderline)

    def with_product(self, product: DataFrame) -> "Tables":
        return replace(self, product=product)


def read_table(wh: Warehouse, name: str) -> DataFrame:
    """A published table with exactly its declared columns."""
    return wh.read(name).select(*TABLES[name].columns)


def tables_of(wh: Warehouse) -> Tables:
    return Tables(city=read_table(wh, "City"), customer=read_table(wh, "Customer"),
                  product=read_table(wh, "Product"), order=read_table(wh, "Order"),
                  orderline=read_table(wh, "Orderline"))
