"""The hand-worked example: feeds of three customers, three products and four orders."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from fixtures import at, write_changes, write_golden, write_requests
from shopfloor.plans import buyers, changes, keys, normalize


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    write_golden(folder)
    return folder


def _docs(df, key):
    return {r[key]: json.loads(r["doc"], parse_float=Decimal) for r in df.collect()}


def test_city_and_customers(spark, golden):
    cities = sorted((int(r.zip), r.city, r.state) for r in normalize.load_city(spark, golden).collect())
    assert cities == [(501, "Holtsville", "NY"), (73301, "Austin", "TX")]
    cust = {r.id: r for r in normalize.load_customer(spark, golden).collect()}
    assert str(cust[2].birthdate) == "1990-03-07" and cust[2].firstName == "Ana"
    assert str(cust[10].birthdate) == "1985-12-01" and cust[11].birthdate is None
    assert (cust[2].address2, cust[10].address2, cust[11].address2) == (None, "4B", None)


def test_orderlines_and_orders(spark, golden):
    lines = sorted(tuple(r) for r in normalize.load_orderline(spark, golden).collect())
    assert lines == [(100, 1, 1), (100, 2, 2), (101, 1, 1), (102, 1, 1)]
    orders = {r.id: r for r in normalize.load_order(spark, golden).collect()}
    assert orders[101].dateShipped is None and orders[103].dateShipped is None
    assert str(orders[100].datePlaced) == "2024-01-05"


def test_buyers_view(spark, golden):
    view = {r.productName: r.customers for r in buyers.product_buyers_view(spark, golden).collect()}
    assert view == {"Desk": "2 Ana Ruiz, 10 Bo Chen", "Lamp": "10 Bo Chen", "Stool": ""}


def test_refresh_after_insert_and_deletes(spark, tmp_path):
    folder = write_golden(str(tmp_path / "ins"))
    write_changes(folder, [(1, at(1), "insert", 103, 3, 1, at(1))])
    view = {r.productName: r.customers for r in changes.mv_refresh_on_insert(spark, folder).collect()}
    assert view["Stool"] == "10 Bo Chen"

    folder = write_golden(str(tmp_path / "del1"))
    write_changes(folder, [(1, at(1), "delete", 101, 1, None, at(1))])
    view = {r.productName: r.customers for r in changes.mv_refresh_on_delete(spark, folder).collect()}
    assert view["Desk"] == "2 Ana Ruiz, 10 Bo Chen"

    folder = write_golden(str(tmp_path / "del2"))
    write_changes(folder, [(1, at(1), "delete", 101, 1, None, at(1)),
                           (2, at(2), "DELETE ", 102, 1, None, at(2))])
    view = {r.productName: r.customers for r in changes.mv_refresh_on_delete(spark, folder).collect()}
    assert view["Desk"] == "10 Bo Chen"


def test_delete_restrict_and_cascade(spark, tmp_path):
    folder = write_golden(str(tmp_path / "deletes"))
    write_requests(folder, [(1, at(1), "product", "delete", "1", None),
                            (2, at(2), "order", "delete", " 100 ", None)])
    judged = {r.request_id: r.outcome for r in keys.delete_restrict(spark, folder).collect()}
    assert judged == {1: "refused"}
    removed = sorted((r.order_id, r.product_id, r.request_id)
                     for r in keys.delete_cascade(spark, folder).collect())
    assert removed == [(100, 1, 2), (100, 2, 2)]
