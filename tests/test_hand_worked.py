"""Checks, building blocks and reports against results worked out by hand on small feeds."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from fixtures import _write, at, write_changes, write_faulty, write_golden
from shopfloor.model import (CUSTOMER_FEED_COLUMNS, ORDER_FEED_COLUMNS, ORDERLINE_FEED_COLUMNS,
                             PRODUCT_FEED_COLUMNS, TABLES)
from shopfloor.plans import blocks, checks, delivery
from shopfloor.plans.load import fresh_warehouse
from shopfloor.sources.store import ConflictingCommit, Warehouse


@pytest.fixture(scope="module")
def clean(tmp_path_factory):
    folder = write_golden(str(tmp_path_factory.mktemp("clean")))
    write_changes(folder, [(1, at(1), "insert", 103, 2, 1, at(1))])
    return folder


@pytest.fixture(scope="module")
def faulty(tmp_path_factory):
    return write_faulty(str(tmp_path_factory.mktemp("faulty")))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_key_and_domain_checks(spark, faulty):
    assert rows(checks.check_primary_key(spark, faulty)) == [("Customer", "2", 2), ("Product", "1", 2)]
    assert rows(checks.check_foreign_key(spark, faulty)) == [
        ("Order.customer_id->Customer.id", "99", 1), ("Orderline.order_id->Order.id", "88", 1),
        ("Orderline.product_id->Product.id", "77", 1)]
    assert rows(checks.check_column_domains(spark, faulty)) == [
        ("Customer", "birthdate", "unparsed", 1), ("Customer", "email", "null", 1),
        ("Customer", "lastName", "too_long", 1), ("Customer", "zip", "null", 1),
        ("Order", "datePlaced", "null", 1), ("Order", "datePlaced", "unparsed", 1),
        ("Product", "availableQuantity", "null", 1), ("Product", "availableQuantity", "unparsed", 1),
        ("Product", "currentPrice", "null", 1), ("Product", "currentPrice", "unparsed", 1)]
    assert rows(checks.coerce_lenient(spark, faulty)) == [
        (1, "Desk", Decimal("0.00"), 5), (1, "Desk", Decimal("1200.50"), 5), (2, "Lamp", Decimal("19.99"), 7)]


def test_strict_load_publishes_all_or_nothing(spark, clean, faulty):
    wh = fresh_warehouse(spark, "strict-test")
    assert checks.run_strict_load(spark, clean, wh) == []
    assert {name: wh.read(name).count() for name in TABLES} == {
        "City": 2, "Customer": 3, "Product": 3, "Order": 4, "Orderline": 4, "PriceHistory": 0}
    other = fresh_warehouse(spark, "strict-test")
    assert [tuple(r) for r in checks.run_strict_load(spark, faulty, other)] == [
        ("Customer", "duplicate_key", 2), ("Customer", "null_value", 1), ("Order", "null_value", 1),
        ("Order", "orphan", 1), ("Orderline", "orphan", 2), ("Product", "duplicate_key", 2),
        ("Product", "null_value", 2)]
    assert other.tables() == {}


def test_steps_over_feeds(spark, faulty):
    assert [r.s1 for r in blocks.filter_non_blank(spark, faulty).orderBy("s1").collect()] == ["1 Elm St", "9 Ash Rd"]
    assert rows(blocks.case_sentinel_null(spark, faulty)) == [("100", "Cancelled", None), ("101", None, None)]
    assert rows(blocks.csv_column_mapping(spark, faulty)) == [
        ("1", "Desk", "1200.50", "5"), ("1", "Desk", "TBD", "5"), ("2", "Lamp", "19.99", "7 units")]


def test_steps_over_tables(spark, clean):
    assert {r.productName: r.customers for r in blocks.view_define(spark, clean).collect()} == {
        "Desk": "2 Ana Ruiz, 10 Bo Chen", "Lamp": "10 Bo Chen", "Stool": ""}
    assert {r.id for r in blocks.filter_is_null(spark, clean).collect()} == {101, 102, 103}
    assert [r.id for r in blocks.sort_oldest_first(spark, clean).collect()] == [102, 101, 103]
    assert rows(blocks.filter_by_keys(spark, clean)) == [(2, 100, 2)]
    assert rows(blocks.join_inner_chain(spark, clean)) == [
        (10, 100, 1, 1, "Bo", "Chen"), (10, 100, 2, 2, "Bo", "Chen"), (2, 101, 1, 1, "Ana", "Ruiz"),
        (2, 102, 1, 1, "Ana", "Ruiz")]
    summary = {r.product_id: (r.total_orders, r.total_units_sold, r.total_revenue)
               for r in blocks.join_left_preaggregated(spark, clean).collect()}
    assert summary == {1: (3, 3, Decimal("3601.50")), 2: (1, 2, Decimal("39.98")), 3: (None, None, None)}
    assert rows(blocks.group_count(spark, clean)) == [(1, 3), (2, 1)]
    items = {r.order_id: [tuple(i) for i in r["items"]] for r in blocks.array_agg_unordered(spark, clean).collect()}
    assert items == {100: [(1, 1, "Desk"), (2, 2, "Lamp")], 101: [(1, 1, "Desk")], 102: [(1, 1, "Desk")]}


def test_delivery_is_merged(spark, tmp_path):
    folder = write_golden(str(tmp_path))
    lines = ["ID,FN,LN,CT,ST,ZP,S1,S2,EM,BD", '2,Ana,Ruiz,Holtsville,NY,501,"5 New St, Top",\\N,ana@example.com,\r',
             "12,Di,Eno,Austin,TX,73301,6 Fir St,,di@example.com,1/2/1999", "13,Ed,Fox,Rome,GA,30161,7 St,,e@example.com,"]
    _write(folder, "feed_lines", ["file", "line_no", "line"], [("a.csv", str(i + 1), line) for i, line in enumerate(lines)])
    merged = {r.id: (r.address1, r.birthdate) for r in delivery.merge_customer_delivery(spark, folder).collect()}
    assert merged[2] == ("5 New St, Top", None) and merged[12] == ("6 Fir St", dt.date(1999, 1, 2))
    assert merged.keys() == {2, 10, 11, 12}  # 13 lives in no known city


def test_a_commit_does_not_undo_another(spark, tmp_path):
    first, second = (Warehouse(spark, str(tmp_path / "wh")) for _ in range(2))
    first.publish({"A": spark.range(1), "B": spark.range(1)})
    grown = second.read("A").union(spark.range(5))
    first.publish({"A": spark.range(2)})
    with pytest.raises(ConflictingCommit):
        second.publish({"A": grown})
    second.publish({"B": spark.range(3)})
    assert (first.read("A").count(), first.read("B").count()) == (2, 3)


def test_strict_load_of_empty_feeds(spark, tmp_path):
    for name, columns in (("customer_feed", CUSTOMER_FEED_COLUMNS), ("product_feed", PRODUCT_FEED_COLUMNS),
                          ("order_feed", ORDER_FEED_COLUMNS), ("orderline_feed", ORDERLINE_FEED_COLUMNS)):
        _write(str(tmp_path), name, columns, [])
    wh = fresh_warehouse(spark, "strict-test")
    assert checks.run_strict_load(spark, str(tmp_path), wh) == [] and wh.read("Order").isEmpty()
