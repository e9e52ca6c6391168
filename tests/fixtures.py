"""Small hand-made feeds for tests (all names, addresses and ids are made up)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

STR = pa.string()


def _write(folder: str, name: str, columns: list[str], rows: list[tuple], types=None) -> None:
    types = types or [STR] * len(columns)
    arrays = [pa.array([r[i] for r in rows], type=t) for i, t in enumerate(types)]
    pq.write_table(pa.Table.from_arrays(arrays, names=columns), os.path.join(folder, f"{name}.parquet"))


def write_golden(folder: str) -> str:
    """The worked example: three customers, three products, four orders, five unit rows."""
    os.makedirs(folder, exist_ok=True)
    # Made-up customers; the second line of an address is blank, a value, or spaces.
    _write(folder, "customer_feed", ["id", "fn", "ln", "ct", "st", "zp", "s1", "s2", "em", "bd"], [
        ("2", " Ana ", "Ruiz", "Holtsville", "NY", "501", "1 Elm St", "", "ana@example.com",
         "3/7/1990"),
        ("10", "Bo", "Chen", "Austin", "TX", "73301", "2 Oak Ave, Rear", "4B", "bo@example.com",
         "1985-12-01"),
        ("11", "Cy", "Diaz", "Austin", "TX", "73301", "3 Ash Rd", " ", "cy@example.com",
         "0000-00-00"),
    ])
    _write(folder, "product_feed", ["id", "name", "price", "qoh"], [
        ("1", "Desk", "$1,200.50", "5"), ("2", "Lamp", "$19.99", "40"), ("3", "Stool", "45", "0")])
    _write(folder, "order_feed", ["oid", "cid", "ordered", "shipped"], [
        ("100", "10", "2024-01-05 09:30:00", "2024-01-07 12:00:00"),
        ("101", "2", "01/06/2024", "Cancelled"),
        ("102", "2", "2024-01-04", ""),
        ("103", "10", "01/08/2024 08:00:00", "0000-00-00 00:00:00"),
    ])
    _write(folder, "orderline_feed", ["oid", "pid"], [
        ("100", "1"), ("100", "2"), ("100", "02"), ("101", "1"), ("102", "1")])
    return folder


def write_faulty(folder: str) -> str:
    """Feeds in which each kind of fault occurs once or twice (made up, like all records here)."""
    os.makedirs(folder, exist_ok=True)
    _write(folder, "customer_feed", ["id", "fn", "ln", "ct", "st", "zp", "s1", "s2", "em", "bd"], [
        ("2", "Ana", "Ruiz", "Holtsville", "NY", "501", "1 Elm St", "", "ana@example.com", "3/7/1990"),
        ("2", "Ana", "Ruiz", "Holtsville", "NY", "501", "9 Ash Rd", "", "ana@example.com", "unknown"),
        ("3", "Bo", "C" * 31, "Austin", "TX", " ", "2 Oak Ave", None, None, ""),
    ])
    _write(folder, "product_feed", ["id", "name", "price", "qoh"], [
        ("1", "Desk", "$1,200.50", "5"), ("1", "Desk", "TBD", "5"), ("2", "Lamp", "$19.99", "7 units")])
    _write(folder, "order_feed", ["oid", "cid", "ordered", "shipped"], [
        ("100", "2", "2024-01-05", "Cancelled"), ("101", "99", "2022-02-29", None)])
    _write(folder, "orderline_feed", ["oid", "pid"], [("100", "1"), ("100", "77"), ("100", "077"), ("88", "1")])
    return folder


CHANGE_TYPES = [pa.int64(), pa.timestamp("us", tz="UTC"), STR, pa.int64(), pa.int64(), pa.int32(),
                pa.timestamp("us", tz="UTC")]
CHANGE_COLUMNS = ["seq", "ts", "op", "order_id", "product_id", "quantity", "received_at"]
PRICE_TYPES = [pa.int64(), pa.timestamp("us", tz="UTC"), pa.int64(), pa.decimal128(6, 2),
               pa.timestamp("us", tz="UTC")]
PRICE_COLUMNS = ["seq", "ts", "product_id", "new_price", "received_at"]
REQUEST_COLUMNS = ["request_id", "requested_at", "entity", "action", "old_key", "new_key"]
REQUEST_TYPES = [pa.int64(), pa.timestamp("us", tz="UTC"), STR, STR, STR, STR]


def at(minutes: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)


def write_changes(folder: str, rows: list[tuple], name: str = "orderline_changes") -> None:
    _write(folder, name, CHANGE_COLUMNS, rows, CHANGE_TYPES)


def write_prices(folder: str, rows: list[tuple], name: str = "price_updates") -> None:
    _write(folder, name, PRICE_COLUMNS, [(s, t, p, Decimal(v) if v is not None else None, r)
                                         for s, t, p, v, r in rows], PRICE_TYPES)


def write_requests(folder: str, rows: list[tuple]) -> None:
    _write(folder, "key_requests", REQUEST_COLUMNS, rows, REQUEST_TYPES)
