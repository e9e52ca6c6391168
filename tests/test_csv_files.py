"""Reading whole CSV files in splits, with line breaks inside quoted fields."""

import csv
import random

import pytest

from shopfloor.plans.load import fresh_warehouse, load_csv_files, published
from shopfloor.sources.csvtext import read_pieces, whole_records
from shopfloor.sources.feeds import RAW_FEEDS


def quoted(value):
    if value is None:
        return "\\N"
    return '"' + value.replace('"', '""') + '"' if any(c in value for c in ',"\\\r\n') else value


@pytest.mark.parametrize("split", ["40b", "700b", "128m"])
def test_records_equal_those_written(spark, tmp_path, split):
    rng = random.Random(5)
    values = [None, "", " ", "plain", "a,b", 'say "hi"', "two\nlines", "\n\n\n", "\\N", "x\r", "é" * 30, '"',
              "\n,\n" * 40]
    rows = [tuple(rng.choice(values) for _ in range(3)) + (str(i),) for i in range(600)]
    for part in range(2):
        lines = ['id,"a\nb",c,d'] + [",".join(map(quoted, row)) for row in rows[part::2]]
        (tmp_path / f"part-{part}.csv").write_bytes(("\n".join(lines) + "\n" * part).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        pieces = read_pieces(spark, str(tmp_path))
        got = [tuple(r) for r in whole_records(pieces, ["a", "b", "c", "d"]).collect()]
        tasks = pieces.rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(got, key=repr) == sorted(rows, key=repr)
    assert tasks > 50 or split != "700b"


def test_csv_files_load_into_the_tables(spark, tmp_path):
    feeds = {  # made-up records
        "customer_feed": [["1", "Ann", "Lee", "Oslo", "NO", "123", "Main St 1,\r\nfloor 2", "", "a@b.c", "1/2/1990"],
                          ["x", "Bad", "Id", "Oslo", "NO", "123", "s", "", "e", ""]],
        "product_feed": [["7", 'The "best"', "$1,200.50", "3"]],
        "order_feed": [["5", "1", "2024-01-02 03:04:05", "Cancelled"]],
        "orderline_feed": [["5", "7"], ["05", " 7"], ["5", "8"]]}
    for name, rows in feeds.items():
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([["header"] * len(rows[0]), *rows])
    wh = fresh_warehouse(spark, "csv-test")
    load_csv_files(spark, {name: str(tmp_path / f"{name}.csv") for name in RAW_FEEDS}, wh)
    assert [r.address1 for r in published(wh, "Customer").collect()] == ["Main St 1,\r\nfloor 2"]
    assert [tuple(r) for r in published(wh, "Orderline").collect()] == [(5, 7, 2)]
    assert published(wh, "Product").first().name == 'The "best"'
    assert published(wh, "Order").first().dateShipped is None
    assert wh.read("quarantine/Customer").first()["_reason"] == "bad_key"
