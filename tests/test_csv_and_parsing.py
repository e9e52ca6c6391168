"""CSV splitting and strict / lenient parsing of single values."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopfloor.functions.lenient import leading_date, leading_id, leading_int32, leading_money, truncated_text
from shopfloor.functions.parsing import (BIRTHDATE_LAYOUTS, ORDER_DATE_LAYOUTS, parse_date,
                                         parse_id, parse_money, parse_int32, parse_zip)
from shopfloor.plans.lenient_load import lenient_order_columns
from shopfloor.sources.csvtext import split_fields, stage_records


def brute_split(line: str):
    """Character-by-character reading of one CSV line, the rules spelled out."""
    if line.endswith("\r"):
        line = line[:-1]
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            k = line.find(",", j)
            k = n if k < 0 else k
            out.append("".join(buf) + line[j:k])
            i = k
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            tok = line[i:k]
            out.append(None if tok == "\\N" else tok)
            i = k
        if i >= n:
            return out
        i += 1
        if i == n:
            out.append("")
            return out


# Made-up lines, including quotes, doubled quotes, NULL markers and ragged records.
LINES = ['a,b,c', 'a,,c', ',a', 'a,', '"x ""y""",z', '"a,b",c', '\\N,"\\N"', ' sp , x ',
         '"unterminated, to the end', '"q"tail,r', 'only', '"",""', 'a,b\r', '"",', ',,,']


def test_split_matches_brute_force(spark):
    df = spark.createDataFrame([(x,) for x in LINES], "line string")
    got = [r.f for r in df.select(split_fields(F.regexp_replace("line", r"\r$", "")).alias("f")).collect()]
    assert got == [brute_split(x) for x in LINES]


def test_stage_records_on_feed_lines(spark, sf_small):
    lines = spark.read.parquet(os.path.join(sf_small, "feed_lines.parquet"))
    cols = ["id", "fn", "ln", "ct", "st", "zp", "s1", "s2", "em", "bd"]
    got = {(r.file, r.line_no): tuple(r[c] for c in cols)
           for r in stage_records(lines, cols).collect()}
    want = {}
    for r in lines.collect():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 or text == "":
            continue
        want[(r.file, r.line_no)] = tuple((brute_split(r.line) + [None] * 10)[:10])
    assert got == want


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("v")).first().v


@pytest.mark.parametrize("text,birth,order", [
    ("3/7/1990", dt.date(1990, 3, 7), dt.date(1990, 3, 7)),
    ("03/07/90", dt.date(1990, 3, 7), dt.date(1990, 3, 7)),
    ("3/7/69", dt.date(2069, 3, 7), dt.date(2069, 3, 7)),
    ("1985-12-01", dt.date(1985, 12, 1), dt.date(1985, 12, 1)),
    ("2/30/2020", None, None), ("13/01/1990", None, None), ("unknown", None, None),
    ("0000-00-00", None, None), ("0000-00-00 00:00:00", None, None), ("  ", None, None),
    ("2024-01-05 09:30:00", None, dt.date(2024, 1, 5)),
    ("01/08/2024 8:0:0", None, dt.date(2024, 1, 8)),
    ("2024-01-05 24:00:00", None, None), ("2022-02-29", None, None), ("2023-13-45", None, None),
])
def test_dates(spark, text, birth, order):
    assert _one(spark, lambda c: parse_date(c, BIRTHDATE_LAYOUTS), text) == birth
    assert _one(spark, lambda c: parse_date(c, ORDER_DATE_LAYOUTS), text) == order


@pytest.mark.parametrize("text,strict,lenient", [
    ("$1,200.50", Decimal("1200.50"), Decimal("1200.50")), ("45", Decimal("45.00"), Decimal("45.00")),
    ("$12,000.00", None, Decimal("9999.99")), ("N/A", None, Decimal("0.00")),
    ("", None, Decimal("0.00")), ("-3.005", None, Decimal("-3.01")), ("1.994", None, Decimal("1.99")),
    ("12.5x", None, Decimal("12.50")), ("-9999.99", Decimal("-9999.99"), Decimal("-9999.99")),
])
def test_money(spark, text, strict, lenient):
    assert _one(spark, parse_money, text) == strict
    assert _one(spark, leading_money, text) == lenient


def test_ids_and_numbers(spark):
    assert _one(spark, parse_id, " 007 ") == 7
    assert _one(spark, parse_id, "12abc") is None
    assert _one(spark, parse_id, "1" * 19) is None
    assert _one(spark, leading_id, "12abc") == 12
    assert _one(spark, parse_zip, "123456") is None
    assert _one(spark, parse_zip, "501") == Decimal(501)
    assert _one(spark, parse_int32, "2147483648") is None
    assert _one(spark, leading_int32, "2147483648") == 2147483647
    assert _one(spark, leading_int32, "7 units") == 7
    assert _one(spark, leading_int32, None) == 0
    assert _one(spark, lambda c: truncated_text(c, 3), " abcdef ") == "abc"
    assert _one(spark, lambda c: truncated_text(c, 3), None) == ""


def test_raw_files_read_as_numbered_lines(spark, tmp_path):
    # Made-up delivery files: a header, a record with a quoted comma, a blank line, CRLF endings.
    (tmp_path / "a.csv").write_bytes(b'ID,FN,LN,CT,ST,ZP,S1,S2,EM,BD\r\n'
                                     b'7,Ann,Lee,Town,ST,501,"1 Elm St, Rear",\\N,a@x.test,1/2/1990\r\n'
                                     b'\r\n')
    (tmp_path / "b.csv").write_text('ID,FN,LN,CT,ST,ZP,S1,S2,EM,BD\n8,Bo,Kim\n')
    from shopfloor.sources.feeds import read_text_lines
    lines = read_text_lines(spark, str(tmp_path))
    cols = ["id", "fn", "ln", "ct", "st", "zp", "s1", "s2", "em", "bd"]
    rows = sorted((r.file.rsplit("/", 1)[-1], r.line_no, tuple(r[c] for c in cols))
                  for r in stage_records(lines, cols).collect())
    assert rows == [
        ("a.csv", 2, ("7", "Ann", "Lee", "Town", "ST", "501", "1 Elm St, Rear", None, "a@x.test",
                      "1/2/1990")),
        ("b.csv", 2, ("8", "Bo", "Kim", None, None, None, None, None, None, None))]


def test_a_line_break_at_the_end_is_not_ignored(spark):
    rows = [("12", "5", "1.50", "2024-01-02"), *[("12" + end, "5" + end, "1.50" + end, "2024-01-02" + end)
                                                 for end in ("\n", "\r", "\r\n", "\u2028")]]
    got = spark.createDataFrame(rows, "i string, z string, m string, d string").select(
        parse_id("i"), parse_int32("i"), parse_zip("z"), parse_money("m"), parse_date("d", ORDER_DATE_LAYOUTS)).collect()
    assert None not in got[0] and all(tuple(r) == (None,) * 5 for r in got[1:])


def test_csv_lines_keep_inner_line_breaks(spark):
    lines = [("f", 1, "A,B"), ("f", 2, 'x,y\r\r'), ("f", 3, '"a" b\rc,"d\u2028"\r'), ("f", 4, "x,y\n")]
    got = stage_records(spark.createDataFrame(lines, "file string, line_no long, line string"), ["a", "b"])
    assert {r.line_no: (r.a, r.b) for r in got.collect()} == {
        2: ("x", "y\r"), 3: ("a b\rc", "d\u2028"), 4: ("x", "y\n")}


def test_leading_date_keeps_partial_dates(spark):
    cases = {"2023-00-15": "2023-00-15", "2022-02-29": None, "2024-02-29 10:00:00": "2024-02-29",
             " 7/4/21x": "2021-07-04", "0/0/99": "1999-00-00", "2023-13-00": None, "2023-00-32": None,
             "2023-04-31": None, "1/2/2024 9": "2024-01-02",
             "0000-00-00": None, "0000-00-00 00:00:00": None, "0000-05-03": None, "": None, None: None, "soon": None,
             "2023-1-155": "2023-01-15", "31/12/2023": None, "123-1-5": None, "69-12-31": "2069-12-31"}
    table = spark.createDataFrame([(c,) for c in cases], "t string").withColumn("d", leading_date("t"))
    assert {r.t: r.d for r in table.collect()} == cases


def test_orders_of_a_load_that_never_refuses(spark):
    rows = [("12abc", "x", "2023-00-15", "CANCELLED "), ("", "7.0", None, "0000-00-00"), ("0", None, "n/a", "3/0/2024")]
    feed = spark.createDataFrame(rows, "oid string, cid string, ordered string, shipped string")
    assert [tuple(r) for r in feed.select(*lenient_order_columns()).collect()] == [
        (12, "2023-00-15", None, 0), (None, "0000-00-00", None, 7), (0, "0000-00-00", "2024-03-00", 0)]
