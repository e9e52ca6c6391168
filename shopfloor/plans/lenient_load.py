"""The load as a database server with strict mode off would perform it.

Instead of rejecting dirty values the server coerces them: the longest
leading number is taken and clamped to the column's range, text is cut to the
column's length, a NULL in a required column becomes the type's zero (``''``
or 0), and an id of 0 asks the table's auto-increment counter for a new id.
Order dates are text, so that zero and partial dates, which a date column can't
hold, are kept; birthdates that do not parse are NULL.

Generated ids follow feed order: a row with id 0 gets one more than the
largest id assigned before it.  Over rows in order that is
``zeros_so_far + max(explicit id - zeros_so_far)`` taken over the explicit
rows so far, a running sum and a running max, which are computed per range of
rows and carried across ranges, so no task sees the whole feed.

The result is the tables as loaded plus, per table, how many ids were
generated and how many key values the server would have refused as
duplicates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions.lenient import (leading_date, leading_id, leading_int32, leading_money,
                                         truncated_text)
from shopfloor.functions.parsing import BIRTHDATE_LAYOUTS, clean_text, is_blank, is_cancelled, parse_date
from shopfloor.model import CITY, CUSTOMER, ORDER, ORDERLINE, PRODUCT, ZIP
from shopfloor.operators.sequence import bucket_width, running_sum_and_max
from shopfloor.plans.load import fresh_warehouse
from shopfloor.sources.feeds import (CUSTOMER_FEED, ORDER_FEED, ORDERLINE_FEED, PRODUCT_FEED,
                                     SCHEMAS, feed_path, read_feed)

ZERO_DATE = "0000-00-00"


def read_in_order(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A feed with ``_pos``, its position in load order (file, then row within the file)."""
    df = spark.read.parquet(feed_path(source_dir, name))
    cols = [c.split(" ")[0] for c in SCHEMAS[name].split(", ")]
    files = df.select(F.col("_metadata.file_path").alias("f")).distinct()
    # One row per file, so numbering the files in one window is small.
    ranked = files.withColumn("_file_no", F.dense_rank().over(Window.orderBy("f")))
    rows = df.select(*cols, F.col("_metadata.file_path").alias("f"),
                     F.col("_metadata.row_index").alias("_row"))
    return rows.join(ranked, "f").select(
        *cols, (F.col("_file_no").cast("bigint") * F.lit(1 << 40) + F.col("_row")).alias("_pos"))


def with_generated_ids(df: DataFrame, key: str) -> DataFrame:
    """Replace ids of 0 or NULL with auto-increment ids assigned in ``_pos`` order."""
    zero = (F.coalesce(F.col(key), F.lit(0)) == 0)
    marked = df.withColumn("_z", zero.cast("bigint"))
    width = bucket_width(marked, "_pos")
    marked = running_sum_and_max(marked.withColumn("_zc0", F.lit(0)), "_pos", "_z", "_zc0", width,
                                 "_zc", "_unused").drop("_zc0", "_unused")
    marked = marked.withColumn("_peak", F.when(~zero, F.col(key) - F.col("_zc")))
    marked = running_sum_and_max(marked, "_pos", "_z", "_peak", width, "_zc2", "_best")
    generated = F.col("_zc") + F.greatest(F.coalesce("_best", F.lit(0)), F.lit(0))
    return (marked.withColumn(key, F.when(zero, generated).otherwise(F.col(key)))
            .withColumn("_generated", F.col("_z") == 1)
            .drop("_z", "_zc", "_zc2", "_peak", "_best"))


def _zip(c: str):
    digits = F.regexp_extract(clean_text(c), r"^[0-9]+", 0)
    value = F.when(F.length(F.regexp_replace(digits, "^0+", "")) > 5, F.lit(99999)) \
        .otherwise(F.coalesce(F.nullif(digits, F.lit("")), F.lit("0")).cast("int"))
    return value.cast(ZIP)


def lenient_order_columns() -> list[Column]:
    """An order record with every value forced into its column.

    An order without a date was placed on the zero date, as that column can't be
    NULL; one without a ship date, or cancelled, was not shipped.
    """
    return [leading_id("oid").alias("id"),
            F.coalesce(leading_date("ordered"), F.lit(ZERO_DATE)).alias("datePlaced"),
            F.when(~is_cancelled("shipped"), leading_date("shipped")).alias("dateShipped"),
            F.coalesce(leading_id("cid"), F.lit(0).cast("bigint")).alias("customer_id")]


def lenient_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    cf = read_in_order(spark, source_dir, CUSTOMER_FEED)
    city_src = cf.where(~is_blank("zp")).select(
        _zip("zp").alias("zip"), truncated_text("ct", 32).alias("ct"),
        truncated_text("st", 4).alias("st"))
    city = (city_src.groupBy("zip", F.lower("ct"), F.lower("st"))
            .agg(F.min("ct").alias("city"), F.min("st").alias("state")).select(*CITY.columns))
    customers = with_generated_ids(cf.select(
        "_pos", leading_id("id").alias("id"),
        truncated_text("fn", 32).alias("firstName"), truncated_text("ln", 30).alias("lastName"),
        truncated_text("em", 128).alias("email"), truncated_text("s1", 100).alias("address1"),
        F.substring(F.nullif(clean_text("s2"), F.lit("")), 1, 50).alias("address2"),
        F.lit(None).cast("string").alias("phone"),
        parse_date("bd", BIRTHDATE_LAYOUTS).alias("birthdate"),
        F.coalesce(_zip("zp"), F.lit(0).cast(ZIP)).alias("zip")), "id")
    pf = read_in_order(spark, source_dir, PRODUCT_FEED)
    products = with_generated_ids(pf.select(
        "_pos", leading_id("id").alias("id"), truncated_text("name", 128).alias("name"),
        leading_money("price").alias("currentPrice"),
        leading_int32("qoh").alias("availableQuantity")), "id")
    of = read_in_order(spark, source_dir, ORDER_FEED)
    orders = with_generated_ids(of.select("_pos", *lenient_order_columns()), "id")
    lf = read_in_order(spark, source_dir, ORDERLINE_FEED)
    lines = (lf.select(F.coalesce(leading_id("oid"), F.lit(0).cast("bigint")).alias("order_id"),
                       F.coalesce(leading_id("pid"), F.lit(0).cast("bigint")).alias("product_id"))
             .groupBy("order_id", "product_id").agg(F.count(F.lit(1)).cast("int").alias("quantity")))
    return {"City": city, "Customer": customers, "Product": products, "Order": orders,
            "Orderline": lines}


def lenient_server_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load with the server's lenient coercions; rows, generated ids and refused keys per table."""
    wh = fresh_warehouse(spark, "lenient-load")
    specs = {"City": CITY, "Customer": CUSTOMER, "Product": PRODUCT, "Order": ORDER,
             "Orderline": ORDERLINE}
    staged = {}
    for name, df in lenient_tables(spark, source_dir).items():
        cols = specs[name].columns + (["_generated"] if "_generated" in df.columns else [])
        staged[name] = wh.stage(name, df.select(*cols), sort_within=list(specs[name].key))
    wh.commit(staged, {"load": "lenient"})
    parts = []
    for name, spec in specs.items():
        t = wh.read(name)
        generated = F.col("_generated") if "_generated" in t.columns else F.lit(False)
        dup = t.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        parts.append(t.select(F.lit(name).alias("table_name"), F.lit(1).alias("rows"),
                              generated.cast("int").alias("generated_ids"),
                              F.lit(0).alias("refused_keys")))
        parts.append(dup.select(F.lit(name).alias("table_name"), F.lit(0).alias("rows"),
                                F.lit(0).alias("generated_ids"), (F.col("n") - 1).cast("int")
                                .alias("refused_keys")))
    return (reduce(lambda a, b: a.unionByName(b), parts).groupBy("table_name")
            .agg(F.sum("rows").cast("bigint").alias("rows"),
                 F.sum("generated_ids").cast("bigint").alias("generated_ids"),
                 F.sum("refused_keys").cast("bigint").alias("refused_keys")))


def load_order_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order record as a load with strict mode off stores it, zero and partial dates included."""
    return read_feed(spark, source_dir, ORDER_FEED).select(*lenient_order_columns())
