"""Reading the raw feeds and change feeds.

Feeds are stored as Parquet tables named after the feed inside one folder;
``read_feed`` loads one by name.  ``read_text_lines`` reads raw CSV files as
numbered lines, the form the staging parser takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The raw record feeds, all columns nullable strings, bound by position.
CUSTOMER_FEED = "customer_feed"
PRODUCT_FEED = "product_feed"
ORDER_FEED = "order_feed"
ORDERLINE_FEED = "orderline_feed"
RAW_FEEDS = (CUSTOMER_FEED, PRODUCT_FEED, ORDER_FEED, ORDERLINE_FEED)

# Change and request feeds.
ORDERLINE_CHANGES = "orderline_changes"
PRICE_UPDATES = "price_updates"
KEY_REQUESTS = "key_requests"
FEED_LINES = "feed_lines"

SCHEMAS = {
    CUSTOMER_FEED: "id string, fn string, ln string, ct string, st string, zp string, "
                   "s1 string, s2 string, em string, bd string",
    PRODUCT_FEED: "id string, name string, price string, qoh string",
    ORDER_FEED: "oid string, cid string, ordered string, shipped string",
    ORDERLINE_FEED: "oid string, pid string",
    ORDERLINE_CHANGES: "seq bigint, ts timestamp, op string, order_id bigint, "
                       "product_id bigint, quantity int, received_at timestamp",
    PRICE_UPDATES: "seq bigint, ts timestamp, product_id bigint, new_price decimal(6,2), "
                   "received_at timestamp",
    KEY_REQUESTS: "request_id bigint, requested_at timestamp, entity string, action string, "
                  "old_key string, new_key string",
    FEED_LINES: "file string, line_no bigint, line string",
}


def feed_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One feed table, with its declared columns in their declared order."""
    df = spread(spark.read.parquet(feed_path(source_dir, name)))
    schema = T._parse_datatype_string(SCHEMAS[name]) if name in SCHEMAS else None
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def spread(df: DataFrame) -> DataFrame:
    """Spread a feed that arrives in fewer splits than there are cores.

    Parsing dirty text is CPU work; a feed stored as one small file would be
    parsed by one task.  Large feeds already split into many tasks and are left
    as they are, so this adds no shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def stream_feed(spark: SparkSession, source_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed read as a stream of the Parquet files that arrive for it.

    Everything called ``<name>*.parquet`` inside ``source_dir`` belongs to the
    feed, single files and folders of part files alike; new files are picked up
    as they appear.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as ``(file, line_no, line)``, one row per line, numbered from 1.

    Each file is read whole by one task, which is what numbering its lines
    needs; deliveries are many moderate files, so the work still spreads.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("value"))
    parts = F.split("value", "\n", -1)
    # A final newline ends the last line rather than starting an empty one.
    parts = F.when(F.element_at(parts, -1) == F.lit(""),
                   F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    lines = files.select("file", F.posexplode(parts).alias("pos", "line"))
    return lines.select("file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
