"""New deliveries of customers.csv files: staging and merging into Customer.

Staging parses raw lines into positional records.  Merging cleans each record
as the customer load does, sets aside records that would break the key or the
zip reference (with a reason), and upserts the rest by id: a record replaces
the published customer with the same id, or is added.  Merging the same
delivery again changes nothing further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.model import CUSTOMER, CUSTOMER_FEED_COLUMNS, LOAD_REQUIRED
from shopfloor.operators.joins import attach_counts, flag_matches
from shopfloor.plans.load import working_copy
from shopfloor.plans.normalize import parse_customers
from shopfloor.plans.tables import read_table
from shopfloor.sources.csvtext import stage_records
from shopfloor.sources.feeds import FEED_LINES, read_feed
from shopfloor.sources.store import Warehouse


def classify_delivery(records: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct cleaned customer records with ``reason`` (NULL when they can merge)."""
    cleaned = parse_customers(records.select(*CUSTOMER_FEED_COLUMNS)).distinct()
    cleaned = attach_counts(cleaned, "id", "_versions")
    # Published zips come from a five-digit domain, so broadcasting them is bounded.
    cleaned = flag_matches(cleaned, "zip", cities, "zip", "_zip_ok", salt=CUSTOMER.columns,
                           bounded_parents=True)
    missing = F.lit(False)
    for c in LOAD_REQUIRED["Customer"]:
        missing = missing | F.col(c).isNull()
    reason = (F.when(F.col("id").isNull() | (F.col("id") == 0), "bad_key")
              .when(F.col("_versions") > 1, "conflicting_key")
              .when(missing, "missing_value")
              .when(~F.col("_zip_ok"), "missing_parent"))
    return cleaned.withColumn("reason", reason).drop("_versions", "_zip_ok")


def merge_delivery(wh: Warehouse, records: DataFrame) -> None:
    """Upsert accepted records into Customer; write set-aside records with their reason."""
    customers = read_table(wh, "Customer")
    classified = classify_delivery(records, read_table(wh, "City"))
    accepted = classified.where(F.col("reason").isNull()).select(*CUSTOMER.columns)
    kept = customers.join(accepted.select("id"), "id", "left_anti")
    staged = {
        "Customer": wh.stage("Customer", kept.unionByName(accepted), sort_within=["id"]),
        "quarantine/CustomerDelivery": wh.stage("quarantine/CustomerDelivery",
                                                classified.where(F.col("reason").isNotNull())),
    }
    wh.commit(staged)


# -- query entry points ---------------------------------------------------

def csv_stage_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customers.csv lines parsed into positional string records."""
    return stage_records(read_feed(spark, source_dir, FEED_LINES), CUSTOMER_FEED_COLUMNS)


def merge_customer_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer after upserting the delivered customers.csv records."""
    wh = working_copy(spark, source_dir, "delivery")
    merge_delivery(wh, csv_stage_load(spark, source_dir))
    return read_table(wh, "Customer")
