"""Retail order warehouse on Spark.

Cleans raw customer, product, order and order-line feeds into typed, keyed
tables; checks and maintains their keys; builds nested JSON reports; and keeps a
materialized buyers table and a price-change log current from batch or
streaming change feeds.  Every job is a DataFrame plan: Spark partitions,
shuffles and checkpoints the work.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
