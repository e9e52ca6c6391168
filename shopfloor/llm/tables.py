"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.session import shared_dir

# Settings of a write: its shuffle files are freed when it ends, as nothing reads them again, and rows go to
# Python in small batches, as each of a task's batches is held several times over and rows may be large.
WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    This cuts lineage in a way that survives lost executors, keeps work that
    several later steps need from being repeated, and gives the planner real
    sizes to choose joins by.  Each call writes to a folder of its own, which
    stays until the owner of the shared folder clears it, so it is compressed well.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    before = {key: spark.conf.get(key, None) for key in WRITE_CONF}
    for key, value in WRITE_CONF.items():
        spark.conf.set(key, value)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, id, text, row): ``docs`` as structs, with a number of its own for each row, as a written table.

    Ids may be NULL or repeat, so rows that are to be dropped are told by their number.
    """
    columns = [F.col(f"`{name}`") for name in docs.columns]
    rows = written(docs.select(F.struct(*columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "rows")
    return rows.select("doc", F.col("doc")[id_col].alias("id"), F.col("doc")[text_col].alias("text"), "row")
