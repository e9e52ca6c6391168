"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
from collections.abc import Callable

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with
# skew-join splitting and partition coalescing, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

WAREHOUSE_CONF = "spark.shopfloor.warehouse.dir"


def build_session(master: str | None = None, app: str = "shopfloor",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is where lineage is cut and tables are
    written).  Only a local-mode session without one gets a fresh folder of its
    own, so single-machine runs and tests work out of the box.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="shopfloor-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def warehouse_base(spark: SparkSession) -> str:
    """Root folder for warehouses: ``shopfloor.warehouse.dir`` or a folder in the shared dir."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return shared_dir(spark) + "/shopfloor-warehouse"


def describe(spark: SparkSession, text: str) -> None:
    """Label the Spark jobs that follow (shown in event logs and job listings)."""
    spark.sparkContext.setJobDescription(text)


def run_together(tasks: dict[str, Callable[[], object]], workers: int = 4) -> dict[str, object]:
    """Run independent Spark actions from a few threads so their jobs share the cluster.

    Each task is a function that submits its own jobs (for example a write);
    results come back by name.  The first failure is raised after all finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
