"""Spark session setup for the CLI."""

from __future__ import annotations

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

_LIBRARY_ROOT = str(Path(__file__).resolve().parents[1])

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Batches and iterations repeat the same plans. These settings let them reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session and apply tuning defaults for any unset options.

    The library also works with any other session. Results are independent of the session time zone
    and ANSI mode: timestamps are timezone-naive, and invalid casts and divisions return null.
    """
    builder = SparkSession.builder.appName("tickertone")
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _get_tuning_defaults(spark).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library to local workers' PYTHONPATH so they can import it without installation."""
    sc = spark.sparkContext
    search_path = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and _LIBRARY_ROOT not in search_path:
        path_entries = filter(None, [*search_path, _LIBRARY_ROOT])
        sc.environment["PYTHONPATH"] = os.pathsep.join(path_entries)


def _get_tuning_defaults(spark: SparkSession) -> dict[str, str]:
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return {
            # Optimise skewed joins even if that adds a shuffle for the downstream operator.
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            # Streaming state grows with tickers and days, and may exceed executor heap memory.
            "spark.sql.streaming.stateStore.providerClass": (
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
            ),
        }
    # Spark's defaults target clusters. In local mode they leave cores idle or launch excess tasks.
    num_cores = str(sc.defaultParallelism)
    return {
        "spark.sql.shuffle.partitions": num_cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    }
