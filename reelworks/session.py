"""Spark session configuration tuned for these jobs. The jobs produce the same results in any other session."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Settings applied during writes, in any session.
WRITE_SETTINGS = {
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, shuffle files stay on the executors' disks until the garbage collector happens to run.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution (AQE) broadcasts a join side if it is small enough, and otherwise splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parquet is far smaller on disk than in memory, so scale up the size estimate used for broadcast decisions.
    "spark.sql.sources.fileCompressionFactor": "4",
    # One job can generate more classes than the default cache size of 100, and streaming queries reuse them repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # AQE regenerates the full plan description after every stage, even if it is never viewed.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maximum build-side bytes per task for a shuffled hash join. Unlike a sort, the hash table cannot spill to disk.
MAX_HASH_JOIN_BYTES = 16 << 20


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("reelworks").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {
        name: previous
        for name, value in settings.items()
        if (previous := spark.conf.get(name, None)) != value
    }
    for name in previous_settings:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name, previous in previous_settings.items():
            if previous is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous)


def join_heavy_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark for writing the results of many joins and aggregations on IDs.

    Joins use a shuffled hash join if every partition of one side is small at runtime, and a sort-merge join otherwise.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    n_bytes = str(
        min(
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                advisory_size
            ),
            MAX_HASH_JOIN_BYTES,
        )
    )
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": n_bytes,
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": n_bytes,
        # The first-level aggregation map takes a full memory page per task, and high-cardinality IDs overflow it at once.
        "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
        "spark.sql.ui.explainMode": SETTINGS["spark.sql.ui.explainMode"],
    }
    return overridden(spark, settings)
