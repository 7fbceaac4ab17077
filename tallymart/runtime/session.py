"""Spark session helpers. Only the CLI creates a session; library code uses the caller's."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Running totals never expire, so their state must be stored off-heap.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Applied only to keys not already set by spark-submit or the cluster defaults.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run starts several streams with the same plans; these settings let them share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Plans are rebuilt for every batch, and capturing each column's call site adds JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a config value for the duration of a ``with`` block, unless it is already set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def get_or_create_session() -> SparkSession:
    """Return the active session, or create one with the data mart's defaults."""
    active_session = SparkSession.getActiveSession()
    if active_session:
        return active_session
    conf = SparkContext.getOrCreate(SparkConf().setAppName("tallymart")).getConf()
    missing_defaults = {
        key: value for key, value in DEFAULTS.items() if not conf.contains(key)
    }
    return SparkSession.builder.config(map=missing_defaults).getOrCreate()
