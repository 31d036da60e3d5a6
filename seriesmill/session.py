"""Spark session configuration for the CLI and per-step size limits. These settings do not affect results."""

import os
import re
import sys
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Landed files are a few kilobytes each; the default of 4 MB would leave tasks nearly empty.
    "spark.sql.files.openCostInBytes": "512k",
    # A run or micro-batch has more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The jobs add no JARs, so streaming queries can share compiled code with their parent session.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)
if sys.platform == "linux":
    _JVM_OPTIONS += (
        " -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=VFORK"
    )

LOCAL_MODE_SETTINGS = {
    "spark.driver.extraJavaOptions": _JVM_OPTIONS,
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # On local disk, listing around 100 year partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Skip checksum files: without its native library, Hadoop spawns a process for every file it creates.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}

_caps_lock = Lock()
_cap_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str | None] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit or the cluster defaults supply it."""
    builder = SparkSession.builder.appName("seriesmill").config(map=SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_MODE_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def _parse_size_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def size_capped(spark: SparkSession, setting: str, n_bytes: int) -> Iterator[None]:
    """Cap a size setting at `n_bytes`. Contexts may overlap across threads; the last to exit restores it."""
    key = spark, setting
    with _caps_lock:
        if not _cap_ref_counts[key]:
            _original_conf_values[key] = spark.conf.get(setting, None)
        spark.conf.set(
            setting, min(n_bytes, _parse_size_bytes(spark.conf.get(setting)))
        )
        _cap_ref_counts[key] += 1
    try:
        yield
    finally:
        with _caps_lock:
            _cap_ref_counts[key] -= 1
            if not _cap_ref_counts[key]:
                del _cap_ref_counts[key]
                if (original_value := _original_conf_values.pop(key)) is None:
                    spark.conf.unset(setting)
                else:
                    spark.conf.set(setting, original_value)
