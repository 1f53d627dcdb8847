"""Spark session settings that the jobs rely on, and the library's own tuning settings."""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

# These must be set before the session starts. The jobs build many query plans, often identical ones.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SESSION_DEFAULTS = {
    # One tenant or drop may hold a third of all rows. Joins against a table that is too large to
    # broadcast rely on adaptive execution to split the skewed key, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark estimates broadcast size from size on disk, which underestimates these highly compressed tables.
    "spark.sql.sources.fileCompressionFactor": "8",
    # The JVM does not JIT-compile larger methods, and parsing thirty fields at once can generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


@dataclass(frozen=True)
class IntSetting:
    """An integer setting in the session configuration. It affects how work is partitioned, never the results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Input files are parsed in blocks of about this size.
BLOCK_BYTES = IntSetting("spark.tarebook.blockBytes", 1 << 20)
# Exports with more lines than this are written in parts by multiple tasks.
PART_LINES = IntSetting("spark.tarebook.partLines", 20_000)
# A group with up to this many rows is processed by a single task, even if it makes up most of the table.
SMALL_GROUP_ROWS = IntSetting("spark.tarebook.smallGroupRows", 20_000)
# A tenant table's bucket count doubles when the average rows per bucket exceeds this.
BUCKET_ROWS = IntSetting("spark.tarebook.bucketRows", 4_000_000)
# After this many appends to a table or bucket, its small files are compacted.
APPENDS_PER_REWRITE = IntSetting("spark.tarebook.appendsPerRewrite", 30)
# Narrow lookup tables with up to this many rows are broadcast, memory permitting, to avoid shuffling wide rows.
LOOKUP_ROWS = IntSetting("spark.tarebook.lookupRows", 2_000_000)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def smallest_heap(spark: SparkSession) -> int:
    """Return the minimum heap size in bytes across the driver and any executors."""
    roles = ["driver"] if is_single_process(spark) else ["driver", "executor"]
    sizes = (
        re.match(
            r"\s*(\d+)([bkmgt]?)", spark.conf.get(f"spark.{role}.memory", "1g").lower()
        )
        for role in roles
    )
    return min(int(size[1]) * 1024 ** "bkmgt".index(size[2] or "m") for size in sizes)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session defaults without overriding explicitly configured values."""
    defaults = dict(SESSION_DEFAULTS)
    if is_single_process(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def open_session(app_name: str = "tarebook") -> SparkSession:
    """Get or create the session for a command-line run. Master and resources come from ``spark-submit``."""
    return configure(
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
