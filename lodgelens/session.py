"""SparkSession defaults, and the size thresholds operators use to choose join and partitioning strategies."""

import functools
import math
import tempfile
from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

SMALL_TABLE_ROWS = "spark.lodgelens.smallTableRows"
ROWS_PER_TASK = "spark.lodgelens.rowsPerTask"
MAX_FIT_ROWS = "spark.lodgelens.maxFitRows"

_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. SQL settings passed here or to ``spark-submit`` override the defaults."""
    conf = (
        SparkConf()
        .setAppName("lodgelens")
        .setAll(list({**_STARTUP_DEFAULTS, **(overrides or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    active_conf = spark.sparkContext.getConf()
    for key, value in _SQL_DEFAULTS.items():
        if not active_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs in one process may leave the setting out. Its folder lasts as long as that process.
    """
    if root := spark.conf.get("spark.checkpoint.dir", None):
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_process_temp_dir().name


def small_table_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a table or sorting it in a single task."""
    return int(spark.conf.get(SMALL_TABLE_ROWS, "200000"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task, assuming narrow rows."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def max_fit_rows(spark: SparkSession) -> int | None:
    """Return the maximum number of labelled rows used to fit a tree ensemble, or ``None`` if no limit is set."""
    limit = spark.conf.get(MAX_FIT_ROWS, None)
    return None if limit is None else int(limit)


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / rows_per_task(spark)),
    )


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="lodgelens-", ignore_cleanup_errors=True)
