"""Checkpoint intermediate results to the cluster's shared storage so they survive executor loss."""

import io
import threading
import uuid
import zipfile
from dataclasses import dataclass, replace
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lodgelens.functions.columns import quoted
from lodgelens.session import checkpoint_root, small_table_rows
from lodgelens.sources import files

SMALL_TABLE_BYTES = 32 * 2**20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.RLock()
_applications_with_package: set[str] = set()


def app_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    with _setup_lock:
        if not sc.getCheckpointDir():
            root = checkpoint_root(spark)
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, for jobs with no explicit output path."""
    return files.join(app_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Spark deletes its shuffle files as soon as it is stored."""
    conf = df.sparkSession.conf
    app_checkpoint_dir(df.sparkSession)
    # A DataFrame captures this setting at creation, so enable it for this DataFrame only.
    with _setup_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
        conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            df_with_cleanup = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
    return df_with_cleanup.checkpoint()


@dataclass(frozen=True)
class Staged:
    """A DataFrame with at most ``rows`` rows. Operators use this bound to choose between broadcast and shuffle."""

    frame: DataFrame
    rows: int
    is_small: bool

    def reduced_to(self, df: DataFrame) -> "Staged":
        """Wrap a filter or aggregate of this table, reusing the size bound if it is small and staging otherwise."""
        return replace(self, frame=df) if self.is_small else stage(df)

    def gathered(self) -> DataFrame:
        """Return the DataFrame, coalesced to one partition if small so that grouping and sorting avoid a shuffle."""
        return self.frame.coalesce(1) if self.is_small else self.frame


def stage(table: DataFrame | Staged) -> Staged:
    """Checkpoint a table, collecting its row count and estimated size in the same pass."""
    if isinstance(table, Staged):
        return table
    row_bytes_sql = " + ".join(
        _estimated_bytes_sql(quoted(field.name), field.dataType)
        for field in table.schema
    )
    observation = Observation()
    df = checkpoint(
        table.observe(
            observation,
            F.expr("count(*) AS rows"),
            F.expr(f"sum({row_bytes_sql}) AS bytes"),
        )
    )
    stats = observation.get
    row_count = stats["rows"]
    total_bytes = stats["bytes"] or 0
    return Staged(
        df,
        row_count,
        row_count <= small_table_rows(table.sparkSession)
        and total_bytes <= SMALL_TABLE_BYTES,
    )


def bounded(df: DataFrame, max_rows: int) -> Staged:
    """Wrap a narrow DataFrame known to have at most ``max_rows`` rows, such as a per-column summary."""
    return Staged(df, max_rows, max_rows <= small_table_rows(df.sparkSession))


def repartition_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, so expensive per-row work uses every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not the executors have it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _setup_lock:
        if sc.applicationId in _applications_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = new_folder(spark, package_dir.name) + ".zip"
        files.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _applications_with_package.add(sc.applicationId)


def _estimated_bytes_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(dtype, StringType | BinaryType):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "8L",
                *(
                    _estimated_bytes_sql(f"{expr}.{quoted(f.name)}", f.dataType)
                    for f in dtype
                ),
            ]
        )
    if isinstance(dtype, ArrayType):
        item_bytes_sql = _estimated_bytes_sql("item", dtype.elementType)
        if item_bytes_sql == "8L":
            return f"16L + 8L * coalesce(array_size({expr}), 0)"
        return f"16L + coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_bytes_sql}), 0)"
    return "8L"
