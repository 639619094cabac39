"""Helpers for running NumPy kernels on Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgelens.sources.workspace import ship_package

Columns = dict[str, Any]

# Kernels need tens of bytes of working memory per byte of text, so batches are kept small.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20

_SLICE_VALUES = 2**14
_TASKS_PER_SUM = 1000


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and set the Arrow batch byte limit unless it is already configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def make_arrow_udf(
    spark: SparkSession, kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a kernel that operates on Arrow arrays as a UDF."""
    prepare_session(spark)
    # The kernels are deterministic, but the nondeterministic flag stops Spark re-evaluating them in a later filter.
    return F.arrow_udf(
        lambda *arrays: kernel(*arrays), return_type
    ).asNondeterministic()


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply a kernel to each partition's Arrow batches. The kernel yields dicts of column name to values."""
    prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(cols, schema=arrow_schema) for cols in kernel(batches)
        ),
        spark_schema,
    )


def map_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a kernel to one Arrow batch at a time using ``map_partitions``."""
    return map_partitions(df, lambda batches: map(kernel, batches), schema)


def sum_over_partitions(
    df: DataFrame, kernel: Callable[[Iterator[pa.RecordBatch]], np.ndarray], length: int
) -> np.ndarray:
    """Return the element-wise sum of the fixed-length arrays that a kernel computes for each partition.

    The arrays are sliced and aggregated in two stages, so no single task's input scales with the whole table.
    """
    schema = "start int, values array<double>"

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        values = kernel(batches)
        for start in range(0, length, _SLICE_VALUES):
            if (chunk := values[start : start + _SLICE_VALUES]).any():
                yield {"start": [start], "values": [chunk.astype(np.float64)]}

    def sum_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, chunk in zip(
                batch["start"].to_pylist(),
                to_numpy_arrays(batch["values"]),
                strict=True,
            ):
                totals[start] = totals.get(start, 0) + chunk
        return (
            {"start": [start], "values": [total]} for start, total in totals.items()
        )

    slices = map_partitions(df, emit_slices, schema).withColumn(
        "team", F.floor(F.spark_partition_id() / _TASKS_PER_SUM)
    )
    subtotals = map_partitions(slices.repartition("start", "team"), sum_slices, schema)
    total = np.zeros(length)
    for batch in (
        map_partitions(subtotals.repartition("start"), sum_slices, schema)
        .toArrow()
        .to_batches()
    ):
        for start, chunk in zip(
            batch["start"].to_pylist(), to_numpy_arrays(batch["values"]), strict=True
        ):
            total[start : start + len(chunk)] = chunk
    return total


def flatten_list_column(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and its offsets, including the final end offset."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_numpy_arrays(lists: pa.Array) -> list[np.ndarray]:
    """Convert a list column to one NumPy array per row. Null lists become empty arrays."""
    values, offsets = flatten_list_column(lists)
    return [
        values[start:end]
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
    ]


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from flat values and offsets. The inverse of ``flatten_list_column``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
