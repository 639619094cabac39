"""Sources and sinks for the streaming jobs."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens import schemas
from lodgelens.schemas import Schema
from lodgelens.sources import files
from lodgelens.sources.tables import (
    conform_to_schema,
    is_committed,
    literal_table,
    read_table,
    write_part,
)

# A data directory's path relative to the table root, and its size in bytes.
Part = tuple[str, int]


def read_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream, converting NaN to null."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no table at {path}")
    if not files.is_folder(spark, path):
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        path = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path)[:-1]) + f"[{str(path)[-1]}]"
    reader = spark.readStream.schema(schemas.to_ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform_to_schema(reader.parquet(str(path)), schema)


@dataclass(frozen=True)
class AppendTable:
    """A sink that appends each micro-batch to a plain Parquet table exactly once, regardless of existing rows.

    Each batch is written under ``staging``, and its files are then moved into the table. Replaying a batch that
    is already staged skips the write and moves only the remaining files.
    """

    spark: SparkSession
    folder: str
    staging: str
    schema: Schema

    def __post_init__(self) -> None:
        if "_spark_metadata" in (
            file_names := files.list_names(self.spark, self.folder)
        ):
            raise FileExistsError(
                f"{self.folder} belongs to a file sink, whose readers would not see added rows"
            )
        if file_names and dict(read_table(self.spark, self.folder).dtypes) != dict(
            self.schema
        ):
            raise FileExistsError(
                f"{self.folder} holds a table with other columns, so nothing is added to it"
            )

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch. Can be passed directly to ``foreachBatch``."""
        batch_name = f"batch-{batch_id:012d}"
        if not is_committed(self.spark, self.staging, batch_name):
            write_part(batch_df, self.staging, batch_name)
        for name in files.list_names(self.spark, files.join(self.staging, batch_name)):
            if name.startswith("part-"):
                files.move(
                    self.spark,
                    files.join(self.staging, batch_name, name),
                    files.join(self.folder, name),
                )

    def read(self) -> DataFrame:
        return _read_parquet(
            self.spark,
            [self.folder] if files.exists(self.spark, self.folder) else [],
            self.schema,
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read Parquet sink whose upsert cost scales with the batch size rather than the table size.

    Keys are hashed into ``buckets``, and each batch adds one part per affected bucket. A manifest, replaced
    last, lists the committed parts. For each key, readers select the greatest row by ``order``, breaking ties by
    latest batch, or earliest if ``keep_first`` is set. When a bucket reaches ``max_parts``, its newer parts are
    compacted. An older part is included only once they total half its size, which limits write amplification.
    """

    spark: SparkSession
    folder: str
    schema: Schema
    keys: Sequence[str]
    order: Sequence[str] = ()
    keep_first: bool = False
    buckets: int = 16
    max_parts: int = 32

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch that has at most one row per key. Can be passed directly to ``foreachBatch``."""
        manifest = self._manifest()
        if batch_id <= manifest["batch"]:
            # A replayed batch is already committed, but it must still be evaluated for the streaming state to advance.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        num_buckets = manifest["buckets"]
        parts = manifest["parts"]
        batch_priority = F.lit(-batch_id if self.keep_first else batch_id).cast(
            "bigint"
        )
        versioned_df = conform_to_schema(batch_df, self.schema).withColumn(
            "_batch", batch_priority
        )

        to_compact = []
        for bucket, part in self._write(
            versioned_df, f"batch-{batch_id:012d}", num_buckets
        ).items():
            parts[bucket] = [*parts.get(bucket, ()), part]
            if len(parts[bucket]) >= self.max_parts:
                num_retained = _parts_to_keep(parts[bucket])
                parts[bucket], to_compact = parts[bucket][:num_retained], [
                    *to_compact,
                    *parts[bucket][num_retained:],
                ]
        if to_compact:
            for bucket, part in self._write(
                self._latest(self._rows(to_compact)),
                f"merged-{batch_id:012d}",
                num_buckets,
            ).items():
                parts[bucket].append(part)
        files.write_json_atomic(
            self.spark,
            files.join(self.folder, "_manifest.json"),
            manifest | {"batch": batch_id},
        )

    def read(self) -> DataFrame:
        """Return the current row for each key. Only buckets with multiple parts are shuffled."""
        buckets = self._manifest()["parts"].values()
        single_part_df = self._rows(parts[0] for parts in buckets if len(parts) == 1)
        multi_part_df = self._rows(
            chain.from_iterable(parts for parts in buckets if len(parts) > 1)
        )
        return single_part_df.unionByName(self._latest(multi_part_df)).drop("_batch")

    def _manifest(self) -> dict:
        manifest = files.read_json(
            self.spark, files.join(self.folder, "_manifest.json")
        )
        return manifest or {"batch": -1, "buckets": self.buckets, "parts": {}}

    def _write(self, df: DataFrame, name: str, num_buckets: int) -> dict[str, Part]:
        """Write one part per bucket and return the parts keyed by bucket."""
        folder = files.join(self.folder, name)
        bucketed_df = df.withColumn(
            "key_bucket", F.pmod(F.xxhash64(*self.keys), F.lit(num_buckets))
        )
        bucketed_df.hint("rebalance", "key_bucket").write.parquet(
            folder, mode="overwrite", partitionBy="key_bucket"
        )
        bucket_dirs = [
            bucket
            for bucket in files.list_names(self.spark, folder)
            if bucket.startswith("key_bucket=")
        ]
        sizes = {
            bucket: files.total_bytes(self.spark, files.join(folder, bucket))
            for bucket in bucket_dirs
        }
        return {
            bucket: (files.join(name, bucket), size) for bucket, size in sizes.items()
        }

    def _rows(self, parts: Iterable[Part]) -> DataFrame:
        paths = [files.join(self.folder, name) for name, _ in parts]
        return _read_parquet(self.spark, paths, {**self.schema, "_batch": "bigint"})

    def _latest(self, df: DataFrame) -> DataFrame:
        sort_columns = dict.fromkeys(
            [
                *self.order,
                "_batch",
                *(name for name in self.schema if name not in self.keys),
            ]
        )
        latest_df = df.groupBy(*self.keys).agg(
            F.max(F.struct(*sort_columns)).alias("row")
        )
        return latest_df.select(*self.keys, "row.*").select(*self.schema, "_batch")


def _parts_to_keep(parts: Sequence[Part]) -> int:
    """Return how many of a bucket's oldest parts are too large to be worth compacting."""
    num_retained = (len(parts) - 1) // 2
    while num_retained and parts[num_retained - 1][1] <= 2 * sum(
        size for _, size in parts[num_retained:]
    ):
        num_retained -= 1
    return num_retained


def _read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: Schema
) -> DataFrame:
    return (
        spark.read.schema(schemas.to_ddl(schema)).parquet(*paths)
        if paths
        else literal_table(spark, [], schema)
    )
