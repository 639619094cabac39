"""Read and write pipeline tables. Paths ending in ``.csv`` are CSV with a header; all others are Parquet."""

import hashlib
import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgelens import schemas
from lodgelens.functions.columns import column, quoted, require_columns
from lodgelens.functions.text import format_boolean, parse_as
from lodgelens.schemas import Schema
from lodgelens.sources import files

# RFC 4180: quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TABLE_FILES_GLOB = "part-*,_SUCCESS,_temporary,_report.json,.*.crc"
_FINISHED = "_FINISHED"


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a standard table from a data directory using its declared schema."""
    return read_table(spark, table_path(data_dir, name), schemas.STANDARD_TABLES[name])


def read_table(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    required: Iterable[str] | None = None,
    keep_extra: bool = False,
) -> DataFrame:
    """Read a table, casting columns by name to their declared types and replacing NaN with null.

    All declared columns must be present unless ``required`` lists a subset. Undeclared columns are dropped
    unless ``keep_extra`` is set. Without a schema, Parquet types are preserved and CSV types are inferred.
    """
    raw_df = _open(spark, str(path), infer_types=schema is None)
    if schema is not None:
        require_columns(
            raw_df, schema if required is None else required, table=str(path)
        )
    return conform_to_schema(raw_df, schema or {}, keep_extra or schema is None)


def conform_to_schema(
    df: DataFrame, schema: Schema, keep_extra: bool = False
) -> DataFrame:
    """Select and cast the declared columns present in ``df``, in schema order, replacing NaN with null."""
    source_types = dict(df.dtypes)
    target_types = {
        name: dtype for name, dtype in schema.items() if name in source_types
    }
    if keep_extra:
        target_types |= {
            name: dtype for name, dtype in source_types.items() if name not in schema
        }
    return df.select(
        [
            _cast_column(name, source_types[name], dtype)
            for name, dtype in target_types.items()
        ]
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return conform_to_schema(df, {}, keep_extra=True)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame of settings or results as a local relation, which needs no Python tasks."""
    struct = StructType.fromDDL(schemas.to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to ``path``, overwriting any existing table, and return a DataFrame that reads it back.

    The output is partitioned by the ``partition_by`` column, if given. A path containing non-table files is
    rejected, so a mistyped argument cannot overwrite unrelated data.
    """
    path, spark = str(path), df.sparkSession
    if not _contains_only_table_files(spark, path, partition_by):
        raise FileExistsError(
            f"{path} holds something other than a written table, so it is not replaced"
        )
    if not _is_csv(path):
        df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
        return spark.read.schema(df.schema).parquet(path)
    if partition_by:
        raise ValueError("only Parquet tables can be partitioned")
    writer = replace_nan_with_null(df).write.options(**_CSV_DIALECT)
    writer.csv(path, mode="overwrite", emptyValue="", lineSep="\n")
    return spark.read.options(**_CSV_DIALECT).csv(
        path, schema=df.schema, multiLine=True, lineSep="\n"
    )


def write_part(df: DataFrame, folder: str, name: str) -> None:
    """Write one part of an incremental table, then write its commit marker."""
    df.write.parquet(files.join(folder, name), mode="overwrite")
    files.write_bytes(df.sparkSession, files.join(folder, name, _FINISHED), b"")


def list_committed_parts(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the parts that have a commit marker."""
    return [
        name
        for name in files.list_names(spark, folder)
        if is_committed(spark, folder, name)
    ]


def is_committed(spark: SparkSession, folder: str, name: str) -> bool:
    return files.exists(spark, files.join(folder, name, _FINISHED))


def fingerprint(spark: SparkSession, paths: Sequence[str], *settings: object) -> str:
    """Return a short hash that changes when the settings change or a table file is added, removed or rewritten.

    The hash uses file paths, sizes and modification times. File contents are not read.
    """
    if missing_paths := [path for path in paths if not files.exists(spark, path)]:
        raise FileNotFoundError(f"there is no table at {missing_paths[0]}")
    file_stats = None
    if paths:
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(list(map(str, paths)))
        )
        file_stats = files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    return hashlib.sha256(json.dumps([file_stats, settings]).encode()).hexdigest()[:16]


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    if source_type == "string" and target_type != "string":
        return parse_as(column(name), target_type).alias(name)
    if source_type == "boolean" and target_type == "string":
        return format_boolean(column(name)).alias(name)
    expr = (
        quoted(name)
        if source_type == target_type
        else f"CAST({quoted(name)} AS {target_type})"
    )
    if target_type in ("float", "double"):
        expr = f"nanvl({expr}, NULL)"
    return F.expr(f"{expr} AS {quoted(name)}")


def _contains_only_table_files(
    spark: SparkSession, path: str, partition_by: str | None = None
) -> bool:
    if not partition_by:
        return files.contains_only(spark, path, f"{{{_TABLE_FILES_GLOB}}}")
    partition_dirs = [
        files.join(path, name)
        for name in files.list_names(spark, path)
        if name.startswith(f"{partition_by}=")
    ]
    is_table = files.contains_only(
        spark, path, f"{{{_TABLE_FILES_GLOB},{partition_by}=*}}"
    )
    return is_table and all(
        _contains_only_table_files(spark, folder) for folder in partition_dirs
    )


def _is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(".csv")


def _open(spark: SparkSession, path: str, infer_types: bool) -> DataFrame:
    try:
        if _is_csv(path):
            reader = spark.read.options(**_CSV_DIALECT)
            return reader.csv(
                path, multiLine=True, inferSchema=infer_types, enforceSchema=False
            )
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"there is no table at {path}") from None
        raise
