"""Column expressions and joins shared by the document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.columns import unique_column_name
from lodgelens.operators.joins import join_salted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = "struct<id: bigint, content: bigint>"


def text_of(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def document_key(*extra_cols: Column) -> Column:
    """Build a composite key of id and content hash, to distinguish documents even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64(text_of(), *extra_cols).alias("content"),
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    A named column is not enough: a downstream filter can make Spark inline its expression into each array function
    that uses it, where it would be re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any existing column with the same name."""
    name = unique_column_name(df, "_fields")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def join_document_results(
    docs: DataFrame, key: Column, results: DataFrame, value_col: str
) -> tuple[DataFrame, str]:
    """Left-join ``value_col`` from ``results``, which has one row per ``doc``. Unmatched documents get null.

    Returns the joined DataFrame and the name of the added column, chosen to avoid existing column names.
    """
    key_name = unique_column_name(docs, "_doc")
    value_name = unique_column_name(docs, f"_{value_col}")
    lookup = results.select(
        F.col("doc").alias(key_name), F.col(value_col).alias(value_name)
    )
    return (
        join_salted(docs.withColumn(key_name, key), lookup, [key_name]).drop(key_name),
        value_name,
    )


def sha256(text: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of the text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)
