"""Load corpus tables and validate their required columns."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.functions.columns import require_columns
from lodgelens.sources.tables import read_table, table_path

# Required columns for each table. Additional columns pass through unchanged.
CORPUS_TABLES = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id",),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = read_table(spark, table_path(data_dir, name))
    require_columns(df, CORPUS_TABLES[name], table=name)
    return df
