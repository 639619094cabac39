"""Parse delivered CSV files stored one file per row, each with its own header.

Spark's CSV reader applies one column order to all files and cannot read from a column, so records and fields are
extracted with regular expressions. Possessive quantifiers prevent backtracking, regardless of file size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.text import parse_number
from lodgelens.schemas import Schema
from lodgelens.sources.workspace import repartition_scan

STATUS = "status"

# A quote starts a quoted field only as the field's first character; elsewhere it is a literal.
_QUOTED_PATTERN = r'(?<![^,\n])"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf'(?:{_QUOTED_PATTERN}|[^"\r\n]++|"|\r(?!\n))++'
_FIELD_PATTERN = rf"((?:{_QUOTED_PATTERN})?+[^,]*+),"


def parse_deliveries(deliveries: DataFrame, schema: Schema) -> DataFrame:
    """Parse all files into records matching ``schema``, each with a ``status`` of accepted or quarantined.

    A record is accepted if its field count matches its file's header. Otherwise it is quarantined, with the raw
    record stored in ``fault``. Empty, unparseable and missing fields become null.
    """
    # Operating on whole arrays keeps the generated code small enough for the JVM to compile.
    raw_values = F.transform(
        "positions", lambda position: _unquote(F.get("fields", position))
    )
    double_mask = F.lit([dtype == "double" for dtype in schema.values()])
    double_values = F.zip_with(
        "texts",
        double_mask,
        lambda text, is_double: F.when(is_double, parse_number(text)),
    )
    cast_exprs = [
        (
            f"doubles[{index}] AS `{name}`"
            if dtype == "double"
            else f"try_cast(texts[{index}] AS {dtype}) AS `{name}`"
        )
        for index, (name, dtype) in enumerate(schema.items())
    ]
    fault_expr = (
        "struct(record_no, expected_fields, array_size(fields) AS found_fields, record)"
    )
    status_expr = f"IF(fault IS NULL, 'accepted', 'quarantined') AS {STATUS}"
    return (
        repartition_scan(_split_records(deliveries, list(schema)))
        .withColumn("fields", _fields(F.col("record")))
        .withColumn(
            "fault",
            F.expr(f"IF(array_size(fields) = expected_fields, NULL, {fault_expr})"),
        )
        .withColumn("texts", F.when(F.isnull("fault"), raw_values))
        .withColumn("doubles", double_values)
        .selectExpr("file_id", *cast_exprs, "fault", status_expr)
    )


def split_by_status(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return accepted and quarantined records. Materialize ``parsed_df`` first to avoid parsing each file twice."""
    is_accepted = F.col(STATUS) == "accepted"
    return parsed_df.filter(is_accepted).drop("fault", STATUS), parsed_df.filter(
        ~is_accepted
    ).select("file_id", "fault.*")


def _split_records(deliveries: DataFrame, column_names: list[str]) -> DataFrame:
    """Explode each file into one row per data record, with the header ``positions`` of ``column_names``."""
    records = F.regexp_extract_all(
        F.regexp_replace("content", "\\A\ufeff", ""), F.lit(_RECORD_PATTERN), 0
    )
    positions = F.transform(
        F.lit(column_names),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    return (
        deliveries.select("file_id", records.alias("records"))
        .withColumn("header", F.transform(_fields(F.get("records", 0)), _unquote))
        .withColumns(
            {"positions": positions, "expected_fields": F.array_size("header")}
        )
        .selectExpr(
            "file_id",
            "positions",
            "expected_fields",
            "posexplode_outer(records) AS (record_no, record)",
        )
        .filter("record_no > 0")
    )


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
