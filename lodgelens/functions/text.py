"""Column expressions for parsing strings. Malformed input returns null instead of raising an error."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Boolean representations used in the source data.
TRUE_SPELLINGS = ("t", "True", "1")
FALSE_SPELLINGS = ("f", "False", "0")

_BLANK_ITEM = r"(?U:\s*+)(?:,|[{}]*+\z)"
_DECIMAL = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace, including the tabs and non-breaking spaces that ``trim`` ignores."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def extract_number(text: Column, pattern: str) -> Column:
    """Extract the first capture group of the first ``pattern`` match as a double."""
    return F.regexp_extract(text, pattern, 1).try_cast("double")


def parse_number(text: Column) -> Column:
    """Parse a decimal number. Unlike a cast, this treats ``nan``, ``inf`` and ``1f`` as invalid."""
    return extract_number(text, _DECIMAL)


def parse_percent(text: Column) -> Column:
    """Parse a percentage with an optional percent sign: ``95%`` and ``95.0`` both return 95.0."""
    return parse_number(F.replace(text, F.lit("%")))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string as the given Spark SQL type."""
    if data_type == "string":
        return text
    return parse_number(text) if data_type == "double" else text.try_cast(data_type)


def parse_boolean(text: Column, default: bool | None = None) -> Column:
    """Parse a boolean string, returning ``default`` for null or unrecognised values."""
    return (
        F.when(text.isin(*TRUE_SPELLINGS), True)
        .when(text.isin(*FALSE_SPELLINGS), False)
        .otherwise(default)
    )


def format_boolean(flag: Column) -> Column:
    """Format a boolean as the string ``True`` or ``False``."""
    return F.when(flag, "True").when(~flag, "False")


def count_items(items: Column) -> Column:
    """Count the non-blank items in ``{a,"b"}`` or ``a, b``. Every comma is a delimiter, and null returns 0."""
    # Counting the commas and the rare blank items is several times faster than splitting the string.
    comma_count = F.octet_length(items) - F.octet_length(F.replace(items, F.lit(",")))
    blanks_after_comma = F.regexp_count(items, F.lit(f",(?={_BLANK_ITEM})"))
    has_first_item = ~items.rlike(r"\A[{}]*+" + _BLANK_ITEM)
    return F.coalesce(
        comma_count - blanks_after_comma + has_first_item.cast("int"), F.lit(0)
    )


def count_bracketed_items(items: Column) -> Column:
    """Count the items in a list literal such as ``["a", 'b']``, returning 0 for any other input."""
    return F.coalesce(F.array_size(F.from_json(items, "array<string>")), F.lit(0))


def to_grouping_key(text: Column) -> Column:
    """Build a grouping key, replacing long strings with their SHA-256 digest to reduce shuffle size."""
    return F.when(F.octet_length(text) < 64, text).otherwise(F.sha2(text, 256))


def find_first(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first array element that satisfies ``predicate``."""
    return F.get(F.filter(items, predicate), 0)
