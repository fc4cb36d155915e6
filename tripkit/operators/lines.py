"""Validation of raw CSV feed lines against the declared feed schema.

Lines are split into fields with built-in string functions (a regular expression that
splits on commas outside double quotes), so validation stays a single narrow stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType, TimestampType

from tripkit.sources.schemas import DECIMAL_TEXT, RAW_FEED_SCHEMA

# A comma followed by an even number of double quotes up to the end of the line lies
# outside any quoted field.
FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
INTEGER_TEXT = r"^[+-]?[0-9]+$"
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def split_fields(line: Column) -> Column:
    """The line's fields, unquoted, as an array of strings."""
    return F.transform(F.split(line, FIELD_SPLIT, -1), unquote)


def unquote(f: Column) -> Column:
    """Drop enclosing double quotes of a field and undouble the quotes inside it."""
    quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    inner = F.regexp_replace(F.regexp_extract(f, r'^"(.*)"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(f)


def field_fits(value: Column, data_type) -> Column:
    """True when a non-empty field text fits the column type; empty fields always fit."""
    if isinstance(data_type, IntegerType):
        ok = value.rlike(INTEGER_TEXT) & value.try_cast("int").isNotNull()
    elif isinstance(data_type, DoubleType):
        ok = value.rlike(DECIMAL_TEXT) | (value == F.lit("NaN"))
    elif isinstance(data_type, TimestampType):
        ok = value.rlike(TIME_TEXT) & F.try_to_timestamp(value, F.lit(TIME_FORMAT)).isNotNull()
    else:
        ok = F.lit(True)
    return (value == F.lit("")) | F.coalesce(ok, F.lit(False))


def line_problems(lines: DataFrame, schema: StructType = RAW_FEED_SCHEMA, line: str = "line") -> DataFrame:
    """Add ``reason`` to each line: 'field_count' when it does not have one field per
    column, 'bad_value' when some field does not fit its type, NULL when it is valid."""
    n = len(schema.fields)
    fields = F.col("__fields")
    fits = [field_fits(F.element_at(fields, i + 1), f.dataType) for i, f in enumerate(schema.fields)]
    all_fit = fits[0]
    for c in fits[1:]:
        all_fit = all_fit & c
    reason = (
        F.when(F.size(fields) != n, F.lit("field_count"))
        .when(~all_fit, F.lit("bad_value"))
    )
    return lines.withColumn("__fields", split_fields(F.col(line))).withColumn("reason", reason).drop("__fields")
