"""Serialize and parse the string fields of a dump. Arrays are encoded as JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from reelworks.functions.payloads import Shape, coerce, coerce_text
from reelworks.functions.values import map_values

# Stricter than Spark's cast, which also accepts a bare year or a date with trailing text.
DATE_PATTERN = r"[+-]?\d{4,}-\d\d-\d\d"
DATETIME_PATTERNS = {
    "date": rf"^{DATE_PATTERN}\z",
    "timestamp_ntz": rf"^{DATE_PATTERN}[ T]\d\d:\d\d:\d\d(\.\d{{1,6}})?\z",
}
BOOLEAN_LITERALS = {"true": True, "1": True, "false": False, "0": False}


def format_field(field: StructField) -> Column:
    """Serialize a column's values as strings."""
    return (
        F.to_json(field.name)
        if isinstance(field.dataType, ArrayType)
        else F.col(field.name).cast("string")
    )


def parse_field(field: StructField) -> Column:
    """Parse a string column as the field's type, returning null if the value or any array element is invalid.

    Fractional values in integer fields are rounded half away from zero.
    """
    col_name = field.name
    shape = _to_shape(field.dataType)
    if shape == "string":
        return F.col(col_name)
    if isinstance(shape, list):
        cast_sql = f"CASE WHEN {_is_valid_array_sql('parsed', shape)} THEN {coerce('parsed', shape)} END"
        return F.expr(
            f"transform(array(try_parse_json({col_name})), parsed -> {cast_sql})[0]"
        )
    if shape in DATETIME_PATTERNS:
        return F.regexp_substr(col_name, F.lit(DATETIME_PATTERNS[shape])).try_cast(
            shape
        )
    return (
        map_values(col_name, BOOLEAN_LITERALS)
        if shape == "boolean"
        else F.expr(coerce_text(col_name, shape))
    )


def checksum_value(field: StructField) -> Column:
    """Map each value to a number that can be summed into a column checksum for integrity checks."""
    name = field.name
    type_name = field.dataType.typeName()
    sql_by_type = {
        "string": f"octet_length({name})",
        "array": f"array_size({name})",
        "boolean": f"int({name})",
        "date": f"unix_date({name})",
        "timestamp_ntz": f"cast({name} - TIMESTAMP_NTZ '1970-01-01' AS decimal(20,6))",
    }
    return F.expr(sql_by_type.get(type_name, name))


def _to_shape(data_type: DataType) -> Shape:
    if isinstance(data_type, ArrayType):
        return [_to_shape(data_type.elementType)]
    if isinstance(data_type, StructType):
        return {field.name: _to_shape(field.dataType) for field in data_type}
    return data_type.simpleString()


def _is_valid_array_sql(parsed: str, shape: list) -> str:
    """Build a SQL predicate checking that parsed JSON is an array with no null elements or uncastable values."""
    (element_shape,) = shape
    if isinstance(element_shape, str):
        return f"forall({coerce(parsed, shape)}, entry -> entry IS NOT NULL)"
    raw_type = (
        f"array<struct<{', '.join(f'{name} variant' for name in element_shape)}>>"
    )
    field_checks = (
        f"(entry.{name} IS NULL OR is_variant_null(entry.{name}) OR {coerce(f'entry.{name}', field_shape)} IS NOT NULL)"
        for name, field_shape in element_shape.items()
    )
    return f"forall(try_cast({parsed} AS {raw_type}), entry -> entry IS NOT NULL AND {' AND '.join(field_checks)})"
