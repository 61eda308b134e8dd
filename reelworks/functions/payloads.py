"""Parse raw JSON into typed records field by field, so a malformed field does not affect the others.

A ``Shape`` is a lightweight schema: a type name, a list containing the element shape, or a dict mapping field names
to shapes. Expressions are built as SQL strings because a record has dozens of fields.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Shape = str | list | dict

DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_json_object(payload: Column, fields: Iterable[str]) -> Column:
    """Parse a JSON object into a struct of variants, or null unless the payload is exactly one complete object.

    Spark's parser stops after the first value, so the payload is wrapped in an envelope with a trailing sentinel.
    A payload containing ``]`` could close that envelope early, so it is also checked in a second one with no array.
    """
    array_envelope = F.concat(F.lit('{"values":['), payload, F.lit('],"closed":true}'))
    value_envelope = F.concat(F.lit('{"value":'), payload, F.lit(',"closed":true}'))
    is_valid_value = F.from_json(
        value_envelope, "closed boolean, error string", STRICT_JSON_OPTIONS
    ) == F.expr("(true, string(NULL))")
    schema = f"values array<struct<{', '.join(f'{name} variant' for name in fields)}>>, closed boolean, error string"

    def unwrap_envelope(parsed: Column) -> Column:
        is_single_object = (
            parsed["closed"]
            & parsed["error"].isNull()
            & (F.size(parsed["values"]) == 1)
        )
        return F.when(
            is_single_object & (~payload.contains("]") | is_valid_value),
            parsed["values"][0],
        )

    # Bind the result through ``transform`` so it can be referenced several times but is parsed only once.
    return F.transform(
        F.array(F.from_json(array_envelope, schema, STRICT_JSON_OPTIONS)),
        unwrap_envelope,
    )[0]


def coerce(value: str, shape: Shape) -> str:
    """Build SQL to cast a variant, or a struct of variants for a dict shape. Invalid values become null."""
    if isinstance(shape, dict):
        fields = (
            f"'{name}', {coerce(f'{value}.{name}', field_shape)}"
            for name, field_shape in shape.items()
        )
        return f"named_struct({', '.join(fields)})"
    if isinstance(shape, list):
        (element_shape,) = shape
        raw_type = (
            f"struct<{', '.join(f'{name} variant' for name in element_shape)}>"
            if isinstance(element_shape, dict)
            else "variant"
        )
        return f"transform(try_cast({value} AS array<{raw_type}>), entry -> {coerce('entry', element_shape)})"

    text = f"try_cast({value} AS string)"
    if shape == "string":
        return (
            f"CASE WHEN NOT contains(schema_of_variant({value}), '<') THEN {text} END"
        )
    return coerce_text(text, shape)


def coerce_text(text: str, shape: str) -> str:
    """Build SQL to parse a number, date or boolean from a string. Invalid values become null."""
    numeric_text = f"regexp_substr({text}, r'{DECIMAL_PATTERN}')"
    double_value = f"try_cast({numeric_text} AS double)"
    # Treat tiny values as zero: rounding a decimal such as 1e-999999999 exactly would take minutes.
    decimal_text = f"if(abs({double_value}) < 1e-9, '0', {numeric_text})"
    match shape:
        case "boolean":
            return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"
        case "date":
            return f"try_cast(regexp_substr({text}, r'{ISO_DATE_PATTERN}') AS date)"
        case "int":
            return f"try_cast(try_cast({decimal_text} AS decimal(10,0)) AS int)"
        case "double":
            return f"CASE WHEN abs({double_value}) < double('Infinity') THEN {double_value} END"
        case _:
            return f"try_cast({decimal_text} AS {shape})"


def any_field_matches(
    value: str,
    shape: Shape,
    predicate: Callable[[str, str, Shape], str | None],
    name: str = "",
) -> str:
    """Build SQL to check whether any field of a typed value matches a predicate, including fields inside arrays.

    ``predicate(value, name, shape)`` returns the SQL condition for one field, or None to skip that field.
    """
    conditions = [predicate(value, name, shape)]
    if isinstance(shape, dict):
        conditions += [
            any_field_matches(f"{value}.{field}", field_shape, predicate, field)
            for field, field_shape in shape.items()
        ]
    elif (
        isinstance(shape, list)
        and (element_sql := any_field_matches("entry", shape[0], predicate, name))
        != "false"
    ):
        conditions.append(f"exists({value}, entry -> {element_sql})")
    return (
        " OR ".join(
            condition for condition in conditions if condition not in (None, "false")
        )
        or "false"
    )
