"""Apply a schema to parsed JSON so that a type mismatch affects only the mismatched value.

``from_json`` nulls a whole array when one element has the wrong type, and a cast from VARIANT coerces
``"12"`` and ``1.7`` to integers. To avoid both, containers are cast first with every leaf left as VARIANT,
and then each leaf is converted individually.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from runlens.functions.json_values import as_bigint, as_boolean, as_double, as_text
from runlens.functions.sql import literal, quoted

_LEAF_READERS = {
    StringType(): as_text,
    LongType(): as_bigint,
    DoubleType(): as_double,
    BooleanType(): as_boolean,
}


def typed_field(document: str, path: str, data_type: DataType) -> str:
    """Read the value at a JSON ``path``, such as ``$.players``, as ``data_type``.

    Unknown keys are ignored. Missing keys and JSON nulls become null. A value of the wrong type is converted
    to text if the schema declares a string, and to null otherwise.
    """
    containers = f"try_variant_get({document}, {literal(path)}, {literal(_container_schema(data_type))})"
    return _convert(containers, data_type, depth=0)


def typed_member(document: str, field: StructField) -> str:
    """Read a top-level ``field`` like ``typed_field``, allowing any characters in its name."""
    root_struct = f"try_cast({document} AS {_container_schema(StructType([field]))})"
    return _convert(f"{root_struct}.{quoted(field.name)}", field.dataType, depth=0)


def _container_schema(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"array<{_container_schema(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        fields = (
            f"{quoted(field.name)}: {_container_schema(field.dataType)}"
            for field in data_type
        )
        return f"struct<{', '.join(fields)}>"
    return "variant"


def _field_exprs(value: str, schema: StructType) -> list[str]:
    """Return SQL for each field, by position if any names differ only in case, which Spark treats as ambiguous."""
    if len({name.lower() for name in schema.names}) < len(schema):
        schema = StructType(
            [
                StructField(f"field_{i}", field.dataType)
                for i, field in enumerate(schema)
            ]
        )
        value = f"CAST({value} AS {_container_schema(schema)})"
    return [f"{value}.{quoted(name)}" for name in schema.names]


def _convert(value: str, data_type: DataType, depth: int) -> str:
    if isinstance(data_type, ArrayType):
        element = f"element_{depth}"
        return f"transform({value}, {element} -> {_convert(element, data_type.elementType, depth + 1)})"
    if isinstance(data_type, StructType):
        members = zip(_field_exprs(value, data_type), data_type, strict=True)
        fields = (
            f"{_convert(member, field.dataType, depth)} AS {quoted(field.name)}"
            for member, field in members
        )
        return f"IF({value} IS NULL, NULL, struct({', '.join(fields)}))"
    if data_type not in _LEAF_READERS:
        raise TypeError(f"cannot read JSON values as {data_type.simpleString()}")
    return _LEAF_READERS[data_type](value)
