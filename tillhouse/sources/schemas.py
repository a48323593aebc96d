"""Schema enforcement and additive schema evolution."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """Raised when column names or types don't match the table's schema."""


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def enforce_schema(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Return ``df`` with its columns in schema order. Raises ``SchemaMismatchError`` if any name or type differs."""
    expected_types = _get_column_types(expected_schema)
    actual_types = _get_column_types(df.schema)
    mismatches = [
        f"{name}: declared {expected_types.get(name, 'nowhere')}, found {actual_types.get(name, 'nothing')}"
        for name in expected_types | actual_types
        if expected_types.get(name) != actual_types.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.select(*expected_schema.names)


def merge_schemas(
    existing_schema: StructType, incoming_schema: StructType
) -> StructType:
    """Append new columns to the existing schema, never dropping any. Raises ``SchemaMismatchError`` on a type change."""
    existing_types = _get_column_types(existing_schema)
    type_conflicts = [
        f"{name}: stored as {existing_types[name]}, arriving as {data_type}"
        for name, data_type in _get_column_types(incoming_schema).items()
        if existing_types.get(name, data_type) != data_type
    ]
    if type_conflicts:
        raise SchemaMismatchError("; ".join(type_conflicts))
    return StructType(
        [
            *existing_schema,
            *(field for field in incoming_schema if field.name not in existing_types),
        ]
    )
