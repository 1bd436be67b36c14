"""Schemas of the ten input tables.

The first column of each table is its key. Keys are unique in ``client``, ``driver`` and ``place``.
The seven stage tables hold one fact per ride, but may contain any number of duplicates of that row.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_ID_TYPE = LongType()
_TEXT_TYPE = StringType()
_TIMESTAMP_TYPE = TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "client": _build_schema(
        client_id=_ID_TYPE, firstname=_TEXT_TYPE, surname=_TEXT_TYPE, email=_TEXT_TYPE
    ),
    "driver": _build_schema(driver_id=_ID_TYPE, trained=BooleanType()),
    "place": _build_schema(
        name=_TEXT_TYPE, location=_build_schema(lon=DoubleType(), lat=DoubleType())
    ),
    "request": _build_schema(
        request_id=_ID_TYPE,
        client_id=_ID_TYPE,
        datetime=_TIMESTAMP_TYPE,
        source=_TEXT_TYPE,
        destination=_TEXT_TYPE,
    ),
    "dispatch": _build_schema(request_id=_ID_TYPE, driver_id=_ID_TYPE),
    "pickup": _build_schema(request_id=_ID_TYPE, datetime=_TIMESTAMP_TYPE),
    "dropoff": _build_schema(request_id=_ID_TYPE, datetime=_TIMESTAMP_TYPE),
    "billed": _build_schema(request_id=_ID_TYPE, amount=DecimalType(12, 2)),
    "driverrating": _build_schema(request_id=_ID_TYPE, rating=IntegerType()),
    "clientrating": _build_schema(request_id=_ID_TYPE, rating=IntegerType()),
}


def check_schema(
    table: str, actual_schema: StructType, file: str | None = None
) -> None:
    """Raise :class:`SchemaError` if :func:`find_schema_problems` reports any problems."""
    if problems := find_schema_problems(table, actual_schema):
        raise SchemaError(format_schema_error(table, problems, file))


def format_schema_error(table: str, problems: list[str], file: str | None) -> str:
    """Format one line of a :class:`SchemaError` message."""
    return (
        f"table '{table}'"
        + (f", file {file}" if file else "")
        + f": {'; '.join(problems)}"
    )


def find_schema_problems(table: str, actual_schema: StructType) -> list[str]:
    """List missing columns and type mismatches. Extra columns and column order are ignored."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    problems = []
    for field in SCHEMAS[table]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            problems.append(f"column '{field.name}' is missing")
        elif actual_types[field.name] != expected_type:
            problems.append(
                f"column '{field.name}' is {actual_types[field.name]}, not {expected_type}"
            )
    return problems
