"""Strict JSON parsing that accepts only a single complete object matching the declared schema.

`from_json` alone is too permissive for vendor payloads: it ignores trailing content after the first
value, and it coerces numbers and objects to text in string fields. This module rejects both in a
single parse. The input is wrapped in an envelope whose end marker is reached only if the input is
exactly one value, and string fields are parsed as variants to preserve their JSON type. The marker
is a digest of the input, so the input cannot forge it. Numbers that overflow their type, which Spark
would read as infinity, are also rejected.
"""

import math
from collections.abc import Iterator
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FloatType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_ENVELOPE = "_envelope"
_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def with_parsed_json(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Parse `json_col` with `schema` into a `document` struct column, which is null for malformed input.

    Declared fields may be missing or null. Extra fields are ignored.
    """
    digest = F.sha2(json_col, 256)
    wrapped_json = F.concat(
        F.lit(f'{{"{_ENVELOPE}":['),
        json_col,
        F.lit(f',{{"{_ENVELOPE}":"'),
        digest,
        F.lit('"}]}'),
    )
    element_schema = _strings_as_variants(schema).add(_ENVELOPE, StringType())
    envelope_schema = (
        StructType()
        .add(_ENVELOPE, ArrayType(element_schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )

    def unwrap(parsed: Column) -> Column:
        elements = parsed[_ENVELOPE]
        value = F.get(elements, 0)
        marker = F.get(elements, 1)[_ENVELOPE]
        is_complete = (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & (F.size(elements) == 2)
            & value.isNotNull()
            & (marker == digest)
        )
        return F.when(
            reduce(and_, _value_checks(value, schema), is_complete),
            _cast_to_type(value, schema),
        )

    # A generator blocks predicate pushdown, which would otherwise duplicate the parse in downstream filters.
    document = F.explode(
        F.transform(
            F.array(F.from_json(wrapped_json, envelope_schema, _OPTIONS)), unwrap
        )
    )
    return df.withColumn("document", document)


def _strings_as_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _strings_as_variants(f.dataType)) for f in data_type]
        )
    return VariantType() if isinstance(data_type, StringType) else data_type


def _value_checks(value: Column, data_type: DataType) -> Iterator[Column]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _value_checks(value[field.name], field.dataType)
    elif isinstance(data_type, StringType):
        yield value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")
    elif isinstance(data_type, FloatType):
        yield value.isNull() | (F.abs(value) < math.inf)
    elif data_type == ArrayType(FloatType()):
        yield from _value_checks(
            F.greatest(F.array_max(value), -F.array_min(value)), data_type.elementType
        )


def _cast_to_type(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = [
            _cast_to_type(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value.cast("string") if isinstance(data_type, StringType) else value
