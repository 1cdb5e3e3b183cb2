"""Parsing and type checks for JSON response bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from meterlake.operators.columns import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def is_single_json_object(text: Column) -> Column:
    """Check whether the string is one complete JSON object with no trailing content; false for null.

    Spark's parsers stop after the first value, so wrap the string in an array to force a full parse.
    """
    wrapped_json = F.concat(F.lit("["), text, F.lit(",0]"))
    return text.rlike(r"\A\s*\{") & F.json_array_length(wrapped_json).eqNullSafe(2)


def with_payload(responses_df: DataFrame, fields_ddl: str) -> DataFrame:
    """Parse ``body`` into a ``payload`` struct of ``fields_ddl``; null unless it is one complete JSON object.

    Fields and array elements with a type mismatch become null without affecting their siblings.
    The single-pass typed parser discards the entire enclosing array on a mismatch, so only those
    few bodies are reparsed level by level. Both paths give a value the same string representation.
    """
    body = F.col("body")
    struct_ddl = f"struct<{fields_ddl}>"
    wrapped_json = F.concat(F.lit('{"values":['), body, F.lit(",{}]}"))
    typed = F.from_json(
        wrapped_json, f"values array<{struct_ddl}>, misfit string", _STRICT_JSON_OPTIONS
    )
    matches_schema = F.col("_typed.misfit").isNull() & (
        F.array_size("_typed.values") == 2
    )
    cast_value = F.try_variant_get(F.try_parse_json(body), "$", struct_ddl)
    fallback = let(
        cast_value,
        lambda value: _parse_json_by_level(body, value, DataType.fromDDL(struct_ddl)),
    )
    payload = F.when(matches_schema, F.get("_typed.values", 0)).when(
        is_single_json_object(body), fallback
    )
    return (
        responses_df.withColumn("_typed", typed)
        .withColumn("payload", payload)
        .drop("_typed")
    )


def _parse_json_by_level(
    text: Column, cast_value: Column, data_type: DataType
) -> Column:
    """Parse JSON recursively, reading child values as strings to isolate type mismatches.

    ``cast_value`` is the same value cast from a variant. It is null wherever the type does not
    match, but does not preserve number formatting or key order.
    """
    match data_type:
        case StringType():
            return text
        case ArrayType(elementType=element_type):
            children = F.from_json(text, "array<string>")
            return F.zip_with(
                children,
                cast_value,
                lambda raw, value: _parse_json_by_level(raw, value, element_type),
            )
        case MapType(valueType=StringType()):
            return F.when(cast_value.isNotNull(), F.from_json(text, data_type))
        case StructType(fields=fields):

            def parse_fields(children: Column) -> Column:
                values = (
                    _parse_json_by_level(
                        children[field.name], cast_value[field.name], field.dataType
                    )
                    for field in fields
                )
                return F.struct(
                    *(value.alias(field.name) for value, field in zip(values, fields))
                )

            children = F.from_json(
                text, ", ".join(f"{field.name} string" for field in fields)
            )
            return F.when(cast_value.isNotNull(), let(children, parse_fields))
    return cast_value


def variant_type(value: Column) -> Column:
    """Return the type name of a variant value, or null for a JSON null."""
    return F.nullif(F.schema_of_variant(value), F.lit("VOID"))


def is_number_type(type_name: Column) -> Column:
    """Check whether a :func:`variant_type` result represents an unquoted JSON number."""
    return type_name.isin("BIGINT", "DOUBLE") | type_name.startswith("DECIMAL")
