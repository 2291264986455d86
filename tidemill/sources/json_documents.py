"""Parse JSON API responses in the JVM with strict validation.

`from_json` accepts truncated documents, coerces numbers to strings and drops a whole record if one
field has the wrong type. Bodies are therefore parsed to Spark's variant type, which preserves each
value's JSON type, and the declared schema is applied value by value.
"""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tidemill.functions.base import named
from tidemill.functions.rules import first_true
from tidemill.operators.columns import select_columns, select_once
from tidemill.sources import json_unlimited
from tidemill.sources.json_unlimited import (
    CONTAINERS,
    SMALLEST_PARSER_LIMIT,
    to_containers,
)
from tidemill.sources.problems import OnError, handle_problems

# Pickle the helper module by value so executors don't need this library installed.
cloudpickle.register_pickle_by_value(json_unlimited)


def parse_json(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Parse `text_col` into a variant column, null unless the text is exactly one valid JSON value.

    Spark's parser also rejects valid JSON with very long values or deep nesting. Only long inputs
    that it rejects fall back to Python, which splits them into fragments that Spark accepts.

    For duplicate keys, the last value is kept. Spark only exposes this as a session setting, so
    this function enables `spark.sql.variant.allowDuplicateKeys`.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    arrow_type = to_arrow_type(DataType.fromDDL(CONTAINERS))

    @F.arrow_udf(CONTAINERS)
    def parse_fallback(texts: pa.Array) -> pa.Array:
        containers = [
            raw and to_containers(raw.decode(errors="replace"))
            for raw in texts.to_pylist()
        ]
        return pa.array(containers, arrow_type)

    text = named(text_col)
    native_result = F.col("_first_reading")
    rejected = F.when(
        native_result.isNull() & (F.octet_length(text) >= SMALLEST_PARSER_LIMIT), text
    )
    parsed = select_once(df, "*", _first_reading=_parse_whole(text))
    document = F.coalesce(
        native_result, _assemble_variant(parse_fallback(rejected.cast("binary")))
    )
    return select_once(parsed, *map(named, df.columns), **{output_col: document})


def _assemble_variant(containers: Column) -> Column:
    """Build a variant from the output of `to_containers`, using a stack with its top at index 0."""

    def push(stack: Column, container: Column) -> Column:
        names = container["names"]
        n_nested = container["n_nested"]

        def decode_member(member: Column) -> Column:
            nested = F.get(stack, n_nested - member["nested"])
            text = member["text"].cast("variant")
            return F.coalesce(F.from_json(member["json"], "variant"), text, nested)

        values = F.transform(container["members"], decode_member)
        as_object = F.to_variant_object(F.map_from_arrays(names, values))
        variant = F.when(names.isNull(), F.to_variant_object(values)).otherwise(
            as_object
        )
        remaining = F.slice(stack, n_nested + 1, F.array_size(stack) - n_nested)
        return F.concat(F.array(variant), remaining)

    wrapper = F.get(F.aggregate(containers, F.array().cast("array<variant>"), push), 0)
    return F.get(wrapper.cast("array<variant>"), 0)


def _parse_whole(text: Column) -> Column:
    # Spark ignores trailing content after the first value. Wrap the text in an array with its hash
    # as a sentinel, which parses as the second element only if the text is exactly one value.
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )

    def unwrap(elements: Column) -> Column:
        return F.when(F.get(elements, 1).cast("string") == sentinel, F.get(elements, 0))

    return F.transform(F.array(wrapped.try_cast("array<variant>")), unwrap)[0]


def open_envelope(df: DataFrame, body_col: str, key: str = "results") -> DataFrame:
    """Extract the array under `key` as variant `elements`, or set `problem` on failure.

    `problem` is 'no_body', 'not_json', or 'no_<key>' if the body is not an object with that array.
    """
    body = named(body_col)
    is_absent = body.isNull() | (body == "")
    parsed = parse_json(df.withColumn("_is_absent", is_absent), body_col, "_document")
    envelope_schema = StructType([StructField(key, ArrayType(VariantType()))])
    extracted = select_once(
        parsed, "*", elements=F.col("_document").try_cast(envelope_schema)[key]
    )
    problem_rules = [
        (F.col("_is_absent"), "no_body"),
        (F.col("_document").isNull(), "not_json"),
        (F.col("elements").isNull(), f"no_{key}"),
    ]
    return extracted.withColumn("problem", first_true(problem_rules)).drop(
        "_is_absent", "_document"
    )


def is_object(value: Column) -> Column:
    """Return whether a variant is a JSON object."""
    return value.try_cast(StructType()).isNotNull()


def json_envelope(
    df: DataFrame,
    body_col: str,
    schema: DataType | str,
    key: str = "results",
    member: str | None = None,
    on_error: OnError = "raise",
) -> DataFrame:
    """Explode each body's array into one row per element, with `result_pos` and `record`.

    The record is the element itself, or its `member` field if given. Non-object records get the
    problem 'no_record'. Values that are missing or don't match their declared JSON type become
    null, and unknown fields are ignored. Use the schema 'variant' to keep records intact.
    """
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    source_cols = [name for name in df.columns if name != body_col]
    elements = open_envelope(df, body_col, key).select(
        *source_cols,
        "problem",
        F.posexplode_outer("elements").alias("result_pos", "element"),
    )
    variant_schema = _with_variant_leaves(schema)
    if member:
        raw = F.col("element").try_cast(
            StructType([StructField(member, variant_schema)])
        )[member]
    else:
        raw = F.col("element").try_cast(variant_schema)
    records = select_once(elements, *source_cols, "result_pos", "problem", raw=raw)

    raw = F.col("raw")
    is_record = raw.isNotNull() if isinstance(schema, StructType) else is_object(raw)
    no_record = F.when(F.col("result_pos").isNotNull() & ~is_record, "no_record")
    decoded = select_columns(
        records,
        *source_cols,
        "result_pos",
        record=_cast_leaves(raw, schema),
        problem=F.coalesce("problem", no_record),
    )
    return handle_problems(decoded, source_cols, "result_pos", on_error)


def _with_variant_leaves(data_type: DataType) -> DataType:
    """Replace every leaf type with variant, preserving the nesting of structs and arrays."""
    match data_type:
        case StructType(fields=fields):
            return StructType(
                [StructField(f.name, _with_variant_leaves(f.dataType)) for f in fields]
            )
        case ArrayType(elementType=element_type):
            return ArrayType(_with_variant_leaves(element_type))
    return VariantType()


def _cast_leaves(value: Column, data_type: DataType) -> Column:
    """Cast each variant leaf to its declared type, or to null if its JSON type doesn't match."""
    match data_type:
        case StructType(fields=fields):
            typed_fields = [
                _cast_leaves(value[f.name], f.dataType).alias(f.name) for f in fields
            ]
            return F.struct(*typed_fields)
        case ArrayType(elementType=element_type):
            return F.transform(
                value, lambda element: _cast_leaves(element, element_type)
            )
        case VariantType():
            return value
        case StringType() | BooleanType():
            type_matches = (
                F.schema_of_variant(value) == data_type.simpleString().upper()
            )
        case IntegralType():
            type_matches = F.schema_of_variant(value) == "BIGINT"
        case FractionalType():
            type_matches = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
        case _:
            raise ValueError(f"JSON has no values of type {data_type.simpleString()}")
    return F.when(type_matches, value.try_cast(data_type))
