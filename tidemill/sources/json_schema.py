"""Schema inference for JSON records."""

from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tidemill.functions.rules import first_match, first_true
from tidemill.functions.text import fingerprint
from tidemill.operators.columns import select_once
from tidemill.sources.json_documents import is_object, json_envelope, parse_json
from tidemill.storage.scratch import cut_lineage

# Column holding the full record as JSON, added when some fields don't get their own column.
WHOLE_RECORD = "_record"

# Objects nested deeper than this are stored as JSON strings.
_MAX_STRUCT_DEPTH = 20

# Maps the prefix of the type Spark reports for a variant to its JSON value kind.
_TYPE_PATTERNS = (
    ("^STRING", "string"),
    ("^BIGINT", "bigint"),
    ("^(DECIMAL|DOUBLE)", "double"),
    ("^BOOLEAN", "boolean"),
    ("^ARRAY", "array"),
    ("^OBJECT", "struct"),
    ("^VOID", "null"),
)


def members_by_shape(df: DataFrame, record_col: str, **aggregates) -> DataFrame:
    """Return one row per field, including nested fields, of each distinct variant record schema.

    Each row has `shape` (the schema fingerprint), `n_records` and the named `aggregates` for that
    schema, the field's `path` as an array of names, and its `kind`. Arrays are not traversed.
    Records are first deduplicated by schema, so traversal cost does not grow with the row count.
    """
    spark = df.sparkSession
    shape_cols = ["shape", "n_records", *aggregates]
    level = df.groupBy(fingerprint(F.schema_of_variant(record_col)).alias("shape")).agg(
        F.count("*").alias("n_records"),
        *(value.alias(name) for name, value in aggregates.items()),
        F.array().cast("array<string>").alias("path"),
        F.any_value(record_col).alias("example"),
    )
    levels = []
    while not levels or not level.isEmpty():
        fields = level.lateralJoin(
            spark.tvf.variant_explode(F.col("example").outer())
        ).select(
            *shape_cols,
            F.array_append("path", F.col("key")).alias("path"),
            F.col("value").alias("example"),
            first_match(F.schema_of_variant("value"), _TYPE_PATTERNS).alias("kind"),
        )
        levels.append(cut_lineage(fields))
        level = levels[-1].filter(F.col("kind") == "struct")
    return reduce(DataFrame.unionByName, levels).drop("example")


def infer_records(
    spark: SparkSession,
    path: str,
    envelope: tuple[str, str] | None = None,
    max_columns: int = 2_000,
) -> tuple[DataFrame, DataFrame]:
    """Load JSON Lines files with a schema inferred from all records, returning (data, report).

    Each line is a record or, if `envelope` (key, member) is given, contains records extracted by
    `json_envelope`. The report lists every dot-separated field `path` with its `data_type` and
    non-null count `n_filled`, regardless of `max_columns`. Schema and values use the same parse.

    Spark's built-in inference treats empty strings as null and then rejects the records containing
    them, and it drops empty objects. This function preserves every field. If there are too many
    paths, as with dynamic keys, only the `max_columns` most populated become columns, and
    `_record` holds the full record as JSON.
    """
    lines = spark.read.text(path)
    if envelope:
        parsed = json_envelope(lines, "value", "variant", *envelope, on_error="skip")
    else:
        parsed = parse_json(lines, "value", "record").filter(is_object(F.col("record")))
    fields = members_by_shape(parsed, "record")

    frequency_order = [F.desc("n_filled"), F.array_size("path"), "path"]
    path_stats = _infer_paths(fields, lambda names: names)
    paths = path_stats.orderBy(frequency_order).take(max_columns + 1)
    schema = _build_schema(paths[:max_columns])
    typed = select_once(parsed, "record", typed=F.col("record").cast(schema))
    fallback_cols = [F.to_json("record").alias(WHOLE_RECORD)] * (
        len(paths) > max_columns
    )
    report = _infer_paths(fields, lambda names: F.array_join(names, "."))
    return typed.select("typed.*", *fallback_cols), report


def _infer_paths(
    fields: DataFrame, format_path: Callable[[Column], Column]
) -> DataFrame:
    """Merge `members_by_shape` rows into one schema, as `path`, `data_type` and `n_filled`.

    Mixed integer and fractional values widen to 'double'. Other type conflicts and all-null fields
    fall back to 'string'. Nested fields are included only if their parent is always an object.
    Fields that `format_path` maps to the same path are merged.
    """
    kind = F.nullif("kind", F.lit("null"))
    kinds = F.sort_array(F.array_distinct(F.flatten(F.collect_set("kinds"))))
    type_rules = [
        (F.size(kinds) == 1, kinds[0]),
        (kinds == F.lit(["bigint", "double"]), "double"),
    ]

    def summarize(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(format_path(F.col("path")).alias("path"), "shape", "n_records")
            .agg(F.collect_set(kind).alias("kinds"))
            .groupBy("path")
            .agg(
                first_true(type_rules, otherwise="string").alias("data_type"),
                F.sum((F.size("kinds") > 0).cast("int") * F.col("n_records")).alias(
                    "n_filled"
                ),
            )
        )

    leaves = (
        summarize(fields).filter("data_type <> 'struct'").selectExpr("path AS ancestor")
    )
    parents = F.slice("path", 1, F.array_size("path") - 1)
    ancestors = F.transform(
        parents, lambda _, idx: format_path(F.slice("path", 1, idx + 1))
    )
    path_ancestors = (
        fields.select("path").distinct().withColumn("ancestor", F.explode(ancestors))
    )
    return summarize(
        fields.join(path_ancestors.join(leaves, "ancestor", "semi"), "path", "anti")
    )


def _build_schema(paths: list) -> StructType:
    """Build a Spark schema from `_infer_paths` rows. Array elements are typed as strings."""
    children = defaultdict(list)
    for row in sorted(paths):
        children[tuple(row.path[:-1])].append(row)

    def build_struct(path: tuple[str, ...]) -> StructType:
        return StructType(
            [StructField(row.path[-1], resolve_type(row)) for row in children[path]]
        )

    def resolve_type(row) -> DataType:
        if row.data_type == "struct":
            # Parquet does not support empty structs.
            has_columns = (
                children[tuple(row.path)] and len(row.path) <= _MAX_STRUCT_DEPTH
            )
            return build_struct(tuple(row.path)) if has_columns else StringType()
        return DataType.fromDDL(
            "array<string>" if row.data_type == "array" else row.data_type
        )

    return build_struct(())
