"""Lossless reading of nested JSON Lines documents under schema drift.

Each line is parsed once into a ``VARIANT``, which preserves every field and its original type. Spark's JSON reader
would instead silently drop unknown fields and coerce numbers to strings where a string is expected.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from fleetledger.storage.workspace import stage_as_parquet

# For each column type, a SQL predicate that checks whether the variant {0} holds a value of that type.
_TYPE_CHECKS = {
    "bigint": "schema_of_variant({0}) = 'BIGINT'",
    "string": "schema_of_variant({0}) = 'STRING'",
    "date": "schema_of_variant({0}) = 'STRING' AND string(try_cast({0} AS DATE)) <=> string({0})",
}


@dataclass(frozen=True)
class DocumentSchema:
    """Top-level ``fields``, plus an array named by ``items`` of up to ``most_items`` objects with ``item_fields``.

    Both field mappings go from name to type: bigint, string or date.
    """

    fields: Mapping[str, str]
    items: str
    item_fields: Mapping[str, str]
    most_items: int


class ReadResult(NamedTuple):
    """Typed ``documents``, and ``rejects`` with a ``line`` and a ``reason``. Both have ``file`` and ``serial``."""

    documents: DataFrame
    rejects: DataFrame


def write_documents(documents: DataFrame, path: str, schema: DocumentSchema) -> None:
    """Overwrite ``path`` with one JSON line per row. Null fields are omitted."""
    line = to_json(struct(*schema.fields, schema.items), {"ignoreNullFields": "true"})
    documents.select(line).write.mode("overwrite").text(path)


def _is_present_sql(value: str) -> str:
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def _first_type_mismatch_sql(map_expr: str, fields: Mapping[str, str]) -> str:
    """Return SQL that describes the first type mismatch in ``map_expr``, or evaluates to null if there is none."""
    values = {name: f"{map_expr}['{name}']" for name in fields}
    cases = (
        f"WHEN {_is_present_sql(values[name])} AND NOT ({_TYPE_CHECKS[dtype].format(values[name])}) THEN '{name} is no {dtype}'"
        for name, dtype in fields.items()
    )
    return f"CASE WHEN {map_expr} IS NULL THEN 'not an object' {' '.join(cases)} END"


def _typed_field_exprs(
    map_expr: str, fields: Mapping[str, str], *nested_fields: str
) -> list[str]:
    """Return SQL to cast each field of ``map_expr`` and collect the rest, except ``nested_fields``, into ``extra``."""
    unknown_fields = f"map_filter({map_expr}, (name, value) -> name NOT IN ({', '.join(map(repr, [*fields, *nested_fields]))}))"
    cast_exprs = (
        f"try_cast({map_expr}['{name}'] AS {dtype}) AS {name}"
        for name, dtype in fields.items()
    )
    return [
        *cast_exprs,
        f"IF(size({unknown_fields}) > 0, to_variant_object({unknown_fields}), NULL) AS extra",
    ]


def read_documents(
    spark: SparkSession, path: str, schema: DocumentSchema
) -> ReadResult:
    """Read every file under ``path``. Each non-blank line is either parsed into a document or rejected in full.

    Fields may appear in any order. Missing or null fields are read as null, and a missing array as empty. Unknown
    fields of a document, and of each item, are kept in a variant named ``extra``. A line is rejected if it is not
    exactly one UTF-8 JSON object, or has a duplicate key, a known field of the wrong type, or too many items.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).filter(
        col("value").rlike(r"\S")
    )
    # The parser stops after one value, so wrap the line in an array to detect trailing content.
    parse_expr = (
        "try_cast(try_parse_json('[' || value || ', 0]') AS ARRAY<VARIANT>) AS parsed"
    )
    lines = lines.selectExpr("_metadata.file_path AS file", "value AS line", parse_expr)
    lines = lines.selectExpr(
        "*", "try_cast(get(parsed, 0) AS MAP<STRING, VARIANT>) AS entries"
    )
    items_expr = f"entries['{schema.items}']"
    lines = lines.selectExpr(
        "*", f"try_cast({items_expr} AS ARRAY<MAP<STRING, VARIANT>>) AS items"
    )

    item_error = f"'{schema.items}[' || place || ']: ' || {_first_type_mismatch_sql('item', schema.item_fields)}"
    reasons = [
        "IF(is_valid_utf8(line), NULL, 'not UTF-8')",
        "IF(size(parsed) = 2, NULL, 'not JSON')",
        _first_type_mismatch_sql("entries", schema.fields),
        f"IF({_is_present_sql(items_expr)} AND items IS NULL, '{schema.items} is no list', NULL)",
        f"IF(size(items) > {schema.most_items}, 'more than {schema.most_items} {schema.items}', NULL)",
        f"get(array_compact(transform(items, (item, place) -> {item_error})), 0)",
    ]
    item_struct = f"struct({', '.join(_typed_field_exprs('item', schema.item_fields))})"
    validated = lines.selectExpr(
        "*", f"coalesce({', '.join(reasons)}) AS reason"
    ).selectExpr(
        "file",
        "monotonically_increasing_id() AS serial",
        "reason",
        "IF(reason IS NULL, NULL, make_valid_utf8(line)) AS line",
        *_typed_field_exprs("entries", schema.fields, schema.items),
        f"transform(coalesce(items, array()), item -> {item_struct}) AS {schema.items}",
    )
    validated = stage_as_parquet(validated)
    rejects = validated.filter("reason IS NOT NULL").select(
        "file", "serial", "reason", "line"
    )
    return ReadResult(
        validated.filter("reason IS NULL").drop("reason", "line"), rejects
    )
