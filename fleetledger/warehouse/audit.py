"""Primary and foreign key checks for candidate rows before a load and for stored tables after it."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fleetledger.functions.clock import month_code
from fleetledger.operators.frames import stack, summarize
from fleetledger.operators.integrity import find_key_violations, find_missing_references
from fleetledger.warehouse.model import DIM_REPORTEUR, FACT_LOGBOOK, TABLES, Table
from fleetledger.warehouse.staging import Staging

TableReader = Callable[[Table], DataFrame]


def _get_unresolved_rows(staging: Staging, table: Table) -> DataFrame:
    """Return a table's candidate rows, each with a ``weight``, before the load resolves class and airport conflicts."""
    if table is FACT_LOGBOOK:
        return staging.report_counts.withColumns(
            {"month_code": month_code("month"), "weight": lit(1)}
        )
    if table is DIM_REPORTEUR:
        # Count personnel rows per reporter first to avoid a many-to-many join with the reporter's classes.
        personnel = staging.source("maintenance_personnel")
        personnel_counts = summarize(
            personnel, [col("reporteurid").alias("reporteur_id")], weight="count(*)"
        )
        reporter_classes = staging.report_counts.select(
            "reporteur_id", "reporteurclass"
        ).distinct()
        return reporter_classes.join(personnel_counts, "reporteur_id", "left").fillna(
            {"weight": 1}
        )
    return staging.candidates(table).withColumn("weight", lit(1))


def find_conflicting_keys(
    staging: Staging, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Return duplicate or null keys in the source data as ``table_name``, ``candidate_rows`` and the key columns."""
    return stack(
        find_key_violations(
            _get_unresolved_rows(staging, table),
            table.key,
            table.foreign_keys,
            "weight",
        ).selectExpr(
            f"'{table.name}' AS table_name", "row_count AS candidate_rows", *table.key
        )
        for table in tables
    )


def find_dangling_references(
    read_table: TableReader, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Count ``orphan_rows`` with no matching dimension row per ``table_name``, ``column_name`` and ``missing_value``."""
    return stack(
        find_missing_references(
            read_table(table), column, read_table(dimension)
        ).selectExpr(
            f"'{table.name}' AS table_name",
            f"'{column}' AS column_name",
            f"CAST({column} AS STRING) AS missing_value",
            "row_count AS orphan_rows",
        )
        for table in tables
        for column, dimension in table.foreign_keys.items()
    )


def find_constraint_violations(
    read_table: TableReader, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Return uniqueness, not-null and foreign key violations as ``table_name``, ``problem``, ``value``, ``row_count``.

    Pass ``warehouse.read`` to validate a stored warehouse. The result is empty if all constraints hold.
    """
    violations = [
        find_key_violations(
            read_table(table), table.key, table.foreign_keys
        ).selectExpr(
            f"'{table.name}' AS table_name",
            "IF(has_null, 'null in a required column', 'repeated key') AS problem",
            f"to_json(struct({', '.join(table.key)})) AS value",
            "row_count",
        )
        for table in tables
    ]
    if any(table.references for table in tables):
        violations.append(
            find_dangling_references(read_table, tables).selectExpr(
                "table_name",
                "'unknown ' || column_name AS problem",
                "missing_value AS value",
                "orphan_rows AS row_count",
            )
        )
    return stack(violations)
