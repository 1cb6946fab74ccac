"""Load the warehouse. Every table is derived only from the sources, so an interrupted load can safely be rerun."""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetledger.cleaning.rules import ALL_RULES, CleaningRules
from fleetledger.operators.integrity import (
    IntegrityError,
    find_missing_references,
    find_orphans,
    require_no_violations,
    with_exists_flag,
)
from fleetledger.session import run_concurrently
from fleetledger.sources import Sources
from fleetledger.storage.workspace import (
    resolve_output_folder,
    new_scratch_folder,
    stage_as_parquet,
)
from fleetledger.warehouse import model
from fleetledger.warehouse.audit import (
    find_constraint_violations,
    find_conflicting_keys,
    find_dangling_references,
)
from fleetledger.warehouse.model import Table
from fleetledger.warehouse.staging import Staging, create_empty_source
from fleetledger.warehouse.store import Warehouse

PERSONNEL = "maintenance_personnel"
SLOTS = "maintenance_slots"

# Foreign keys that the source data can violate. The others hold by construction and are only validated after
# the load.
_ORPHAN_CHECK_COLUMNS = {
    model.FACT_FLIGHT_DAILY: ("aircraft_id",),
    model.FACT_FLIGHT_MONTHLY: ("aircraft_id", "month_code"),
    model.FACT_LOGBOOK: ("month_code",),
}


def load_warehouse(
    spark: SparkSession,
    sources: Sources,
    path: str | None = None,
    tables: Sequence[Table] = model.TABLES,
    *,
    rules: CleaningRules = ALL_RULES,
    strict: bool = False,
    read_personnel: bool = True,
) -> Warehouse:
    """Overwrite ``tables``, their referenced dimensions and their reject logs, then validate the result.

    Incomplete flights, orphaned fact rows and reporters with conflicting classes or airports are recorded under
    ``quarantine``. With ``strict``, they raise ``IntegrityError`` instead, before any table is overwritten.
    A duplicate or null registration in the lookup always raises, as does a monthly total that overflows its column.

    Any other stored table left with orphaned rows by this load is marked unavailable until it is reloaded. If
    ``read_personnel`` is false, reporters keep their stored airports, and the reporter dimension is also marked
    unavailable if there are new reporters.
    """
    if not rules.require_reporter:
        raise IntegrityError(
            "require_reporter cannot be skipped in a load: the reporter is part of the logbook's key"
        )
    tables = model.with_dimensions(tables)
    warehouse = Warehouse(spark, resolve_output_folder(spark, path))
    staging_tables = [*tables, *model.REJECT_LOGS]
    source_overrides = (
        {} if read_personnel else {PERSONNEL: _read_stored_personnel(warehouse)}
    )
    staging = Staging(
        spark,
        sources,
        staging_tables,
        rules,
        folder=f"{warehouse.path}/staging",
        verify=True,
        instead=source_overrides,
    )
    if model.DIM_AIRCRAFT in tables:
        require_no_violations(
            find_constraint_violations(staging.candidates, [model.DIM_AIRCRAFT]),
            "the aircraft lookup is unusable",
        )
    if strict:
        _validate_staging(staging, tables)
    candidates = {table: _get_validated_candidates(staging, table) for table in tables}
    reject_log_writes = _build_reject_log_writes(staging, warehouse, tables)
    provisional_tables = (
        [] if read_personnel or _all_reporters_exist(staging) else [model.DIM_REPORTEUR]
    )
    with warehouse.loading(
        table for table in tables if table not in provisional_tables
    ):
        warehouse.withdraw(provisional_tables)
        run_concurrently(
            spark, [partial(_replace_tables, warehouse, candidates), *reject_log_writes]
        )
        facts = [table for table in tables if table in model.FACTS]
        quarantine_writes = [
            partial(_quarantine_orphans, warehouse, fact, candidates[fact])
            for fact in facts
        ]
        run_concurrently(
            spark,
            [
                *quarantine_writes,
                *(
                    partial(_validate_loaded_table, warehouse, table)
                    for table in tables
                ),
            ],
        )
        warehouse.withdraw(_find_tables_with_orphans(warehouse, tables))
    return warehouse


def get_or_build_warehouse(
    spark: SparkSession,
    sources: Sources,
    path: str | None,
    *tables: Table,
    without: Collection[str] = (),
) -> Warehouse:
    """Open the warehouse at ``path`` if given; otherwise build ``tables`` and their dimensions in a scratch folder.

    The build skips reject logs and audits, and treats the sources named in ``without`` as empty. Only exclude sources
    that cannot affect the query result.
    """
    if path:
        return Warehouse.open(spark, path)
    staging = Staging(
        spark,
        sources,
        tables,
        instead={name: create_empty_source(spark, name) for name in without},
    )
    warehouse = Warehouse(spark, new_scratch_folder(spark))
    _replace_tables(
        warehouse,
        {table: staging.candidates(table) for table in model.with_dimensions(tables)},
    )
    return warehouse


def _read_stored_personnel(warehouse: Warehouse) -> DataFrame:
    """Return the stored reporter dimension in the personnel schema, or an empty DataFrame if it is unavailable."""
    if not warehouse.serves(model.DIM_REPORTEUR):
        return create_empty_source(warehouse.spark, PERSONNEL)
    reporters = warehouse.read(model.DIM_REPORTEUR)
    return stage_as_parquet(
        reporters.selectExpr("reporteur_id AS reporteurid", "airport_code AS airport")
    )


def _all_reporters_exist(staging: Staging) -> bool:
    known_reporters = staging.source(PERSONNEL).selectExpr(
        "reporteurid AS reporteur_id"
    )
    return find_missing_references(
        staging.report_counts, "reporteur_id", known_reporters
    ).isEmpty()


def _get_validated_candidates(staging: Staging, table: Table) -> DataFrame:
    """Return the table's candidate rows, raising on overflow rather than clamping values.

    Only the monthly fact can overflow its column types, because overlapping slots are all counted.
    """
    df = staging.candidates(table)
    if table is model.FACT_FLIGHT_MONTHLY:
        df = staging.stage(table.name, df)
        if not (overflow_df := table.oversized(df)).isEmpty():
            for column, dimension in table.foreign_keys.items():
                overflow_df = overflow_df.join(
                    staging.candidates(dimension), column, "left_semi"
                )
            require_no_violations(overflow_df, f"totals are too large for {table.name}")
    return df


def _find_tables_with_orphans(
    warehouse: Warehouse, loaded_tables: Sequence[Table]
) -> list[Table]:
    dependent_tables = [
        table
        for table in warehouse.stored()
        if table not in loaded_tables and set(table.references) & set(loaded_tables)
    ]
    return [
        table
        for table in dependent_tables
        if not find_dangling_references(warehouse.read, [table]).isEmpty()
    ]


def _uses_flights(tables: Sequence[Table]) -> bool:
    return any(table is not model.DIM_AIRCRAFT for table in tables)


def _validate_staging(staging: Staging, tables: Sequence[Table]) -> None:
    if _uses_flights(tables):
        incomplete_flights = staging.incomplete_flights
        incomplete_flights = incomplete_flights.select(
            incomplete_flights.colRegex(
                "`legid|aircraftregistration|scheduleddeparture`"
            )
        )
        require_no_violations(
            incomplete_flights, "uncancelled flights lack an actual time"
        )
    require_no_violations(
        find_conflicting_keys(staging, tables), "the sources repeat keys"
    )
    if any(table.references for table in tables):
        require_no_violations(
            find_dangling_references(staging.candidates, tables),
            "fact rows refer to missing dimension rows",
        )


def _replace_tables(warehouse: Warehouse, candidates: dict[Table, DataFrame]) -> None:
    def overwrite_table(table: Table) -> None:
        rows = candidates[table]
        for column in _ORPHAN_CHECK_COLUMNS.get(table, ()):
            rows = rows.join(
                warehouse.dimension(table.foreign_keys[column]).select(column), column
            )
        warehouse.replace(table, rows)

    for tier in model.LOAD_TIERS:
        run_concurrently(
            warehouse.spark,
            [partial(overwrite_table, table) for table in tier if table in candidates],
        )


def _build_reject_log_writes(
    staging: Staging, warehouse: Warehouse, tables: Sequence[Table]
) -> list[Callable[[], None]]:
    writes = []
    if _uses_flights(tables):
        writes.append(
            partial(
                warehouse.replace,
                model.REJECTS_OVERLAP,
                staging.candidates(model.REJECTS_OVERLAP),
            )
        )
        writes.append(
            partial(
                warehouse.quarantine, "incomplete_flights", staging.incomplete_flights
            )
        )
    if model.DIM_REPORTEUR in tables:
        conflicts = staging.reporters.filter("several_classes OR several_airports")
        writes.append(
            partial(
                warehouse.replace,
                model.REJECTS_AIRCRAFT,
                staging.candidates(model.REJECTS_AIRCRAFT),
            )
        )
        writes.append(partial(warehouse.quarantine, "reporter_conflicts", conflicts))
    return writes


def _quarantine_orphans(warehouse: Warehouse, fact: Table, rows: DataFrame) -> None:
    """Quarantine orphaned fact rows, with a flag per checked foreign key indicating whether it matched."""
    dimensions = {
        column: warehouse.dimension(fact.foreign_keys[column])
        for column in _ORPHAN_CHECK_COLUMNS[fact]
    }
    if len(dimensions) == 1:
        # Unlike a flag, this filter can be pushed below the aggregation, so only orphaned rows are aggregated.
        [(column, dimension)] = dimensions.items()
        rows = find_orphans(rows, column, dimension).selectExpr(
            "*", f"false AS {column}_found"
        )
    else:
        for column, dimension in dimensions.items():
            rows = with_exists_flag(rows, column, dimension, f"{column}_found")
    warehouse.quarantine(
        fact.name,
        rows.filter(" OR ".join(f"NOT {column}_found" for column in dimensions)),
    )


def _validate_loaded_table(warehouse: Warehouse, table: Table) -> None:
    require_no_violations(
        find_constraint_violations(warehouse.read, [table]),
        f"{table.name} breaks its constraints after the load",
    )
