"""Reprocess rejected reports whose aircraft registration can be corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from fleetledger.cleaning.fleet import rename_to_aircraft_id, join_fleet
from fleetledger.cleaning.reports import count_valid_reports
from fleetledger.operators.frames import stack, summarize, sum_aggregates
from fleetledger.operators.integrity import require_no_violations
from fleetledger.operators.skew import lookup_join
from fleetledger.plans.quality.load_audits import suggest_registration_fixes
from fleetledger.sources import Sources
from fleetledger.storage.tables import replace_table
from fleetledger.storage.workspace import resolve_output_folder, stage_as_parquet
from fleetledger.warehouse import builders
from fleetledger.warehouse.audit import find_constraint_violations
from fleetledger.warehouse.load import PERSONNEL
from fleetledger.warehouse.model import (
    DIM_AIRCRAFT,
    DIM_MONTH,
    DIM_REPORTEUR,
    FACT_LOGBOOK,
)
from fleetledger.warehouse.staging import Staging, create_empty_source
from fleetledger.warehouse.store import Warehouse


def recover_rejected_reports(
    spark: SparkSession, sources: Sources, output: str | None = None
) -> DataFrame:
    """Fix unambiguous registration typos, add the reports to a copy of the logbook fact, and return the changed rows.

    A registration with flights is treated as an aircraft missing from the lookup, not a typo. The copy is written to
    ``recovered_logbook`` with its own dimensions, without reporter airports. It is rebuilt on every run to avoid double
    counting. Every rejected report is written to either ``repaired_reports`` or ``still_rejected_reports``.
    """
    folder = resolve_output_folder(spark, output)
    empty_personnel = create_empty_source(spark, PERSONNEL)
    staging = Staging(spark, sources, [FACT_LOGBOOK])
    flight_registrations = (
        staging.source("flights").select("aircraftregistration").distinct()
    )
    fixes = suggest_registration_fixes(spark, sources).join(
        flight_registrations, "aircraftregistration", "left_anti"
    )
    fixes = stage_as_parquet(
        rename_to_aircraft_id(fixes).select("aircraft_id", "suggestion").dropna()
    )
    rejected = stage_as_parquet(
        join_fleet(
            rename_to_aircraft_id(staging.source("postflight_reports")),
            staging.fleet,
            "left_anti",
        )
    )
    rejected = lookup_join(rejected, fixes, ["aircraft_id"], "left")
    replace_table(
        rejected.filter("suggestion IS NULL").drop("suggestion"),
        f"{folder}/still_rejected_reports",
    )
    column_renames = {
        "aircraft_id": "old_registration",
        "suggestion": "aircraftregistration",
    }
    repaired = rejected.filter("suggestion IS NOT NULL").withColumnsRenamed(
        column_renames
    )
    repaired = replace_table(repaired, f"{folder}/repaired_reports")

    recovered_counts = stage_as_parquet(
        count_valid_reports(repaired, staging.fleet, staging.flight_span)
    )
    original_fact = builders.build_logbook_fact(staging.report_counts).withColumn(
        "old_entries", col("logbook_entries")
    )
    combined = stack([original_fact, builders.build_logbook_fact(recovered_counts)])
    merged = summarize(
        combined, FACT_LOGBOOK.key, **sum_aggregates("old_entries", "logbook_entries")
    )
    merged = stage_as_parquet(
        merged.join(broadcast(staging.candidates(DIM_MONTH)), "month_code", "left_semi")
    )
    tables = {
        table: staging.candidates(table) for table in (DIM_AIRCRAFT, DIM_MONTH)
    } | {
        DIM_REPORTEUR: builders.build_reporter_dimension(
            staging.report_counts.unionByName(recovered_counts), empty_personnel
        ),
        FACT_LOGBOOK: merged,
    }
    warehouse = Warehouse(spark, f"{folder}/recovered_logbook")
    with warehouse.loading(tables):
        for table, df in tables.items():
            warehouse.replace(table, df)
        require_no_violations(
            find_constraint_violations(warehouse.read, [FACT_LOGBOOK]),
            "the recovered logbook breaks its constraints",
        )
    changed = merged.filter("logbook_entries > old_entries")
    return changed.selectExpr(
        *FACT_LOGBOOK.key, "int(old_entries)", "int(logbook_entries) AS new_entries"
    )
