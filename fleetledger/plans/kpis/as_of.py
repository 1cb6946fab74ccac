"""Point-in-time KPIs using historical aircraft models and reporter airports from the lookup files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from fleetledger.cleaning.fleet import MODEL_COLUMNS
from fleetledger.functions import kpi
from fleetledger.functions.codes import MECHANIC, PILOT
from fleetledger.operators.frames import stack, summarize, sum_aggregates
from fleetledger.operators.skew import lookup_join
from fleetledger.plans.changes.deliveries import personnel_airport_history
from fleetledger.sources import Sources, read_source
from fleetledger.sources.deliveries import parse_aircraft_lines
from fleetledger.storage.workspace import stage_as_parquet
from fleetledger.warehouse.kpis import TO_MICROS_EXPRS, read_logbook_with_reporters
from fleetledger.warehouse.load import PERSONNEL, get_or_build_warehouse
from fleetledger.warehouse.model import DIM_AIRCRAFT, FACT_FLIGHT_MONTHLY, FACT_LOGBOOK

_GROUP_KEY = [*MODEL_COLUMNS, "year"]
_MEASURES = [
    column
    for column in FACT_FLIGHT_MONTHLY.columns
    if column not in FACT_FLIGHT_MONTHLY.key
]
_REPORT_COUNTS = {"": "reports", "p": "by_pilots", "m": "by_mechanics"}
_MONTH_END = "last_day(CAST(month_code AS DATE))"


def _with_model_as_of(
    monthly_facts: DataFrame, lookup_lines: DataFrame, fleet: DataFrame
) -> DataFrame:
    """Add each aircraft's manufacturer and model as of month end, falling back to the current values.

    There is at most one delivery per day, which bounds the size of each aircraft's version array.
    """
    parsed = parse_aircraft_lines(lookup_lines).filter("status = 'ok'")
    latest_version_expr = "max_by(struct(delivered, manufacturer, model), lineid)"
    versions = summarize(
        parsed, ["aircraft_id", "delivered"], version=latest_version_expr
    )
    history = summarize(versions, ["aircraft_id"], versions="collect_list(version)")
    joined = lookup_join(
        monthly_facts,
        stage_as_parquet(fleet.join(history, "aircraft_id", "left")),
        ["aircraft_id"],
    )
    as_of_version = expr(
        f"array_max(filter(versions, version -> version.delivered <= {_MONTH_END}))"
    )
    return joined.withColumns(
        {column: coalesce(as_of_version[column], column) for column in MODEL_COLUMNS}
    )


def _count_reports_by_airport(
    logbook: DataFrame, airport_history: DataFrame
) -> DataFrame:
    """Count reports per aircraft and month, splitting maintenance reports by ``airport_code`` as of month end."""
    assignments = stage_as_parquet(
        summarize(
            airport_history,
            ["reporteur_id"],
            posts="collect_list(struct(valid_from, valid_to, airport))",
        )
    )
    as_of_expr = f"filter(posts, post -> post.valid_from <= {_MONTH_END} AND (post.valid_to > {_MONTH_END}) IS NOT FALSE)"
    airport = expr(
        f"IF(role = '{MECHANIC}', coalesce(get({as_of_expr}, 0).airport, ''), NULL) AS airport_code"
    )
    return summarize(
        lookup_join(logbook, assignments, ["reporteur_id"], "left"),
        ["aircraft_id", "month_code", airport],
        reports="sum(logbook_entries)",
        by_pilots=f"sum(IF(role = '{PILOT}', logbook_entries, 0))",
        by_mechanics=f"sum(IF(role = '{MECHANIC}', logbook_entries, 0))",
    )


def kpi_as_of_delivery(
    spark: SparkSession, sources: Sources, *, warehouse: str | None = None
) -> DataFrame:
    """Compute all 18 KPIs per model and year, and maintenance report rates per airport, using point-in-time lookups.

    Each month is attributed to the model and airport from the deliveries up to month end, so a converted aircraft
    appears under both models. Aircraft absent from those deliveries use their current model. Returns one row per KPI.
    """
    store = get_or_build_warehouse(
        spark,
        sources,
        warehouse,
        FACT_FLIGHT_MONTHLY,
        FACT_LOGBOOK,
        without=[PERSONNEL],
    )
    report_counts = _count_reports_by_airport(
        read_logbook_with_reporters(store), personnel_airport_history(spark, sources)
    )
    monthly_facts = stage_as_parquet(
        stack([store.read(FACT_FLIGHT_MONTHLY), report_counts])
    )
    monthly_facts = _with_model_as_of(
        monthly_facts,
        read_source(spark, sources, "lookup_lines"),
        store.read(DIM_AIRCRAFT),
    )
    subtotals = summarize(
        monthly_facts.withColumn("year", expr("left(month_code, 4)")),
        [*_GROUP_KEY, "airport_code"],
        aircraft="count(DISTINCT IF(flight_cycles IS NULL, NULL, aircraft_id))",
        **sum_aggregates(*_MEASURES, *_REPORT_COUNTS.values()),
    )
    subtotals = stage_as_parquet(subtotals)
    totals = summarize(
        subtotals,
        _GROUP_KEY,
        **sum_aggregates("aircraft", *_MEASURES, *_REPORT_COUNTS.values()),
    ).filter("aircraft > 0")
    totals = totals.selectExpr("*", *TO_MICROS_EXPRS.values())

    model_kpis = kpi.with_reliability(kpi.with_availability(totals)).withColumn(
        "airport_code", lit(None).cast("string")
    )
    for prefix, count_column in _REPORT_COUNTS.items():
        model_kpis = kpi.with_report_rates(model_kpis, count_column, prefix)
    airport_kpis = subtotals.filter("airport_code IS NOT NULL").selectExpr(
        *_GROUP_KEY, "airport_code", "reports AS at_airport"
    )
    airport_kpis = kpi.with_report_rates(
        airport_kpis.join(totals, _GROUP_KEY), "at_airport", "m"
    )

    def unpivot_kpis(df: DataFrame, kpi_names: list[str]) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', CAST(`{name}` AS DECIMAL(20, 4))" for name in kpi_names
        )
        return df.selectExpr(
            *_GROUP_KEY,
            "airport_code",
            f"stack({len(kpi_names)}, {stack_args}) AS (kpi, kpi_value)",
        )

    rate_columns = [
        prefix + rate for prefix in _REPORT_COUNTS for rate in kpi.REPORT_RATE_KPIS
    ]
    return unpivot_kpis(model_kpis, [*kpi.UTILIZATION_KPIS, *rate_columns]).union(
        unpivot_kpis(airport_kpis, ["mrrh", "mrrc"])
    )
