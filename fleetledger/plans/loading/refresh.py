"""Load the full warehouse, or a single table with its dimensions. ``output`` is the warehouse folder."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.cleaning.rules import ALL_RULES, CleaningRules
from fleetledger.operators.frames import stack
from fleetledger.sources import Sources
from fleetledger.warehouse import model
from fleetledger.warehouse.load import load_warehouse

# The measure summed for each fact's control total, which shows how many source rows the fact covers.
_CONTROL_MEASURE = {
    model.FACT_FLIGHT_DAILY: "flight_cycles",
    model.FACT_FLIGHT_MONTHLY: "flight_cycles",
    model.FACT_LOGBOOK: "logbook_entries",
}


def warehouse_full_refresh(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    rules: CleaningRules = ALL_RULES,
    strict: bool = False,
) -> DataFrame:
    """Rebuild all dimensions, facts and reject logs, and return each table's row count and control total."""
    warehouse = load_warehouse(spark, sources, output, rules=rules, strict=strict)

    def compute_table_stats(table: model.Table) -> DataFrame:
        measure = _CONTROL_MEASURE.get(table)
        control_total_expr = (
            f"coalesce(sum({measure}), 0)" if measure else "CAST(NULL AS BIGINT)"
        )
        return warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"{control_total_expr} AS control_total",
        )

    return stack(
        compute_table_stats(table) for table in (*model.TABLES, *model.REJECT_LOGS)
    )


def _load(
    table: model.Table,
    spark: SparkSession,
    sources: Sources,
    output: str | None,
    strict: bool,
) -> DataFrame:
    return load_warehouse(spark, sources, output, [table], strict=strict).read(table)


def load_dim_aircraft(
    spark: SparkSession, sources: Sources, output: str | None = None
) -> DataFrame:
    """Load every aircraft in the lookup with its model and manufacturer."""
    return _load(model.DIM_AIRCRAFT, spark, sources, output, strict=False)


def load_date_snowflake(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load the month and date dimensions from clean flight dates, and return each date with its month and year."""
    warehouse = load_warehouse(spark, sources, output, [model.DIM_DATE], strict=strict)
    dates = warehouse.read(model.DIM_DATE).join(
        warehouse.read(model.DIM_MONTH), "month_code"
    )
    return dates.select("date_code", "month_code", "year")


def load_dim_reporteur(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load every reporter who filed a valid report, with their role and airport."""
    return _load(model.DIM_REPORTEUR, spark, sources, output, strict)


def load_fact_flight_daily(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load flight hours and cycles per aircraft and day."""
    return _load(model.FACT_FLIGHT_DAILY, spark, sources, output, strict)


def load_fact_flight_monthly(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load hours, cycles, days out of service, delays and cancellations per aircraft and month."""
    return _load(model.FACT_FLIGHT_MONTHLY, spark, sources, output, strict)


def load_fact_logbook(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load valid report counts per aircraft, month and reporter.

    The personnel file is not read. If there are new reporters, ``load_dim_reporteur`` must populate their airports
    before the warehouse can be opened.
    """
    warehouse = load_warehouse(
        spark,
        sources,
        output,
        [model.FACT_LOGBOOK],
        strict=strict,
        read_personnel=False,
    )
    return warehouse.read(model.FACT_LOGBOOK)
