"""The staging area between the sources and the warehouse."""

from collections.abc import Collection, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetledger.cleaning.fleet import listed_aircraft
from fleetledger.cleaning.flights import incomplete_flights, annotate_flights
from fleetledger.cleaning.reports import (
    FlightDateRange,
    count_valid_reports,
    find_unknown_aircraft_reports,
)
from fleetledger.cleaning.rules import ALL_RULES, CleaningRules
from fleetledger.cleaning.slots import aggregate_slots_by_month
from fleetledger.functions.clock import month_start
from fleetledger.sources import Sources, is_live, read_source
from fleetledger.sources.schemas import SOURCE_COLUMNS, to_ddl
from fleetledger.storage.tables import replace_table
from fleetledger.storage.workspace import resolve_output_folder
from fleetledger.warehouse import builders, model
from fleetledger.warehouse.model import Table

# Columns that no warehouse table needs, and that are therefore never fetched from a database.
_UNUSED_COLUMNS = (
    "flightid",
    "departureairport",
    "arrivalairport",
    "passengers",
    "subsystem",
    "remarks",
    "recordedat",
)


def create_empty_source(spark: SparkSession, source: str) -> DataFrame:
    """Create an empty DataFrame with the source's schema. The optimizer prunes it and its joins from every plan."""
    return spark.createDataFrame([], to_ddl(SOURCE_COLUMNS[source])).limit(0)


class Staging:
    """Lazily cleans each source once and builds the candidate rows for the given ``tables``.

    Flights are sorted only once. That pass writes exact totals per aircraft and month to ``folder``, at daily grain
    and with a row for each overlapped flight if the tables require it. Both flight fact tables, the calendar
    dimensions and the overlap reject log are derived from this output.

    ``instead`` maps source names to DataFrames to use in place of reading those sources.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Sources,
        tables: Collection[Table] = model.TABLES,
        rules: CleaningRules = ALL_RULES,
        *,
        folder: str | None = None,
        verify: bool = False,
        instead: Mapping[str, DataFrame] | None = None,
    ):
        self.spark, self.rules = spark, rules
        self._sources = sources
        self._folder = resolve_output_folder(spark, folder)
        self._verify = verify
        self._by_day = model.DIM_DATE in model.with_dimensions(tables)
        self._with_rejects = model.REJECTS_OVERLAP in tables
        self._opened = dict(instead or {})

    def source(self, name: str) -> DataFrame:
        """Return a source table. Database tables are queried once and staged, so all steps see the same snapshot."""
        if name not in self._opened:
            df = read_source(self.spark, self._sources, name, verify=self._verify)
            self._opened[name] = (
                self.stage(name, df.drop(*_UNUSED_COLUMNS))
                if is_live(self._sources, name)
                else df
            )
        return self._opened[name]

    def candidates(self, table: Table) -> DataFrame:
        """Return the table's rows before referential integrity checks."""
        builder_by_table = {
            model.DIM_AIRCRAFT: lambda: self.fleet,
            model.DIM_MONTH: lambda: builders.build_month_dimension(
                self._flight_totals
            ),
            model.DIM_DATE: lambda: builders.build_date_dimension(self._flight_totals),
            model.DIM_REPORTEUR: lambda: self.reporters,
            model.FACT_FLIGHT_DAILY: lambda: builders.daily_fact(self._flight_totals),
            model.FACT_FLIGHT_MONTHLY: lambda: builders.build_monthly_fact(
                self.aircraft_months
            ),
            model.FACT_LOGBOOK: lambda: builders.build_logbook_fact(self.report_counts),
            model.REJECTS_OVERLAP: lambda: self._overlap_rejects,
            model.REJECTS_AIRCRAFT: lambda: find_unknown_aircraft_reports(
                self.source("postflight_reports"), self.fleet
            ),
        }
        return builder_by_table[table]().selectExpr(*table.columns)

    @cached_property
    def fleet(self) -> DataFrame:
        return listed_aircraft(self.source("aircraft_lookup"))

    @cached_property
    def incomplete_flights(self) -> DataFrame:
        return incomplete_flights(self.source("flights"), self.rules)

    @cached_property
    def aircraft_months(self) -> DataFrame:
        """Exact totals of cleaned flights and maintenance slots per aircraft and month, including unlisted aircraft."""
        return builders.aircraft_months(
            self._flight_totals,
            aggregate_slots_by_month(self.source("maintenance_slots")),
        )

    @cached_property
    def flight_span(self) -> FlightDateRange:
        return FlightDateRange(
            *self._flight_totals.selectExpr("min(first_day)", "max(last_day)").first()
        )

    @cached_property
    def report_counts(self) -> DataFrame:
        counts_df = count_valid_reports(
            self.source("postflight_reports"), self.fleet, self.flight_span, self.rules
        )
        return self.stage("report_counts", counts_df)

    @cached_property
    def reporters(self) -> DataFrame:
        return builders.build_reporter_dimension(
            self.report_counts, self.source("maintenance_personnel")
        )

    @cached_property
    def _flight_totals(self) -> DataFrame:
        return self._tally.filter("NOT overlapped")

    @cached_property
    def _overlap_rejects(self) -> DataFrame:
        """One row per rejected flight. Rejects without a ``legid`` can be aggregated together, so explode by count."""
        exploded_df = self._tally.filter("overlapped").selectExpr(
            "*", "explode(sequence(1, flight_cycles))"
        )
        return exploded_df.select("aircraft_id", "reject.*")

    @cached_property
    def _tally(self) -> DataFrame:
        flights_df = annotate_flights(self.source("flights"), self.rules).filter(
            "cancelled OR completed"
        )
        grain = ["overlapped", month_start("date_code").alias("month")]
        if self._by_day:
            grain.append("date_code")
        if self._with_rejects:
            reject_expr = "struct(legid, departure AS removed_departure, next_legid, next_departure)"
            grain.append(expr(f"IF(overlapped, {reject_expr}, NULL) AS reject"))
        else:
            flights_df = flights_df.filter("NOT overlapped")
        # Partition rejects separately, as a shared registration can produce more rejects than there are aggregate rows.
        partition_cols = ["overlapped"] if self._with_rejects else []
        return self.stage(
            "flight_totals",
            builders.flight_totals(flights_df, grain, self.rules),
            partition_cols,
        )

    def stage(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize a DataFrame in the staging folder for reuse across steps."""
        return replace_table(df, f"{self._folder}/{name}", partition_by)
