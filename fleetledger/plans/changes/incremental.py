"""Incremental fact table refreshes.

Each batch adds its flights and retracts any new or previously loaded flights that it identifies as overlapped. Totals
are stored exactly and rounded only when published, so applying the deltas gives the same result as a full rebuild.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from fleetledger.cleaning.fleet import rename_to_aircraft_id, join_fleet, read_fleet
from fleetledger.cleaning.flights import repaired_flights, with_measures
from fleetledger.cleaning.overlap_ledger import open_overlap_ledger
from fleetledger.cleaning.slots import aggregate_slots_by_month
from fleetledger.functions.clock import HOUR, exact_total, month_code, month_start
from fleetledger.functions.rounding import round_to_hundredths
from fleetledger.operators.frames import stack, summarize, sum_aggregates
from fleetledger.operators.history import IncrementalDetector
from fleetledger.operators.integrity import require_no_violations
from fleetledger.session import run_concurrently
from fleetledger.sources import Sources, read_source
from fleetledger.storage.intake import LoadStep, TrackedTable, ingest_new_rows
from fleetledger.storage.tables import BatchLog, replace_table
from fleetledger.storage.workspace import resolve_output_folder
from fleetledger.warehouse.audit import (
    find_constraint_violations,
    find_dangling_references,
)
from fleetledger.warehouse.builders import (
    FLIGHT_TOTALS,
    SLOT_TOTALS,
    build_month_dimension,
    build_monthly_fact,
    build_reporter_dimension,
)
from fleetledger.warehouse.load import PERSONNEL
from fleetledger.warehouse.model import (
    DIM_AIRCRAFT,
    DIM_MONTH,
    DIM_REPORTEUR,
    FACT_FLIGHT_DAILY,
    FACT_FLIGHT_MONTHLY,
    FACT_LOGBOOK,
    Table,
    with_dimensions,
)
from fleetledger.warehouse.staging import create_empty_source
from fleetledger.warehouse.store import Warehouse

BATCH_CUTOFFS = (date(2024, 1, 1), date(2024, 7, 1))

_SCHEDULE_COLUMNS = (
    "aircraftregistration",
    "recordedat",
    "scheduleddeparture",
    "scheduledarrival",
)
_INGESTED_COLUMNS = {
    "flights": (
        *_SCHEDULE_COLUMNS,
        "legid",
        "actualdeparture",
        "actualarrival",
        "cancelled",
    ),
    "maintenance_slots": (*_SCHEDULE_COLUMNS, "programmed"),
    "postflight_reports": (
        "aircraftregistration",
        "recordedat",
        "reporteurid",
        "reporteurclass",
        "reportingdate",
    ),
}

_DELTA_SCHEMA = """aircraft_id string, month date, flight_micros decimal(30,0), flight_cycles bigint, cancellations bigint,
                delays bigint, delay_micros decimal(30,0), slots bigint, programmed_micros decimal(30,0),
                unprogrammed_micros decimal(30,0), reporteur_id bigint, reporteurclass string, reportingdate date,
                reports bigint"""
_ROLE_DELTA_SCHEMA = (
    "reporteur_id bigint, reporteurclass string, logbook_entries bigint"
)


def _build_signed_flights(
    ledger: IncrementalDetector, step_number: int, flights: DataFrame
) -> DataFrame:
    """Return the valid incoming flights with ``sign`` 1 and the newly overlapped flights with ``sign`` -1."""
    valid_flights = repaired_flights(flights).filter("cancelled OR completed")
    retractions = ledger.record(
        step_number, valid_flights.filter("completed")
    ).selectExpr("*", "-1 AS sign", "true AS completed")
    return with_measures(
        stack([valid_flights.selectExpr("*", "1 AS sign"), retractions])
    )


def _compute_flight_deltas(
    signed_flights: DataFrame, period: str | Column
) -> DataFrame:
    """Aggregate signed flights into deltas per aircraft and ``period``, dropping all-zero rows."""
    return summarize(
        signed_flights,
        ["aircraft_id", period],
        flight_micros=exact_total("sign * flight_micros"),
        flight_cycles="sum(IF(completed, sign, 0))",
        cancellations="count_if(cancelled)",
        delays="sum(IF(delayed, sign, 0))",
        delay_micros=exact_total("IF(delayed, sign * late_micros, 0)"),
    ).filter(" OR ".join(f"{measure} != 0" for measure in FLIGHT_TOTALS))


class IncrementalDailyFact:
    """Daily fact table loaded in numbered steps, recomputing only the days affected by new flights."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = f"{path}/daily_fact"
        self._ledger = open_overlap_ledger(
            spark, f"{self._path}_overlaps", scheduledarrival="timestamp_ntz"
        )
        fact = FACT_FLIGHT_DAILY
        state_columns = {"flight_micros": "bigint", "cancellations": "bigint"}
        self._days = TrackedTable(
            spark, self._path, fact.columns, fact.key, "date_code", **state_columns
        )

    def loaded_batches(self) -> list[int]:
        return self._days.stored.batches()

    def load(self, step: LoadStep) -> None:
        """Merge a step's new raw flights into the fact table. Skip the step if it is already loaded."""
        if not self._days.stored.awaits(step.number):
            return
        signed_flights = _build_signed_flights(self._ledger, step.number, step.rows)
        deltas = replace_table(
            _compute_flight_deltas(signed_flights, "date_code"),
            f"{self._path}/incoming",
        )
        measures = ("flight_micros", "flight_cycles", "cancellations")
        updates = self._days.with_stored(deltas)
        updates = updates.withColumns(
            {
                name: expr(f"bigint(coalesce(old.{name}, 0) + {name})")
                for name in measures
            }
        )
        updates = updates.withColumn(
            "flight_hours", round_to_hundredths("flight_micros", HOUR)
        )
        self._days.merge(step, updates, visible="flight_cycles + cancellations > 0")

    def read(self, fleet: DataFrame) -> DataFrame:
        """Return the rows for aircraft in ``fleet``. Other rows stay stored, so aircraft added later have full history."""
        return self._days.read().join(fleet, "aircraft_id", "left_semi")


def incremental_daily_fact_refresh(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    cutoffs: Sequence[date] = BATCH_CUTOFFS,
) -> DataFrame:
    """Update the daily fact table in ``output`` with the flights recorded since the last run.

    ``cutoffs`` split the rows into batches by recording time, regardless of how many runs load them.
    ``changed_in_batch`` is the batch in which a row was last inserted or updated.
    """
    folder = resolve_output_folder(spark, output)
    fact = IncrementalDailyFact(spark, folder)
    flights = read_source(spark, sources, "flights").select(
        *_INGESTED_COLUMNS["flights"]
    )
    for step in ingest_new_rows(flights, f"{folder}/daily_fact_intake", cutoffs):
        fact.load(step)
    return fact.read(read_fleet(spark, sources))


def _is_in_date_range(flight_days: list[date]) -> Column:
    """Return a predicate for reports dated from the first to the last day with a clean flight, inclusive."""
    return (
        col("reportingdate").between(flight_days[0], flight_days[-1])
        if flight_days
        else lit(False)
    )


def _month_codes(days: Iterable[date]) -> list[str]:
    return sorted({f"{day.year:04}-{day.month:02}" for day in days})


class IncrementalMonthlyFacts:
    """Monthly and logbook fact tables loaded from new flights, slots and reports in numbered steps.

    Each step logs its deltas per aircraft and month, including those that do not yet qualify for the facts. It then
    recomputes the changed rows and any months that gained or lost flight coverage or bound a changed flight date range.
    Dimensions are refreshed at every step, and ``publish`` adds the facts to complete the warehouse.
    """

    def __init__(self, spark: SparkSession, path: str, fleet: DataFrame):
        self._path = f"{path}/monthly_facts"
        self._fleet = fleet
        self._ledger = open_overlap_ledger(
            spark, f"{self._path}/overlaps", scheduledarrival="timestamp_ntz"
        )
        self._movements = BatchLog(
            spark, f"{self._path}/movements", _DELTA_SCHEMA, sort_by="month"
        )
        self._calendar = BatchLog(
            spark, f"{self._path}/calendar", "date_code date, flights bigint"
        )
        self._facts = {
            fact: TrackedTable(
                spark, f"{self._path}/{fact.name}", fact.columns, fact.key, "month_code"
            )
            for fact in (FACT_FLIGHT_MONTHLY, FACT_LOGBOOK)
        }
        self._roles = BatchLog(spark, f"{self._path}/roles", _ROLE_DELTA_SCHEMA)
        self._warehouse, self._tables = Warehouse(
            spark, f"{path}/warehouse"
        ), with_dimensions(self._facts)

    def load(self, step: LoadStep) -> None:
        """Merge a step's raw rows, tagged by ``source``, into the facts. Skip the step if it is already loaded."""
        if not any(table.stored.awaits(step.number) for table in self._facts.values()):
            return
        self._warehouse.withdraw(self._tables)
        self._log_movements(step)
        previous_days = self._flight_days(step.number)
        days = self._flight_days(step.number + 1)
        changed_bounds = {*previous_days[:1], *previous_days[-1:]} ^ {
            *days[:1],
            *days[-1:],
        }
        stale_months = {day.replace(day=1) for day in days} ^ {
            day.replace(day=1) for day in previous_days
        }
        if changed_bounds:
            stale_months |= {
                day.replace(day=1)
                for day in previous_days[:1] + previous_days[-1:] + days[:1] + days[-1:]
            }

        def merge_fact(
            fact: Table, updates: DataFrame, months: set[date], count_expr: str
        ) -> None:
            table = self._facts[fact]
            has_flights = col("month_code").isin(_month_codes(days))
            updates = table.with_stored(
                updates.withColumn("has_flights", has_flights), _month_codes(months)
            )
            table.merge(step, updates, visible=f"has_flights AND {count_expr} > 0")

        def load_monthly_fact() -> None:
            # Clean flights never overlap, so their totals fit in a bigint, which is much faster to sum and round.
            aggregates = {
                measure: f"coalesce(sum(bigint({measure})), 0)"
                for measure in FLIGHT_TOTALS
            }
            aggregates |= sum_aggregates(*SLOT_TOTALS, "slots")
            totals, months = self._restated(
                step.number, "reporteur_id IS NULL", stale_months, **aggregates
            )
            merge_fact(
                FACT_FLIGHT_MONTHLY,
                build_monthly_fact(totals),
                months,
                "flight_cycles + cancellations + slots",
            )

        def load_logbook_fact() -> None:
            # Write the dimensions first, because a step is considered loaded once it is merged into both facts.
            self._log_roles(step.number, previous_days, days)
            self._replace_dimensions()
            entry_count = F.sum(
                when(_is_in_date_range(days), col("reports")).otherwise(0)
            )
            totals, months = self._restated(
                step.number,
                "reporteur_id IS NOT NULL",
                stale_months,
                logbook_entries=entry_count,
            )
            merge_fact(FACT_LOGBOOK, totals, months, "logbook_entries")

        run_concurrently(self._warehouse.spark, [load_monthly_fact, load_logbook_fact])
        # Resolving the latest row versions requires a shuffle, so do it only if some version has a dangling reference.
        if not self._dangling(TrackedTable.versions).isEmpty():
            error_message = (
                f"the facts refer to missing dimension rows after batch {step.batch}"
            )
            require_no_violations(self._dangling(TrackedTable.read), error_message)

    def publish(self) -> None:
        """Copy the facts to the warehouse and make it queryable. Do nothing if it is already up to date."""
        if all(map(self._warehouse.serves, self._tables)):
            return
        with self._warehouse.loading(self._tables):
            if not self._movements.batches():
                self._replace_dimensions()
            write_tasks = [
                partial(self._warehouse.replace, fact, table.read())
                for fact, table in self._facts.items()
            ]
            run_concurrently(self._warehouse.spark, write_tasks)
            require_no_violations(
                find_constraint_violations(self._warehouse.read, self._tables),
                "the facts break their constraints",
            )

    def read(self) -> DataFrame:
        """Return the union of both fact tables, with each row tagged by ``table_name``."""
        combined = stack(
            table.read().withColumn("table_name", lit(fact.name))
            for fact, table in self._facts.items()
        )
        measures = [
            column
            for fact in self._facts
            for column in fact.columns
            if column not in FACT_LOGBOOK.key
        ]
        return combined.select(
            "table_name", *FACT_LOGBOOK.key, *measures, "changed_in_batch"
        )

    def _log_movements(self, step: LoadStep) -> None:
        flights, slots, reports = (
            step.rows.filter(col("source") == name) for name in _INGESTED_COLUMNS
        )
        signed_flights = _build_signed_flights(self._ledger, step.number, flights)
        flight_deltas = _compute_flight_deltas(
            signed_flights, month_start("date_code").alias("month")
        )
        valid_reports = rename_to_aircraft_id(reports).dropna(
            subset=["reporteurid", "reporteurclass", "reportingdate"]
        )
        valid_reports = valid_reports.withColumns(
            {"month": month_start("reportingdate"), "reporteur_id": col("reporteurid")}
        )
        grain = [
            "aircraft_id",
            "month",
            "reporteur_id",
            "reporteurclass",
            "reportingdate",
        ]
        report_counts = summarize(valid_reports, grain, reports="count(*)")
        deltas_by_log = {
            self._movements: stack(
                [flight_deltas, aggregate_slots_by_month(slots), report_counts]
            ),
            self._calendar: summarize(
                signed_flights, ["date_code"], flights="sum(sign)"
            ),
        }
        run_concurrently(
            self._warehouse.spark,
            [partial(log.append, step.number, df) for log, df in deltas_by_log.items()],
        )

    def _restated(
        self, step: int, kind: str, stale_months: set[date], **aggregates: str | Column
    ) -> tuple[DataFrame, set[date]]:
        """Return cumulative ``aggregates`` of the deltas matching the SQL predicate ``kind``, and the affected months.

        The result covers the keys changed by ``step`` and all keys in ``stale_months``.
        """
        step_deltas = self._movements.read_batches([step]).filter(kind)
        previous_deltas = self._movements.read_batches(
            self._movements.batches(before=step)
        ).filter(kind)
        months = stale_months | {
            row.month
            for row in step_deltas.select("month").dropna().distinct().collect()
        }
        month = col("month")
        deltas = stack([step_deltas.withColumn("moved", lit(True)), previous_deltas])
        fleet_deltas = join_fleet(
            deltas.filter(month.isin(months)),
            self._fleet.select("aircraft_id"),
            "left_semi",
        )
        totals = summarize(
            fleet_deltas,
            ["aircraft_id", "month", "reporteur_id"],
            moved="bool_or(moved)",
            **aggregates,
        )
        return (
            totals.filter(col("moved") | month.isin(stale_months)).withColumn(
                "month_code", month_code("month")
            ),
            months,
        )

    def _log_roles(
        self, step: int, previous_days: list[date], days: list[date]
    ) -> None:
        """Log deltas in valid report counts per reporter and class, from new reports and flight date range changes."""
        in_range = _is_in_date_range(days)
        was_in_range = _is_in_date_range(previous_days)
        deltas = self._movements.read_batches([step]).filter(in_range)
        if previous_days[:1] + previous_days[-1:] != days[:1] + days[-1:]:
            previous_deltas = self._movements.read_batches(
                self._movements.batches(before=step)
            )
            deltas = deltas.union(
                previous_deltas.filter(
                    in_range & ~was_in_range | was_in_range & ~in_range
                )
            )
        entry_delta = F.sum(when(in_range, 1).otherwise(-1) * col("reports"))
        fleet_deltas = join_fleet(deltas, self._fleet, "left_semi")
        self._roles.append(
            step,
            summarize(
                fleet_deltas,
                ["reporteur_id", "reporteurclass"],
                logbook_entries=entry_delta,
            ),
        )

    def _replace_dimensions(self) -> None:
        """Rebuild the dimensions from the small calendar and role logs. Reporter airports are not populated."""
        spark = self._warehouse.spark
        months = summarize(
            self._calendar.read(),
            [month_start("date_code").alias("month")],
            **sum_aggregates("flights"),
        )
        roles = summarize(
            self._roles.read(),
            ["reporteur_id", "reporteurclass"],
            **sum_aggregates("logbook_entries"),
        )
        dimensions = {
            DIM_AIRCRAFT: self._fleet,
            DIM_MONTH: build_month_dimension(months.filter("flights > 0")),
            DIM_REPORTEUR: build_reporter_dimension(
                roles.filter("logbook_entries > 0"),
                create_empty_source(spark, PERSONNEL),
            ),
        }
        run_concurrently(
            spark,
            [
                partial(self._warehouse.replace, *dimension)
                for dimension in dimensions.items()
            ],
        )

    def _dangling(self, read_fact: Callable[[TrackedTable], DataFrame]) -> DataFrame:
        def read_table(table: Table) -> DataFrame:
            return (
                read_fact(self._facts[table])
                if table in self._facts
                else self._warehouse.read(table)
            )

        return find_dangling_references(read_table, list(self._facts))

    def _flight_days(self, before_step: int) -> list[date]:
        deltas = self._calendar.read_batches(self._calendar.batches(before=before_step))
        daily_counts = summarize(deltas, ["date_code"], flights="sum(flights)").filter(
            "flights > 0"
        )
        return sorted(row.date_code for row in daily_counts.collect())


def incremental_monthly_fact_refresh(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    cutoffs: Sequence[date] = BATCH_CUTOFFS,
) -> DataFrame:
    """Update the monthly and logbook fact tables in ``output`` with the rows recorded since the last run.

    Previously loaded slots and reports are included or excluded as the months and date range covered by clean flights
    change. Batching is the same as for the daily fact. The aircraft lookup must not change between runs.

    Foreign keys to aircraft, months and reporters are validated after every batch. After a run, the ``warehouse``
    folder contains both facts and those three dimensions, and is ready for KPI queries.
    """
    folder = resolve_output_folder(spark, output)
    facts = IncrementalMonthlyFacts(spark, folder, read_fleet(spark, sources))
    source_rows = stack(
        read_source(spark, sources, name).select(lit(name).alias("source"), *columns)
        for name, columns in _INGESTED_COLUMNS.items()
    )
    for step in ingest_new_rows(source_rows, f"{folder}/monthly_facts/intake", cutoffs):
        facts.load(step)
    facts.publish()
    return facts.read()
