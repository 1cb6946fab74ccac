"""Warehouse table definitions: four dimensions, three facts and two reject logs."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints.

    Each foreign key is named after the primary key of its dimension in ``references``. Fact tables are partitioned by
    ``year``, a SQL expression over their columns.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    references: tuple["Table", ...] = ()
    year: str | None = None

    @property
    def foreign_keys(self) -> dict[str, "Table"]:
        return {dimension.key[0]: dimension for dimension in self.references}

    def typed(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )

    def oversized(self, df: DataFrame) -> DataFrame:
        """Return rows with a non-null value that cannot be cast to its column's type."""
        overflow_conditions = (
            f"{name} IS NOT NULL AND try_cast({name} AS {data_type}) IS NULL"
            for name, data_type in self.columns.items()
        )
        return df.filter(" OR ".join(overflow_conditions))


DIM_AIRCRAFT = Table(
    "dim_aircraft",
    {"aircraft_id": "string", "model": "string", "manufacturer": "string"},
    key=("aircraft_id",),
)
DIM_REPORTEUR = Table(
    "dim_reporteur",
    {"reporteur_id": "bigint", "type": "string", "airport_code": "string"},
    key=("reporteur_id",),
)
DIM_MONTH = Table(
    "dim_month", {"month_code": "string", "year": "int"}, key=("month_code",)
)
DIM_DATE = Table(
    "dim_date",
    {"date_code": "date", "month_code": "string"},
    key=("date_code",),
    references=(DIM_MONTH,),
)

FACT_FLIGHT_DAILY = Table(
    "fact_flight_daily",
    {
        "aircraft_id": "string",
        "date_code": "date",
        "flight_hours": "decimal(10,2)",
        "flight_cycles": "int",
    },
    key=("aircraft_id", "date_code"),
    references=(DIM_AIRCRAFT, DIM_DATE),
    year="year(date_code)",
)
FACT_FLIGHT_MONTHLY = Table(
    "fact_flight_monthly",
    {
        "aircraft_id": "string",
        "month_code": "string",
        "flight_hours": "decimal(10,2)",
        "flight_cycles": "int",
        "adoss": "decimal(10,2)",
        "adosu": "decimal(10,2)",
        "delays": "int",
        "cancellations": "int",
        "total_delay_minutes": "int",
    },
    key=("aircraft_id", "month_code"),
    references=(DIM_AIRCRAFT, DIM_MONTH),
    year="CAST(left(month_code, 4) AS INT)",
)
FACT_LOGBOOK = Table(
    "fact_logbook",
    {
        "aircraft_id": "string",
        "month_code": "string",
        "reporteur_id": "bigint",
        "logbook_entries": "int",
    },
    key=("aircraft_id", "month_code", "reporteur_id"),
    references=(DIM_AIRCRAFT, DIM_MONTH, DIM_REPORTEUR),
    year="CAST(left(month_code, 4) AS INT)",
)

REJECTS_OVERLAP = Table(
    "rejects_overlap",
    {
        "legid": "bigint",
        "aircraft_id": "string",
        "removed_departure": "timestamp_ntz",
        "next_legid": "bigint",
        "next_departure": "timestamp_ntz",
    },
)
REJECTS_AIRCRAFT = Table(
    "rejects_aircraft",
    {"reportid": "bigint", "aircraftregistration": "string", "reporteurid": "bigint"},
)

FACTS = (FACT_FLIGHT_DAILY, FACT_FLIGHT_MONTHLY, FACT_LOGBOOK)
REJECT_LOGS = (REJECTS_OVERLAP, REJECTS_AIRCRAFT)

# Tables only reference earlier tiers, so tables within a tier can be written concurrently.
LOAD_TIERS = ((DIM_AIRCRAFT, DIM_MONTH, DIM_REPORTEUR), (DIM_DATE,), FACTS)
TABLES = tuple(table for tier in LOAD_TIERS for table in tier)


def with_dimensions(tables: Iterable[Table]) -> list[Table]:
    """Return the tables and their transitive dependencies in load order."""
    required_tables = set(tables)
    for table in reversed(TABLES):
        if table in required_tables:
            required_tables.update(table.references)
    return [table for table in TABLES if table in required_tables]
