"""Declared schemas for all sources. Types are never inferred from values: model ``0880`` must remain a string."""

from collections.abc import Mapping

SOURCE_COLUMNS = {
    "flights": {
        "legid": "bigint",
        "aircraftregistration": "string",
        "scheduleddeparture": "timestamp_ntz",
        "scheduledarrival": "timestamp_ntz",
        "actualdeparture": "timestamp_ntz",
        "actualarrival": "timestamp_ntz",
        "cancelled": "boolean",
        "delaycode": "string",
        "flightid": "string",
        "departureairport": "string",
        "arrivalairport": "string",
        "passengers": "int",
        "recordedat": "timestamp_ntz",
    },
    "flight_corrections": {
        "changeid": "bigint",
        "legid": "bigint",
        "changedat": "timestamp_ntz",
        "deleted": "boolean",
        "aircraftregistration": "string",
        "scheduleddeparture": "timestamp_ntz",
        "scheduledarrival": "timestamp_ntz",
        "actualdeparture": "timestamp_ntz",
        "actualarrival": "timestamp_ntz",
        "cancelled": "boolean",
        "delaycode": "string",
    },
    "maintenance_slots": {
        "slotid": "bigint",
        "aircraftregistration": "string",
        "scheduleddeparture": "timestamp_ntz",
        "scheduledarrival": "timestamp_ntz",
        "programmed": "boolean",
        "recordedat": "timestamp_ntz",
    },
    "postflight_reports": {
        "reportid": "bigint",
        "aircraftregistration": "string",
        "reporteurclass": "string",
        "reporteurid": "bigint",
        "reportingdate": "date",
        "subsystem": "string",
        "remarks": "string",
        "recordedat": "timestamp_ntz",
    },
    "maintenance_events": {
        "maintenanceid": "bigint",
        "aircraftregistration": "string",
        "airport": "string",
        "subsystem": "string",
        "kind": "string",
        "starttime": "timestamp_ntz",
        "endtime": "timestamp_ntz",
    },
    "operation_interruptions": {
        "maintenanceid": "bigint",
        "flightid": "string",
        "departure": "date",
        "delaycode": "string",
        "recordedat": "timestamp_ntz",
    },
    "attachments": {"filename": "string", "maintenanceid": "bigint"},
    "work_packages": {
        "workpackageid": "bigint",
        "executiondate": "date",
        "executionplace": "string",
    },
    "work_orders": {
        "workorderid": "bigint",
        "workpackageid": "bigint",
        "aircraftregistration": "string",
        "kind": "string",
        "subsystem": "string",
        "melcategory": "string",
        "reportingdate": "date",
        "executiondate": "date",
        "followsorderid": "bigint",
    },
    "aircraft_lookup": {
        "aircraft_reg_code": "string",
        "manufacturer_serial_number": "string",
        "aircraft_model": "string",
        "aircraft_manufacturer": "string",
    },
    "maintenance_personnel": {"reporteurid": "bigint", "airport": "string"},
    "lookup_lines": {
        "lineid": "bigint",
        "filename": "string",
        "filekind": "string",
        "delivered": "date",
        "lineno": "int",
        "linetext": "string",
    },
}

# Manually maintained lookup files, which may also be supplied as CSV with a header row.
LOOKUPS = ("aircraft_lookup", "maintenance_personnel")

# Source tables used to build the warehouse.
WAREHOUSE_SOURCES = ("flights", "maintenance_slots", "postflight_reports", *LOOKUPS)

# The event date column of each operational table.
DATE_COLUMN_BY_SOURCE = {
    "flights": "scheduleddeparture",
    "maintenance_slots": "scheduleddeparture",
    "postflight_reports": "reportingdate",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
