"""Maintenance slots: periods in which an aircraft is booked out of service."""

from pyspark.sql import DataFrame

from fleetledger.functions.clock import exact_total, micros_between, month_start
from fleetledger.operators.frames import summarize


def get_booked_slots(slots: DataFrame) -> DataFrame:
    """Return ``aircraft_id``, ``slot_start``, ``slot_end`` and ``programmed`` for slots with a non-null registration.

    A null ``programmed`` is treated as false.
    """
    return slots.filter("aircraftregistration IS NOT NULL").selectExpr(
        "aircraftregistration AS aircraft_id",
        "scheduleddeparture AS slot_start",
        "scheduledarrival AS slot_end",
        "programmed IS TRUE AS programmed",
    )


def get_positive_duration_slots(slots: DataFrame) -> DataFrame:
    """Return booked slots with a positive duration."""
    return get_booked_slots(slots).filter("slot_start < slot_end")


def aggregate_slots_by_month(slots: DataFrame) -> DataFrame:
    """Count ``slots`` and sum their programmed and unprogrammed microseconds per aircraft and ``month``.

    Slots are aggregated as recorded: each is attributed in full to its start month, even if it is a duplicate, overlaps
    another slot or has a negative duration.
    """
    return summarize(
        get_booked_slots(slots).withColumn(
            "micros", micros_between("slot_start", "slot_end")
        ),
        ["aircraft_id", month_start("slot_start").alias("month")],
        slots="count(*)",
        programmed_micros=exact_total("IF(programmed, micros, 0)"),
        unprogrammed_micros=exact_total("IF(programmed, 0, micros)"),
    )
