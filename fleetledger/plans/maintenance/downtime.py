"""Elapsed aircraft downtime: overlapping slots are counted once and allocated to the days and months they cover."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    expr,
    floor,
    lead,
    product,
)

from fleetledger.cleaning.fleet import (
    MODEL_COLUMNS,
    rename_to_aircraft_id,
    join_fleet,
    read_fleet,
)
from fleetledger.cleaning.flights import build_aircraft_timelines, get_completed_flights
from fleetledger.cleaning.slots import get_booked_slots, get_positive_duration_slots
from fleetledger.functions.clock import (
    DAY,
    MINUTE,
    epoch_micros,
    exact_total,
    micros_between,
    month_code,
    sum_duration,
)
from fleetledger.operators.frames import stack, summarize
from fleetledger.operators.intervals import split_by_calendar
from fleetledger.operators.timeline import running_max, total
from fleetledger.sources import Sources, read_source


def calendar_downtime(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute total and unscheduled downtime in days per aircraft and calendar month.

    To avoid double counting, each slot contributes only the time after the latest end of any earlier-starting slot.
    """
    slots = get_positive_duration_slots(
        read_source(spark, sources, "maintenance_slots")
    )
    with_prior_ends = build_aircraft_timelines(slots).look_back(
        slots,
        ["slot_start"],
        any_end=running_max("slot_end"),
        unprogrammed_end=running_max("IF(programmed, NULL, slot_end)"),
    )
    trimmed_slots = with_prior_ends.selectExpr(
        "aircraft_id",
        "slot_end",
        """stack(2, false, greatest(slot_start, any_end),
                    true, IF(programmed, NULL, greatest(slot_start, unprogrammed_end))) AS (unprogrammed, since)""",
    ).filter("since < slot_end")
    monthly_intervals = split_by_calendar(trimmed_slots, "since", "slot_end", "month")
    monthly_totals = summarize(
        monthly_intervals.withColumn("micros", micros_between("since", "slot_end")),
        ["aircraft_id", col("period").alias("month_code")],
        down_days=sum_duration(DAY, "IF(unprogrammed, 0, micros)"),
        unprogrammed_days=sum_duration(DAY, "IF(unprogrammed, micros, 0)"),
    )
    return monthly_totals.withColumn("month_code", month_code("month_code"))


def reconcile_slots_with_events(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute the days covered by slots only, maintenance events only and both, per aircraft and month.

    A single scan measures the time covered by slots, by events and by their union; the three results follow by
    inclusion-exclusion.
    """
    slots = get_positive_duration_slots(
        read_source(spark, sources, "maintenance_slots")
    )
    slots = slots.selectExpr(
        "aircraft_id",
        "slot_start AS starttime",
        "slot_end AS endtime",
        "true AS booked",
    )
    events = rename_to_aircraft_id(read_source(spark, sources, "maintenance_events"))
    events = events.filter("aircraft_id IS NOT NULL AND starttime < endtime")
    intervals = stack(
        [
            slots,
            events.selectExpr("aircraft_id", "starttime", "endtime", "false AS booked"),
        ]
    )
    conditions = {"in_slot": "booked", "in_event": "NOT booked", "in_either": "true"}
    end_aggs = {
        f"{kind}_until": running_max(f"IF({condition}, endtime, NULL)")
        for kind, condition in conditions.items()
    }
    start_exprs = (
        f"'{kind}', IF({condition}, greatest(starttime, {kind}_until), NULL)"
        for kind, condition in conditions.items()
    )
    with_prior_ends = build_aircraft_timelines(intervals).look_back(
        intervals, ["starttime"], **end_aggs
    )
    trimmed_intervals = with_prior_ends.selectExpr(
        "aircraft_id", "endtime", f"stack(3, {', '.join(start_exprs)}) AS (kind, since)"
    )
    monthly_intervals = split_by_calendar(
        trimmed_intervals.filter("since < endtime"), "since", "endtime", "month"
    )
    monthly_totals = summarize(
        monthly_intervals.withColumn("micros", micros_between("since", "endtime")),
        ["aircraft_id", "period"],
        **{kind: exact_total(f"IF(kind = '{kind}', micros, 0)") for kind in conditions},
    )
    return monthly_totals.withColumn("month_code", month_code("period")).selectExpr(
        "aircraft_id",
        "month_code",
        f"(in_slot + in_event - in_either) / {DAY}D AS agreed_days",
        f"(in_either - in_event) / {DAY}D AS slot_only_days",
        f"(in_either - in_slot) / {DAY}D AS event_only_days",
    )


def _combine_spans(
    spans: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Merge consecutive time spans, each with a net change (``step``) and a ``peak`` relative to its starting level."""
    with_running_total = spans.withColumn(
        "level", F.sum("step").over(Window.partitionBy(*group_cols).orderBy(order_col))
    )
    return summarize(
        with_running_total,
        group_cols,
        step="sum(step)",
        peak="max(level - step + peak)",
        newcomers="sum(newcomers)",
    )


def peak_aircraft_out_of_service(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count distinct and peak concurrent out-of-service aircraft per manufacturer and day.

    Each aircraft's slots are trimmed to remove overlaps; the peak is the maximum running sum of starts (+1) and
    ends (-1). The sum is computed within each minute and then across minutes, so no window holds a full day of slots.
    """
    slots = get_positive_duration_slots(
        read_source(spark, sources, "maintenance_slots")
    )
    with_prior_ends = build_aircraft_timelines(slots).look_back(
        slots, ["slot_start"], down_until=running_max("slot_end")
    )
    trimmed_slots = with_prior_ends.selectExpr(
        "*", "greatest(slot_start, down_until) AS since"
    ).filter("since < slot_end")
    fleet_slots = join_fleet(trimmed_slots, read_fleet(spark, sources), count_in=slots)
    is_first_of_day = "IF(down_until > CAST(period AS TIMESTAMP_NTZ), 0, 1)"
    deltas = split_by_calendar(fleet_slots, "since", "slot_end", "day").selectExpr(
        "manufacturer",
        "period AS date_code",
        f"stack(2, since, 1, {is_first_of_day}, slot_end, -1, 0) AS (moment, step, newcomers)",
    )
    day_keys = ["manufacturer", "date_code"]
    per_timestamp = summarize(
        deltas,
        [*day_keys, "moment"],
        step="sum(step)",
        peak="sum(step)",
        newcomers="sum(newcomers)",
    )
    per_timestamp = per_timestamp.withColumn(
        "minute", floor(epoch_micros("moment") / MINUTE)
    )
    per_minute = _combine_spans(per_timestamp, [*day_keys, "minute"], "moment")
    return _combine_spans(per_minute, day_keys, "minute").selectExpr(
        *day_keys, "newcomers AS aircraft_down", "peak AS peak_down"
    )


def flights_during_maintenance(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return completed flights that overlap their aircraft's maintenance slots, with the number of overlapping slots.

    To avoid a range join, the count is the number of slots started before arrival minus the number ended at or before
    departure.
    """
    flights = read_source(spark, sources, "flights")
    slots = get_positive_duration_slots(
        read_source(spark, sources, "maintenance_slots")
    )
    timelines = build_aircraft_timelines(flights, slots)
    legs = get_completed_flights(flights).select(
        "legid", "aircraft_id", "departure", "arrival"
    )
    slot_count = total("1")
    unscheduled_count = total("IF(programmed, 0, 1)")
    started_slot_aggs = {
        "begun": slot_count,
        "begun_unprogrammed": unscheduled_count,
        "down_until": running_max("slot_end"),
    }
    legs = timelines.as_of(
        legs, slots, "slot_start", "<", "arrival", **started_slot_aggs
    ).filter("down_until > departure")
    legs = timelines.as_of(
        legs,
        slots,
        "slot_end",
        "<=",
        "departure",
        ended=slot_count,
        ended_unprogrammed=unscheduled_count,
    )
    return legs.selectExpr(
        "legid",
        "aircraft_id",
        "begun - coalesce(ended, 0) AS conflicting_slots",
        "begun_unprogrammed - coalesce(ended_unprogrammed, 0) AS unprogrammed_slots",
    )


def unscheduled_survival_curve(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute each model's Kaplan-Meier survival curve for the days between an aircraft's unscheduled slots.

    An aircraft's last interval is still open and is right-censored at the fleet's latest failure date. All windows
    operate on distinct days, so their size is bounded by the date range.
    """
    slots = get_booked_slots(read_source(spark, sources, "maintenance_slots")).filter(
        "NOT programmed"
    )
    failure_days = slots.selectExpr(
        "aircraft_id", "CAST(slot_start AS DATE) AS day"
    ).distinct()
    failure_days = failure_days.join(read_fleet(spark, sources), "aircraft_id")
    intervals = failure_days.withColumn(
        "next_day", lead("day").over(Window.partitionBy("aircraft_id").orderBy("day"))
    )
    intervals = intervals.withColumn(
        "spell_days",
        datediff(coalesce("next_day", failure_days.agg(F.max("day")).scalar()), "day"),
    )
    model_window = Window.partitionBy(*MODEL_COLUMNS)
    return (
        summarize(
            intervals,
            [*MODEL_COLUMNS, "spell_days"],
            spells="count(*)",
            failures="count(next_day)",
        )
        .withColumn(
            "at_risk", F.sum("spells").over(model_window.orderBy(desc("spell_days")))
        )
        .filter("failures > 0")
        .withColumn(
            "survival",
            product(expr("1 - failures / at_risk")).over(
                model_window.orderBy("spell_days")
            ),
        )
        .select(*MODEL_COLUMNS, "spell_days", "at_risk", "failures", "survival")
    )
