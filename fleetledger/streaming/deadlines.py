"""Streaming alerts for missed repair deadlines on logged defects.

An alert signals a missing completion, so it is triggered by an event-time timeout rather than by an input row. Once
an order has raised an alert, it is evicted from state and kept only in the alert table. State therefore holds only
orders whose deadline has not passed, regardless of how many are never repaired.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count_if, date_diff, expr, inline
from pyspark.sql.streaming.state import GroupStateTimeout

from fleetledger.cleaning.fleet import rename_to_aircraft_id
from fleetledger.functions.codes import REPAIR_DAYS
from fleetledger.operators.frames import stack, summarize
from fleetledger.operators.skew import get_shuffle_partitions
from fleetledger.sources import Sources, read_source
from fleetledger.sources.schemas import to_ddl
from fleetledger.storage import files
from fleetledger.storage.tables import KeyedTable, replace_table
from fleetledger.storage.workspace import resolve_output_folder
from fleetledger.streaming.deadline_tracker import (
    FIRST_TICK,
    NEVER,
    ORDER_COLUMNS,
    WATERMARK_DELAY,
    track_orders,
)
from fleetledger.streaming.feed import OrderedFeed
from fleetledger.streaming.runner import (
    Sink,
    discard,
    read_stream_state,
    size_partitions_for_backlog,
)

# The source reuses work order IDs, so a composite key is needed to identify an order.
_ORDER_KEY = ["workorderid", "aircraft_id", "melcategory", "reportingdate"]
_ALERT_SCHEMA = """workorderid bigint, aircraft_id string, melcategory string, reportingdate date,
             deadline date, cleared_on date"""

# A task processes one shard of orders at a time, so only a fraction of its partition is held in memory.
_SHARDS_PER_PARTITION = 8

# Timeouts fire in the micro-batch after the watermark advances, so that batch must run even without new data.
_NO_DATA_BATCH_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}


def repair_notices(orders: DataFrame) -> DataFrame:
    """Return report and completion events for each logged defect that has a repair deadline.

    ``dated`` is the event date and ``completes`` flags completions. Events are deduplicated, so their count per order
    is bounded by the number of distinct dates rather than source rows.
    """
    defects = (
        rename_to_aircraft_id(orders)
        .where("kind = 'TechnicalLogBook'")
        .where(col("melcategory").isin(*REPAIR_DAYS))
    )
    events = defects.selectExpr(
        *_ORDER_KEY,
        "stack(2, reportingdate, false, executiondate, true) AS (dated, completes)",
    )
    return events.dropna().distinct()


def get_alert_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the alert table stored in ``folder``, with one row per order."""
    return KeyedTable(
        spark,
        f"{folder}/deadline_alerts",
        _ALERT_SCHEMA,
        _ORDER_KEY,
        sort_by="reportingdate",
    )


def _with_dates(orders: DataFrame, completion_column: str) -> DataFrame:
    """Convert the tracker's epoch-day columns to dates."""
    day_exprs = {
        "reportingdate": "reported",
        "deadline": "due",
        completion_column: f"nullif(completed, {NEVER})",
    }
    return orders.selectExpr(
        *_ORDER_KEY[:3],
        *(f"date_from_unix_date({day_exprs[name]}) AS {name}" for name in day_exprs),
        "raised",
    )


def _get_or_init_shard_count(spark: SparkSession, path: str) -> int:
    """Return the shard count, persisting it on the first run because an order must always map to the same shard."""
    if not files.read_text_line(spark, f"{path}/_shards"):
        files.write_text_line(
            spark,
            f"{path}/_shards",
            str(_SHARDS_PER_PARTITION * get_shuffle_partitions(spark)),
        )
    return int(files.read_text_line(spark, f"{path}/_shards"))


def _merge_alerts(alerts: KeyedTable, batch: int, findings: DataFrame) -> None:
    """Upsert new and cleared alerts. Delete an alert if a late-arriving completion shows the deadline was met."""
    if not alerts.awaits(batch):
        discard(findings)
        return
    findings = replace_table(findings, f"{alerts.path}/incoming")
    changes = findings.where("raised")
    completions = findings.where("NOT raised")
    if alerts.batches():
        recent_alerts = alerts.read().where(
            col("reportingdate") >= completions.agg(F.min("reportingdate")).scalar()
        )
        matched = completions.join(
            recent_alerts.selectExpr(*_ORDER_KEY, "cleared_on AS cleared_before"),
            _ORDER_KEY,
        )
        cleared_alerts = matched.where(
            "cleared_before IS NULL OR cleared_on < cleared_before"
        ).drop("cleared_before")
        changes = changes.unionByName(cleared_alerts)
    alerts.merge(batch, changes, delete_if="cleared_on <= deadline")


def build_deadline_sink(events: DataFrame, alerts: KeyedTable) -> Sink:
    """Build a sink that updates ``alerts`` from a ``repair_notices`` stream ordered by an ``arrived`` column."""
    repair_days_cases = " ".join(
        f"WHEN '{category}' THEN {days}" for category, days in REPAIR_DAYS.items()
    )
    watermarked_events = events.selectExpr(
        *_ORDER_KEY[:3],
        "unix_date(reportingdate) AS reported",
        f"unix_date(reportingdate) + CASE melcategory {repair_days_cases} END AS due",
        "NOT completes AS raised",
        f"IF(completes, unix_date(dated), {NEVER}) AS completed",
        f"pmod(xxhash64({', '.join(_ORDER_KEY)}), {_get_or_init_shard_count(events.sparkSession, alerts.path)}) AS shard",
        f"timestamp_seconds(unix_date(CAST(arrived AS DATE)) + {FIRST_TICK}L) AS tick",
    ).withWatermark("tick", WATERMARK_DELAY)
    state_schema = to_ddl(
        {name: f"array<{data_type}>" for name, data_type in ORDER_COLUMNS.items()}
    )
    findings = watermarked_events.groupBy("shard").applyInPandasWithState(
        track_orders,
        to_ddl(ORDER_COLUMNS),
        state_schema,
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    findings = _with_dates(findings, "cleared_on")
    return Sink(
        findings,
        partial(_merge_alerts, alerts),
        alerts.path,
        "update",
        _NO_DATA_BATCH_SETTINGS,
    )


def read_tracked_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the orders in the state store under ``folder``, with their ``deadline`` and nullable ``completed_on``."""
    alerts = get_alert_table(spark, folder)
    if (state := read_stream_state(spark, alerts.path)) is None:
        return alerts.read().withColumnRenamed("cleared_on", "completed_on").limit(0)
    orders = state.select("value.groupState.*").select(
        inline(arrays_zip(*ORDER_COLUMNS))
    )
    return _with_dates(orders, "completed_on").drop("raised")


def _process_backlog(
    spark: SparkSession, sources: Sources, folder: str, batch_days: int
) -> OrderedFeed:
    orders = read_source(spark, sources, "work_orders")
    feed = OrderedFeed(
        repair_notices(orders), f"{folder}/repair_notices", "dated", batch_days
    )
    with size_partitions_for_backlog(orders):
        feed.run(build_deadline_sink(feed.stream(), get_alert_table(spark, folder)))
    return feed


def stream_repair_deadline_alerts(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    batch_days: int = 365,
) -> DataFrame:
    """Return one alert per logged defect that missed its repair deadline, with the date it was cleared, if any.

    Category A allows 3 days from the report, B 10, C 30 and D 120. Report and completion events are processed in date
    order, ``batch_days`` at a time, and the latest date seen is the current event time. An order's earliest completion
    is used, and a completion on the deadline date is on time. Subsequent runs pick up newly entered orders and
    completions, including backdated ones.
    """
    folder = resolve_output_folder(spark, output)
    _process_backlog(spark, sources, folder, batch_days)
    return get_alert_table(spark, folder).read()


def stream_open_defect_board(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    batch_days: int = 365,
    warning_days: int = 3,
) -> DataFrame:
    """Summarize open defects per aircraft, with the most urgent status: ``overdue``, ``due_soon`` or ``in_time``.

    The board is as of the latest event date, and a defect is due soon with at most ``warning_days`` left. It is built
    from the union of uncleared alerts and orders in the state store, which contains each open defect exactly once.
    The stream and its tables are shared with ``stream_repair_deadline_alerts``; running either job updates them.
    """
    folder = resolve_output_folder(spark, output)
    as_of_date = (
        _process_backlog(spark, sources, folder, batch_days)
        .fed()
        .agg(F.max("dated"))
        .scalar()
    )
    overdue = get_alert_table(spark, folder).read().where("cleared_on IS NULL")
    pending = read_tracked_orders(spark, folder).where("completed_on IS NULL")
    defects = stack(
        df.select("aircraft_id", "deadline") for df in (overdue, pending)
    ).withColumn("as_of", as_of_date)
    board = summarize(
        defects.withColumn("days_left", date_diff("deadline", "as_of")),
        ["aircraft_id", "as_of"],
        open_defects="count(*)",
        overdue="count_if(days_left < 0)",
        due_soon=count_if(col("days_left").between(0, warning_days)),
        first_deadline="min(deadline)",
    )
    status = "CASE WHEN overdue > 0 THEN 'overdue' WHEN due_soon > 0 THEN 'due_soon' ELSE 'in_time' END"
    return replace_table(
        board.withColumn("status", expr(status)), f"{folder}/open_defect_board"
    )
