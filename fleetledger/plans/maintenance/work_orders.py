"""Work orders and packages: deadlines, backlog, completion, follow-up chains and frequent ATA chapter sets."""

from datetime import date

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fleetledger.cleaning.fleet import rename_to_aircraft_id, join_fleet, read_fleet
from fleetledger.functions.clock import month_code
from fleetledger.functions.codes import REPAIR_DAYS, ata_chapter
from fleetledger.operators.frames import summarize, sum_aggregates
from fleetledger.operators.graph import find_roots
from fleetledger.operators.skew import lookup_join
from fleetledger.sources import Sources, read_source
from fleetledger.storage.workspace import checkpoint_df

REPORTING_DAY = date(2024, 12, 31)


def repair_deadline_compliance(
    spark: SparkSession, sources: Sources, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Count logged defects by repair deadline status on the ``as_of`` date, per aircraft and MEL category."""
    as_of_literal = f"DATE '{as_of}'"
    repair_days_cases = " ".join(
        f"WHEN '{category}' THEN {days}" for category, days in REPAIR_DAYS.items()
    )
    orders = (
        rename_to_aircraft_id(read_source(spark, sources, "work_orders"))
        .filter(
            f"kind = 'TechnicalLogBook' AND aircraft_id IS NOT NULL AND reportingdate <= {as_of_literal}"
        )
        .filter(col("melcategory").isin(*REPAIR_DAYS))
        .distinct()
        .selectExpr(
            "aircraft_id",
            "melcategory",
            f"(executiondate <= {as_of_literal}) IS TRUE AS done",
            f"datediff(least(executiondate, {as_of_literal}), reportingdate) - CASE melcategory {repair_days_cases} END AS days_over",
        )
    )
    return summarize(
        orders,
        ["aircraft_id", "melcategory"],
        on_time="count_if(done AND days_over <= 0)",
        done_late="count_if(done AND days_over > 0)",
        open_overdue="count_if(NOT done AND days_over > 0)",
        open_in_time="count_if(NOT done AND days_over <= 0)",
        max_days_over="greatest(max(days_over), 0)",
    )


def work_order_backlog(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count raised, completed and open orders per manufacturer for every day from the first to the last order raised."""
    raw_orders = rename_to_aircraft_id(read_source(spark, sources, "work_orders"))
    orders = raw_orders.filter(
        "reportingdate <= coalesce(executiondate, reportingdate)"
    ).distinct()
    order_events = join_fleet(
        orders, read_fleet(spark, sources), count_in=raw_orders
    ).selectExpr(
        "manufacturer",
        "stack(2, reportingdate, 1, 0, executiondate, 0, 1) AS (date_code, raised, done)",
    )
    day_keys = ["manufacturer", "date_code"]
    daily_counts = checkpoint_df(
        summarize(order_events, day_keys, **sum_aggregates("raised", "done"))
    )
    date_range = daily_counts.filter("raised > 0").selectExpr(
        "sequence(unix_date(min(date_code)), unix_date(max(date_code)))"
    )
    date_spine = (
        daily_counts.select("manufacturer")
        .distinct()
        .withColumn("days", date_range.scalar())
        .selectExpr(
            "manufacturer",
            "explode(transform(days, day -> date_from_unix_date(day))) AS date_code",
        )
    )
    backlog = F.sum(expr("raised - done")).over(
        Window.partitionBy("manufacturer").orderBy("date_code")
    )
    return (
        date_spine.join(daily_counts, day_keys, "left")
        .fillna(0)
        .withColumn("backlog", backlog)
    )


def work_package_completion(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count packages and their orders per station and month. A package is finished if it has orders and none is open."""
    planned_packages = read_source(spark, sources, "work_packages").dropna(
        subset=["executiondate", "executionplace"]
    )
    packages = summarize(
        planned_packages,
        ["workpackageid"],
        plan="min(struct(executiondate, executionplace))",
    )
    assigned_orders = read_source(spark, sources, "work_orders").filter(
        "workpackageid IS NOT NULL"
    )
    orders = summarize(
        assigned_orders,
        ["workpackageid", "workorderid"],
        is_open="count(executiondate) = 0",
    )
    order_counts = summarize(
        orders,
        ["workpackageid"],
        order_count="count(*)",
        open_orders="count_if(is_open)",
    )
    return summarize(
        packages.select("workpackageid", "plan.*").join(
            order_counts, "workpackageid", "left"
        ),
        ["executionplace", month_code("executiondate").alias("month_code")],
        packages="count(*)",
        empty_packages="count_if(order_count IS NULL)",
        finished_packages="count_if(open_orders = 0)",
        **sum_aggregates("order_count", "open_orders"),
    )


def work_order_origins(spark: SparkSession, sources: Sources) -> DataFrame:
    """Resolve each work order to the root of its follow-up chain, flagging chains that lead into a cycle.

    References to unknown orders are ignored. If an order has several parents, the lowest parent ID is used.
    """
    orders = read_source(spark, sources, "work_orders").selectExpr(
        "workorderid AS node", "followsorderid AS parent"
    )
    nodes = orders.select("node").distinct()
    edges = lookup_join(
        orders.filter("parent IS NOT NULL"),
        nodes.toDF("parent"),
        ["parent"],
        "left_semi",
    )
    parents = nodes.join(
        summarize(edges, ["node"], parent="min(parent)"), "node", "left"
    )
    return find_roots(parents).selectExpr(
        "node AS workorderid",
        "root AS origin_id",
        "CAST(depth AS INT) AS depth",
        "root IS NULL AS in_loop",
    )


def frequent_chapter_sets(
    spark: SparkSession, sources: Sources, *, min_percent: int = 1, min_baskets: int = 3
) -> DataFrame:
    """Use FP-growth to find sets of ATA chapters that often share a work package, with their support and lift.

    Each basket holds the distinct chapters of one package (at most 100).
    """
    orders = read_source(spark, sources, "work_orders")
    orders = orders.select("workpackageid", ata_chapter("subsystem").alias("chapter"))
    baskets = checkpoint_df(
        summarize(
            orders.dropna(), ["workpackageid"], items="collect_set(chapter)"
        ).select("items")
    )
    basket_count = max(baskets.count(), 1)
    min_frequency = max(min_baskets, -(-basket_count * min_percent // 100))
    # Subtract 0.5 so floating-point error cannot push the support threshold above the exact count.
    fp_growth = FPGrowth(minSupport=min((min_frequency - 0.5) / basket_count, 1.0))
    frequent_itemsets = fp_growth.fit(baskets).freqItemsets.filter(
        f"freq >= {min_frequency}"
    )

    item_support = summarize(
        baskets.selectExpr("explode(items) AS item"),
        ["item"],
        share=f"count(*) / {basket_count}",
    )
    support_map = item_support.selectExpr(
        "map_from_entries(collect_list(struct(item, share)))"
    ).scalar()
    return (
        frequent_itemsets.filter("size(items) > 1")
        .withColumn("shares", support_map)
        .selectExpr(
            "array_join(sort_array(items), ',') AS chapters",
            "size(items) AS set_size",
            "freq AS baskets",
            f"freq / {basket_count} AS support",
            f"aggregate(items, freq / {basket_count}, (lift, item) -> lift / shares[item]) AS lift",
        )
    )
