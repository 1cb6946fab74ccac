"""Decompose year-over-year changes in a manufacturer's KPI rates into per-model rate and mix effects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from fleetledger.cleaning.fleet import MODEL_COLUMNS
from fleetledger.operators.frames import stack, summarize, sum_aggregates
from fleetledger.warehouse.model import (
    DIM_AIRCRAFT,
    DIM_MONTH,
    FACT_FLIGHT_MONTHLY,
    FACT_LOGBOOK,
)
from fleetledger.warehouse.store import Warehouse

# Numerator column for each rate per 100 flight cycles.
_RATE_NUMERATORS = {"dyr": "delays", "cnr": "cancellations", "rrc": "logbook_entries"}


def _aggregate_model_years(warehouse: Warehouse) -> DataFrame:
    """Sum flight cycles and rate numerators per model and year, excluding groups with no cycles."""
    aggregates = sum_aggregates("flight_cycles", *_RATE_NUMERATORS.values())
    facts = stack([warehouse.read(FACT_FLIGHT_MONTHLY), warehouse.read(FACT_LOGBOOK)])
    aircraft_totals = summarize(
        facts.join(warehouse.dimension(DIM_MONTH), "month_code"),
        ["aircraft_id", "year"],
        **aggregates,
    )
    model_totals = summarize(
        aircraft_totals.join(warehouse.dimension(DIM_AIRCRAFT), "aircraft_id"),
        [*MODEL_COLUMNS, "year"],
        **aggregates,
    )
    return model_totals.filter("flight_cycles > 0")


def attribute_rate_changes(warehouse: Warehouse) -> DataFrame:
    """Attribute each manufacturer's yearly change in delays, cancellations and reports per 100 cycles to its models.

    ``rate_effect`` is the change in the model's rate times its mean share of cycles, and ``mix_effect`` is the change
    in its share times its mean rate. Using means leaves no residual: across a manufacturer's models, the effects sum to
    its total rate change. A model that flew in only one of the years has a null rate in the other and only a mix
    effect. A year is included if the manufacturer flew in both that year and the prior year. Values are not rounded.
    """
    manufacturer_window = Window.partitionBy("manufacturer", "year")
    rate_exprs = ", ".join(
        f"'{kpi}', 100 * {numerator} / flight_cycles"
        for kpi, numerator in _RATE_NUMERATORS.items()
    )
    cycle_share = col("flight_cycles") / F.sum("flight_cycles").over(
        manufacturer_window
    )
    model_metrics = _aggregate_model_years(warehouse).withColumn("share", cycle_share)
    model_metrics = model_metrics.selectExpr(
        *MODEL_COLUMNS,
        "year",
        "share",
        f"stack({len(_RATE_NUMERATORS)}, {rate_exprs}) AS (kpi, own_rate)",
    )
    # Emit each row twice: as the current values for its own year and as the prior values for the next year.
    year_over_year = summarize(
        model_metrics.selectExpr("*", "explode(array(0, 1)) AS ahead"),
        [*MODEL_COLUMNS, expr("lpad(string(year + ahead), 4, '0') AS year"), "kpi"],
        rate="max(own_rate) FILTER (WHERE ahead = 0)",
        prior_rate="max(own_rate) FILTER (WHERE ahead = 1)",
        cycle_share="max(IF(ahead = 0, share, 0))",
        prior_cycle_share="max(IF(ahead = 1, share, 0))",
    )
    flew_in_both_years = (
        least(
            F.max("cycle_share").over(manufacturer_window),
            F.max("prior_cycle_share").over(manufacturer_window),
        )
        > 0
    )
    return (
        year_over_year.withColumn("compared", flew_in_both_years)
        .filter("compared")
        .selectExpr(
            *year_over_year.columns,
            "coalesce((rate - prior_rate) * (cycle_share + prior_cycle_share) / 2, 0) AS rate_effect",
            "(cycle_share - prior_cycle_share) * coalesce((rate + prior_rate) / 2, rate, prior_rate) AS mix_effect",
        )
    )
