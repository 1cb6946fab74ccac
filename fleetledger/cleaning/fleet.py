"""The aircraft lookup.

It grows with the fleet, so it is broadcast only while Spark finds it small enough. Jobs total their rows per aircraft
and period before they join it, which leaves no skew, or use ``join_fleet`` where single rows need it.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.operators.skew import lookup_join
from fleetledger.sources import Sources, read_source

MODEL_COLUMNS = ("manufacturer", "model")


def listed_aircraft(lookup: DataFrame) -> DataFrame:
    """Return ``aircraft_id``, ``model`` and ``manufacturer`` for each aircraft in the lookup table."""
    return lookup.selectExpr(
        "aircraft_reg_code AS aircraft_id",
        "aircraft_model AS model",
        "aircraft_manufacturer AS manufacturer",
    )


def read_fleet(spark: SparkSession, sources: Sources) -> DataFrame:
    return listed_aircraft(read_source(spark, sources, "aircraft_lookup"))


def rename_to_aircraft_id(df: DataFrame) -> DataFrame:
    """Rename ``aircraftregistration`` to ``aircraft_id``, the key used by the fleet and warehouse tables."""
    return df.withColumnRenamed("aircraftregistration", "aircraft_id")


def join_fleet(
    df: DataFrame,
    fleet: DataFrame,
    how: str = "inner",
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to the fleet on ``aircraft_id``, handling skew in the join key."""
    return lookup_join(df, fleet, ["aircraft_id"], how, count_in=count_in)
