"""Build slowly changing dimensions from successive deliveries of the lookup files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lag, struct

from fleetledger.operators.frames import summarize
from fleetledger.sources import Sources, read_source
from fleetledger.sources.deliveries import parse_aircraft_lines, parse_personnel_lines
from fleetledger.storage.tables import KeyedTable, replace_table
from fleetledger.storage.workspace import checkpoint_df, resolve_output_folder

_AIRCRAFT_SCHEMA = """aircraft_id string, model string, manufacturer string,
                      first_delivered date, last_delivered date, is_current boolean, lineid bigint"""


def upsert_aircraft_deliveries(
    spark: SparkSession, sources: Sources, output: str | None = None
) -> DataFrame:
    """Upsert the delivered aircraft files into a stored dimension, retaining retired aircraft for historical facts.

    Each aircraft's attributes come from its last line in its latest delivery, regardless of load order. Any number of
    deliveries can therefore be merged in one pass, and replays are idempotent.
    """
    path = f"{resolve_output_folder(spark, output)}/aircraft_history"
    dimension = KeyedTable(spark, path, _AIRCRAFT_SCHEMA, ["aircraft_id"])
    lines = parse_aircraft_lines(read_source(spark, sources, "lookup_lines")).filter(
        "status = 'ok'"
    )
    incoming = lines.selectExpr(
        "aircraft_id",
        "model",
        "manufacturer",
        "delivered AS first_delivered",
        "delivered AS last_delivered",
        "lineid",
    )
    existing = dimension.read()
    merged = summarize(
        incoming.unionByName(existing.drop("is_current")),
        ["aircraft_id"],
        first_delivered="min(first_delivered)",
        latest="max(struct(last_delivered, lineid, model, manufacturer))",
    )
    merged = checkpoint_df(merged.select("aircraft_id", "first_delivered", "latest.*"))
    merged = merged.withColumn(
        "is_current",
        col("last_delivered") == merged.agg(F.max("last_delivered")).scalar(),
    )
    dimension.merge(
        dimension.next_batch(), merged.join(existing, existing.columns, "left_anti")
    )
    return dimension.read().drop("lineid")


def personnel_airport_history(
    spark: SparkSession, sources: Sources, output: str | None = None
) -> DataFrame:
    """Build and store an SCD Type 2 history of airport assignments from the successive personnel files.

    An assignment ends at the first delivery that omits the person or lists another airport; ``valid_to`` is exclusive.
    """
    lines = read_source(spark, sources, "lookup_lines")
    dates = lines.filter("filekind = 'personnel'").selectExpr(
        "sort_array(collect_set(delivered)) AS dates"
    )
    deliveries = dates.selectExpr(
        "inline(transform(dates, (day, i) -> struct(day AS delivered, get(dates, i + 1) AS next_delivery)))"
    )
    valid_lines = parse_personnel_lines(lines).filter("airport IS NOT NULL")
    snapshots = summarize(
        valid_lines, ["reporteur_id", "delivered"], airport="max_by(airport, lineid)"
    )

    # There is at most one delivery per day, with one row per person, which bounds the broadcast and window sizes.
    person_window = Window.partitionBy("reporteur_id").orderBy("delivered")
    expected_if_unchanged = lag(
        expr("struct(next_delivery AS delivered, airport)")
    ).over(person_window)
    assignments = (
        snapshots.join(broadcast(deliveries), "delivered")
        .withColumn("stays", struct("delivered", "airport") == expected_if_unchanged)
        .withColumn(
            "valid_from", F.max(expr("IF(stays, NULL, delivered)")).over(person_window)
        )
    )
    valid_to = "max_by(next_delivery, delivered)"
    history = summarize(
        assignments, ["reporteur_id", "valid_from", "airport"], valid_to=valid_to
    )
    history = history.select("reporteur_id", "valid_from", "valid_to", "airport")
    return replace_table(
        history, f"{resolve_output_folder(spark, output)}/personnel_history"
    )
