"""Publish the warehouse to the catalog for SQL access."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.sources import Sources
from fleetledger.storage.workspace import resolve_output_folder
from fleetledger.warehouse.load import get_or_build_warehouse
from fleetledger.warehouse.model import TABLES
from fleetledger.warehouse.publishing import PublishedWarehouse, build_aircraft_records


def publish_warehouse_catalog(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    warehouse: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the dimensions and facts as catalog tables, and return each aircraft's full record from them.

    Tables are read from ``warehouse`` if given, or built from the sources otherwise. They replace the tables previously
    published to ``database``, and their files are written as a new version under ``published``.
    """
    published = PublishedWarehouse(spark, database)
    published.publish(
        get_or_build_warehouse(spark, sources, warehouse, *TABLES),
        f"{resolve_output_folder(spark, output)}/published",
    )
    return build_aircraft_records(published)
