"""Persisted logbook indexes and sketches that can be queried without rescanning the reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from fleetledger.cleaning.fleet import (
    MODEL_COLUMNS,
    rename_to_aircraft_id,
    join_fleet,
    read_fleet,
)
from fleetledger.functions.clock import epoch_micros
from fleetledger.operators.collocations import find_collocations
from fleetledger.operators.frames import summarize
from fleetledger.operators.monthly_sets import MonthlySets
from fleetledger.operators.text_index import TextIndex
from fleetledger.sources import Sources, read_source
from fleetledger.storage.workspace import resolve_output_folder

# Default search queries that reliability engineers use to monitor report remarks.
DEFAULT_SEARCHES = (
    "hydraulic pump",
    "duct sensor drops out",
    "on taxi",
    "seepage shows",
    "value 417",
)


def get_latest_remarks(reports: DataFrame) -> DataFrame:
    """Return each report's latest non-null remarks as ``doc_id`` and ``text``, breaking ties by ascending text."""
    latest_remarks = F.min(struct(-epoch_micros("recordedat"), "remarks"))["remarks"]
    return summarize(
        reports.filter("remarks IS NOT NULL"),
        [col("reportid").alias("doc_id")],
        text=latest_remarks,
    )


def _refresh_remarks_index(
    spark: SparkSession, sources: Sources, output: str | None
) -> TextIndex:
    index = TextIndex(spark, f"{resolve_output_folder(spark, output)}/remarks_index")
    index.update(get_latest_remarks(read_source(spark, sources, "postflight_reports")))
    return index


def search_report_remarks(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    searches: Sequence[str] = DEFAULT_SEARCHES,
    modes: Sequence[str] = ("any", "phrase"),
    limit: int = 100,
    span: int = 8,
) -> DataFrame:
    """Refresh the remarks index and rank the reports matching each query by BM25.

    ``remarks_index`` covers all terms regardless of the queries, and can be queried through ``TextIndex.open`` without
    the sources. Later runs are incremental: they index only new reports and those resent with changed remarks.
    """
    matches = _refresh_remarks_index(spark, sources, output).search(
        searches, modes, limit, span
    )
    return matches.withColumnRenamed("doc_id", "reportid")


def remark_phrases(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    min_reports: int = 5,
) -> DataFrame:
    """Find collocations (word pairs more frequent than expected by chance) in remarks, as candidate search phrases.

    A pair must appear in at least ``min_reports`` reports, so repetition within one remark is not enough. ``strength``
    is the log-likelihood ratio against independence; values above 10.83 are significant at p < 0.001. Pairs are built
    from the term positions in ``remarks_index``, which is shared with ``search_report_remarks``.
    """
    phrases = find_collocations(
        _refresh_remarks_index(spark, sources, output).occurrences(), min_reports
    )
    return phrases.withColumnRenamed("documents", "reports")


def _build_reporter_sets(
    spark: SparkSession, sources: Sources, output: str | None
) -> MonthlySets:
    """Write a sketch of reporter IDs per model and month, restricted to fleet aircraft."""
    reports = rename_to_aircraft_id(read_source(spark, sources, "postflight_reports"))
    fleet_reports = join_fleet(
        reports.select("aircraft_id", "reporteurid", "reportingdate"),
        read_fleet(spark, sources),
    )
    path = f"{resolve_output_folder(spark, output)}/reporter_sets"
    return MonthlySets.store(
        fleet_reports, path, MODEL_COLUMNS, "reporteurid", "reportingdate"
    )


def approx_reporter_retention(
    spark: SparkSession, sources: Sources, output: str | None = None
) -> DataFrame:
    """Estimate retained, gained and lost reporters per model, month over month and year over year.

    Uses ``reporter_sets``, which holds one sketch per model and month; load it with ``MonthlySets.open`` to compare
    other months. Counts are exact up to 16,384 reporters; above that, the error is about 1% of the three counts' sum.
    """
    return _build_reporter_sets(spark, sources, output).period_over_period()


def approx_reporter_cohorts(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    horizon: int = 12,
) -> DataFrame:
    """Estimate monthly cohort retention, grouping reporters by the month of their first report on a model.

    Unlike month-over-month retention, this distinguishes long-term crews from temporary ones. Uses the same
    ``reporter_sets`` as ``approx_reporter_retention``.
    """
    return _build_reporter_sets(spark, sources, output).cohorts(horizon)


def approx_reporter_transfers(
    spark: SparkSession, sources: Sources, output: str | None = None
) -> DataFrame:
    """Estimate how many of a model's monthly reporter gains and losses are transfers between models.

    Gained reporters count as ``moved_in`` if they reported on another model in the previous month, else as ``joined``.
    Lost reporters count as ``moved_out`` if they now report on another model, else as ``left``. This distinguishes
    roster changes from attrition. Uses the same ``reporter_sets`` as ``approx_reporter_retention``.
    """
    return _build_reporter_sets(spark, sources, output).transfers(within=[])
