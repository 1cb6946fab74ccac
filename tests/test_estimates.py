"""Tests that compare the approximate aggregation jobs with exact results."""

import math

import pytest

from fleetledger.plans.maintenance.defects import (
    approx_distinct_reporters,
    estimate_distinct_reporters,
)
from fleetledger.plans.operations.punctuality import approx_lateness_quantiles
from fleetledger.plans.quality.profiles import approx_source_profile
from fleetledger.sources.schemas import SOURCE_COLUMNS, WAREHOUSE_SOURCES
from fleetledger.statements import statement
from tests.checking import assert_same_rows, connect_duckdb, query, collect_rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, data_dir, awkward_dir, empty_dir):
    return {"sample": data_dir / "sf0.1", "awkward": awkward_dir, "empty": empty_dir}[
        request.param
    ]


def near(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2 if exact_count else 0)


def test_profile_has_exact_null_counts_and_distinct_counts_within_tolerance(
    spark, folder
):
    expected = {}
    with connect_duckdb(folder) as connection:
        for table in WAREHOUSE_SOURCES:
            for column in SOURCE_COLUMNS[table]:
                counts_sql = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
                [(row_count, non_null_count, distinct_count)] = connection.sql(
                    counts_sql
                ).fetchall()
                expected[table, column] = (
                    row_count,
                    row_count - non_null_count,
                    near(distinct_count),
                )
    assert {
        row[:2]: row[2:] for row in collect_rows(approx_source_profile(spark, folder))
    } == expected


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    groups = query(
        folder,
        f"""SELECT manufacturer, model, year, list(late / 6e7 ORDER BY late)
            FROM ({statement("repaired_flights")}) JOIN ({statement("listed_aircraft")}) USING (aircraft_id)
            WHERE completed GROUP BY ALL""",
    )
    actual_by_group = {
        row[:3]: row[3:]
        for row in collect_rows(approx_lateness_quantiles(spark, folder))
    }
    assert len(actual_by_group) == len(groups)
    for *group_key, values in groups:
        count, *estimates = actual_by_group[tuple(group_key)]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_distinct_reporter_estimates_are_within_tolerance_and_reproducible_from_sketches(
    spark, folder, output
):
    exact_rows = query(
        folder,
        """SELECT aircraft_manufacturer, aircraft_model, period, count(*), count(DISTINCT reporteurid)
           FROM postflight_reports JOIN aircraft_lookup ON aircraftregistration = aircraft_reg_code,
                unnest([strftime(reportingdate, '%Y-%m'), strftime(reportingdate, '%Y'), 'all']) AS periods(period)
           WHERE reporteurid IS NOT NULL AND reportingdate IS NOT NULL GROUP BY ALL""",
    )
    estimated_rows = collect_rows(approx_distinct_reporters(spark, folder, output))
    assert {row[:3]: row[3:] for row in estimated_rows} == {
        row[:3]: (row[3], near(row[4])) for row in exact_rows
    }
    assert_same_rows(
        estimate_distinct_reporters(spark.read.parquet(f"{output}/reporter_sketches")),
        estimated_rows,
    )
