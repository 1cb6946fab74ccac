"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from fleetledger.cleaning.reports import find_unknown_aircraft_reports
from fleetledger.operators.skew import HOT_KEY_ROWS_SETTING
from fleetledger.plans.kpis.yardsticks import baseline_reporting
from fleetledger.plans.maintenance.downtime import flights_during_maintenance
from fleetledger.plans.operations.punctuality import least_reliable_aircraft
from fleetledger.plans.operations.utilization import rolling_utilization
from fleetledger.plans.quality.maintenance_audits import audit_revision_containment
from tests.checking import collect_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_scans_prune_unused_columns(spark, data_dir, plan_of):
    plan = plan_of(baseline_reporting(spark, data_dir / "sf0.001"), "formatted")
    scans = {
        " ".join(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    }
    assert scans == {
        "aircraftregistration scheduleddeparture actualdeparture actualarrival cancelled",
        "aircraftregistration reportingdate",
        "aircraft_reg_code aircraft_manufacturer",
    }


def test_rolling_utilization_uses_one_shuffle_without_hot_keys(
    spark, data_dir, plan_of
):
    result_df = rolling_utilization(spark, data_dir / "sf0.001")
    assert plan_of(result_df).count("Exchange") == 1
    assert (
        "IsNotNull(actualarrival)"
        in re.search(r"PushedFilters: (.*)", plan_of(result_df, "formatted"))[1]
    )


@pytest.mark.parametrize(
    "job", [flights_during_maintenance, audit_revision_containment]
)
def test_intervals_are_matched_without_a_join(spark, data_dir, plan_of, job):
    assert "Join" not in plan_of(job(spark, data_dir / "sf0.001"))


def test_least_reliable_aircraft_applies_partial_top_n_before_shuffle(
    spark, data_dir, plan_of
):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(least_reliable_aircraft(spark, data_dir / "sf0.001")),
    )


def test_hot_key_is_not_shuffled_when_lookup_exceeds_broadcast_threshold(session_with):
    session = session_with(
        {"spark.sql.autoBroadcastJoinThreshold": "1k", HOT_KEY_ROWS_SETTING: 1000}
    )
    registration_expr = (
        "IF(id % 3 = 0, 'POOL', CAST(id % 1000 AS STRING)) AS aircraftregistration"
    )
    reports_df = session.range(0, 96_000, 1, 8).selectExpr(
        "id AS reportid", registration_expr, "id AS reporteurid"
    )
    unmatched_df = find_unknown_aircraft_reports(
        reports_df, session.range(1000).selectExpr("CAST(id AS STRING) AS aircraft_id")
    )
    assert (
        list(
            Counter(
                collect_rows(unmatched_df.selectExpr("spark_partition_id()"))
            ).values()
        )
        == [4000] * 8
    )
