"""Model tests: holdout accuracy on the sample data and robustness to sparse or edge-case training data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from itertools import pairwise, product
from random import Random

import numpy as np
import pandas as pd
import pytest

from fleetledger.catalog import all_jobs
from fleetledger.models import training
from fleetledger.models.aircraft_outlook import (
    flight_hours_forecast,
    forecast_hours,
    unscheduled_maintenance_risk,
)
from fleetledger.models.flight_outlook import delay_risk_model, flight_duration_model
from fleetledger.models.report_chapters import report_chapter_classifier
from fleetledger.models.training import month_range
from fleetledger.models.usage_patterns import (
    aircraft_usage_clusters,
    fit_month_profiles,
    score_months,
    unusual_aircraft_months,
)
from fleetledger.statements import statement
from tests.awkward import generate_edge_case_tables
from tests.building import (
    at,
    day,
    flight,
    create_dataframe,
    listed,
    report,
    slot,
    sources,
    write_sources,
)
from tests.checking import assert_same_rows, query, collect_rows

MODELS = {
    name: job
    for name, job in all_jobs().items()
    if job.__module__.startswith("fleetledger.models")
}


@pytest.fixture(scope="module")
def sample_dir(data_dir):
    return data_dir / "sf0.1"


def run_all(spark, tables, jobs) -> dict[str, pd.DataFrame]:
    with ThreadPoolExecutor() as pool:
        return dict(
            pool.map(
                lambda job: (job.__name__, job(spark, tables).toArrow().to_pandas()),
                jobs,
            )
        )


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir):
    return run_all(spark, sample_dir, MODELS.values())


@pytest.fixture(scope="module")
def on_awkward(spark, awkward_dir):
    return run_all(spark, awkward_dir, MODELS.values())


def to_tuples(pdf: pd.DataFrame, *columns: str) -> list[tuple]:
    return list(pdf[list(columns)].itertuples(index=False, name=None))


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_delay_risk_meets_holdout_auc_and_is_calibrated(on_sample):
    flights = on_sample["delay_risk_model"]
    assert area_under_curve(flights.delayed, flights.risk) > 0.64
    assert flights.risk.mean() == pytest.approx(flights.delayed.mean(), abs=0.02)


def test_duration_model_beats_schedule_baseline(on_sample):
    errors = (
        on_sample["flight_duration_model"]
        .pipe(lambda pdf: pdf.sub(pdf.actual_minutes, axis=0))
        .abs()
        .median()
    )
    assert errors.predicted_minutes < 0.7 * errors.scheduled_minutes


def test_maintenance_risk_meets_holdout_auc(on_sample):
    predictions = on_sample["unscheduled_maintenance_risk"]
    assert area_under_curve(predictions.had_unscheduled, predictions.risk) > 0.72


def test_chapter_classifier_meets_holdout_accuracy(on_sample):
    labeled = on_sample["report_chapter_classifier"].dropna(subset="chapter")
    assert (labeled.chapter == labeled.predicted_chapter).mean() > 0.74


def test_forecast_beats_naive_baseline(on_sample):
    forecast = on_sample["flight_hours_forecast"]
    errors = (
        forecast[["forecast_hours", "naive_hours"]]
        .sub(forecast.actual_hours, axis=0)
        .abs()
        .mean()
    )
    assert errors.forecast_hours < 0.8 * errors.naive_hours


def test_clusters_are_compact_and_aircraft_are_assigned_to_nearest_centroid(on_sample):
    aircraft = on_sample["aircraft_usage_clusters"]
    usage = aircraft[["active_days", "cycles_per_day", "hours_per_cycle"]]
    scaled = (usage - usage.mean()) / usage.std(ddof=0)
    centroids = scaled.groupby(aircraft.cluster_id).mean()
    distances = pd.DataFrame(
        {
            cluster_id: ((scaled - centroid) ** 2).sum(axis=1)
            for cluster_id, centroid in centroids.iterrows()
        }
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.idxmin(axis=1) == aircraft.cluster_id).mean() > 0.99
    assert distances.min(axis=1).sum() < 0.55 * (scaled**2).to_numpy().sum()


def test_anomaly_rate_is_low(on_sample, sample_dir):
    [(month_count,)] = query(
        sample_dir, f"SELECT count(*) FROM ({statement('load_fact_flight_monthly')})"
    )
    assert 0 < len(on_sample["unusual_aircraft_months"]) < 0.04 * month_count


FUTURE_FLIGHTS_SQL = (
    f"({statement('repaired_flights')}) WHERE completed AND date_code >= '2024-07-01'"
)
FUTURE_MONTHS_SQL = "aircraft_lookup, (SELECT printf('2024-%02d', number) FROM range(7, 13) r(number)) coming(month)"
FLIGHT_HOURS_SQL = f"""SELECT coalesce(sum(micros), 0) / 36e8 FROM ({statement("flown_flights")})
               WHERE aircraft_id = aircraft_reg_code"""

# Reference queries for each model's observed columns. The prediction is always the last column and is omitted here.
GROUND_TRUTH_SQL = {
    "delay_risk_model": f"SELECT legid, delayed FROM {FUTURE_FLIGHTS_SQL}",
    "flight_duration_model": f"""
        SELECT legid, (epoch_us(scheduledarrival) - epoch_us(scheduleddeparture)) / 6e7, micros / 6e7
        FROM {FUTURE_FLIGHTS_SQL}""",
    "unscheduled_maintenance_risk": f"""
        SELECT aircraft_reg_code, month, EXISTS (FROM ({statement("measured_slots")})
                                                 WHERE NOT planned AND aircraft_id = aircraft_reg_code
                                                   AND month_code = month)
        FROM {FUTURE_MONTHS_SQL}""",
    "flight_hours_forecast": f"""
        SELECT aircraft_reg_code, month, ({FLIGHT_HOURS_SQL} AND month_code = month), ({FLIGHT_HOURS_SQL} AND month_code = '2024-06')
        FROM {FUTURE_MONTHS_SQL}""",
    "report_chapter_classifier": """
        SELECT reportid, if(regexp_full_match(subsystem, '[0-9]{4}'), left(subsystem, 2), NULL) AS chapter
        FROM postflight_reports
        WHERE remarks != '' AND reportingdate IS NOT NULL AND (reportingdate >= '2024-07-01' OR chapter IS NULL)""",
    "aircraft_usage_clusters": f"""
        SELECT aircraft_id, count(DISTINCT date_code), count(*) / count(DISTINCT date_code), avg(micros) / 36e8
        FROM ({statement("flown_flights")}) JOIN aircraft_lookup ON aircraft_id = aircraft_reg_code GROUP BY ALL""",
}


@pytest.mark.parametrize("name", GROUND_TRUTH_SQL)
def test_edge_case_rows_match_ground_truth_and_predictions_are_in_range(
    on_awkward, awkward_dir, name
):
    *observed_cols, prediction_col = on_awkward[name].columns
    assert_same_rows(
        to_tuples(on_awkward[name], *observed_cols),
        query(awkward_dir, GROUND_TRUTH_SQL[name]),
    )
    upper_bound = {"risk": 1, "cluster_id": 3, "predicted_chapter": 99}.get(
        prediction_col, 1e9
    )
    assert on_awkward[name][prediction_col].astype(float).between(0, upper_bound).all()


def test_post_cutoff_data_does_not_leak_into_predictions(spark, on_awkward, tmp_path):
    tables = generate_edge_case_tables()
    cutoff = datetime(2024, 7, 1)
    for leg in tables["flights"]:
        if (
            leg["scheduleddeparture"] >= cutoff
            and leg["actualdeparture"]
            and leg["actualarrival"]
        ):
            leg[max(["actualarrival", "actualdeparture"], key=leg.get)] += timedelta(
                minutes=25
            )
    for slot_row in tables["maintenance_slots"]:
        slot_row["programmed"] = (
            slot_row["programmed"] and slot_row["scheduleddeparture"] < cutoff
        )
    jobs = [
        delay_risk_model,
        flight_duration_model,
        flight_hours_forecast,
        unscheduled_maintenance_risk,
    ]
    for name, perturbed in run_all(
        spark, write_sources(tmp_path, tables), jobs
    ).items():
        key_cols = ["legid"] if "legid" in perturbed else ["aircraft_id", "month_code"]
        before, after = (
            pdf.set_index(key_cols).sort_index()
            for pdf in (on_awkward[name], perturbed)
        )
        assert not before.iloc[:, :-1].equals(after.iloc[:, :-1])
        if name == "unscheduled_maintenance_risk":
            before, after = (
                pdf.query("month_code == '2024-07'") for pdf in (before, after)
            )
        np.testing.assert_allclose(after.iloc[:, -1], before.iloc[:, -1], atol=1e-6)


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    after_cutoff = datetime(2024, 8, 1)
    tables = {
        "aircraft_lookup": [listed("A")],
        "flights": [flight(1, after_cutoff, after_cutoff + timedelta(hours=1))],
        "postflight_reports": [
            report(after_cutoff.date(), 1, "PIREP", remarks="door sticks")
        ],
    }
    results = run_all(spark, write_sources(tmp_path, tables), MODELS.values())
    assert {name: set(pdf.iloc[:, -1]) for name, pdf in results.items()} == {
        "delay_risk_model": {0.5},
        "flight_duration_model": {60},
        "unscheduled_maintenance_risk": {0.5},
        "flight_hours_forecast": {0},
        "report_chapter_classifier": {None},
        "aircraft_usage_clusters": {0},
        "unusual_aircraft_months": set(),
    }


def test_flight_models_learn_slow_route_despite_outliers(spark):
    flights = []
    for leg_id in range(400):
        start = at(days=leg_id // 2)
        destination = ("SLOW", "FAST")[leg_id % 2]
        minutes = 1500 if leg_id % 25 == 0 else {"SLOW": 130, "FAST": 90}[destination]
        route = {
            "departureairport": "HUB",
            "arrivalairport": destination if leg_id < 398 else None,
        }
        scheduled_arrival = start + timedelta(minutes=100)
        flights.append(
            flight(
                leg_id,
                start,
                start + timedelta(minutes=minutes),
                scheduledarrival=scheduled_arrival,
                **route,
            )
        )
    tables = sources(spark, flights=flights, aircraft_lookup=[])
    results = run_all(spark, tables, [delay_risk_model, flight_duration_model])
    risk = results["delay_risk_model"].set_index("legid").risk
    minutes = results["flight_duration_model"].set_index("legid").predicted_minutes
    slow, fast, unknown = 396, 397, 399
    assert risk[slow] > 0.7 > risk[unknown] > 0.3 > risk[fast]
    assert [minutes[slow], minutes[fast]] == pytest.approx(
        [130, 90], abs=1
    ) and 90 <= minutes[unknown] <= 130


def test_maintenance_risk_learns_that_reports_precede_repairs(spark):
    rng, reports, slots = Random(0), [], []
    fleet = [listed(f"A{i}") for i in range(20)]
    for aircraft, (month, next_month) in product(
        fleet, pairwise(month_range(date(2023, 1, 1), 24))
    ):
        reports.append(report(month, 1, "PIREP", None))
        if rng.random() < 0.3:
            start = datetime.combine(next_month, datetime.min.time())
            reports += [report(month, None, None, aircraft["aircraft_reg_code"])] * 3
            slots.append(slot(start, start, None, aircraft["aircraft_reg_code"]))
    tables = sources(
        spark,
        flights=[],
        aircraft_lookup=fleet,
        maintenance_slots=slots,
        postflight_reports=reports,
    )
    predictions = unscheduled_maintenance_risk(spark, tables).toArrow().to_pandas()
    assert (
        len(predictions) == 120
        and ((predictions.risk > 0.5) == predictions.had_unscheduled).all()
    )


def test_forecast_preserves_level_and_seasonality_and_is_zero_for_retired_aircraft(
    spark,
):
    history = month_range(date(2022, 7, 1), 24)
    rows = [
        (name, month, level * month.month)
        for name, level in [("low", 1.0), ("high", 3.0)]
        for month in history
    ]
    rows += [("retired", month, 2.0 * month.month) for month in history[:20]]
    rows += [("new", month, 2.0 * month.month) for month in history[22:]]
    july = date(2024, 7, 1)
    december = date(2024, 12, 1)
    forecast_df = forecast_hours(
        create_dataframe(spark, rows, "aircraft_id string, month date, hours double"),
        [july, december],
    )
    levels = {"low": 1.0, "high": 3.0, "retired": 0.0, "new": 2.0}
    assert_same_rows(
        forecast_df,
        [
            (name, m, level * m.month)
            for name, level in levels.items()
            for m in (july, december)
        ],
    )


def test_clustering_recovers_synthetic_usage_profiles_and_writes_centroids(
    spark, output
):
    profiles = list(product([1, 4], [1, 5]))
    flights = []
    for i, (cycles, hours) in enumerate(profiles * 5):
        flights += [
            flight(10 * i + n, at(6 * n), at(6 * n + hours), f"A{i}")
            for n in range(cycles)
        ]
    tables = sources(
        spark, flights=flights, aircraft_lookup=[listed(f"A{i}") for i in range(21)]
    )
    assert (
        aircraft_usage_clusters(spark, tables, output)
        .drop("aircraft_id")
        .distinct()
        .count()
        == 4
    )
    centroids_df = spark.read.parquet(f"{output}/usage_cluster_centres").drop(
        "cluster_id"
    )
    assert_same_rows(
        centroids_df,
        [(5, 1.0, float(cycles), float(hours)) for cycles, hours in profiles],
    )


def test_chapter_classifier_uses_full_remark_and_ignores_case(spark):
    train_remarks = {
        "3210": "gear door sticks",
        "2910": "hydraulic pump leaks",
        "0510": "général check",
    }
    test_remarks = ["PUMP LEAKS", "filler " * 4000 + "gear door", "général"]
    reports = [
        report(day(), 1, "PIREP", subsystem=code, remarks=text)
        for code, text in train_remarks.items()
    ] * 3
    reports += [
        report(date(2024, 9, 1), 1, "PIREP", reportid=n, remarks=text)
        for n, text in enumerate(test_remarks)
    ]
    predictions_df = report_chapter_classifier(
        spark, sources(spark, postflight_reports=reports)
    )
    assert_same_rows(
        predictions_df, [(0, None, "29"), (1, None, "32"), (2, None, "05")]
    )


def test_month_scores_are_squared_mahalanobis_distances(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6))
    rows = [("M", "X", i, values.tolist()) for i, values in enumerate(features)]
    months_df = create_dataframe(
        spark,
        rows,
        "manufacturer string, model string, number int, traits array<double>",
    )
    deviations = features - features.mean(axis=0)
    expected = (
        deviations
        @ np.linalg.inv(np.cov(features.T, ddof=0) + 1e-3 * np.eye(6))
        * deviations
    ).sum(axis=1)
    scored_df = score_months(months_df, fit_month_profiles(months_df))
    assert_same_rows(scored_df.select("number", "score"), enumerate(expected.tolist()))


def test_detects_multivariate_anomaly(spark):
    rng, flights = Random(0), []
    for i in range(200):
        cycles, hours = (
            (4, 10) if i == 0 else (rng.randrange(3, 25), rng.uniform(1.9, 2.1))
        )
        flights += [
            flight(100 * i + n, at(days=n), at(hours, days=n), f"A{i}")
            for n in range(cycles)
        ]
    fleet = [listed(f"A{i}") for i in range(200)]
    tables = sources(
        spark,
        flights=flights,
        aircraft_lookup=fleet,
        maintenance_slots=[],
        postflight_reports=[],
    )
    assert collect_rows(
        unusual_aircraft_months(spark, tables).select("aircraft_id", "reason")
    ) == [("A0", "low cycles")]


def test_detects_each_anomaly_type_and_ignores_long_scheduled_maintenance(spark):
    rng = Random(0)
    flights = []
    slots = []
    reports = []
    for i in range(600):
        aircraft = f"A{i}"
        for n in range(rng.randrange(15, 25)):
            scheduled_arrival = at(1 if i == 0 or rng.random() < 0.1 else 2, days=n)
            flights.append(
                flight(
                    100 * i + n,
                    at(days=n),
                    at(2, days=n),
                    aircraft,
                    scheduledarrival=scheduled_arrival,
                )
            )
        slots.append(
            slot(
                at(),
                at(days=20 if i % 50 == 9 else rng.uniform(0, 0.5)),
                True,
                aircraft,
            )
        )
        slots.append(
            slot(at(), at(days=20 if i == 1 else rng.uniform(0, 0.5)), False, aircraft)
        )
        reports += [report(day(), 1, "PIREP", aircraft)] * (
            60 if i == 2 else rng.randrange(3, 8)
        )
    fleet = [listed(f"A{i}") for i in range(600)]
    tables = sources(
        spark,
        flights=flights,
        aircraft_lookup=fleet,
        maintenance_slots=slots,
        postflight_reports=reports,
    )
    expected = [
        ("A0", "high disruption_rate"),
        ("A1", "high unscheduled_downtime"),
        ("A2", "high report_rate"),
    ]
    assert_same_rows(
        unusual_aircraft_months(spark, tables).select("aircraft_id", "reason"), expected
    )


def test_duration_model_learns_consistent_extreme_schedule_overrun(spark):
    route = {"departureairport": "QAA", "arrivalairport": "QAB"}
    flights = [
        flight(n, at(days=n), at(5, days=n), scheduledarrival=at(0.25, days=n), **route)
        for n in (0, 1, 200)
    ]
    [prediction] = flight_duration_model(
        spark, sources(spark, flights=flights)
    ).collect()
    assert prediction.predicted_minutes == pytest.approx(300, rel=1e-3)


@pytest.mark.parametrize("job", [unscheduled_maintenance_risk, aircraft_usage_clusters])
def test_raises_when_fit_does_not_converge(spark, data_dir, monkeypatch, job):
    monkeypatch.setattr(training, "MOST_PASSES", 1)
    with pytest.raises(training.NotConverged):
        job(spark, data_dir / "sf0.001")
