import re

import pytest

from fleetledger.cli import main
from fleetledger.operators.monthly_sets import PRECISION, MonthlySets
from fleetledger.plans.maintenance.logbook import (
    approx_reporter_cohorts,
    approx_reporter_retention,
    approx_reporter_transfers,
)
from tests.building import day, create_dataframe
from tests.checking import assert_matches_statement, assert_same_rows, collect_rows

# Half-open member ID ranges by month. Most far exceed the sketch capacity; one is very small.
_MEMBER_RANGES = {
    "2023-11": (0, 300_000),
    "2023-12": (200_000, 600_000),
    "2024-01": (599_990, 600_005),
    "2024-03": (0, 90_000),
}


def _members(*periods: str) -> set[int]:
    return {
        member
        for month, bounds in _MEMBER_RANGES.items()
        if month.startswith(periods)
        for member in range(*bounds)
    }


def _assert_close(estimates: tuple, earlier: set, later: set) -> None:
    exact = (len(earlier & later), len(later - earlier), len(earlier - later))
    assert estimates == pytest.approx(exact, abs=0.03 * sum(exact))
    assert earlier or estimates[0] == estimates[2] == 0


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("sets"))
    month_exprs = ", ".join(
        f"IF(id BETWEEN {start} AND {stop - 1}, DATE '{month}-09', NULL)"
        for month, (start, stop) in _MEMBER_RANGES.items()
    )
    df = spark.range(600_005).selectExpr(
        "id", "'all' AS crew", f"explode(array({month_exprs}, {month_exprs})) AS dated"
    )
    MonthlySets.store(df, path, ["crew"], "id", "dated")
    return path


def test_small_sets_are_counted_exactly(spark, data_dir, awkward_dir, empty_dir):
    for source_dir in (data_dir / "sf0.01", awkward_dir, empty_dir):
        assert_matches_statement(
            approx_reporter_retention(spark, source_dir),
            "exact_reporter_retention",
            source_dir,
        )
        assert_matches_statement(
            approx_reporter_cohorts(spark, source_dir),
            "exact_reporter_cohorts",
            source_dir,
        )
        assert_matches_statement(
            approx_reporter_transfers(spark, source_dir),
            "exact_reporter_transfers",
            source_dir,
        )


def test_large_sets_are_estimated_from_sketches_of_bounded_size(spark, stored):
    sets = MonthlySets.open(spark, stored)
    sizes = [
        size for (size,) in collect_rows(sets.sketches.selectExpr("length(sketch)"))
    ]
    assert len(sizes) == len(_MEMBER_RANGES) and max(sizes) < (8 << PRECISION) + 64
    rows = collect_rows(sets.period_over_period())
    month_pairs = {
        ("2023-11", "2023-10"),
        ("2023-12", "2023-11"),
        ("2024-01", "2023-12"),
        ("2024-03", "2024-02"),
    }
    assert {row[1:3] for row in rows} == month_pairs | {
        ("2023", "2022"),
        ("2024", "2023"),
    }
    for row in rows:
        _assert_close(row[3:], _members(row[2]), _members(row[1]))


def test_large_cohorts_exclude_previously_seen_members(spark, stored):
    estimates = {
        row[1:3]: row[3:]
        for row in collect_rows(MonthlySets.open(spark, stored).cohorts(4))
        if row[1] != "2024-01"
    }
    active = {"2023-11": [100_000, 0, 0, 90_000], "2023-12": [10, 0, 0]}
    exact = {
        (month, offset): (300_000, count)
        for month in active
        for offset, count in enumerate(active[month], 1)
    }
    assert estimates == {
        cohort: pytest.approx(counts, abs=12_000) for cohort, counts in exact.items()
    }


def test_compares_arbitrary_sets_of_months(spark, stored, capsys):
    sets = MonthlySets.open(spark, stored)
    earlier = ("2023-11", "2024-01")
    later = ("2023-12", "2024-03", "2025-01")
    ((_, *estimates),) = collect_rows(sets.compare(earlier, later))
    _assert_close(tuple(estimates), _members(*earlier), _members(*later))
    with pytest.raises(ValueError, match="2024-13"):
        sets.compare(["2024-13"], [])
    assert (
        main(
            [
                "retention",
                "--sketches",
                stored,
                "--earlier",
                "2024-01",
                "--later",
                "2024-02",
            ]
        )
        == 0
    )
    assert re.search(r"all *\|0 *\|0 *\|15", capsys.readouterr().out)


def test_overlapping_loads_merge_and_roll_up_without_double_counting(
    spark, output, capsys
):
    march = day()
    april = day(31)
    schema = "maker string, model string, id long, dated date"
    rows = [
        ("K", "a", 1, march),
        ("K", "a", 2, march),
        ("K", "a", 3, march),
        ("K", "b", 1, march),
    ]
    rows += [
        ("K", "b", 1, april),
        ("K", "b", 2, april),
        ("K", "b", 4, april),
        (None, "c", 3, april),
    ]
    first, second = (
        MonthlySets.store(
            create_dataframe(spark, batch, schema),
            f"{output}/{i}",
            ["maker", "model"],
            "id",
            "dated",
        )
        for i, batch in enumerate((rows[:6], rows[2:]))
    )
    # Model a has no reporters in April, and its reporter 3 has transferred to another manufacturer.
    expected = [
        ("K", "a", "2024-03", 0, 3, 0, 0),
        ("K", "b", "2024-03", 0, 1, 0, 0),
        ("K", "a", "2024-04", 0, 0, 2, 1),
    ]
    expected += [("K", "b", "2024-04", 1, 1, 0, 0), (None, "c", "2024-04", 0, 1, 0, 0)]
    assert_same_rows(first.merged(second, second).transfers(["maker"]), expected)
    with pytest.raises(ValueError, match="same columns"):
        first.merged(second.rolled_up(["maker"]))

    command = [
        "retention",
        "--sketches",
        f"{output}/0",
        "--earlier",
        "2024-03",
        "--later",
        "2024-04",
    ]
    assert main([*command, "--merge", f"{output}/1", "--by"]) == 0
    assert re.search(r"\n\|3 *\|1 *\|0", capsys.readouterr().out)
    assert main([*command, "--by", "airport"]) == 2


def test_transfer_estimate_error_is_small_relative_to_total_members(spark, output):
    january = "struct(IF(id < 300000, 'a', 'b') AS crew, IF(id < 400000, DATE '2024-01-09', NULL) AS dated)"
    february = "struct(IF(id < 120000, 'a', 'b') AS crew, IF(id >= 50000, DATE '2024-02-09', NULL) AS dated)"
    df = spark.range(500_000).selectExpr("id", f"inline(array({january}, {february}))")
    transfers_df = (
        MonthlySets.store(df, output, ["crew"], "id", "dated")
        .transfers([])
        .filter("month_code = '2024-02'")
    )
    exact = {"a": (0, 0, 180_000, 50_000), "b": (180_000, 100_000, 0, 0)}
    assert {row[0]: row[2:] for row in collect_rows(transfers_df)} == {
        crew: pytest.approx(exact[crew], abs=7500) for crew in exact
    }
