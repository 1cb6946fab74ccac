import math
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import lit

from fleetledger.functions import kpi
from fleetledger.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    exact_total,
    micros_between,
    month_code,
)
from fleetledger.functions.codes import ata_chapter
from fleetledger.functions.csv_line import parse_csv_line
from fleetledger.functions.rounding import (
    rounded_ratio,
    round_to_hundredths,
    round_half_even,
)
from fleetledger.warehouse.builders import FLIGHT_TOTALS, SLOT_TOTALS
from tests.building import create_dataframe
from tests.checking import collect_rows


def round_half_away_from_zero(value: Fraction, places: int) -> Decimal:
    unscaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-places)


@pytest.mark.parametrize("places", [2, 3])
def test_ratio_rounds_exactly_half_away_from_zero(spark, places):
    just_below_half = [(5 * 10**15 - 1, 10**18), (5 * 10**14 - 1, 10**18)]
    pairs = [
        *product(range(-1010, 1011, 5), [-2000, -8, 3, 200, 1000, 10_000]),
        *just_below_half,
    ]
    rounded_df = create_dataframe(spark, pairs, "n bigint, d bigint").withColumn(
        "r", rounded_ratio("n", "d", places)
    )
    assert collect_rows(rounded_df) == [
        (n, d, round_half_away_from_zero(Fraction(n, d), places)) for n, d in pairs
    ]


def test_ratio_rounds_exactly_for_operands_beyond_bigint_range(spark):
    pairs = [
        (1005 * 10**exponent + offset, 10 ** (exponent + 3))
        for exponent in (14, 24)
        for offset in (-1, 0)
    ]
    pairs.append((-(10**19), 8 * 10**9))
    df = create_dataframe(
        spark,
        [tuple(map(Decimal, pair)) for pair in pairs],
        "n decimal(38,0), d decimal(38,2)",
    )
    assert collect_rows(df.select(rounded_ratio("n", "d"))) == [
        (round_half_away_from_zero(Fraction(n, d), 2),) for n, d in pairs
    ]


def test_ratio_is_null_for_zero_denominator_or_null_operand(spark):
    df = create_dataframe(
        spark, [(1, 0), (0, 0), (1, None), (None, 1)], "n bigint, d bigint"
    )
    assert collect_rows(df.select(rounded_ratio("n", "d"))) == [(None,)] * 4


def test_durations_are_rounded_with_microsecond_precision(spark):
    micros = [
        step * 6_000_000 + offset for step in range(-400, 400) for offset in (-1, 0, 1)
    ]
    df = create_dataframe(spark, [(m,) for m in micros], "m bigint")
    assert collect_rows(
        df.select(round_to_hundredths("m", HOUR), round_half_even("abs(m)", MINUTE))
    ) == [
        (
            round_half_away_from_zero(Fraction(m, HOUR), 2),
            round(Fraction(abs(m), MINUTE)),
        )
        for m in micros
    ]


def test_total_is_exact_beyond_bigint_range(spark):
    values = [2**63 - 1, 2**63 - 2, -7, None]
    df = create_dataframe(spark, [(value,) for value in values], "m bigint")
    assert df.agg(exact_total("m")).first()[0] == 2**64 - 10


@pytest.mark.parametrize("zone", ["America/New_York", "Pacific/Kiritimati"])
def test_timestamp_functions_ignore_session_time_zone(session_with, zone):
    dst_gap_interval = (
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 3, 30, 0, 1),
    )
    intervals = [dst_gap_interval, (datetime(2024, 3, 1), datetime(2024, 2, 29))]
    df = create_dataframe(
        session_with({"spark.sql.session.timeZone": zone}),
        intervals,
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert collect_rows(df.select(micros_between("a", "b"), month_code("a"))) == [
        (HOUR + 1, "2024-03"),
        (-DAY, "2024-03"),
    ]


def test_ata_chapter_requires_exactly_four_ascii_digits(spark):
    expected = {
        "3210": "32",
        "0010": "00",
        "3210\n": None,
        " 321": None,
        "３２１０": None,
        "32100": None,
        None: None,
    }
    df = create_dataframe(spark, [(code,) for code in expected], "code string")
    assert dict(collect_rows(df.withColumn("chapter", ata_chapter("code")))) == expected


def test_csv_lines_are_parsed_strictly(spark):
    # The malformed lines are synthetic test data.
    expected = {
        "a,b\r": ["a", "b"],
        "a,b\r\r": ["a", "b\r"],
        ' a ,"b,""c"""': [" a ", 'b,"c"'],
        '"",': ["", ""],
        '"""","x\ny"': ['"', "x\ny"],
        'a,"' + 'x""' * 50_000 + '"': ["a", 'x"' * 50_000],
        **dict.fromkeys(["", "a", "a;b", "a,b,", 'a,"b', 'a,b"', '"a" ,b', 'a,"b""']),
    }
    df = create_dataframe(spark, [(line,) for line in expected], "line string")
    assert (
        dict(collect_rows(df.withColumn("fields", parse_csv_line("line", 2))))
        == expected
    )


def test_quoted_csv_values_round_trip(spark):
    values = [
        "".join(chars)
        for length in range(4)
        for chars in product('a,"\r', repeat=length)
    ]
    pairs = list(product(values[::3], values))
    quoted_lines = [
        (",".join('"' + value.replace('"', '""') + '"' for value in pair),)
        for pair in pairs
    ]
    assert collect_rows(
        create_dataframe(spark, quoted_lines, "line string").select(
            parse_csv_line("line", 2)
        )
    ) == [(list(p),) for p in pairs]


def evaluate_kpis(spark, **totals: int) -> dict:
    columns = ["aircraft", "reports", *FLIGHT_TOTALS, *SLOT_TOTALS]
    totals_df = spark.range(1).withColumns(
        {name: lit(totals.get(name, 0)) for name in columns}
    )
    kpis_df = kpi.with_report_rates(
        kpi.with_reliability(kpi.with_availability(totals_df))
    )
    values = (
        kpi.published(kpis_df, [], kpi.UTILIZATION_KPIS + kpi.REPORT_RATE_KPIS, 10)
        .first()
        .asDict()
    )
    return {
        name: None if value is None else str(value) for name, value in values.items()
    }


def test_kpis_match_worked_example(spark):
    flight_totals = {
        "flight_cycles": 1500,
        "flight_micros": 7000 * HOUR,
        "reports": 333,
    }
    disruption_totals = {
        "delays": 200,
        "cancellations": 25,
        "delay_micros": 9001 * MINUTE,
    }
    downtime_totals = {"programmed_micros": 40 * DAY, "unprogrammed_micros": 10 * DAY}
    assert evaluate_kpis(
        spark, aircraft=3, **flight_totals, **disruption_totals, **downtime_totals
    ) == {
        "fh": "2333.33",
        "takeoff": "500.00",
        "adoss": "13.33",
        "adosu": "3.33",
        "ados": "16.67",
        "adis": "348.33",
        "du": "0.28",
        "dc": "1.44",
        "dyr": "13.3300",
        "cnr": "1.6700",
        "tdr": "85.00",
        "add": "4501.00",
        "rrh": "48.000",
        "rrc": "22.00",
    }


def test_grounded_fleet_kpis_are_null_on_division_by_zero(spark):
    values = evaluate_kpis(
        spark, aircraft=1, programmed_micros=365 * DAY, cancellations=2, reports=1
    )
    assert [
        name for name, value in values.items() if value is None
    ] == "du dc dyr cnr tdr add rrh rrc".split()
