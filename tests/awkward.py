"""Schema-valid edge-case data for a small airline. All data, including the malformed text, is synthetic.

Values are sampled from small domains so that ties, adjacent intervals, duplicates, nulls and boundary cases all occur.
The data is also skewed, with one hot key each for aircraft, reporter, work package and flight ID.
"""

from datetime import date, datetime, timedelta
from random import Random

from tests.building import make_file_lines, listed

_FLEET = [
    listed("QZ-POOL", "410", "Veltrane"),
    listed("QZ-AAB", "410", "Korvanth"),
    listed("QZ-AAC", '640 "Tern", long', "Korvanth"),
    listed("QZ-É𝔸", " Brisé 7 ", "Ösmerra Aéro"),
    listed("qz aab", "410", "Veltrane"),
    listed("QZ-IDLE", "0880", "Korvanth"),
]
_FLIGHT_REGISTRATIONS = ["QZ-POOL"] * 3 + [
    "QZ-AAB",
    "QZ-AAC",
    "QZ-É𝔸",
    "qz aab",
    "QZ-GHOST",
    "Korvanth",
]
_REGISTRATION_TYPOS = [
    None,
    "",
    "qz-aac",
    " QZ-AAB",
    "QZAAD",
    "QZ-É𝔹",
    "QZ-É",
    "QZ-POOOL",
    "QZ-POL",
    "QZ-IDLE",
    "QZ-" + "X" * 300,
]
_AIRPORTS = ["QAA"] * 4 + ["QAB", "QAB", "QAC", "qaa", "", " ", None]
_SUBSYSTEMS = ["3210"] * 4 + [
    "3220",
    "2910",
    "2521",
    "0000",
    "321",
    "3210\n",
    "３２１０",
    "",
    None,
]
_DELAY_CODES = ["41", "41", "42", "93", "4", "41\n", "", None, None]

# Dates around a year end, a leap day, New York's DST transitions and the jobs' cutoff dates.
_BASE_DATES = [datetime(2023, month, 28) for month in (3, 6, 7, 8, 9, 10)] + [
    datetime(2023, 11, 5),
    datetime(2023, 12, 31),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10),
    datetime(2024, 6, 30),
    datetime(2024, 12, 30),
]
_MICROSECOND = timedelta(microseconds=1)
_DELAYS = [
    timedelta(minutes=m) for m in (-10, 0, 15, 20.5, 21.5, 45, 45, 90, 360, 1440)
] + [
    timedelta(minutes=15) + _MICROSECOND,
    timedelta(minutes=360) - _MICROSECOND,
]


def _generate_timestamp(rng: Random) -> datetime:
    return rng.choice(_BASE_DATES) + timedelta(minutes=30 * rng.randrange(72))


def _generate_date(rng: Random) -> date | None:
    day_offsets = (0,) * 9 + (-45, 10, 11)
    return rng.choice(
        [None]
        + [
            (_generate_timestamp(rng) + timedelta(days=offset)).date()
            for offset in day_offsets
        ]
    )


def _generate_flight_values(rng: Random) -> dict:
    departure = _generate_timestamp(rng)
    arrival = departure + timedelta(
        minutes=rng.choice([0, 0.3, 30, 30, 30, 60, 60.3, 90, 1500])
    )
    delay = rng.choice(_DELAYS)
    actual_times = rng.choice(
        [(departure, arrival)] * 12
        + [(arrival, departure), (None, arrival), (departure, None)]
    )
    return {
        "aircraftregistration": rng.choice(_FLIGHT_REGISTRATIONS),
        "scheduleddeparture": departure - delay,
        "scheduledarrival": arrival - delay,
        "actualdeparture": actual_times[0],
        "actualarrival": actual_times[1],
        "cancelled": rng.random() < 0.08,
        "delaycode": rng.choice(_DELAY_CODES),
    }


def _generate_flight_id(rng: Random) -> str | None:
    edge_case_ids = [
        None,
        "",
        "20230231-1",
        "00000101-1",
        "00010101-1",
        "20240229",
        " 20240229-1",
    ] + ["20240229-HOT"] * 2
    return (
        rng.choice(edge_case_ids)
        if rng.random() < 0.4
        else f"{_generate_timestamp(rng):%Y%m%d}-{rng.randrange(25)}"
    )


def _generate_flights(rng: Random) -> list[dict]:
    rows = []
    for _ in range(900):
        values = _generate_flight_values(rng)
        airports = {
            "departureairport": rng.choice(_AIRPORTS),
            "arrivalairport": rng.choice(_AIRPORTS),
        }
        recorded_at = values["scheduledarrival"] + timedelta(
            days=rng.choice([-2, 0, 0, 0, 7, 130, 400])
        )
        extra_fields = {
            "flightid": _generate_flight_id(rng),
            "passengers": rng.choice([None, 0, 150]),
            "recordedat": recorded_at,
        }
        rows.append({**values, **airports, **extra_fields})
    rows += rows[:30]
    rng.shuffle(rows)
    return [{**row, "legid": legid} for legid, row in enumerate(rows, start=-5)]


def _generate_corrections(rng: Random) -> list[dict]:
    rows = []
    for changeid in range(150):
        deleted = rng.random() < 0.25
        values = {} if deleted else _generate_flight_values(rng)
        values.pop(
            rng.choice(
                ["aircraftregistration", "cancelled", "scheduledarrival"] + [""] * 12
            ),
            None,
        )
        change = {
            "changeid": changeid,
            "legid": rng.randrange(880, 940),
            "changedat": rng.choice(_BASE_DATES[:3]),
        }
        rows.append({**change, "deleted": deleted, **values})
    return rows + rows[:20]


def _generate_interval(rng: Random) -> tuple[datetime, datetime]:
    start = rng.choice(_BASE_DATES) + timedelta(
        hours=rng.choice([-1200, -24, 0, 0, 1, 2, 3, 6, 12, 24, 25])
    )
    return start, start + timedelta(
        hours=rng.choice([-3, 0, 0.12, 1, 1, 2, 3, 6, 12, 24, 25, 744, 745])
    )


def _generate_slots(rng: Random) -> list[dict]:
    rows = []
    for slotid in range(220):
        start, end = _generate_interval(rng)
        aircraft = rng.choice([*_FLIGHT_REGISTRATIONS, None])
        slot_fields = {
            "aircraftregistration": aircraft,
            "programmed": rng.choice([True, False, None]),
        }
        time_fields = {
            "scheduleddeparture": start,
            "scheduledarrival": end,
            "recordedat": _generate_timestamp(rng),
        }
        rows.append({"slotid": slotid, **slot_fields, **time_fields})
    return rows


def _generate_reports(rng: Random) -> list[dict]:
    rows = [
        {
            "reportid": rng.randrange(400),
            "aircraftregistration": rng.choice(
                _REGISTRATION_TYPOS if rng.random() < 0.2 else _FLIGHT_REGISTRATIONS
            ),
            "reporteurclass": rng.choice(
                ["PIREP", "PIREP", "MAREP", "MAREP", "MAREP", "pirep", "", None]
            ),
            "reporteurid": rng.choice(
                [None, 7, 7, 2**40, rng.randrange(40), rng.randrange(40)]
            ),
            "reportingdate": _generate_date(rng),
            "subsystem": rng.choice(_SUBSYSTEMS),
            "remarks": rng.choice(
                [None, "", "?!", "gear door sticks", "Pump\nrattles", "worn " * 5000]
            ),
            "recordedat": _generate_timestamp(rng),
        }
        for _ in range(600)
    ]
    return rows + rows[:40]


def _generate_events(rng: Random) -> list[dict]:
    kinds = (
        ["Maintenance"] * 5
        + ["Revision"] * 5
        + ["Delay", "Safety", "AircraftOnGround", "delay", None]
    )
    rows = []
    for _ in range(500):
        start, end = _generate_interval(rng)
        airport = rng.choice(_AIRPORTS)
        subsystem = rng.choice(_SUBSYSTEMS)
        event_fields = {
            "airport": airport,
            "subsystem": subsystem,
            "kind": rng.choice(kinds),
        }
        time_fields = {
            "starttime": rng.choice([start] * 20 + [None]),
            "endtime": rng.choice([end] * 20 + [None]),
        }
        aircraft = rng.choice([*_FLIGHT_REGISTRATIONS[:5], None])
        rows.append(
            {
                "maintenanceid": rng.randrange(300),
                "aircraftregistration": aircraft,
                **event_fields,
                **time_fields,
            }
        )
    return rows + rows[:30]


def _generate_interruptions(rng: Random, flights: list[dict]) -> list[dict]:
    week = timedelta(days=7)
    rows = [
        {
            "maintenanceid": rng.randrange(320),
            "flightid": rng.choice(
                [flight["flightid"]] * 3
                + [_generate_flight_id(rng), "20240229-UNKNOWN"]
            ),
            "departure": rng.choice([_generate_date(rng), date(2024, 2, 29)]),
            "delaycode": rng.choice(_DELAY_CODES),
            "recordedat": flight["recordedat"]
            + rng.choice(
                [0 * week, week, -week, week + _MICROSECOND, -week - _MICROSECOND]
            ),
        }
        for flight in rng.sample(flights, 160)
    ]
    return (
        rows
        + rows[:15]
        + [{**row, "recordedat": row["recordedat"] + week / 2} for row in rows[15:30]]
    )


def _generate_work_orders(rng: Random) -> list[dict]:
    parent_ids = {order_id: order_id - 1 for order_id in range(1, 21)} | {
        21: 21,
        22: 23,
        23: 24,
        24: 22,
        25: 24,
        26: 999,
    }
    rows = [
        {
            "workorderid": order_id,
            "workpackageid": rng.choice(
                [None, 1, 1, *(rng.randrange(45) for _ in range(3))]
            ),
            "aircraftregistration": rng.choice([*_FLIGHT_REGISTRATIONS, None]),
            "kind": rng.choice(["TechnicalLogBook"] * 4 + ["Forecast", None]),
            "subsystem": rng.choice(_SUBSYSTEMS),
            "melcategory": rng.choice(["A", "B", "B", "C", "D", "a", None]),
            "reportingdate": (report_date := _generate_date(rng)),
            "executiondate": rng.choice(
                [
                    None,
                    report_date
                    and report_date + timedelta(rng.choice([-1, 0, 3, 10, 11])),
                ]
            ),
            "followsorderid": (
                parent_ids.get(order_id)
                if order_id < 27
                else rng.choice([None, 0, rng.randrange(260)])
            ),
        }
        for order_id in [*range(27), *(rng.randrange(27, 250) for _ in range(300))]
    ]
    return rows + rows[:25]


def _generate_lookup_lines(rng: Random) -> list[dict]:
    malformed_lines = [
        "",
        "\r",
        ",",
        ",,,",
        '"',
        'a,"b',
        'a,b"c',
        '"a"b,c',
        "a;b;c;d",
        "a,b,c,d,e",
        '1,"x""',
        'a,b,c,"d"\r\r',
    ]
    models = [
        "0880",
        '"V-40, long"',
        '"640 ""Tern"""',
        " é𝔸 ",
        '"two\nlines"',
        '""""',
        '""',
        "",
    ]
    ids = [
        "7",
        "007",
        '"8"',
        "9",
        "10",
        "11",
        "9" * 18,
        "9" * 19,
        "-1",
        " 7",
        "７",
        "7\n",
        "",
    ]
    airports = ["QAA", "QAA", "QAA", '"QAA"', "QAB", " QAB", "QAB\r", '""', ""]
    rows = []
    for delivery_index, count in enumerate([12, 30, 0, 25, 8]):
        aircraft_lines = [
            f"QZ-{rng.randrange(9)},S/1,{rng.choice(models)},Korvanth"
            for _ in range(count)
        ]
        personnel_lines = [
            f"{rng.choice(ids)},{rng.choice(airports)}" for _ in range(2 * count)
        ]
        for file_kind, lines in (
            ("aircraft", aircraft_lines),
            ("personnel", personnel_lines),
        ):
            lines = [line + rng.choice(["", "\r"]) for line in lines] + malformed_lines
            rows += make_file_lines(
                file_kind, date(2020 + delivery_index, 7, 1), lines, first_id=len(rows)
            )
    return rows


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    flights = _generate_flights(rng)
    return {
        "aircraft_lookup": _FLEET,
        "flights": flights,
        "flight_corrections": _generate_corrections(rng),
        "maintenance_slots": _generate_slots(rng),
        "postflight_reports": _generate_reports(rng),
        "maintenance_personnel": [
            {"reporteurid": rng.randrange(30), "airport": rng.choice(_AIRPORTS)}
            for _ in range(40)
        ],
        "maintenance_events": _generate_events(rng),
        "operation_interruptions": _generate_interruptions(rng, flights),
        "attachments": [
            {
                "filename": rng.choice(["a.pdf", "A.pdf", "é" * 900]),
                "maintenanceid": rng.choice([None, 1, 2, 999]),
            }
            for _ in range(90)
        ],
        "work_packages": [
            {
                "workpackageid": rng.randrange(55),
                "executiondate": _generate_date(rng),
                "executionplace": rng.choice(_AIRPORTS),
            }
            for _ in range(80)
        ],
        "work_orders": _generate_work_orders(rng),
        "lookup_lines": _generate_lookup_lines(rng),
    }
