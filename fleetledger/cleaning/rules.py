"""Flags that enable or disable individual cleaning rules."""

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rule configuration. All rules are enabled by default.

    swap_reversed_times: swap a flight's actual times if it arrives before it departs.
    drop_incomplete_flights: drop non-cancelled flights with a missing actual time.
    drop_overlaps: drop a flight if the aircraft's next flight departs before it arrives.
    limit_delays: do not count arrivals six or more hours late as delays.
    limit_report_dates: drop reports dated before the first or after the last flight date.
    require_reporter: drop reports with a missing reporter or reporter class.
    """

    swap_reversed_times: bool = True
    drop_incomplete_flights: bool = True
    drop_overlaps: bool = True
    limit_delays: bool = True
    limit_report_dates: bool = True
    require_reporter: bool = True


RULE_NAMES = tuple(rule.name for rule in fields(CleaningRules))

ALL_RULES = CleaningRules()
NO_RULES = CleaningRules(**dict.fromkeys(RULE_NAMES, False))
