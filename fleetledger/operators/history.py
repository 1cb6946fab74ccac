"""Incremental matching of new batches against all earlier rows, without rescanning the full history."""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetledger.operators.frames import summarize
from fleetledger.operators.skew import lookup_join
from fleetledger.storage.files import read_text_line, temporary_folder, write_text_line
from fleetledger.storage.tables import BatchLog, replace_table

# Inclusive [first, last] ranges, in days since 1970-01-01.
DayRanges = list[list[int]]

# Above this many ranges, merge across the shortest gaps. This reads extra days but keeps the history filter small.
_MAX_RANGES = 32


@dataclass(frozen=True)
class Proximity:
    """Rows can affect each other if they share the ``key`` and their intervals are at most ``gap`` apart."""

    key: str
    start: str
    end: str
    gap: str = "0 SECONDS"


def _collect_day_ranges(df: DataFrame, start: str, end: str) -> DayRanges:
    """Return day ranges covering the intervals. Collects one row per start day, regardless of interval length."""
    days = df.selectExpr(
        f"unix_date(CAST({start} AS DATE)) AS first",
        f"unix_date(CAST({end} AS DATE)) AS last",
    )
    return _merge_day_ranges(days.groupBy("first").max("last").collect())


def _merge_day_ranges(ranges: Iterable[Sequence[int]]) -> DayRanges:
    """Merge day ranges into at most ``_MAX_RANGES`` disjoint ranges that cover them all."""
    merged = []
    for first, last in sorted(ranges):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    indices_by_gap = sorted(
        range(1, len(merged)), key=lambda i: merged[i - 1][1] - merged[i][0]
    )
    for i in sorted(indices_by_gap[_MAX_RANGES - 1 :], reverse=True):
        merged[i - 1][1] = merged.pop(i)[1]
    return merged


def _overlaps_ranges_sql(
    ranges: DayRanges, first: str = "first_day", last: str = "last_day"
) -> str:
    """Return a SQL predicate for whether the dates ``first`` through ``last`` overlap any of the ranges."""
    template = (
        f"{last} >= date_from_unix_date({{}}) AND {first} <= date_from_unix_date({{}})"
    )
    return " OR ".join(template.format(*day_range) for day_range in ranges) or "false"


class AffectedRanges:
    """The time ranges in which a batch can affect each key's rows, with at most one range per key and day.

    A row that arrives months late therefore adds only its own days, not all days since. The ranges overwrite the
    previous batch's at ``path``. Once written, their size is known, so Spark can broadcast them and avoid shuffling
    the history.
    """

    def __init__(self, batch: DataFrame, near: Proximity, path: str):
        self._near = near
        since = f"min({near.start}) - INTERVAL {near.gap}"
        until = f"max({near.end}) + INTERVAL {near.gap}"
        daily_ranges = summarize(
            batch, [near.key, batch[near.start].cast("date")], since=since, until=until
        )
        ranges_by_key = summarize(
            daily_ranges, [near.key], _stretches="collect_list(struct(since, until))"
        )
        self._stretches = replace_table(ranges_by_key, path)
        self.days = _collect_day_ranges(
            self._stretches.selectExpr("inline(_stretches)"), "since", "until"
        )

    def touches(self, ranges: DayRanges) -> bool:
        return any(
            first <= end and start <= last
            for first, last in ranges
            for start, end in self.days
        )

    def among(self, history: DataFrame) -> DataFrame:
        """Filter ``history`` to the rows that overlap an affected range of their key.

        ``history`` has the batch's columns, plus each row's start and end dates as ``first_day`` and ``last_day``.
        Parquet predicate pushdown works on dates, but not on timestamps without a time zone.
        """
        candidates = history.filter(_overlaps_ranges_sql(self.days))
        overlaps = f"exists(_stretches, own -> {self._near.start} <= own.until AND {self._near.end} >= own.since)"
        return (
            lookup_join(candidates, self._stretches, [self._near.key])
            .filter(overlaps)
            .select(*history.columns)
        )


class IncrementalDetector:
    """Stores all ingested rows and logs each finding once, in the batch where it is first detected.

    ``detect`` returns the rows it flags, in the same ``schema``; the ``identity`` columns uniquely identify a finding.
    A finding may depend only on rows that are ``near`` each other, and additional rows must never invalidate it. It is
    then sufficient to run detection on each batch plus the earlier rows in its affected ranges.

    Rows can arrive arbitrarily late, so the history never expires and is kept in Parquet rather than in memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        near: Proximity,
        detect: Callable[[DataFrame], DataFrame],
        identity: Sequence[str],
    ):
        self._spark = spark
        self.path = path
        self._near = near
        self._find = detect
        self._identity = list(identity)
        schema = f"{schema}, first_day date, last_day date"
        self._entries = BatchLog(spark, f"{path}/entries", schema, sort_by="last_day")
        self._findings = BatchLog(spark, f"{path}/findings", schema, sort_by="last_day")
        self._noted_days: dict[int, DayRanges] = {}

    def record(self, batch: int, df: DataFrame) -> DataFrame:
        """Append a batch and return its new findings. Idempotent, even when retried after a partial failure."""
        day_exprs = (
            f"CAST({self._near.start} AS DATE) AS first_day",
            f"CAST({self._near.end} AS DATE) AS last_day",
        )
        batch_df = self._entries.append(batch, df.selectExpr("*", *day_exprs))
        prior_batches = self._entries.batches(before=batch)
        if not prior_batches:
            return self._findings.append(batch, self._find(batch_df))
        affected_ranges = AffectedRanges(
            self._close_to(prior_batches, batch_df), self._near, f"{self.path}/reach"
        )
        affected_batches = [
            batch_id
            for batch_id in prior_batches
            if affected_ranges.touches(self._days(batch_id))
        ]
        # A finding is never logged before its row arrives, so older batches can be skipped.
        min_batch_id = min(affected_batches, default=batch)
        known_findings = affected_ranges.among(
            self._findings.read_batches(
                batch_id for batch_id in prior_batches if batch_id >= min_batch_id
            )
        )
        with temporary_folder(self._spark, self.path) as folder:
            # Detection may read its input several times; materialize it so the history is scanned only once.
            history_df = replace_table(
                affected_ranges.among(self._entries.read_batches(affected_batches)),
                f"{folder}/rows",
            )
            findings = self._find(batch_df.unionByName(history_df))
            return self._findings.append(
                batch, findings.join(known_findings, self._identity, "left_anti")
            )

    def findings(self) -> DataFrame:
        return self._findings.read().drop("last_day")

    def _close_to(self, batches: Sequence[int], df: DataFrame) -> DataFrame:
        """Filter to rows within the gap of these batches' day ranges. No other rows can match a row in the batches."""
        near = self._near
        day_ranges = _merge_day_ranges(
            day_range for batch_id in batches for day_range in self._days(batch_id)
        )
        first = f"date({near.start} - INTERVAL {near.gap})"
        last = f"date({near.end} + INTERVAL {near.gap})"
        return df.filter(_overlaps_ranges_sql(day_ranges, first, last))

    def _days(self, batch: int) -> DayRanges:
        """Return a batch's day ranges, cached on first use so that unaffected batches need not be reopened."""
        if batch not in self._noted_days:
            cache_path = f"{self.path}/days/{batch}"
            if not (ranges_json := read_text_line(self._spark, cache_path)):
                ranges_json = json.dumps(
                    _collect_day_ranges(
                        self._entries.read_batches([batch]), "first_day", "last_day"
                    )
                )
                write_text_line(self._spark, cache_path, ranges_json)
            self._noted_days[batch] = json.loads(ranges_json)
        return self._noted_days[batch]
