"""Allowing and blocking URLs by rules on host and path, with built-in functions only.

With its labels reversed, a host is a prefix of all its subdomains, and the keys that begin with a prefix are an
interval. Such intervals are nested or apart. So once rule boundaries and URLs are sorted together, the rules that fit
a URL are the stack that the last boundary before it left. One sweep does this for hosts and a second for paths.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    lead,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    reverse,
    sequence,
    struct,
    translate,
)

from fleetledger.llm.tasks import named, temp_column_name
from fleetledger.operators.frames import stack, summarize
from fleetledger.operators.skew import lookup_join, get_shuffle_partitions
from fleetledger.storage.workspace import IntermediateStore, stage_as_parquet, workbench

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Separates the parts of a key; neither a host nor a path can hold it.
_KEY_SEPARATOR = "#"

# The key space is split at sampled keys, this many per range.
_SAMPLES_PER_RANGE = 16

# A key's first this many bytes are its head. Longer keys of one head, as a crawler trap has millions, are spread over
# the ranges by a hash, which keeps the split points short. The rules that reach beyond the head go to all those ranges.
_KEY_PREFIX_BYTES = 256
_KEY_PREFIX_EXPR = f"substring(key, 1, {_KEY_PREFIX_BYTES})"
_RANGE_KEY_EXPR = f"IF(length(key) > {_KEY_PREFIX_BYTES}, concat({_KEY_PREFIX_EXPR}, binary(hex(xxhash64(key)))), key)"


def url_parts(url: Column) -> Column:
    """A struct of the host (after the first ``://``, A-Z lower-cased) and the path; both empty without ``://``."""
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    return struct(translate(host, _UPPER, _LOWER).alias("host"), path.alias("path"))


def _reverse_host(host: str) -> Column:
    """``org.example.www.`` for ``www.example.org``."""
    return concat(array_join(reverse(F.split(host, r"\.")), "."), lit("."))


def _build_interval_boundaries(
    intervals: DataFrame, bench: IntermediateStore
) -> DataFrame:
    """Where the interval of each (prefix, entry) opens and closes, with the stack of entries that is then active."""
    intervals = bench.table(intervals.select(col("prefix").cast("binary"), "entry"))
    lengths = sorted(intervals.agg(collect_set(length("prefix"))).first()[0])
    shorter = f"filter(CAST(array({', '.join(map(str, lengths))}) AS array<int>), size -> size <= length(prefix))"
    stems = intervals.selectExpr(
        "prefix",
        f"explode(transform({shorter}, size -> substring(prefix, 1, size))) AS stem",
    )
    enclosing = lookup_join(
        stems, intervals.withColumnRenamed("prefix", "stem"), ["stem"]
    )
    stacks = summarize(
        enclosing,
        ["prefix"],
        stack="sort_array(collect_list(struct(stem, entry))).entry",
    )
    # No UTF-8 text holds the byte FF, so a prefix followed by it sorts right after all keys that begin with the prefix.
    opening = "struct(prefix AS key, stack)"
    closing = "struct(concat(prefix, X'FF') AS key, slice(stack, 1, size(stack) - 1) AS stack)"
    beyond_head = f"length(prefix) > {_KEY_PREFIX_BYTES} AS beyond_head"
    return bench.table(
        stacks.selectExpr(beyond_head, f"inline(array({opening}, {closing}))")
    )


def _make_range_partitioner(keys: DataFrame, ranges: int) -> Callable[[str], Column]:
    """A binary search for a place among fixed split points that cut these keys' places into about equal ranges."""
    drawn = keys.orderBy(F.hash("key")).limit(ranges * _SAMPLES_PER_RANGE)
    sample = sorted(
        bytes(row[0]) for row in drawn.selectExpr(_RANGE_KEY_EXPR).collect()
    )
    splits = (
        [sample[len(sample) * cut // ranges] for cut in range(1, ranges)]
        if sample
        else []
    )
    listed = f"CAST(array({', '.join(f'X{split.hex()!r}' for split in splits)}) AS array<binary>)"
    strides = ", ".join(str(1 << bit) for bit in reversed(range(ranges.bit_length())))

    def range_of(place: str) -> Column:
        advance = f"(passed, stride) -> IF(get({listed}, passed + stride - 1) <= {place}, passed + stride, passed)"
        return expr(f"aggregate(array({strides}), 0, {advance})")

    return range_of


def sweep_prefixes(
    probes: DataFrame, intervals: DataFrame, bench: IntermediateStore
) -> DataFrame:
    """Replace each probe's key by a stack: the entries of all prefixes of that key, from the shortest to the longest.

    ``intervals`` has one row (prefix, entry) per prefix. Both sides are sorted together in ranges of equal size, so
    neither is broadcast or replicated and a prefix may cover any share of the probes, provided that their keys differ.
    """
    probes = probes.withColumn("key", col("key").cast("binary"))
    boundaries = _build_interval_boundaries(intervals, bench)
    ranges = get_shuffle_partitions(probes.sparkSession)
    range_of = _make_range_partitioner(
        probes.select("key").union(boundaries.select("key")), ranges
    )
    first, last = (
        range_of(f"IF(beyond_head, concat({_KEY_PREFIX_EXPR}, X'{end}'), key)")
        for end in ("", "FE")
    )
    boundaries = boundaries.withColumn("range", explode(sequence(first, last))).drop(
        "beyond_head"
    )

    # A range begins with the stack that the ranges before it left. This window sees one row per range.
    left_behind = summarize(boundaries, ["range"], stack="max_by(stack, key)")
    until = lead("range", 1, ranges - 1).over(Window.orderBy("range"))
    inherited = left_behind.withColumn("until", until).filter("range < until")
    inherited = inherited.selectExpr(
        "explode(sequence(range + 1, until)) AS range", "stack"
    )

    merged = stack(
        [
            inherited,
            boundaries,
            probes.withColumns(
                {"range": range_of(_RANGE_KEY_EXPR), "is_probe": lit(True)}
            ),
        ]
    )
    so_far = (
        Window.partitionBy("range")
        .orderBy("key", "is_probe")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    swept = merged.repartitionById(ranges, "range").withColumn(
        "stack", F.last("stack", ignorenulls=True).over(so_far)
    )
    return swept.filter("is_probe").drop("range", "key", "is_probe")


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """One row (site, path, rule, verdict) for each host and path that some URL can have."""
    host, path = (
        make_valid_utf8(col(name).cast("string")) for name in ("host", "path")
    )
    tidy = rules.select(
        translate(host, _UPPER, _LOWER), coalesce(path, lit("")), "verdict"
    )
    tidy = tidy.toDF("host", "path", "verdict").filter("verdict IN ('allow', 'block')")
    possible = tidy.filter(~col("host").rlike("[/?#]") & ~col("path").rlike("[?#]"))
    merged = summarize(possible, ["host", "path"], verdict="max(verdict)")
    return merged.withColumns(
        {"site": _reverse_host("host"), "rule": concat("host", "path")}
    ).drop("host")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    url_column: str = "url",
) -> DataFrame:
    """Add host, path, rule and verdict to each row, by a table of ``rules`` (host, path, verdict) of any size.

    A rule fits a URL of its host or any subdomain whose path starts with the rule's. Of the rules that fit, the one
    whose host and path together are longest decides, and at equal length the one with the longer host. Without one,
    rule is null and the verdict is ``default``. A port or user name counts as part of the host.

    A URL that is null or lacks ``://`` has an empty host and path. A rule's null path is empty; a rule without a host,
    or whose verdict is not allow or block, is ignored; of two that differ only in verdict, block wins. Repeated rows
    stay, as do other columns, except those named like the new ones. No pages give no rows, and no rules the default.
    """
    address = temp_column_name()
    verdict = temp_column_name()
    pages = pages.withColumn(
        address, url_parts(make_valid_utf8(named(url_column).cast("string")))
    )
    with workbench(pages.sparkSession) as bench:
        rules = bench.table(_prepare_rules(rules))
        addresses = bench.table(
            summarize(pages, [col(address).alias("address")], rows="count(*)")
        )

        by_host = addresses.withColumn(
            "key",
            concat_ws(_KEY_SEPARATOR, _reverse_host("address.host"), "address.path"),
        )
        sites = rules.selectExpr("site AS prefix", "site AS entry").distinct()
        within = sweep_prefixes(by_host, sites, bench).select(
            "address", "rows", explode("stack").alias("site")
        )

        by_path = bench.table(within).withColumn(
            "key", concat_ws(_KEY_SEPARATOR, "site", "address.path", "address.host")
        )
        entry = struct(
            length("rule").alias("size"),
            length("site").alias("host_size"),
            "rule",
            "verdict",
        )
        paths = rules.select(
            concat_ws(_KEY_SEPARATOR, "site", "path").alias("prefix"),
            entry.alias("entry"),
        )
        fitting = sweep_prefixes(by_path, paths, bench).filter("size(stack) > 0")
        decided = summarize(
            fitting,
            ["address"],
            best="struct(max(element_at(stack, -1)) AS top, max(rows) AS rows)",
        )
        decided = stage_as_parquet(decided.toDF(address, verdict))

    judged = lookup_join(pages, decided, [address], "left", counted=f"{verdict}.rows")
    added = {
        "host": col(address)["host"],
        "path": col(address)["path"],
        "rule": col(verdict)["top"]["rule"],
        "verdict": coalesce(col(verdict)["top"]["verdict"], lit(default)),
    }
    return judged.withColumns(added).drop(address, verdict)
