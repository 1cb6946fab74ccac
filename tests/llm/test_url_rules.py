import random
from collections import Counter

from fleetledger.llm.url_rules import apply_url_rules, sweep_prefixes
from fleetledger.operators.skew import HOT_KEY_ROWS_SETTING
from fleetledger.storage.workspace import workbench
from tests.checking import assert_same_rows, collect_rows
from tests.llm.corpora import documents, with_clashing_columns

_PAGES = "page_id long, url string"
_RULES = "host string, path string, verdict string"


def test_nested_rules_match_brute_force_across_many_partitions(session_with):
    settings = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    spark = session_with(settings | {HOT_KEY_ROWS_SETTING: "50"})
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "".join(
            ["/", *rng.choices("x/\U0010ffff", k=4)][: rng.randint(0, 5)]
        )

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(120)
    }
    host_path_pairs = [generate_host_and_path() for _ in range(900)] + [
        next(iter(rules))
    ] * 450
    expected = []
    for page_id, (host, path) in enumerate(host_path_pairs):
        matches = [
            (domain, prefix)
            for domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        longest_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        expected.append(
            (
                page_id,
                host,
                path,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "review"),
            )
        )
    pages_df = documents(
        spark,
        [
            (page_id, f"http://{host}{path}?q=/x")
            for page_id, host, path, *_ in expected
        ],
        _PAGES,
    )
    rules_df = documents(
        spark, [(*rule, verdict) for rule, verdict in rules.items()], _RULES
    )
    assert_same_rows(
        apply_url_rules(pages_df, rules_df, default="review").drop("url"), expected
    )


def test_keys_with_long_common_prefix_match_all_rules_without_skew(session_with):
    spark = session_with({"spark.sql.shuffle.partitions": "16"})
    long_prefix = "t" * 1000
    prefixes = [
        "s",
        "t",
        long_prefix[:256],
        long_prefix[:257],
        long_prefix,
        f"{long_prefix}1",
        f"{long_prefix}12",
        f"{long_prefix}7",
        "u",
    ]
    keys = (
        [f"{long_prefix}{i}" for i in range(4000)]
        + [long_prefix[:length] for length in range(254, 260)]
        + ["s1", "tu", "v"]
    )
    probes_df = documents(
        spark, [(key, key) for key in keys], "key string, asked string"
    )
    intervals_df = documents(
        spark,
        [(prefix, i) for i, prefix in enumerate(prefixes)],
        "prefix string, entry int",
    )
    with workbench(spark) as workspace:
        rows = collect_rows(
            sweep_prefixes(probes_df, intervals_df, workspace).selectExpr(
                "asked", "stack", "spark_partition_id()"
            )
        )
    expected = {
        key: [i for i, prefix in enumerate(prefixes) if key.startswith(prefix)]
        for key in keys
    }
    assert {key: stack for key, stack, _ in rows} == expected
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values()) < len(keys) / 8
    )


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("Example.org", None, "allow"),
        ("example.org", "", "block"),
        (None, "/", "block"),
        ("net", "/", None),
    ]
    long_path = "/" + "x" * 1_000_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/a", "", "", None, "allow"),
        *[("HTTP://WWW.Example.ORG#/b", "www.example.org", "", "example.org", "block")]
        * 2,
        (
            "http://badexample.org/A?u=http://example.org/",
            "badexample.org",
            "/A",
            None,
            "allow",
        ),
        ("http://example.org:80/", "example.org:80", "/", None, "allow"),
        ("http://É.net/a\nb", "É.net", "/a\nb", None, "allow"),
        (
            f"://example.org{long_path}",
            "example.org",
            long_path,
            "example.org",
            "block",
        ),
    ]
    pages_df = with_clashing_columns(
        documents(spark, [(None, case[0]) for case in cases], _PAGES)
    )
    result_df = apply_url_rules(
        pages_df, with_clashing_columns(documents(spark, rules, _RULES))
    )
    assert result_df.columns == [*pages_df.columns, "path"]
    assert_same_rows(result_df.select("url", "host", "path", "rule", "verdict"), cases)


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            documents(spark, [], _PAGES),
            documents(spark, [("org", "/", "block")], _RULES),
        ).count()
        == 0
    )
    result_df = apply_url_rules(
        documents(spark, [(1, "http://a.org/")], _PAGES), documents(spark, [], _RULES)
    )
    assert_same_rows(result_df, [(1, "http://a.org/", "a.org", "/", None, "allow")])
