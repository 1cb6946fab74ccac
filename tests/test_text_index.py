"""Index search rankings must match a brute-force scan of all documents. All remarks are synthetic."""

import math
import re
import shutil
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from fleetledger.cli import main
from fleetledger.operators.collocations import find_collocations
from fleetledger.operators.skew import TASK_ROWS_SETTING
from fleetledger.operators.text_index import MATCH_MODES, TextIndex, tokenize
from fleetledger.plans.maintenance.logbook import remark_phrases, search_report_remarks
from tests.building import at, day, create_dataframe, report, sources
from tests.checking import assert_same_rows, collect_rows

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_SPAN = 3
_SEARCHES = [
    "pump",
    "Gear-door",
    "door gear leak",
    "pump pump",
    "rare ending",
    "k",
    "absent pump",
    "?!",
]


def _texts(seed: int, count: int) -> dict[int, str]:
    rng = Random(seed)
    words = [
        "pump",
        "PUMP,",
        "gear",
        "door",
        "leak\n",
        "gearédoor",
        "\N{KELVIN SIGN}",
        "417",
    ]
    return {
        doc_id: " ".join(rng.choices(words, k=rng.randrange(7)))
        for doc_id in range(count)
    }


def _brute_force_search(texts: dict[int, str], limit: int) -> list[tuple]:
    doc_tokens = {
        doc_id: [word.lower() for word in re.findall("[A-Za-z0-9]+", text)]
        for doc_id, text in texts.items()
    }
    mean_length = sum(map(len, doc_tokens.values())) / len(doc_tokens)
    rows = []

    def compute_bm25(term: str, tokens: list[str]) -> float:
        doc_freq = sum(term in other for other in doc_tokens.values())
        term_freq = tokens.count(term)
        idf = math.log(1 + (len(doc_tokens) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * 2.2
            * term_freq
            / (term_freq + 1.2 * (0.25 + 0.75 * len(tokens) / mean_length))
        )

    def is_proximity_match(terms: list[str], tokens: list[str]) -> bool:
        return any(
            {*terms} <= {*tokens[start : start + _SPAN]} for start in range(len(tokens))
        )

    for query in _SEARCHES:
        terms = re.findall("[a-z0-9]+", query.lower())
        scores = {
            doc_id: sum(compute_bm25(term, tokens) for term in terms)
            for doc_id, tokens in doc_tokens.items()
        }
        ranking = [
            doc_id
            for _, doc_id in sorted(
                (-round(score, 6), key) for key, score in scores.items() if score
            )
        ]
        all_term_hits = [
            doc_id for doc_id in ranking if {*terms} <= {*doc_tokens[doc_id]}
        ]
        phrase_hits = [
            doc_id
            for doc_id in ranking
            if f" {' '.join(terms)} " in f" {' '.join(doc_tokens[doc_id])} "
        ]
        proximity_hits = [
            doc_id
            for doc_id in ranking
            if is_proximity_match(terms, doc_tokens[doc_id])
        ]
        for mode, hits in zip(
            MATCH_MODES,
            (ranking, all_term_hits, proximity_hits, phrase_hits),
            strict=True,
        ):
            rows += [
                (query, mode, doc_id, rank, scores[doc_id], len(hits))
                for rank, doc_id in enumerate(hits[:limit], 1)
            ]
    return rows


def test_ranking_matches_brute_force_across_inserts_updates_and_deletes(spark, output):
    initial = _texts(0, 120) | {500: "gear " * 20_000 + "rare ending"}
    updated = {
        doc_id: text
        for doc_id, text in (_texts(1, 150) | initial | _texts(2, 30)).items()
        if doc_id % 11
    }
    for texts in (initial, updated, initial):
        TextIndex(spark, output).update(
            create_dataframe(spark, texts.items(), _DOCUMENT_SCHEMA)
        )
        assert_same_rows(
            TextIndex.open(spark, output).search(_SEARCHES, MATCH_MODES, 9, _SPAN),
            _brute_force_search(texts, 9),
        )
    changed_count = sum(initial.get(doc_id) != text for doc_id, text in updated.items())
    assert spark.read.parquet(f"{output}/segment-1/documents").count() == changed_count
    TextIndex(spark, output).update(
        create_dataframe(spark, initial.items(), _DOCUMENT_SCHEMA)
    )
    assert TextIndex.open(spark, output).segments == 3


def test_compaction_drops_stale_postings_and_supersedes_older_segments(
    spark, output, capsys
):
    for seed, count in enumerate((60, 80, 40)):
        TextIndex(spark, output, max_segments=2).update(
            create_dataframe(spark, _texts(seed, count).items(), _DOCUMENT_SCHEMA)
        )
    assert TextIndex.open(spark, output).segments_in_use == range(3, 4)
    live_posting_count = sum(len({*tokenize(text)}) for text in _texts(2, 40).values())
    assert (
        spark.read.parquet(f"{output}/segment-3/postings").count() == live_posting_count
    )

    for segment_id in range(3):
        shutil.rmtree(f"{output}/segment-{segment_id}")
    texts = _texts(2, 50) | _texts(3, 10)
    TextIndex.open(spark, output).update(
        create_dataframe(spark, texts.items(), _DOCUMENT_SCHEMA)
    )
    assert_same_rows(
        TextIndex.open(spark, output).search(_SEARCHES, MATCH_MODES, 9, _SPAN),
        _brute_force_search(texts, 9),
    )
    assert (
        main(["compact", "--index", output]) == 0
        and "segment 5" in capsys.readouterr().out
    )
    assert_same_rows(
        TextIndex.open(spark, output).search(_SEARCHES, MATCH_MODES, 9, _SPAN),
        _brute_force_search(texts, 9),
    )


def test_phrases_meet_min_reports_exceed_expected_frequency_and_never_span_reports(
    spark,
):
    texts = (
        ["Fuel pump"] * 4
        + ["gear door"] * 3
        + ["gear pump"] * 2
        + ["no no no no", "fuel", "door", "", None]
    )
    reports = [
        report(day(), 1, "PIREP", reportid=report_id, remarks=text)
        for report_id, text in enumerate(texts)
    ]
    # Of the 12 bigrams, 4 start with "fuel" and 5 with "gear"; 6 end with "pump" and 3 with "door".
    fuel_pump_llr = 2 * (
        4 * math.log(4 / 2) + 2 * math.log(2 / 4) + 6 * math.log(6 / 4)
    )
    gear_door_llr = 2 * (
        3 * math.log(3 / 1.25) + 2 * math.log(2 / 3.75) + 7 * math.log(7 / 5.25)
    )
    expected = [
        ("fuel", "pump", 4, 4, 2.0, fuel_pump_llr),
        ("gear", "door", 3, 3, 1.25, gear_door_llr),
    ]
    assert_same_rows(
        remark_phrases(
            spark, sources(spark, postflight_reports=reports * 2), min_reports=2
        ),
        expected,
    )


def test_frequent_term_is_split_across_files_and_search_prunes_other_partitions(
    session_with, output
):
    spark = session_with(
        {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false"}
    )
    index = TextIndex(spark, output)
    index.update(spark.range(4000).selectExpr("id AS doc_id", "'the w' || id AS text"))
    partition_dirs = {
        Path(path).parent for path in Path(output).glob("*/postings/*/*.parquet")
    }
    hot_partition_dir = max(
        partition_dirs, key=lambda folder: len(list(folder.glob("*.parquet")))
    )
    assert (
        len(partition_dirs) == 16
        and len(list(hot_partition_dir.glob("*.parquet"))) >= 4
    )
    # Corrupt the other partitions' files so that any attempt to read them fails.
    for path in (
        path
        for folder in partition_dirs - {hot_partition_dir}
        for path in folder.glob("*.parquet")
    ):
        path.write_bytes(b"not a table")
    assert collect_rows(index.search(["THE"], limit=1).select("doc_id", "matches")) == [
        (0, 4000)
    ]


def test_indexing_and_compaction_keep_task_size_bounded_as_input_grows(
    session_with, output
):
    spark = session_with({TASK_ROWS_SETTING: 500})
    index = TextIndex(spark, output)
    for count in (1000, 6000):
        index.update(
            spark.range(count).selectExpr("id AS doc_id", "'the w' || id % 7 AS text")
        )
    index.compact()
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in Path(output).glob("*/postings/*/*.parquet")
    ]
    assert sum(rows_per_file) == 2 * 12_000 and max(rows_per_file) < 750


def test_collocation_task_count_scales_with_input_size(session_with):
    spark = session_with({TASK_ROWS_SETTING: 100})
    words = spark.range(0, 4000, 1, 1).selectExpr(
        "id div 4 AS doc_id", "id % 4 AS position", "'w' || id % 2 AS word"
    )
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    context.setLocalProperty("spark.jobGroup.id", "pairing")
    try:
        collocations = collect_rows(
            find_collocations(words, 1).drop("expected", "strength")
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(collocations) == [("w0", "w1", 2000, 1000), ("w1", "w0", 1000, 1000)]
    stage_ids = [
        stage
        for job in tracker.getJobIdsForGroup("pairing")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= 40
    )


def test_latest_remarks_per_report_are_indexed_and_searchable_from_cli(
    spark, output, capsys
):
    versions = [
        (1, 0, "old pump"),
        (1, 1, "worn seal"),
        (1, 1, "new pump"),
        (1, 2, None),
        (2, 0, None),
        (3, 0, ""),
    ]
    reports = [
        report(day(), 1, "PIREP", reportid=report_id, recordedat=at(hour), remarks=text)
        for report_id, hour, text in versions
    ]
    tables = sources(spark, postflight_reports=reports)
    hits_df = search_report_remarks(
        spark, tables, output, searches=["old", "seal", "new"], modes=["any"]
    )
    assert_same_rows(hits_df, [("new", "any", 1, 1, math.log(2) * 2.2 / 3.1, 1)])
    assert (
        main(
            [
                "search",
                "New pump",
                "--index",
                f"{output}/remarks_index",
                "--modes",
                "phrase",
            ]
        )
        == 0
    )
    assert re.search(r"New pump *\|phrase *\|1", capsys.readouterr().out)
    assert main(["search", "pump", "--index", output]) == 1
