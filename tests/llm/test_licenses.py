import re
from itertools import permutations

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetledger.llm.license_signatures import SIGNATURES, signatures
from fleetledger.llm.licenses import scan_licenses
from tests.checking import assert_same_rows
from tests.llm.corpora import documents, with_clashing_columns

_NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Licensed under the Apache License, Version 2.0 (the 'License').": ["apache-2.0"],
    "under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either "
    "version 3 of the License, or\n * (at your option) any later version.": [
        "gpl-3.0-or-later"
    ],
    "GNU Lesser General Public Licence v2.1": ["lgpl-2.1"],
    "Photo: CC BY-NC-SA 4.0. Text: https://creativecommons.org/licenses/by/4.0/": [
        "cc-by",
        "cc-by-nc-sa",
    ],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International": [
        "cc-by-nc-nd"
    ],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": [
        "mit"
    ],
    "Neither the name of Someone nor the names of its contributors may be used to endorse or promote products": [
        "bsd-3-clause"
    ],
    "Copyright (c) 2021 Someone. Tous droits réservés.": [
        "all-rights-reserved",
        "copyright",
    ],
    "Er kam mit dem Zug, sah ein Gnu und las the summit license plate.": [],
}


def test_assigns_most_specific_license_label(spark):
    scanned_df = scan_licenses(documents(spark, list(enumerate(_NOTICES))))
    assert_same_rows(scanned_df.select("text", "licenses"), _NOTICES.items())


def test_every_signature_match_contains_its_keyword():
    assert len({signature.pattern for signature in SIGNATURES}) == len(SIGNATURES) > 250
    for signature in SIGNATURES:

        @settings(
            max_examples=3,
            deadline=None,
            database=None,
            suppress_health_check=list(HealthCheck),
        )
        @given(
            st.from_regex(re.compile(signature.pattern), fullmatch=True),
            st.just(signature.keyword),
        )
        def assert_contains_keyword(example, keyword):
            assert keyword in example.split(" ")

        assert_contains_keyword()


def test_resolves_overlaps_by_containment_then_priority(spark):
    rules = signatures(0.5, ("inner", "<b>"), ("early", "<c> d"), ("late", "a <b> c"))
    rules += signatures(0.5, ("twin", "c <d>"), ("far", "<e>"))
    row = scan_licenses(documents(spark, [(1, "x a b c d e e")]), rules).first()
    actual = [
        (match.first_word, match.n_words, match.label, match.suppressed)
        for match in row.detections
    ]
    assert actual[:4] == [
        (1, 3, "late", True),
        (2, 1, "inner", True),
        (3, 2, "early", False),
        (3, 2, "twin", True),
    ]
    assert (row.licenses, row.score, len(actual)) == (["early", "far"], 0.75, 6)


def _match_without_prefilter(text: str) -> list[tuple]:
    """Match every signature against the text and resolve overlaps by pairwise comparison."""
    padded = (
        " "
        + " ".join(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
            )
        )
        + " "
    )
    matches = [
        (rule, padded.count(" ", 0, match.start()), padded.count(" ", 0, match.end()))
        for rule, signature in enumerate(SIGNATURES)
        for match in re.finditer(f" (?:{signature.pattern})(?= )", padded)
    ]
    accepted = []
    for rule, start, end in matches:
        enclosing = [
            other for other in matches if other[1] <= start and end <= other[2]
        ]
        is_contained = any(
            other[1:] != (start, end) or other[0] < rule for other in enclosing
        )
        if not is_contained and not any(
            start < other[2] and other[1] < end for other in accepted
        ):
            accepted.append((rule, start, end))
    return sorted(
        (start, end - start, rule, (rule, start, end) not in accepted)
        for rule, start, end in matches
    )


def test_keyword_prefilter_does_not_change_detections(spark, data_dir):
    texts = pq.read_table(data_dir / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    texts += [" ".join(notices) for notices in permutations(_NOTICES, 2)]
    for row in scan_licenses(documents(spark, list(enumerate(texts)))).collect():
        actual = [
            (match.first_word, match.n_words, match.rule, match.suppressed)
            for match in row.detections
        ]
        assert actual == _match_without_prefilter(row.text)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "word " * 300_000 + "MIT License"),
        *[(None, "GPLv3")] * 2,
    ]
    scanned_df = scan_licenses(with_clashing_columns(documents(spark, rows)))
    expected = [
        (1, 0, [], 0.0),
        (2, 0, [], 0.0),
        (3, 300_002, ["mit"], 0.6),
        *[(None, 1, ["gpl-3.0"], 0.9)] * 2,
    ]
    assert_same_rows(
        scanned_df.filter("id = 'extra'").select(
            "doc_id", "n_words", "licenses", "score"
        ),
        expected,
    )
    assert scan_licenses(documents(spark, [])).count() == 0
