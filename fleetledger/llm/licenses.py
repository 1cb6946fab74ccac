"""Detect licence notices in texts using prioritized signature rules."""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetledger.llm.license_signatures import SIGNATURES, Signature
from fleetledger.llm.tasks import annotate, named
from fleetledger.llm.words import ALPHANUMERIC_LOWER, TokenizedTexts

_SCHEMA = (
    "n_words long, licenses array<string>, score double, detections array<struct<"
    "first_word: long, n_words: long, rule: int, label: string, confidence: double, suppressed: boolean>>"
)


class _Match(NamedTuple):
    """A match of the signature at index ``rule`` over the word range ``[first, end)``."""

    first: int
    end: int
    rule: int


def _resolve_overlaps(matches: list[_Match]) -> set[_Match]:
    """Drop matches contained in another, then resolve remaining overlaps in favour of the earlier rule."""
    outermost, max_end = [], 0
    for match in sorted(
        matches, key=lambda match: (match.first, -match.end, match.rule)
    ):
        if match.end > max_end:
            outermost.append(match)
            max_end = match.end
    retained, covered_words = set(), set()
    for match in sorted(outermost, key=lambda match: (match.rule, match.first)):
        if covered_words.isdisjoint(span := range(match.first, match.end)):
            retained.add(match)
            covered_words.update(span)
    return retained


class _Scanner:
    def __init__(self, signatures: Sequence[Signature]):
        self.signatures = tuple(signatures)
        keywords = TokenizedTexts(
            pa.array([signature.keyword for signature in signatures], pa.string()),
            ALPHANUMERIC_LOWER,
        )
        self.rules_of_keyword = defaultdict(list)
        for rule, keyword in enumerate(keywords.hashes.tolist()):
            self.rules_of_keyword[keyword].append(rule)

    @cached_property
    def _keywords(self) -> pa.Array:
        return pa.array(list(self.rules_of_keyword), pa.uint64())

    def _matches(
        self, words: TokenizedTexts, text_index: int, keywords: set[int]
    ) -> list[_Match]:
        offsets = words.offsets[
            words.bounds[text_index] : words.bounds[text_index + 1] + 1
        ]
        padded_text = b" " + words.data[offsets[0] : offsets[-1]]
        matches = []
        for rule in (
            rule for keyword in keywords for rule in self.rules_of_keyword[keyword]
        ):
            # The re module caches compiled patterns, so each worker compiles a rule once, on first use.
            for match in re.finditer(
                f" (?:{self.signatures[rule].pattern})(?= )".encode(), padded_text
            ):
                matches.append(
                    _Match(
                        *np.searchsorted(
                            offsets, offsets[0] + np.array(match.span())
                        ).tolist(),
                        rule,
                    )
                )
        return matches

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list, np.ndarray, list]:
        words = TokenizedTexts(texts, ALPHANUMERIC_LOWER)
        keywords_by_text = defaultdict(set)
        positions = (
            pc.indices_nonzero(pc.is_in(words.hashes, self._keywords))
            .to_numpy()
            .view(np.int64)
        )
        for text_index, keyword in zip(
            words.owners(positions).tolist(),
            words.hashes[positions].tolist(),
            strict=True,
        ):
            keywords_by_text[text_index].add(keyword)

        labels = [[]] * len(texts)
        scores = np.zeros(len(texts))
        detections = [[]] * len(texts)
        for text_index, keywords in keywords_by_text.items():
            matches = {
                match: self.signatures[match.rule]
                for match in sorted(self._matches(words, text_index, keywords))
            }
            retained = _resolve_overlaps(list(matches))
            retained_signatures = [
                signature for match, signature in matches.items() if match in retained
            ]
            labels[text_index] = sorted(
                {signature.label for signature in retained_signatures}
            )
            scores[text_index] = 1 - math.prod(
                1 - signature.confidence
                for signature in dict.fromkeys(retained_signatures)
            )
            detections[text_index] = [
                (
                    first,
                    end - first,
                    rule,
                    signature.label,
                    signature.confidence,
                    (first, end, rule) not in retained,
                )
                for (first, end, rule), signature in matches.items()
            ]
        return words.counts, labels, scores, detections


def scan_licenses(
    documents: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add n_words, licenses, score and detections columns, using ``signatures`` in descending order of priority.

    A signature is evaluated only on texts that contain its keyword. A match contained in a longer one is suppressed,
    such as "cc by" within "cc by nc 4.0". If two matches coincide or partly overlap, the one from the later signature
    is suppressed.

    licenses holds the sorted distinct labels of the retained matches, and score is the probability that at least one
    of their signatures is correct. detections lists all matches in order, including suppressed ones, each with
    first_word (0-based), n_words, rule (the signature's index), label, confidence and suppressed.

    A null text or one without words gets n_words 0, no licences and score 0. Rows are scanned independently and in
    full, including duplicates. Existing columns are preserved unless they share a name with an output column. Empty
    input produces empty output.
    """
    return annotate(documents, named(text_column), _Scanner(signatures).scan, _SCHEMA)
