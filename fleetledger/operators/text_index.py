"""A persistent positional inverted index with BM25-ranked term and phrase search.

The index is a sequence of immutable segments. Each holds the ``documents`` added or changed by an update, their
``postings`` (word, document, document length and word positions), and tombstones for the ``retired`` document versions.
Postings are partitioned into buckets by a hash of the word and sorted by word within each bucket, so a search reads
only the partitions and row groups for its terms. Files are range-partitioned by word and document, so a word that
occurs in every document is still written and read in parallel. Compaction writes one segment that supersedes all
earlier ones.
"""

import json
import re
import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    expr,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    xxhash64,
)

from fleetledger.operators.frames import create_literal_df, stack, summarize
from fleetledger.operators.skew import get_shuffle_partitions, spread
from fleetledger.storage import files
from fleetledger.storage.tables import replace_table
from fleetledger.storage.workspace import stage_as_parquet

# What a document must contain to match: any query term, all terms, all terms close together in any order, or the exact
# phrase.
MATCH_MODES = ("any", "all", "near", "phrase")

# Standard BM25 parameters: k1 (term frequency saturation) and b (document length normalization).
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75

_TOKEN_PATTERN = "[A-Za-z0-9]+"
_SEGMENT_PREFIX = "segment-"
_POSTING_ORDER = ["bucket", "word", "doc_id"]
_SCHEMAS = {
    "documents": "doc_id bigint, digest bigint, length int",
    "postings": "word string, doc_id bigint, length int, positions array<int>, bucket int",
    "retired": "doc_id bigint, segment int",
}


def tokenize(text: str) -> list[str]:
    """Split text into lowercase tokens of ASCII letters and digits."""
    return [word.lower() for word in re.findall(_TOKEN_PATTERN, text)]


def _arrays_intersect_sql(arrays: str) -> str:
    return f"size(aggregate({arrays}, {arrays}[0], (common, own) -> array_intersect(common, own))) > 0"


class TextIndex:
    """An inverted index stored at ``path``, empty until the first ``update``. Supports one writer at a time.

    An update that leaves more than ``max_segments`` active triggers compaction, which bounds the folders a search reads.
    """

    def __init__(self, spark: SparkSession, path: str, max_segments: int = 16):
        self._spark = spark
        self.path = str(path)
        self._max_segments = max_segments
        segment_ids = (
            int(name.removeprefix(_SEGMENT_PREFIX))
            for name in files.list_committed_folders(spark, self.path)
        )
        self.segments = max(segment_ids, default=-1) + 1
        self._totals = {
            "documents": 0,
            "words": 0,
            "buckets": max(16, get_shuffle_partitions(spark) // 16),
        }
        if self.segments:
            self._totals = json.loads(
                files.read_text_line(
                    spark, f"{self._folder(self.segments - 1)}/_totals.json"
                )
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TextIndex":
        if not (index := cls(spark, path)).segments:
            raise FileNotFoundError(f"no text index at {path}")
        return index

    @property
    def segments_in_use(self) -> range:
        """IDs of the active segments that searches read. The folders of earlier segments may be expired."""
        return range(self._totals.get("oldest", 0), self.segments)

    def update(self, documents: DataFrame) -> None:
        """Sync the index with a full snapshot of documents, each with a unique ``doc_id`` and a non-null ``text``.

        Only new and changed documents are tokenized. The update is atomic: searches see all of it or, if it is
        interrupted, none of it. Space used by retired postings is not reclaimed until the index is compacted.
        """
        incoming = documents.selectExpr(
            "bigint(doc_id) AS doc_id", "text", "xxhash64(text) AS digest"
        )
        retired = create_literal_df(
            self._spark, [], f"{_SCHEMAS['retired']}, length int"
        )
        if self.segments:
            incoming = stage_as_parquet(incoming)
            indexed = self._live("documents")
            version_key = ["doc_id", "digest"]
            retired = stage_as_parquet(indexed.join(incoming, version_key, "left_anti"))
            incoming = incoming.join(indexed, version_key, "left_anti")
        # Replace non-ASCII characters first, because lowercasing maps some of them to ASCII letters.
        normalized_text = lower(regexp_replace("text", r"[^\x00-\x7F]+", " "))
        added = stage_as_parquet(
            incoming.withColumn(
                "words", regexp_extract_all(normalized_text, lit(_TOKEN_PATTERN), 0)
            ).drop("text")
        )
        added = added.withColumn("length", size("words"))
        deltas = stack(
            [
                added.selectExpr("1 AS sign", "length"),
                retired.selectExpr("-1 AS sign", "length"),
            ]
        )
        delta_exprs = {"documents": "sum(sign)", "words": "sum(sign * length)"}
        deltas = summarize(
            deltas,
            [],
            rows="count(*)",
            new_words="sum(IF(sign > 0, length, 0))",
            **delta_exprs,
        ).first()
        if deltas.rows or not self.segments:
            totals = self._totals | {
                name: self._totals[name] + (deltas[name] or 0) for name in delta_exprs
            }
            self._write_segment(
                self._inverted(added, deltas.new_words or 0),
                added.drop("words"),
                retired,
                totals,
            )
        if len(self.segments_in_use) > self._max_segments:
            self.compact()

    def compact(self) -> None:
        """Merge the active segments and drop retired rows. Needs no source text and does not affect search results."""
        if len(self.segments_in_use) > 1:
            postings, documents = (
                self._live(table).drop("segment") for table in ("postings", "documents")
            )
            empty_retired = create_literal_df(self._spark, [], _SCHEMAS["retired"])
            totals = self._totals | {"oldest": self.segments}
            postings = spread(postings, totals["words"], _POSTING_ORDER, by_range=True)
            self._write_segment(postings, documents, empty_retired, totals)

    def search(
        self,
        searches: Sequence[str],
        modes: Sequence[str] = ("any",),
        limit: int = 100,
        span: int = 8,
    ) -> DataFrame:
        """Return the top ``limit`` matches per query and requested mode (see ``MATCH_MODES``), using only the index.

        The columns are search_text, match_mode, doc_id, place (1-based rank), score and matches (total before the
        limit). The score is BM25 summed over the query terms, counting a repeated term once per occurrence. Results are
        ranked by score rounded to six decimals, with ties broken by doc_id. ``near`` requires all terms to occur within
        ``span`` consecutive words. A query with no terms matches nothing.
        """
        if not modes or set(modes) - set(MATCH_MODES):
            raise ValueError(f"the match modes must be among {', '.join(MATCH_MODES)}")
        if span < 1:
            raise ValueError("a span has at least one word")
        has_all_terms = "size(terms) = n_terms"
        # Enumerate the start positions of the spans containing each term to avoid pairwise position comparisons.
        span_starts = f"flatten(transform(own.starts, start -> sequence(start + own.term - {span - 1}, start + own.term)))"
        predicates = {
            "any": "true",
            "all": has_all_terms,
            "near": f"{has_all_terms} AND {_arrays_intersect_sql(f'transform(terms, own -> {span_starts})')}",
            "phrase": f"{has_all_terms} AND {_arrays_intersect_sql('terms.starts')}",
        }
        matched_modes_sql = ", ".join(
            f"IF({predicates[mode]}, '{mode}', NULL)" for mode in dict.fromkeys(modes)
        )
        matches = self._hits(searches).selectExpr(
            "search_text",
            f"explode(array_compact(array({matched_modes_sql}))) AS match_mode",
            "doc_id",
            "aggregate(terms.score, 0D, (total, score) -> total + score) AS score",
        )
        matches = stage_as_parquet(matches)
        query_key = ["search_text", "match_mode"]
        # Salted two-stage top-k: rank per salt first, so no single task has to sort all the matches of a query.
        top_matches = matches.withColumn(
            "share", pmod(xxhash64("doc_id"), lit(get_shuffle_partitions(self._spark)))
        )
        for partition_by in ([*query_key, "share"], query_key):
            rank_window = Window.partitionBy(*partition_by).orderBy(
                F.round("score", 6).desc(), "doc_id"
            )
            top_matches = top_matches.withColumn(
                "place", row_number().over(rank_window)
            ).filter(col("place") <= limit)
        counts = broadcast(summarize(matches, query_key, matches="count(*)"))
        return top_matches.join(counts, query_key).select(
            *query_key, "doc_id", "place", "score", "matches"
        )

    def postings(self, words: Sequence[str]) -> DataFrame:
        """Return the current postings for the given words."""
        buckets = {
            zlib.crc32(word.encode()) % self._totals["buckets"] for word in words
        }
        return self._live(
            "postings", col("bucket").isin(buckets) & col("word").isin(set(words))
        )

    def occurrences(self) -> DataFrame:
        """Return doc_id, position (0-based) and word for every word occurrence in the current documents."""
        return self._live("postings").selectExpr(
            "doc_id", "explode(positions) AS position", "word"
        )

    def _hits(self, searches: Sequence[str]) -> DataFrame:
        """Return the ordered matching ``terms`` per query and document, with scores and implied phrase start positions."""
        tokens_by_query = {query: tokenize(query) for query in searches}
        terms = [
            (query, len(words), *term)
            for query, words in tokens_by_query.items()
            for term in enumerate(words)
        ]
        postings = self.postings([word for *_, word in terms])
        terms = create_literal_df(
            self._spark, terms, "search_text string, n_terms int, term int, word string"
        )
        terms = terms.join(summarize(postings, ["word"], holders="count(*)"), "word")

        doc_count = self._totals["documents"]
        term_freq = size("positions")
        idf = log(1 + (doc_count - col("holders") + 0.5) / (col("holders") + 0.5))
        relative_length = col("length") * (doc_count / max(self._totals["words"], 1))
        length_norm = _SATURATION * (
            1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * relative_length
        )
        scored = postings.join(broadcast(terms), "word").withColumns(
            {
                "score": idf
                * (_SATURATION + 1)
                * term_freq
                / (term_freq + length_norm),
                "starts": expr("transform(positions, position -> position - term)"),
            }
        )
        sorted_terms_sql = "sort_array(collect_list(struct(term, score, starts)))"
        return summarize(
            scored, ["search_text", "n_terms", "doc_id"], terms=sorted_terms_sql
        )

    def _live(self, table: str, condition: Column | str = "true") -> DataFrame:
        """Return the non-retired rows matching ``condition`` across active segments, tagged with their ``segment``."""
        segment_dfs = (
            self._read(table, segment_id).withColumn("segment", lit(segment_id))
            for segment_id in self.segments_in_use
        )
        df = stack(segment_dfs).filter(condition)
        if len(self.segments_in_use) == 1:
            return df
        retired = stack(
            self._read("retired", segment_id) for segment_id in self.segments_in_use[1:]
        )
        return df.join(retired, retired.columns, "left_anti")

    def _inverted(self, documents: DataFrame, token_count: int) -> DataFrame:
        tokens = documents.selectExpr(
            "doc_id", "length", "posexplode(words) AS (position, word)"
        )
        tokens = tokens.withColumn(
            "bucket", (crc32("word") % self._totals["buckets"]).cast("int")
        )
        agg_exprs = {
            "length": "max(length)",
            "positions": "sort_array(collect_list(position))",
        }
        return summarize(
            spread(tokens, token_count, _POSTING_ORDER, by_range=True),
            _POSTING_ORDER,
            **agg_exprs,
        )

    def _write_segment(
        self,
        postings: DataFrame,
        documents: DataFrame,
        retired: DataFrame,
        totals: dict,
    ) -> None:
        folder = self._folder(self.segments)
        replace_table(
            postings.sortWithinPartitions(*_POSTING_ORDER),
            f"{folder}/postings",
            ["bucket"],
        )
        replace_table(documents, f"{folder}/documents")
        replace_table(retired.select("doc_id", "segment"), f"{folder}/retired")
        files.write_text_line(self._spark, f"{folder}/_totals.json", json.dumps(totals))
        files.write_text_line(self._spark, f"{folder}/_SUCCESS", "")
        self.segments, self._totals = self.segments + 1, totals

    def _read(self, table: str, segment_id: int) -> DataFrame:
        return self._spark.read.schema(_SCHEMAS[table]).parquet(
            f"{self._folder(segment_id)}/{table}"
        )

    def _folder(self, segment_id: int) -> str:
        return f"{self.path}/{_SEGMENT_PREFIX}{segment_id}"
