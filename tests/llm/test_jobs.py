import base64
import hashlib
import re
import zlib

import pytest
from pyspark.sql.functions import col, when

from fleetledger.llm import jobs
from fleetledger.statements import statement
from tests.checking import assert_same_rows, query
from tests.llm.corpora import documents

_JOBS_WITH_REFERENCE_SQL = [
    "document_duplicates",
    "benchmark_contamination",
    "document_repeats",
    "page_verdicts",
]
_JOBS_WITH_REFERENCE_SQL += ["embedding_codes", "embedding_neighbours"]
_TABLES = ("documents", "benchmark", "pages", "embeddings")


def _run_reference_sql(input_dir, sql: str) -> list[tuple]:
    views = ", ".join(
        f"{table} AS (FROM '{input_dir}/{table}.parquet')" for table in _TABLES
    )
    return query(input_dir, f"WITH {views} FROM ({sql})")


@pytest.mark.parametrize("name", _JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    input_dir = data_dir / "sf0.001"
    assert_same_rows(
        getattr(jobs, name)(spark, str(input_dir)),
        _run_reference_sql(input_dir, statement(name)),
    )


def test_predicts_held_out_languages_without_label_leakage(spark, data_dir, tmp_path):
    docs_df = jobs.read_table(spark, data_dir / "sf0.01", "documents")
    true_labels = dict(docs_df.select("doc_id", "lang").collect())
    held_out = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    masked_lang = when(col("doc_id").isin(held_out), "leak").otherwise(col("lang"))
    docs_df.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = jobs.document_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out and len(
        rows
    ) == len(true_labels)
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ) >= 0.98 * len(held_out)
    assert (
        "leak" not in {row.lang_pred for row in rows}
        and sum(row.rejected for row in rows) <= 5
    )


def test_held_out_toxicity_has_high_recall_and_low_false_positive_rate(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    labels_df = jobs.read_table(spark, input_dir, "labels")
    scored_df = (
        jobs.document_toxicity(spark, input_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(scored_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.75 and positive_rates[0] < 0.01


def test_archived_pages_match_html_size_and_digest(spark, data_dir):
    input_dir, expected = data_dir / "sf0.01", []
    first_id_by_html = {}
    for page_id, html in sorted(
        jobs.read_table(spark, input_dir, "pages").select("page_id", "html").collect()
    ):
        payload = html.encode()
        first_id = first_id_by_html.setdefault(html, page_id)
        metadata = ("response", None) if page_id == first_id else ("revisit", first_id)
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *metadata,
            )
        )
    assert_same_rows(jobs.archived_pages(spark, str(input_dir)), expected)


def test_counts_base_license_phrases_within_longer_notices(spark, tmp_path):
    text = "See the GNU General Public License, version 3; CC BY-NC 4.0; cc by cc by; MIT license."
    documents(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (
            1,
            len(re.findall(r"\w+", text)),
            5,
            2,
            17,
            "cc-by,gpl,mit",
            "cc-by,cc-by-nc,gpl,gpl-3.0,mit",
        )
    ]
    expected.append((2, 0, 0, None, None, "", ""))
    assert_same_rows(
        jobs.document_licenses(spark, str(tmp_path)).drop("score"), expected
    )
