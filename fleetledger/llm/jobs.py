"""Jobs that run each operator with production settings on whole tables, stored as ``<table>.parquet`` in one folder."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    substring_index,
    trim,
)

from fleetledger.llm.decontamination import find_contamination
from fleetledger.llm.language import identify_languages, train_language_model
from fleetledger.llm.license_signatures import SIGNATURES, signatures
from fleetledger.llm.licenses import scan_licenses
from fleetledger.llm.near_duplicates import near_duplicate_groups
from fleetledger.llm.packing import load_tokenizer, pack_sequences
from fleetledger.llm.repeated_passages import remove_repeated_passages
from fleetledger.llm.similar_vectors import similar_vector_groups
from fleetledger.llm.toxicity import score_toxicity, train_toxicity_model
from fleetledger.llm.url_rules import apply_url_rules
from fleetledger.llm.vector_codes import encode_vectors, train_codebooks
from fleetledger.llm.vector_search import index_vectors, top_inner_products
from fleetledger.llm.warc import read_warc, write_warc
from fleetledger.operators.frames import summarize
from fleetledger.operators.skew import lookup_join
from fleetledger.storage.workspace import resolve_output_folder, stage_as_parquet

_URL_RULES = """
    VALUES ('org', '/', 'allow'),
           ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'),
           ('com', '/de/', 'block') AS rules (host, path, verdict)
"""

# Phrases that are reported wherever they occur, even within a longer notice.
BASE_PHRASES = signatures(
    0.6,
    ("gpl", "<gnu> general public license"),
    ("apache", "<apache> license"),
    ("cc-by", "<cc> by"),
    ("mit", "mit <license>"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in ``fold``, based on the CRC32 of its id. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's edges at cosine similarity >= 0.95, its duplicate group, and whether it is retained."""
    return similar_vector_groups(read_table(spark, folder, "embeddings"), 0.95)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each embedding as eight bytes in hex, with its squared error, its label's total, and a codebook digest."""
    embeddings = read_table(spark, folder, "embeddings")
    codebooks = train_codebooks(embeddings, parts=8, entries=16, rounds=6, scale=4096)
    encoded = encode_vectors(embeddings, codebooks).filter("code IS NOT NULL")
    # Wrap the label in a struct to make the join key null-safe.
    codes = stage_as_parquet(
        encoded.selectExpr(
            "vec_id", "lower(hex(code)) AS code", "error", "struct(label) AS class"
        )
    )
    label_stats = stage_as_parquet(
        summarize(codes, ["class"], label_error="sum(error)", members="count(*)")
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    return lookup_join(codes, label_stats, ["class"], counted="members").select(
        "vec_id", "code", "error", "label_error", lit(digest).alias("codebooks_sha256")
    )


def embedding_neighbours(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Index all embeddings in ``output``, and find the top five inner-product matches for ids divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    index = index_vectors(embeddings, output, scale=256)
    matches = top_inner_products(
        embeddings.filter("vec_id % 50 = 0"), index, 5, skip_own_id=True
    )
    return matches.withColumnRenamed("match_id", "vec_id")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a similarity of 0.85 over five-word shingles, and flag the ones to retain."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), 0.85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A fifth is held out of training so that accuracy can be evaluated."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(0, 5)
    model = train_language_model(
        documents.filter(col("doc_id").isNotNull() & ~held_out)
    )
    predictions = identify_languages(documents.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in ten-word benchmark passages, with the count and digest of the matched items."""
    report = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packed_documents(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8,192 tokens."""
    return pack_sequences(
        read_table(spark, folder, "documents"), load_tokenizer(tokenizer_file)
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity probability, flagging scores of 0.7 or more. A third is held out of training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = _in_fold(1, 3)
    model = train_toxicity_model(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to the new folder ``output``, then read back, verify and return the records."""
    archive_folder = resolve_output_folder(spark, output)
    write_warc(read_table(spark, folder, "pages"), archive_folder)
    unprefixed_digest = substring_index("payload_digest", ":", -1).alias(
        "payload_digest"
    )
    return read_warc(spark, archive_folder).select(
        "page_id", "payload_bytes", unprefixed_digest, "record_type", "refers_to"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and by which rule. Unmatched URLs are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, folder, "pages").select("page_id", "url"),
        spark.sql(_URL_RULES),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents, and return the removed word count and a digest of the rest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text"), 13
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    )
    text_digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses that each document mentions, with the count and position range of base phrase matches."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scanned = scan_licenses(documents, SIGNATURES + BASE_PHRASES)
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"] >= len(SIGNATURES)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scanned.withColumn("base", base_detections).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels(col("base.label")).alias("base_labels"),
        format_labels(concat("base.label", "licenses")).alias("labels"),
        "score",
    )
