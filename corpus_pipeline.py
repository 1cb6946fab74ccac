"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the other tables. All
stages except the last preserve the input columns, regardless of their names. No stage truncates long texts, and empty
input produces empty output.
"""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from fleetledger.llm.decontamination import drop_contaminated
from fleetledger.llm.jobs import read_table
from fleetledger.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from fleetledger.llm.near_duplicates import drop_near_duplicates
from fleetledger.llm.packing import load_tokenizer, pack_sequences
from fleetledger.llm.repeated_passages import remove_repeated_passages
from fleetledger.llm.tasks import named
from fleetledger.storage import files
from fleetledger.storage.workspace import stage_as_parquet, workbench


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select doc_id and text, and nest all non-text columns in a struct so operator output cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _unnest_extra_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_df.select("text", "others.*").select(*map(named, docs.columns))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the language model: null text, no letters, or no clearly identified language.

    Loads ``language_model`` from ``sf_dir`` if it exists, otherwise trains a model on the ``lang`` column. Rows are not
    dropped for a null label or id, and duplicate rows get the same result. If there is neither a saved model nor a
    label to train on, all rows are kept and a warning is issued.
    """
    if files.exists(spark, model_path := f"{sf_dir}/language_model"):
        model = LanguageModel.load(spark, model_path)
    else:
        model = train_language_model(docs) if "lang" in docs.columns else None
    if model is None or not model.languages:
        if not docs.isEmpty():
            warnings.warn(
                f"no language labels and no model at {model_path}; all documents are kept",
                stacklevel=2,
            )
        return docs
    return _unnest_extra_columns(
        identify_languages(_nest_extra_columns(docs), model).filter("NOT rejected"),
        docs,
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (similarity >= 0.8 over five-word shingles), keeping the smallest id in each cluster.

    Rows with the same id are kept or dropped together. Rows with a null id or no words are unclustered and always kept.
    """
    return drop_near_duplicates(docs, 0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and update n_chars for the modified rows.

    A document is dropped if all its words are removed; documents that had no words or null text are kept. "Earlier"
    means a smaller id, so rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching.
    """
    deduped_df = remove_repeated_passages(_nest_extra_columns(docs), 50).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_removed") > 0, length).otherwise(col("others.n_chars"))
        deduped_df = deduped_df.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _unnest_extra_columns(deduped_df, docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Documents with null text or no words are kept, and such benchmark items match nothing. Duplicate rows get the same
    result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 512 to 8,192 tokens, one row per sequence.

    Every row is packed, including duplicates and rows with a null id. Null or empty text produces only the end-of-text
    token. Documents of equal length are ordered by id and text.
    """
    return pack_sequences(docs, load_tokenizer())


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    # Fail fast if the vocabulary is missing, before running the first four stages.
    load_tokenizer()
    docs = read_table(spark, sf_dir, "documents")
    with workbench(spark) as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return stage_as_parquet(STAGES[-1][1](spark, docs, sf_dir))
