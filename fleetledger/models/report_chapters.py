"""Classify reports by affected aircraft system (ATA chapter) from their text."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, lit

from fleetledger.functions.codes import ata_chapter
from fleetledger.models.training import TRAINING_CUTOFF, build_constant_model
from fleetledger.sources import Sources, read_source
from fleetledger.storage.workspace import resolve_output_folder

_NUM_HASH_FEATURES = 2**14


def train_chapter_classifier(train_df: DataFrame) -> PipelineModel:
    """Fit naive Bayes on reports with ``remarks`` and a ``chapter``; the model adds ``predicted_chapter``.

    Term frequencies are binary so that a few very long remarks cannot dominate the model.
    """
    chapters = train_df.selectExpr("sort_array(collect_set(chapter))").first()[0]
    if not chapters:
        return build_constant_model("CAST(NULL AS STRING) AS predicted_chapter")
    stages = [
        RegexTokenizer(
            inputCol="remarks", outputCol="words", pattern=r"[^\p{L}\p{N}]+"
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.05),
        IndexToString(
            inputCol="prediction", outputCol="predicted_chapter", labels=chapters
        ),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn(
            "label", array_position(lit(chapters), train_df.chapter) - 1
        )
    )


def report_chapter_classifier(
    spark: SparkSession,
    sources: Sources,
    output: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on labeled reports before ``cutoff`` and predict a chapter for every later or unlabeled report."""
    path = f"{resolve_output_folder(spark, output)}/report_chapter_model"
    reports_df = read_source(spark, sources, "postflight_reports").filter(
        "reportingdate IS NOT NULL AND remarks != ''"
    )
    reports_df = reports_df.select(
        "reportid",
        "reportingdate",
        "remarks",
        ata_chapter("subsystem").alias("chapter"),
    )
    train_filter = f"reportingdate < DATE '{cutoff}' AND chapter IS NOT NULL"
    train_chapter_classifier(reports_df.filter(train_filter)).write().overwrite().save(
        path
    )
    predictions_df = PipelineModel.load(path).transform(
        reports_df.filter(f"NOT ({train_filter})")
    )
    return predictions_df.select("reportid", "chapter", "predicted_chapter")
