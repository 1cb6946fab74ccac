"""Shared utilities for the prediction jobs: the time-based train/test split and risk model training and scoring."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

# Models train on data before this date and score data on or after it.
TRAINING_CUTOFF = date(2024, 7, 1)

# Maximum iterations. Training runs until convergence, so reaching this limit is treated as a failure.
MOST_PASSES = 5000


class NotConverged(RuntimeError):
    """Raised when an iterative fit does not converge. The resulting model must not be used."""


def require_converged(num_iterations: int, model_name: str) -> None:
    if num_iterations >= MOST_PASSES:
        raise NotConverged(f"{model_name} did not converge in {num_iterations} passes")


def month_range(first: date, count: int) -> list[date]:
    """Return ``count`` consecutive month start dates from ``first``, which must be the first day of a month."""
    if first.day != 1:
        raise ValueError(f"{first} is not the first day of a month")
    month_indices = (
        12 * first.year + first.month - 1 + offset for offset in range(count)
    )
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


def build_constant_model(prediction_expr: str) -> PipelineModel:
    """Build a fallback model for an empty training set that adds the aliased SQL expression ``prediction_expr``."""
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {prediction_expr} FROM __THIS__")]
    )


def train_risk_model(
    train_df: DataFrame, label: str, features: Sequence[str], path: str
) -> None:
    """Fit and save a logistic regression of the boolean ``label`` on numeric ``features`` of roughly unit scale.

    L2 regularization, inversely proportional to the row count, keeps the coefficients finite on small training sets.
    """
    model = build_constant_model("0.5D AS risk")
    if count := train_df.count():
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        lr = LogisticRegression(
            family="binomial", regParam=1 / count, standardization=False
        )
        labeled_df = train_df.selectExpr("*", f"CAST({label} AS DOUBLE) AS label")
        lr_model = lr.setMaxIter(MOST_PASSES).fit(assembler.transform(labeled_df))
        require_converged(
            lr_model.summary.totalIterations, f"the regression of {label}"
        )
        model = PipelineModel([assembler, lr_model])
    model.write().overwrite().save(path)


def with_risk(rows: DataFrame, path: str) -> DataFrame:
    """Add a ``risk`` column with the probability predicted by the model saved at ``path``."""
    scored_df = PipelineModel.load(path).transform(rows)
    if "probability" in scored_df.columns:
        scored_df = scored_df.withColumn(
            "risk", vector_to_array(scored_df["probability"])[1]
        )
    return scored_df.select(*rows.columns, "risk")
