"""Scratch space on the cluster's shared storage, where data survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetledger.storage.files import temporary_folder
from fleetledger.storage.tables import replace_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    current_folder = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or current_folder
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="fleetledger-")
    if current_folder is None:
        sc.setCheckpointDir(folder)
    return folder


def _get_application_folder(spark: SparkSession) -> str:
    return (
        f"{get_checkpoint_folder(spark)}/fleetledger/{spark.sparkContext.applicationId}"
    )


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under ``fleetledger`` in the checkpoint folder, safe to delete once the application ends."""
    return f"{_get_application_folder(spark)}/{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch folder."""
    return str(output) if output else new_scratch_folder(spark)


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint folder and truncate their lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like ``checkpoint_df``, but as a Parquet table in a scratch folder.

    This costs slightly more up front, but later steps benefit from column pruning, and Spark knows the actual size
    when choosing between a broadcast and a shuffle.
    """
    return replace_table(rows, new_scratch_folder(rows.sparkSession))


@dataclass(frozen=True)
class IntermediateStore:
    """Storage for the intermediate tables of a multi-step job."""

    folder: str

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` like ``stage_as_parquet``, but only until the ``workbench`` context exits."""
        return replace_table(rows, f"{self.folder}/{uuid.uuid4().hex}")


@contextmanager
def workbench(spark: SparkSession) -> Iterator[IntermediateStore]:
    """Provide temporary storage, cleaning up shuffle files after each action and intermediate tables on exit.

    A job thus needs disk space for its largest step, not for all steps combined. Use ``stage_as_parquet`` for its
    result.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with temporary_folder(spark, _get_application_folder(spark)) as folder:
            yield IntermediateStore(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
