"""Readers for sources backed by files, database tables or existing DataFrames."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from fleetledger.sources.schemas import LOOKUPS, SOURCE_COLUMNS, to_ddl
from fleetledger.storage import files

_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "escape": '"',
}

# Database types that can be widened to each declared type without loss.
_NARROWER_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
}


class MissingSource(LookupError):
    """Raised when a job needs a source that has no configured location."""


class SchemaMismatch(ValueError):
    """Raised when a source's columns or types differ from its declared schema."""


def _validate_schema(
    name: str, actual: Mapping[str, str], expected: Mapping[str, str]
) -> None:
    differences = [
        f"{column} is {actual.get(column, 'absent')} but declared {expected.get(column, 'nowhere')}"
        for column in {**expected, **actual}
        if actual.get(column) != expected.get(column)
    ]
    if differences:
        raise SchemaMismatch(f"{name}: {'; '.join(differences)}")


@dataclass(frozen=True)
class FileSource:
    """A Parquet, ORC or CSV file, or a folder of them, with exactly the declared columns."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, name: str, verify: bool = True) -> DataFrame:
        """Read the source, validating CSV headers and values on read and other formats up front if ``verify``."""
        if verify and self.format != "csv":
            actual_dtypes = spark.read.load(
                self.path, self.format, **self.options
            ).dtypes
            _validate_schema(
                name,
                {column.lower(): dtype for column, dtype in actual_dtypes},
                SOURCE_COLUMNS[name],
            )
        return spark.read.load(
            self.path,
            self.format,
            to_ddl(SOURCE_COLUMNS[name]),
            **self._reader_options(),
        )

    def stream(
        self, spark: SparkSession, name: str, options: Mapping[str, str]
    ) -> DataFrame:
        # The file stream source accepts folders and globs but not a single file; a glob can match a file or a folder.
        parent, separator, basename = self.path.rstrip("/").rpartition("/")
        pattern = f"{files.escape_glob(parent)}{separator}{{{basename}}}"
        # By default Spark ignores files over a week older than the newest one, which would skip a moved-in backlog.
        options = {"maxFileAge": "36500d", **self._reader_options(), **options}
        return spark.readStream.load(
            pattern, self.format, to_ddl(SOURCE_COLUMNS[name]), **options
        )

    def _reader_options(self) -> dict[str, str]:
        return {**(_CSV_OPTIONS if self.format == "csv" else {}), **self.options}


@dataclass(frozen=True)
class JdbcSource:
    """A database table read over JDBC with column pruning and predicate pushdown.

    The table may have undeclared columns and lack those that the job does not use; ``columns`` maps declared names to
    database names. If ``split_by`` names a numeric, date or timestamp column, the read uses up to ``splits`` range
    partitions. ``options`` go to Spark's JDBC reader. ``password_env`` names the password's environment variable.
    """

    url: str
    table: str
    split_by: str | None = None
    splits: int = 16
    columns: Mapping[str, str] = field(default_factory=dict)
    password_env: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        df = self._load(spark, self.table, self._ranges(spark))
        df = df.withColumnsRenamed(
            {
                db_column: declared_column
                for declared_column, db_column in self.columns.items()
            }
        )
        actual = {column.lower(): dtype for column, dtype in df.dtypes}
        expected = {
            column: dtype
            for column, dtype in SOURCE_COLUMNS[name].items()
            if column in actual
        }
        widened = {
            c: dtype if actual[c] in _NARROWER_TYPES.get(dtype, ()) else actual[c]
            for c, dtype in expected.items()
        }
        _validate_schema(name, widened, expected)
        return df.selectExpr(
            *(
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in expected.items()
            )
        )

    def _ranges(self, spark: SparkSession) -> list[str] | None:
        """Build partition predicates covering all rows; Spark's ``partitionColumn`` does not support TIMESTAMP_NTZ."""
        column = self.split_by
        if column is None or self.splits < 2:
            return None
        bounds_query = f"(SELECT min({column}) AS lowest, max({column}) AS highest FROM {self.table}) extent"
        lower, upper = self._load(spark, bounds_query).first()
        if lower is None:
            return None
        boundaries = sorted(
            {lower + (upper - lower) * i // self.splits for i in range(1, self.splits)}
        )
        boundaries = [
            f"'{boundary}'" if isinstance(boundary, date) else boundary
            for boundary in boundaries
        ]
        inner_predicates = (
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(boundaries)
        )
        return [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *inner_predicates,
            f"{column} >= {boundaries[-1]}",
        ]

    def _load(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        credentials = (
            {"password": os.environ[self.password_env]} if self.password_env else {}
        )
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **credentials,
            **self.options,
        }
        properties = {name: str(value) for name, value in properties.items()}
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )


# Either a folder holding ``<table>.parquet`` (or ``<table>.csv`` for the lookups), or a location per table.
Sources = str | os.PathLike | Mapping[str, FileSource | JdbcSource | DataFrame]


def _resolve_source(
    spark: SparkSession, sources: Sources, name: str
) -> FileSource | JdbcSource | DataFrame:
    if isinstance(sources, Mapping):
        if name not in sources:
            raise MissingSource(f"no location is configured for the source {name}")
        return sources[name]
    stem = f"{os.fspath(sources)}/{name}"
    if (
        name in LOOKUPS
        and not files.exists(spark, f"{stem}.parquet")
        and files.exists(spark, f"{stem}.csv")
    ):
        return FileSource(f"{stem}.csv", "csv")
    return FileSource(f"{stem}.parquet")


def is_live(sources: Sources, name: str) -> bool:
    """Return whether the source is a JDBC table, where data can change between reads and each adds database load."""
    return isinstance(sources, Mapping) and isinstance(sources.get(name), JdbcSource)


def read_source(
    spark: SparkSession, sources: Sources, name: str, *, verify: bool = False
) -> DataFrame:
    """Read a source table with its declared column names and types.

    Configured locations are always validated against the declared schema. A plain folder skips validation, saving one
    Spark job per table, unless ``verify`` is set, as it is by the jobs that land or load data.
    """
    source = _resolve_source(spark, sources, name)
    if isinstance(source, DataFrame):
        return source
    return (
        source.read(spark, name)
        if isinstance(sources, Mapping)
        else source.read(spark, name, verify)
    )


def stream_source(
    spark: SparkSession, sources: Sources, name: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a source as a file stream; a source given as a streaming DataFrame is returned unchanged."""
    source = _resolve_source(spark, sources, name)
    if isinstance(source, JdbcSource):
        raise TypeError(f"{name} is a database table, which cannot be read as a stream")
    return (
        source if isinstance(source, DataFrame) else source.stream(spark, name, options)
    )


def sources_from_config(path: str | os.PathLike) -> dict[str, FileSource | JdbcSource]:
    """Read source locations from a TOML file with one section per table.

    A section with a ``path`` configures a ``FileSource``; any other configures a ``JdbcSource``. The ``database``
    section holds defaults shared by all JDBC sources.
    """
    with open(path, "rb") as file:
        sections = tomllib.load(file)
    jdbc_defaults = sections.pop("database", {})
    if unknown_sources := sorted(sections.keys() - SOURCE_COLUMNS.keys()):
        raise ValueError(f"{path} names unknown sources: {', '.join(unknown_sources)}")
    return {
        name: (
            FileSource(**fields)
            if "path" in fields
            else JdbcSource(**{**jdbc_defaults, **fields})
        )
        for name, fields in sections.items()
    }
