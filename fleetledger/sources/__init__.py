"""Schemas and readers for the operational tables and lookup files."""

from fleetledger.sources.readers import (
    FileSource,
    JdbcSource,
    MissingSource,
    SchemaMismatch,
    Sources,
    is_live,
    read_source,
    sources_from_config,
    stream_source,
)

__all__ = [
    "FileSource",
    "JdbcSource",
    "MissingSource",
    "SchemaMismatch",
    "Sources",
    "is_live",
    "read_source",
    "sources_from_config",
    "stream_source",
]
