"""Write web pages to WARC archives with payload deduplication, and read archives into DataFrames."""

import io
import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)

from fleetledger.llm.tasks import make_batch_builder, named
from fleetledger.llm.warc_format import (
    MAX_HEADER_BYTES,
    CorruptRecordError,
    Record,
    encode_record,
    header,
    labelled_digest,
    labelled_sha1,
    read_records,
)
from fleetledger.operators.frames import summarize
from fleetledger.operators.skew import lookup_join, salted_join
from fleetledger.storage.workspace import stage_as_parquet, workbench

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTML_CONTENT_TYPE = "text/html; charset=utf-8"
_NO_URL = "about:blank"
_BATCH_BYTES = 4 << 20

_RECORD_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, date string, url string, page_id long, "
    "refers_to long, content_type string, payload_bytes long, payload_digest string, error string, payload binary"
)


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in the URL to prevent header injection."""
    return (
        _NO_URL
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url)
    )


def _record_id(page: dict, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['url'], page['id'], digest, date))).urn}>"


def _encode_page(page: dict, date: str, level: int) -> bytes:
    original = page["original"]
    digest = labelled_sha1(page["body"]) if original else labelled_digest(page["body"])
    http_header = header(
        "HTTP/1.1 200 OK",
        {"Content-Type": _HTML_CONTENT_TYPE, "Content-Length": page["bytes"]},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["id"],
    }
    if not original:
        return encode_record(fields, http_header + page["body"], level)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["id"],
    }
    return encode_record(fields | revisit_fields, http_header, level)


def _to_null_delimited_values(members: Iterable[bytes]) -> Iterator[tuple[bytes]]:
    """Yield values that reproduce the gzip members when written with a null byte as the line separator.

    Spark's text writer commits files safely on any file system but appends a separator to every value. A gzip member
    under 16 MiB uncompressed ends in a null byte, which can double as that separator. A larger member carries over
    into the next value; if it is the last in its file, it gets one null byte of padding, which gzip readers skip.
    """
    remainder = b""
    for member in members:
        line, separator, remainder = (remainder + member).rpartition(b"\0")
        if separator:
            yield (line,)
    if remainder:
        yield (remainder,)


def _batch_rows(
    rows: Iterable[tuple], build_batch: Callable[..., pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded Arrow batches, assuming the last column dominates each row's size."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += 512 + len(row[-1] or b"")
        if buffer_bytes >= _BATCH_BYTES:
            yield build_batch(*zip(*buffer, strict=True))
            buffer, buffer_bytes = [], 0
    if buffer:
        yield build_batch(*zip(*buffer, strict=True))


def write_warc(
    pages_df: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 16 << 20,
    level: int = 4,
    captured: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write one record per page to gzip-compressed WARC archives, stored as part files in a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID becomes a
    response record, and the rest become revisit records that refer to it and contain only the HTTP header. Each archive
    covers about ``archive_bytes`` of payload. IDs are written to the Page-ID and Refers-To-Page-ID fields, and all
    records use ``captured`` as their timestamp (default: now).

    A null payload is treated as empty, and a null URL is written as about:blank. Pages tied for the smallest ID,
    including duplicate rows, all become responses; null IDs sort last. Payloads are never truncated, other columns are
    ignored, and empty input produces a folder with no records.
    """
    date = f"{(captured or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    build_batch = make_batch_builder("line binary")
    hashed_df = pages_df.select(
        named(id_column).cast("long").alias("id"),
        make_valid_utf8(named(url_column).cast("string")).alias("url"),
        coalesce(named(payload_column).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        members = (
            _encode_page(page, date, level)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        return _batch_rows(_to_null_delimited_values(members), build_batch)

    with workbench(pages_df.sparkSession) as workspace:
        metadata_df = workspace.table(
            hashed_df.select("id", "url", "content", length("payload").alias("bytes"))
        )
        num_archives = math.ceil(
            (metadata_df.agg(F.sum(col("bytes") + 512)).first()[0] or 1) / archive_bytes
        )
        eligible_df = metadata_df.filter(col("bytes") >= min_revisit_bytes)
        groups_df = summarize(
            eligible_df,
            ["content"],
            first="min(struct(id IS NULL AS unnamed, id, url))",
            pages="count(*)",
        )
        joined_df = lookup_join(
            hashed_df,
            workspace.table(groups_df.filter("pages > 1")),
            ["content"],
            "left",
            counted="pages",
        )
        joined_df = joined_df.withColumn(
            "original", expr("IF(id <=> first.id, NULL, first)")
        )
        # Revisit records only need the payload digest, so avoid shuffling their full payloads.
        body_expr = "IF(original IS NULL, payload, unhex(sha1(payload))) AS body"
        records_df = joined_df.selectExpr(
            "id", "url", "original", "length(payload) AS bytes", body_expr
        )
        lines_df = records_df.repartition(num_archives).mapInArrow(
            encode_batches, "line binary"
        )
        lines_df.select(col("line").cast("string")).write.text(
            folder, compression="none", lineSep="\0"
        )


def _parse_long(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def _record_to_row(archive: str, record: Record) -> tuple:
    get_field = record.fields.get
    has_payload = record.payload is not None
    return (
        archive,
        record.offset,
        get_field("warc-type"),
        get_field("warc-record-id"),
        get_field("warc-date"),
        (
            None
            if get_field("warc-target-uri") == _NO_URL
            else get_field("warc-target-uri")
        ),
        _parse_long(get_field("page-id")),
        _parse_long(get_field("refers-to-page-id")),
        record.http_fields.get("content-type") or get_field("content-type"),
        (
            len(record.payload)
            if has_payload
            else _parse_long(record.http_fields.get("content-length"))
        ),
        get_field("warc-payload-digest"),
        record.error,
        record.payload,
    )


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    max_header_bytes: int = MAX_HEADER_BYTES,
    open_archive: Callable[[str], BinaryIO] | None = None,
) -> DataFrame:
    """Read gzip-compressed WARC archives from a folder or glob pattern in parallel, scanning each one sequentially.

    Returns one row per record: archive, offset, record_type, record_id, date, url, page_id and refers_to (as written by
    ``write_warc``), content_type, payload_bytes, payload_digest, error and payload. A revisit has the size and digest
    of the full payload but not the payload itself; see ``restore_revisits``.

    Framing, block digests and payload digests are verified. A corrupt record fails the job if ``strict``; otherwise it
    produces a row with only archive, offset and error, and reading resumes at the next record. A header longer than
    ``max_header_bytes``, which would take a URL of that length, is treated as corrupt. Empty archives produce no rows.

    By default Spark loads each archive fully into memory, which works up to about 100 MB. For larger archives pass
    ``open_archive``, which tasks call with the archive URI to open a stream and keep one record in memory at a time.
    """
    build_batch = make_batch_builder(_RECORD_SCHEMA)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for i, archive in enumerate(batch["path"].to_pylist()):
                with (
                    open_archive(archive)
                    if open_archive
                    else io.BytesIO(batch["content"][i].as_py())
                ) as stream:
                    for record in read_records(stream, max_header_bytes):
                        if strict and record.error:
                            raise CorruptRecordError(
                                f"{archive} at byte {record.offset}: {record.error}"
                            )
                        yield _record_to_row(archive, record)

    archives_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", *([] if open_archive else ["content"]))
    )
    return archives_df.mapInArrow(
        lambda batches: _batch_rows(parse_archives(batches), build_batch),
        _RECORD_SCHEMA,
    )


def restore_revisits(records_df: DataFrame) -> DataFrame:
    """Fill in each revisit's payload in ``read_warc`` output from a response with the same digest, if one exists."""
    records_df = stage_as_parquet(records_df)
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses_df = records_df.filter("record_type = 'response'")
    payloads_df = stage_as_parquet(
        summarize(responses_df, ["payload_digest"], payload="first(payload)")
    )
    revisits_df = records_df.filter(is_revisit).drop("payload")
    restored_df = salted_join(
        revisits_df, payloads_df, ["payload_digest"], "archive, offset", "left"
    )
    return records_df.filter(~is_revisit).unionByName(restored_df)
