"""Encode and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14

# Without a limit, a non-WARC gzip member would be fully decompressed while scanning for the header terminator.
MAX_HEADER_BYTES = 16 << 20


class CorruptRecordError(ValueError):
    """A record that cannot be decompressed, is not framed as it says, or does not match its digests."""


@dataclass(frozen=True)
class Record:
    """A parsed WARC record. ``offset`` is the byte offset of its gzip member in the archive. Field names are lowercase.

    An HTTP message block is split into ``http_fields`` and ``payload``; any other block goes entirely into ``payload``.
    """

    offset: int
    fields: Mapping[str, str]
    http_fields: Mapping[str, str]
    payload: bytes | None
    error: str | None = None


def labelled_sha1(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def labelled_digest(data: bytes) -> str:
    return labelled_sha1(hashlib.sha1(data).digest())


def header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is ``None``."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, adding the content length and block digest to its header fields."""
    framing = {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    return zlib.compress(
        b"".join([header("WARC/1.1", {**fields, **framing}), block, _BLANK_LINE]),
        level,
        _GZIP_WBITS,
    )


def _parse_header_fields(raw_header: bytes) -> dict[str, str]:
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    parts = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in parts}


def _verify(section_name: str, expected_digest: str | None, data: bytes) -> None:
    """Verify a base32 or hex digest such as ``sha1:...``. Missing digests and unknown algorithms are skipped."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if value.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise CorruptRecordError(f"the {section_name} does not match its digest")


class _GzipMemberReader:
    """Sequential reader for a stream of gzip members that buffers one small chunk at a time."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending = b""
        self._consumed = 0

    def _fill(self) -> bool:
        chunk = self._stream.read(_READ_BYTES)
        self._pending += chunk
        self._consumed += len(chunk)
        return bool(chunk)

    def begin(self) -> int | None:
        """Advance past any null padding to the next member and return its offset, or ``None`` at end of stream."""
        while not (remaining := self._pending.lstrip(b"\0")):
            self._pending = b""
            if not self._fill():
                return None
        self._pending, self._inflater = remaining, zlib.decompressobj(_GZIP_WBITS)
        return self._consumed - len(remaining)

    def inflate(self) -> bytes:
        """Return the next decompressed chunk of the current member, or empty bytes once it is exhausted."""
        while not self._inflater.eof:
            if not self._pending and not self._fill():
                raise CorruptRecordError("the archive ends within the record")
            try:
                content = self._inflater.decompress(self._pending)
            except zlib.error as error:
                raise CorruptRecordError(
                    f"the record cannot be decompressed: {error}"
                ) from error
            self._pending = self._inflater.unused_data
            if content:
                return content
        return b""

    def abandon(self) -> None:
        """Skip the rest of a corrupt member, resynchronizing at the next gzip header if its end cannot be found."""
        try:
            while self.inflate():
                pass
        except CorruptRecordError:
            self._pending = self._pending[1:]
            while (magic_index := self._pending.find(_GZIP_MAGIC)) < 0:
                self._pending = self._pending[1 - len(_GZIP_MAGIC) :]
                if not self._fill():
                    self._pending = b""
                    return
            self._pending = self._pending[magic_index:]


def _read_record(
    reader: _GzipMemberReader, offset: int, max_header_bytes: int
) -> Record:
    content = bytearray()
    while (
        _BLANK_LINE not in content
        and len(content) < max_header_bytes
        and (chunk := reader.inflate())
    ):
        content += chunk
    header_end = content.find(_BLANK_LINE, 0, max_header_bytes)
    if header_end < 0 and len(content) >= max_header_bytes:
        raise CorruptRecordError(
            f"the record's header is longer than max_header_bytes, {max_header_bytes}"
        )
    fields = _parse_header_fields(content[:header_end])
    length = fields.get("content-length", "")
    if header_end < 0 or not content.startswith(b"WARC/") or not length.isdecimal():
        raise CorruptRecordError("the record has no WARC header with a content length")

    del content[: header_end + len(_BLANK_LINE)]
    expected_length = int(length) + len(_BLANK_LINE)
    while len(content) <= expected_length and (chunk := reader.inflate()):
        content += chunk
    if len(content) != expected_length or not content.endswith(_BLANK_LINE):
        raise CorruptRecordError(
            "the record does not end where its content length says"
        )

    block = bytes(content[: int(length)])
    _verify("block", fields.get("warc-block-digest"), block)
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    if fields.get("warc-type") == "revisit":
        return Record(offset, fields, _parse_header_fields(http_header), None)
    if not fields.keys() & {"warc-truncated", "warc-segment-number"}:
        _verify("payload", fields.get("warc-payload-digest"), payload)
    return Record(offset, fields, _parse_header_fields(http_header), payload)


def read_records(
    stream: BinaryIO, max_header_bytes: int = MAX_HEADER_BYTES
) -> Iterator[Record]:
    """Yield an archive's records in order. Corrupt records have only ``offset`` and ``error``; reading continues."""
    reader = _GzipMemberReader(stream)
    while (offset := reader.begin()) is not None:
        try:
            yield _read_record(reader, offset, max_header_bytes)
        except CorruptRecordError as error:
            yield Record(offset, {}, {}, None, str(error))
            reader.abandon()
