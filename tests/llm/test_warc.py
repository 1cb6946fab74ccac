import base64
import gzip
import hashlib
import io
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PythonException

from fleetledger.llm.warc import read_warc, restore_revisits, write_warc
from fleetledger.llm.warc_format import encode_record, read_records
from tests.checking import assert_same_rows
from tests.llm.corpora import documents, with_clashing_columns

_PAGE_SCHEMA = "page_id long, url string, html string"


def _make_gzip_member(payload: bytes, **fields: str) -> bytes:
    return encode_record({"WARC-Type": "resource", **fields}, payload, 6)


def _make_corrupt_member(old: bytes, new: bytes) -> bytes:
    return gzip.compress(
        gzip.decompress(_make_gzip_member(b"middle")).replace(old, new)
    )


# Deliberately corrupted records, keyed by a substring of the expected error message.
_CORRUPT_MEMBERS = {
    "block does not match": _make_corrupt_member(b"middle", b"muddle"),
    "payload does not match": _make_gzip_member(
        b"middle", **{"WARC-Payload-Digest": "sha256:" + "0" * 64}
    ),
    "does not end where": _make_corrupt_member(b"Length: 6", b"Length: 5"),
    "content length says": _make_corrupt_member(b"Length: 6", b"Length: 600"),
    "no WARC header": gzip.compress(b"something else"),
    "cannot be decompressed": _make_gzip_member(b"middle")[:-8] + b"\1" * 8,
}


@pytest.mark.parametrize("complaint", _CORRUPT_MEMBERS)
def test_reports_corrupt_record_and_reads_adjacent_records(complaint):
    large_payload = random.Random(0).randbytes(100_000)
    members = [
        _make_gzip_member(large_payload),
        _CORRUPT_MEMBERS[complaint],
        _make_gzip_member(b"\r\n\r\nWARC/1.1\r\n"),
    ]
    first, corrupt, last = read_records(io.BytesIO(b"".join(members)))
    assert (first.payload, last.payload) == (
        large_payload,
        b"\r\n\r\nWARC/1.1\r\n",
    ) and complaint in corrupt.error
    assert (corrupt.offset, last.offset) == (
        len(members[0]),
        len(members[0] + members[1]),
    )


def test_detects_archive_truncated_at_any_offset():
    member = _make_gzip_member(b"payload")
    for offset in range(1, len(member)):
        assert [
            bool(record.error)
            for record in read_records(io.BytesIO(member + member[:offset]))
        ] == [False, True]
    assert list(read_records(io.BytesIO(b""))) == []


def test_pages_round_trip_with_deduplicated_payloads(strained, output):
    large_html = "é" * (9 << 20)
    cases = [
        (
            page_id,
            f"http://a.example/{page_id}",
            "<p>same</p>",
            10 if page_id > 10 else None,
        )
        for page_id in range(10, 40)
    ]
    cases += [
        (1, None, None, None),
        (2, "http://b.example/ü", "", 1),
        (None, "http://c.example", "", 1),
    ]
    cases += [
        (3, "http://d.example", large_html, None),
        *[(4, "http://e.example", "\r\n\r\n\0", None)] * 2,
    ]
    write_warc(
        with_clashing_columns(
            documents(strained, [case[:3] for case in cases], _PAGE_SCHEMA)
        ),
        output,
    )
    restored_df = restore_revisits(read_warc(strained, output))
    expected = []
    for page_id, url, html, refers_to in cases:
        payload = (html or "").encode()
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                url,
                "revisit" if refers_to else "response",
                refers_to,
                len(payload),
                digest,
                payload,
            )
        )
    columns = (
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert_same_rows(restored_df.select(*columns), expected)
    decompressed = b"".join(
        gzip.decompress(archive.read_bytes()) for archive in Path(output).glob("part-*")
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n") == len(cases)
        and decompressed.count(b"<p>same</p>") == 1
    )


def test_small_payloads_can_skip_deduplication_and_urls_cannot_inject_headers(
    spark, output
):
    # The second URL is crafted to attempt a header injection.
    pages = [(1, "http://a.example", "x"), (2, "http://b.example\r\nPage-ID: 9", "x")]
    write_warc(documents(spark, pages, _PAGE_SCHEMA), output, min_revisit_bytes=2)
    records_df = read_warc(
        spark, output, open_archive=lambda uri: open(urlparse(uri).path, "rb")
    )
    expected = [
        (1, "http://a.example", "response"),
        (2, "http://b.example%0D%0APage-ID:%209", "response"),
    ]
    assert_same_rows(records_df.select("page_id", "url", "record_type"), expected)


def test_revisits_with_missing_response_have_null_payload(strained, output):
    write_warc(
        documents(
            strained, [(page_id, None, "same") for page_id in range(30)], _PAGE_SCHEMA
        ),
        output,
    )
    restored_df = restore_revisits(read_warc(strained, output).filter("page_id > 0"))
    assert_same_rows(
        restored_df.select("page_id", "payload"),
        [(page_id, None) for page_id in range(1, 30)],
    )


def test_strict_read_raises_on_corrupt_record(spark, tmp_path):
    (tmp_path / "one.warc.gz").write_bytes(
        _make_gzip_member(b"sound") + _CORRUPT_MEMBERS["block does not match"]
    )
    assert (
        read_warc(spark, str(tmp_path), strict=False)
        .filter("error IS NOT NULL")
        .count()
        == 1
    )
    with pytest.raises(PythonException, match="one.warc.gz at byte"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, output):
    write_warc(documents(spark, [], _PAGE_SCHEMA), output)
    assert read_warc(spark, output).count() == 0


def test_header_size_limit_is_configurable_on_read(spark, output):
    url = "http://example.org/" + "x" * 5000
    write_warc(
        documents(spark, [(1, url, "page")], "page_id long, url string, html string"),
        output,
    )
    assert (
        "max_header_bytes"
        in read_warc(spark, output, strict=False, max_header_bytes=5000).first().error
    )
    assert read_warc(spark, output, max_header_bytes=6000).first().url == url
