import gzip
import hashlib
import re
import zlib
from base64 import b32encode
from datetime import datetime, timezone

import pytest

from tests.llm.texts import table, with_conflicting_columns
from tillbook.llm.archives import (
    pages_to_captures,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tillbook.llm.warc_records import read_records

FETCHED_AT = datetime(2024, 3, 4, 5, 6, 7, tzinfo=timezone.utc)
# Synthetic payload and URL that mimic WARC record framing.
FORGED_HTML = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
FORGED_URL = "http://a/\r\nWARC-Type: revisit"


def round_trip_archives(spark, archive_dir, pages, **options):
    pages_df = with_conflicting_columns(
        table(spark, "page_id bigint, url string, html string", pages)
    )
    write_archives(pages_to_captures(pages_df, FETCHED_AT), str(archive_dir), **options)
    return resolve_revisits(read_archives(spark, str(archive_dir)))


def summarize_records(records_df) -> list[tuple]:
    rows = records_df.select("page_id", "record_type", "refers_to", "payload").collect()
    return sorted(((*row[:3], row.payload.decode()) for row in rows), key=str)


def test_round_trip_deduplicates_payloads_and_preserves_pages(spark, tmp_path):
    pages = [(n, f"http://a/{n}", "hot") for n in range(100, 10, -1)]
    pages += [(1, FORGED_URL, FORGED_HTML), (2, None, None), (3, "http://b/", "")]
    pages += [(4, "http://c/", "twice")] * 2 + [(None, "u", "hot")]
    records_df = round_trip_archives(
        spark, tmp_path / "first", pages, records_per_file=20
    )

    expected = [(n, "revisit", 11, "hot") for n in [*range(12, 101), None]]
    expected += [(11, "response", None, "hot"), (1, "response", None, FORGED_HTML)]
    expected += [(2, "response", None, ""), (3, "revisit", 2, "")]
    expected += [(4, "response", None, "twice"), (4, "revisit", 4, "twice")]
    assert summarize_records(records_df) == sorted(expected, key=str)

    records_by_id = {row.record_id: row for row in records_df.collect()}
    assert len(records_by_id) == len(pages)
    for row in records_by_id.values():
        assert (
            row.payload_digest == b32encode(hashlib.sha1(row.payload).digest()).decode()
        )
        assert (row.payload_bytes, row.date) == (
            len(row.payload),
            "2024-03-04T05:06:07Z",
        )
        if row.record_type == "revisit":
            original = records_by_id[row.refers_to_record]
            assert (original.page_id, original.url) == (
                row.refers_to,
                row.refers_to_url,
            )

    write_archives(records_df, str(tmp_path / "second"))
    rewritten_df = resolve_revisits(read_archives(spark, str(tmp_path / "second")))
    assert summarize_records(rewritten_df) == summarize_records(records_df)
    assert not records_by_id.keys() & {row.record_id for row in rewritten_df.collect()}


def test_writes_one_gzip_member_per_record_including_large_pages(spark, tmp_path):
    pages = [
        (1, "u", "x" * (2**24 + 5)),
        (2, "u", "same"),
        (3, "u", "same"),
        *[(4, "u", "no")] * 2,
    ]
    records_df = round_trip_archives(spark, tmp_path / "out", pages, least_bytes=3)
    assert sorted(records_df.select("payload_bytes", "record_type").collect()) == [
        *[(2, "response")] * 2,
        (4, "response"),
        (4, "revisit"),
        (2**24 + 5, "response"),
    ]
    members = []
    for file in (tmp_path / "out").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    for member in filter(None, members):
        header, _, block = member.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert len(block) - 4 == int(re.search(rb"Content-Length: (\d+)", header)[1])
    assert sum(member.endswith(b"same\r\n\r\n") for member in members) == 1


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip_archives(spark, tmp_path / "out", []).collect() == []


def build_raw_warc_record(record_type: str, block: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_reads_third_party_archive_and_keeps_unresolved_revisits(spark, tmp_path):
    content_type_header = "Content-Type: application/http;\r\n msgtype=response"
    digest_header = (
        "WARC-Payload-Digest: sha1:"
        + b32encode(hashlib.sha1(b"body").digest()).decode()
    )
    (tmp_path / "plain.warc").write_bytes(
        build_raw_warc_record("warcinfo", b"software: made up for the test")
        + build_raw_warc_record(
            "response", b"HTTP/1.1 200 OK\r\n\r\nbody", content_type_header
        )
        + build_raw_warc_record("revisit", b"", digest_header)
        + build_raw_warc_record("revisit", b"", "WARC-Payload-Digest: sha1:" + "A" * 32)
    )
    records_df = resolve_revisits(read_archives(spark, str(tmp_path))).select(
        "record_type", "payload"
    )
    actual = sorted(map(tuple, records_df.collect()), key=str)
    assert actual == [("response", b"body"), ("revisit", None), ("revisit", b"body")]


def test_normalizes_sha1_digests_to_base32():
    digest = hashlib.sha1(b"body").digest()
    base32 = b32encode(digest).decode()
    digest_values = [
        f"SHA1:{base32.lower()}",
        f"sha1:{digest.hex()}",
        f"md5:{'a' * 32}",
    ]
    content = b"".join(
        build_raw_warc_record("revisit", b"", f"WARC-Payload-Digest: {value}")
        for value in digest_values
    )
    assert [record["payload_digest"] for record in read_records(content)] == [
        base32,
        base32,
        None,
    ]


# Intentionally corrupt records.
@pytest.mark.parametrize(
    "content, complaint",
    [
        (build_raw_warc_record("response", b"body")[:-6], "cut off"),
        (build_raw_warc_record("response", b"body")[:20], "cut off"),
        (
            build_raw_warc_record(
                "response", b"body", "WARC-Payload-Digest: sha1:" + "A" * 32
            ),
            "digest",
        ),
        (b"<html>", "expected a WARC record"),
    ],
)
def test_corrupt_archive_raises_value_error(content, complaint):
    with pytest.raises(ValueError, match=complaint):
        list(read_records(gzip.compress(content)))
