"""Tests for WARC write/read round trips and for reading third-party archives."""

import gzip
import hashlib
import io
import random
import tracemalloc
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from dwellgrid.llm.warc import (
    mark_revisits,
    read_archives,
    summarise_records,
    write_archives,
)
from dwellgrid.llm.warc_format import MalformedArchiveError, read_chunks
from tests.building import make_df
from tests.comparing import collect_dicts, collect_sorted_tuples

RECORDS_SCHEMA = "record_id string, priority long, payload binary, target_uri string, content_type string"


def write_test_archives(spark, rows, output_dir, **options):
    conflicting_columns = dict.fromkeys(
        ["digest", "original", "row", "start", "data"], F.lit("extra")
    )
    marked_df = mark_revisits(
        make_df(spark, RECORDS_SCHEMA, rows)
        .repartition(2)
        .withColumns(conflicting_columns)
    )
    return write_archives(marked_df, str(output_dir), **options)


def sha1(payload: bytes) -> str:
    return hashlib.sha1(payload).hexdigest()


def test_payloads_round_trip_in_chunks_with_running_digests(spark, tmp_path):
    # The last payload and the target URI deliberately mimic WARC headers.
    payloads = [random.Random(6).randbytes(n) for n in (0, 1, 999, 1000, 1001, 300_000)]
    payloads.append(b"\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n")
    target_uri = "http://example.com/ä b\r\nWARC-Type: revisit"
    rows = [
        (f"urn:x:{i}", i, payload, target_uri) for i, payload in enumerate(payloads)
    ]
    manifest_df = write_test_archives(
        spark, rows, tmp_path / "a b", chunk_bytes=777, archive_bytes=1500
    )
    chunks = collect_dicts(
        read_archives(manifest_df, chunk_bytes=1000).orderBy("chunk_no")
    )

    for record_id, _, payload, _ in rows:
        record_chunks = [chunk for chunk in chunks if chunk["record_id"] == record_id]
        assert b"".join(chunk["data"] for chunk in record_chunks) == payload
        assert [chunk["is_last"] for chunk in record_chunks] == [False] * (
            len(record_chunks) - 1
        ) + [True]
        for chunk_index, chunk in enumerate(record_chunks):
            assert chunk["running_digest"] == sha1(payload[: 1000 * (chunk_index + 1)])
            assert (chunk["record_type"], unquote(chunk["target_uri"])) == (
                "response",
                target_uri,
            )
    archives = collect_dicts(manifest_df)
    assert len(archives) > 2
    for archive in archives:
        with gzip.open(unquote(urlparse(archive["path"]).path)) as stream:
            assert (
                stream.read().count(b"WARC/1.1\r\nWARC-Type:") == archive["n_records"]
            )


def test_large_duplicate_payloads_become_revisits_of_highest_priority_record(
    spark, tmp_path
):
    large, small = "é".encode() * 500, b"s" * 999
    rows = [
        ("r9", 9, large),
        ("r10", 10, large),
        ("r2", None, large),
        ("r2", None, large),
    ]
    rows += [
        ("r3", 3, small),
        ("r4", 4, small),
        ("r5", 5, None),
        (None, 6, b"x"),
        ("r9", 9, b"y"),
    ]
    summary_df = summarise_records(
        read_archives(write_test_archives(spark, rows, tmp_path))
    )
    columns = (
        "record_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
    )
    assert collect_sorted_tuples(summary_df.filter("is_intact"), *columns) == [
        ("r10", "response", None, 1000, sha1(large)),
        *[("r2", "revisit", "r10", 1000, sha1(large))] * 2,
        ("r3", "response", None, 999, sha1(small)),
        ("r4", "response", None, 999, sha1(small)),
        ("r5", "response", None, 0, sha1(b"")),
        ("r9", "response", None, 1, sha1(b"y")),
        ("r9", "revisit", "r10", 1000, sha1(large)),
        (f"urn:sha1:{sha1(b'x')}", "response", None, 1, sha1(b"x")),
    ]


def make_resource_record(payload: bytes, digest_header: str = "") -> bytes:
    headers = f"WARC/1.0\r\nwarc-type:\r\n resource\r\n{digest_header}Content-Length: {len(payload)}\r\n\r\n"
    return headers.encode() + payload + b"\r\n\r\n"


def test_reads_uncompressed_third_party_archive_and_flags_digest_mismatch(
    spark, tmp_path
):
    path = tmp_path / "other.warc"
    wrong_digest = f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n"
    path.write_bytes(
        make_resource_record(b"abc") + make_resource_record(b"abcd", wrong_digest)
    )
    summary_df = summarise_records(
        read_archives(make_df(spark, "path string", [(str(path),), (None,)]))
    )
    actual = collect_sorted_tuples(
        summary_df, "record_type", "payload_bytes", "is_intact"
    )
    assert actual == [("resource", 3, True), ("resource", 4, False)]


def test_reads_large_record_with_bounded_memory():
    stream = io.BytesIO(make_resource_record(bytes(50_000_000)))
    tracemalloc.start()
    n_bytes = sum(len(chunk["data"]) for chunk in read_chunks(stream, 2**16))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_bytes == 50_000_000
    assert peak_bytes < 10_000_000


@pytest.mark.parametrize(
    "content", [make_resource_record(b"abcdefgh")[:-7], b"<html>", b"WARC/1.1\r\n\r\n"]
)
def test_rejects_malformed_archive(content):
    with pytest.raises(MalformedArchiveError):
        list(read_chunks(io.BytesIO(content), 4))
