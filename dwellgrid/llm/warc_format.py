"""Streaming reader and writer for WARC 1.1 records, processing one chunk at a time."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_HEADER_BYTES = 2**22

_GZIP_CONTAINER = 31
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="


class MalformedArchiveError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


class RecordWriter:
    """Writes each record as a separate gzip member, so that readers can seek to it."""

    def __init__(self, stream: BinaryIO, record: dict, date: str):
        self._stream = stream
        self._packer = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_CONTAINER)
        is_revisit = record["refers_to"] is not None
        http_header = _format_header_block(
            "HTTP/1.1 200 OK",
            {
                "Content-Type": record["content_type"],
                "Content-Length": record["payload_bytes"],
            },
        )
        digest = base64.b32encode(bytes.fromhex(record["payload_digest"])).decode()
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": f"<{_quote_uri(record['record_id'])}>",
            "WARC-Date": date,
            "WARC-Target-URI": _quote_uri(record["target_uri"] or record["record_id"]),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(http_header)
            + (0 if is_revisit else record["payload_bytes"]),
        }
        if is_revisit:
            fields["WARC-Refers-To"] = f"<{_quote_uri(record['refers_to'])}>"
            fields["WARC-Profile"] = IDENTICAL_PAYLOAD
        self.write(_format_header_block("WARC/1.1", fields) + http_header)

    def write(self, data: bytes) -> None:
        """Compress and write the next chunk of the payload."""
        self._stream.write(self._packer.compress(data))

    def close(self) -> None:
        """Write the record terminator and flush the compressor."""
        self._stream.write(self._packer.compress(b"\r\n\r\n") + self._packer.flush())


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield chunk rows from an uncompressed WARC stream, holding at most one chunk in memory."""
    while first_line := stream.readline(MAX_HEADER_BYTES):
        if not first_line.strip():
            continue
        if not first_line.startswith(b"WARC/"):
            raise MalformedArchiveError(f"a record begins with {first_line[:40]!r}")
        fields, _ = _read_header_fields(stream, MAX_HEADER_BYTES)
        n_remaining = _parse_size(fields.get("content-length"))
        if n_remaining is None:
            raise MalformedArchiveError(
                f"record {fields.get('warc-record-id')} has no length"
            )
        http_fields: dict[str, str] = {}
        if fields.get("content-type", "").startswith("application/http"):
            http_fields, n_read = _read_header_fields(
                stream, min(n_remaining, MAX_HEADER_BYTES)
            )
            n_remaining -= n_read
        record = {
            "record_id": _strip_angle_brackets(fields.get("warc-record-id")),
            "record_type": fields.get("warc-type"),
            "date": fields.get("warc-date"),
            "target_uri": _strip_angle_brackets(fields.get("warc-target-uri")),
            "refers_to": _strip_angle_brackets(fields.get("warc-refers-to")),
            "content_type": (http_fields or fields).get("content-type"),
            "declared_bytes": _parse_size(http_fields.get("content-length")),
            "declared_digest": _digest_to_hex(fields.get("warc-payload-digest", "")),
        }
        yield from _read_payload(stream, record, n_remaining, chunk_bytes)


def _read_payload(
    stream: BinaryIO, record: dict, size: int, chunk_bytes: int
) -> Iterator[dict]:
    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise MalformedArchiveError(f"record {record['record_id']} is cut short")
        digest.update(data)
        running = {"running_bytes": end, "running_digest": digest.hexdigest()}
        yield record | running | {
            "chunk_no": chunk_no,
            "is_last": end == size,
            "data": data,
        }


def _read_header_fields(stream: BinaryIO, limit: int) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line; return the fields by lowercase name and the byte count."""
    fields: dict[str, str] = {}
    name, n_read = "", 0
    while raw := stream.readline(limit - n_read):
        n_read += len(raw)
        line = raw.decode(errors="replace").rstrip("\r\n")
        if not line:
            break
        if line[0] in " \t" and name in fields:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields, n_read


def _format_header_block(first_line: str, fields: dict) -> bytes:
    lines = [
        f"{name}: {' '.join(str(value).split())}" for name, value in fields.items()
    ]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _quote_uri(text: str) -> str:
    return quote(text, safe=_URI_CHARACTERS)


def _strip_angle_brackets(uri: str | None) -> str | None:
    return uri and uri.removeprefix("<").removesuffix(">")


def _parse_size(text: str | None) -> int | None:
    return int(text) if text and text.isdecimal() and len(text) < 19 else None


def _digest_to_hex(labelled_digest: str) -> str | None:
    """Convert a base32 or hex SHA-1 digest to lowercase hex. Return None for other algorithms."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value
