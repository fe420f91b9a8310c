"""Encode and decode WARC 1.1 records, each as a separate gzip member to allow byte-range reads."""

import base64
import hashlib
import re
import zlib
from urllib.parse import quote

# Constants for the WARC 1.1 format and the HTTP header stored before every payload.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLOCK_TYPE = "application/http;msgtype=response"
_HTTP_STATUS = "HTTP/1.1 200 OK"
_PAYLOAD_TYPE = "text/html; charset=utf-8"
_BLANK_LINE = b"\r\n\r\n"

_RECORD_ID = "<urn:page:{}>"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_COMPRESSION_LEVEL = 3
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


class CorruptRecordError(ValueError):
    """Raised when the record at an indexed byte range cannot be parsed or fails its digest check."""


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _digest(content: bytes) -> str:
    return f"sha1:{base32(hashlib.sha1(content).digest())}"


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_page_id(record_id: str | None) -> int | None:
    return None if record_id is None else int(record_id.rstrip(">").rpartition(":")[2])


def encode_target_uri(url: str | None) -> str | None:
    """Percent-encode spaces and control characters in a URL."""
    return url and _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)


def encode(page: dict, date: str) -> bytes:
    """Serialize a page (page_id, url, payload, payload_bytes, digest, refers_to) as a gzipped record.

    If `refers_to` is set, the result is a revisit record, with the HTTP header but no payload.
    """
    is_revisit = page["refers_to"] is not None
    http_headers = {
        "Content-Type": _PAYLOAD_TYPE,
        "Content-Length": page["payload_bytes"],
    }
    block = _format_header(_HTTP_STATUS, http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _RECORD_ID.format(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _RECORD_ID.format(page["refers_to"]) if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{base32(page['digest'])}",
        "WARC-Block-Digest": _digest(block),
        "Content-Type": _BLOCK_TYPE,
        "Content-Length": len(block),
    }
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return (
        compressor.compress(_format_header(_VERSION, fields) + block + _BLANK_LINE)
        + compressor.flush()
    )


def decode(member: bytes) -> dict:
    """Parse a gzipped record into its fields, verifying the payload digest of response records."""
    try:
        fields, body = _parse_message(zlib.decompress(member, _GZIP_WBITS))
        http_headers, payload = _parse_message(body[: int(fields["Content-Length"])])
        record_type = fields["WARC-Type"]
        digest = fields["WARC-Payload-Digest"]
    except (zlib.error, KeyError, ValueError) as error:
        raise CorruptRecordError(f"unreadable record: {error}") from error
    if record_type == "response" and _digest(payload) != digest:
        raise CorruptRecordError(
            f"the payload of {fields['WARC-Record-ID']} doesn't match its digest"
        )
    return {
        "page_id": _parse_page_id(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": record_type,
        "refers_to": _parse_page_id(fields.get("WARC-Refers-To")),
        "payload_bytes": (
            len(payload)
            if record_type == "response"
            else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest.removeprefix("sha1:"),
        "payload": payload if record_type == "response" else None,
    }
