"""Parse and serialize individual WARC records (ISO 28500), and decode the HTTP responses they contain."""

import base64
import codecs
import hashlib
import re
import zlib
from typing import NamedTuple

RECORD_END = b"\r\n\r\n"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)

# Default limit on decompressed body size. Guards against decompression bombs: a few kilobytes can expand to gigabytes.
MAX_UNPACKED_BYTES = 1 << 28


class Message(NamedTuple):
    """A WARC record or HTTP response: a first line, ordered headers (including duplicates) and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    def header(self, name: str) -> str | None:
        """Return the value of the first header matching `name` case-insensitively, or None."""
        return next(
            (value for key, value in self.headers if key.lower() == name.lower()), None
        )

    def media_type(self) -> str:
        return (self.header("Content-Type") or "").partition(";")[0].strip().lower()


def parse_message(data: bytes) -> Message:
    """Split a message into headers and body at the first blank line, unfolding multi-line headers."""
    sep = _BLANK_LINE.search(data)
    first_line, *lines = re.split(
        r"\r?\n",
        re.sub(r"\r?\n[ \t]+", " ", data[: sep.start()].decode(errors="replace")),
    )
    fields = (line.partition(":") for line in lines)
    headers = [(name.strip(), value.strip()) for name, colon, value in fields if colon]
    return Message(first_line, headers, data[sep.end() :])


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, trimming the body to its block. Raises ValueError if the record is invalid or truncated."""
    record = parse_message(data)
    length = block_length(record)
    if len(record.body) < length:
        raise ValueError("the block is cut short")
    return record._replace(body=record.body[:length])


def block_length(record: Message) -> int:
    """Return the declared block length. Raises ValueError unless this is a WARC record with a valid Content-Length."""
    length = record.header("Content-Length") or ""
    if not record.first_line.startswith("WARC/") or not re.fullmatch(
        "[0-9]{1,10}", length
    ):
        raise ValueError("there is no WARC header with a length")
    return int(length)


def format_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None and appending Content-Length."""
    fields = headers | {"Content-Length": str(len(block))}
    lines = [
        f"{name}: {' '.join(value.splitlines())}"
        for name, value in fields.items()
        if value is not None
    ]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + RECORD_END + block + RECORD_END


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with an algorithm prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(digest_header: str | None, data: bytes) -> bool | None:
    """Return whether a hex or Base32 digest matches `data`, or None if it is missing or its algorithm is unknown."""
    algorithm, _, expected = (digest_header or "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def dechunk_body(response: Message) -> bytes:
    """Return the body with any chunked transfer encoding removed. Crawlers often dechunk it but keep the header."""
    if "chunked" not in (response.header("Transfer-Encoding") or "").lower():
        return response.body
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(response.body, offset):
        offset = min(size_line.end() + int(size_line[1], 16), len(response.body))
        if not int(size_line[1], 16):
            return b"".join(chunks)
        chunks.append(response.body[size_line.end() : offset])
    return response.body


def decode_body(response: Message, max_bytes: int | None = MAX_UNPACKED_BYTES) -> str:
    """Decompress a response body and decode it with its declared charset, falling back to UTF-8.

    Raises ValueError if decompression fails or produces more than `max_bytes`.
    """
    data = _decompress(
        dechunk_body(response),
        (response.header("Content-Encoding") or "identity").lower(),
        max_bytes,
    )
    charset = _CHARSET.search(response.header("Content-Type") or "") or _CHARSET.search(
        data[:1024].decode("latin-1")
    )
    try:
        text = data.decode(
            (
                charset[1]
                if charset and not data.startswith(codecs.BOM_UTF8)
                else "utf-8-sig"
            ),
            "replace",
        )
    except (LookupError, UnicodeError):
        text = data.decode("utf-8-sig", "replace")
    return text.encode(errors="replace").decode()


def _decompress(data: bytes, encoding: str, max_bytes: int | None) -> bytes:
    if encoding == "identity":
        return data
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"the content encoding {encoding} is not supported")
    # Many servers send "deflate" without the zlib header that the standard requires.
    has_header = (
        encoding != "deflate" or data[:2] == b"\x1f\x8b" or _has_zlib_header(data)
    )
    decompressed = bytearray()
    while True:
        decompressor = zlib.decompressobj(
            zlib.MAX_WBITS | 32 if has_header else -zlib.MAX_WBITS
        )
        try:
            decompressed += decompressor.decompress(
                data, 0 if max_bytes is None else max_bytes + 1 - len(decompressed)
            )
        except zlib.error as error:
            raise ValueError("the body cannot be unpacked") from error
        if max_bytes is not None and len(decompressed) > max_bytes:
            raise ValueError(f"the body unpacks to more than {max_bytes} bytes")
        if not decompressor.eof:
            raise ValueError("the packed body is cut short")
        data = decompressor.unused_data.lstrip(b"\0\r\n")
        if not data:
            return bytes(decompressed)


def _has_zlib_header(data: bytes) -> bool:
    return (
        len(data) > 1
        and data[0] % 16 == zlib.DEFLATED
        and int.from_bytes(data[:2]) % 31 == 0
    )
