import base64
import email
import gzip
import hashlib
import json
import zlib

import pytest

from stocktide.llm.warc import derive_records, read_archives, write_archives
from stocktide.llm.warc_format import parse_record
from tests.llm.support import make_dataframe, generate_text

SCHEMA = "name string, record binary"
PAGE = (
    '<title>A &amp; B</title><meta name="a" content="b">'
    '<nav><a href="/x?a=1&amp;b=2">Home</a></nav><p>Café<script>1</script>'
)


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_warc_record(
    name, body, http_headers="Content-Type: text/html", warc_type="response"
):
    block = (
        f"HTTP/1.1 200 OK\r\n{http_headers}\r\nVary: a\r\nVary: b,\r\n c\r\n\r\n".encode()
        + body
    )
    warc_headers = (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:test:{name}>\r\n"
        f"WARC-Date: 2024-01-02T03:04:05Z\r\nWARC-Target-URI: https://example.org/{name}\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\nWARC-Payload-Digest: {sha1(body)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_headers.encode() + block + b"\r\n\r\n"


def encode_chunked(data):
    return b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in (data[:9], data[9:], b"")
    )


ENCODED_BODY_HEADERS = "Content-Type: text/html; charset=ISO-8859-1\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked"
VALID_RECORDS = {
    "page": make_warc_record("page", PAGE.encode()),
    "wrapped": make_warc_record(
        "wrapped",
        encode_chunked(gzip.compress(PAGE.encode("latin-1"))),
        ENCODED_BODY_HEADERS,
    ),
    "plain": make_warc_record(
        "plain", b"a\r\n\r\nWARC/1.0\r\n", "Content-Type: text/plain; charset=nonsense"
    ),
    "empty": make_warc_record("empty", b""),
    "long": make_warc_record("long", f"<p>{generate_text(1, 200_000)}".encode()),
    "image": make_warc_record("image", b"\x89PNG\xff", "Content-Type: image/png"),
    "request": make_warc_record("request", b"", warc_type="request"),
    "unpackable": make_warc_record("unpackable", b"not gzip", ENCODED_BODY_HEADERS),
}
# These records are intentionally corrupt.
CORRUPT_RECORDS = {
    "altered": VALID_RECORDS["page"].replace(b"Home", b"Away"),
    "cut": VALID_RECORDS["page"][:-30],
    "junk": b"\xff",
    "null": None,
}


@pytest.fixture(scope="module")
def derived(spark):
    derived_df = derive_records(
        make_dataframe(
            spark,
            [
                *VALID_RECORDS.items(),
                *CORRUPT_RECORDS.items(),
                ("again", VALID_RECORDS["page"]),
            ],
            SCHEMA,
        ),
        ["name"],
    )
    return {(row.name, row.warc_type): row for row in derived_df.collect()}


def test_derived_records_reference_source_response_and_have_valid_digests(derived):
    valid_rows = {key: row for key, row in derived.items() if key[0] in VALID_RECORDS}
    assert len({row.record_id for row in valid_rows.values()}) == len(valid_rows) == 12
    for (name, warc_type), row in valid_rows.items():
        record, source = parse_record(bytes(row.record)), parse_record(
            VALID_RECORDS[name]
        )
        assert (record.header("WARC-Type"), record.header("WARC-Record-ID")) == (
            warc_type,
            row.record_id,
        )
        assert record.header("WARC-Refers-To") == row.refers_to == f"<urn:test:{name}>"
        assert all(
            record.header(header) == source.header(header)
            for header in ("WARC-Date", "WARC-Target-URI")
        )
        assert (
            record.header("WARC-Block-Digest") == row.block_digest == sha1(record.body)
        )
        assert record.header("Source-Payload-Digest") == source.header(
            "WARC-Payload-Digest"
        )
        assert row.source_digests_match and row.record.endswith(
            record.body + b"\r\n\r\n"
        )


def test_metadata_contains_all_headers_and_html_fields(derived):
    metadata = json.loads(parse_record(bytes(derived["page", "metadata"].record)).body)
    assert (
        list(map(tuple, metadata["warc_headers"]))
        == parse_record(VALID_RECORDS["page"]).headers
    )
    assert metadata["http"]["headers"] == [
        ["Content-Type", "text/html"],
        ["Vary", "a"],
        ["Vary", "b, c"],
    ]
    links = [{"tag": "a", "url": "/x?a=1&b=2", "text": "Home"}]
    assert metadata["html"] == {
        "title": "A & B",
        "metas": [{"name": "a", "content": "b"}],
        "links": links,
    }


def test_conversion_records_contain_all_visible_text(derived):
    conversions = [row for row in derived.values() if row.warc_type == "conversion"]
    texts = {
        row.name: parse_record(bytes(row.record)).body.decode() for row in conversions
    }
    expected_pages = dict.fromkeys(["page", "wrapped", "again"], "Home\nCafé") | {
        "altered": "Away\nCafé"
    }
    assert texts == expected_pages | {
        "plain": "a\r\n\r\nWARC/1.0\r\n",
        "empty": "",
        "long": generate_text(1, 200_000),
    }


def test_corruption_is_reported_and_duplicate_inputs_yield_identical_output(derived):
    failed_keys = {key for key, row in derived.items() if row.problem}
    assert failed_keys == {
        ("cut", None),
        ("junk", None),
        ("null", None),
        ("unpackable", "metadata"),
    }
    assert derived["altered", "metadata"].source_digests_match is False
    assert derived["again", "conversion"][1:] == derived["page", "conversion"][1:]


def test_content_encodings_decode_to_records_readable_by_stdlib(spark):
    page = f"<p>{generate_text(2, 400)}".encode()
    header_prefix = "Content-Type: text/html\r\nContent-Encoding: "
    responses = {
        "members": (
            gzip.compress(page[:99]) + gzip.compress(page[99:]),
            header_prefix + "gzip",
        ),
        "raw": (zlib.compress(page, wbits=-15), header_prefix + "deflate"),
        "zlib": (zlib.compress(page), header_prefix + "deflate"),
        "untyped": (page, "Server: none"),
        "too large": (gzip.compress(page + b" "), header_prefix + "gzip"),
        "unknown": (b"\x89PNG", "Server: none"),
    }
    records_df = make_dataframe(
        spark,
        [
            (name, make_warc_record(name, *response))
            for name, response in responses.items()
        ],
        SCHEMA,
    )
    for size_limit, expected_rejected in (
        (len(page), {"too large", "unknown"}),
        (None, {"unknown"}),
    ):
        rows = derive_records(records_df, ["name"], size_limit).collect()
        conversions = {
            row.name: row.record for row in rows if row.warc_type == "conversion"
        }
        assert (
            {row.name for row in rows if row.problem}
            == expected_rejected
            == set(responses) - set(conversions)
        )
        for name, record in conversions.items():
            message = email.message_from_bytes(record.partition(b"\r\n")[2])
            block = message.get_payload(decode=True)[: int(message["Content-Length"])]
            assert block == page[3:] and message["WARC-Block-Digest"] == sha1(block)
            assert message["WARC-Refers-To"] == f"<urn:test:{name}>"
            assert message["Source-Payload-Digest"] == sha1(responses[name][0])


def test_archives_round_trip(spark, tmp_path, output):
    crawl_dir = tmp_path / "crawl"
    crawl_dir.mkdir()
    (crawl_dir / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, VALID_RECORDS.values()))
    )
    (crawl_dir / "b.warc").write_bytes(VALID_RECORDS["page"] + b"damage")
    records_df = read_archives(spark, str(crawl_dir))
    assert [row.record for row in records_df.orderBy("path").collect()] == [
        *VALID_RECORDS.values(),
        VALID_RECORDS["page"],
        None,
    ]
    derived_df = derive_records(records_df)
    write_archives(derived_df, output)
    expected = sorted(row.record for row in derived_df.collect() if row.record)
    assert (
        sorted(row.record for row in read_archives(spark, output).collect()) == expected
    )


def test_empty_input_returns_no_records(spark):
    assert derive_records(make_dataframe(spark, [], SCHEMA), ["name"]).collect() == []
