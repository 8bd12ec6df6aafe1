import gzip
import io

import pytest

from stocktide.llm.warc_files import iter_records
from stocktide.llm.warc_format import format_record
from tests.llm.support import generate_text

# These records and any corruption applied to them are synthetic test data.
BLOCKS = [
    generate_text(1, 20).encode(),
    b"",
    generate_text(2, 30).encode(),
    generate_text(3, 40_000).encode(),
    b"quotes\r\nWARC/1.1\r\n\r\n",
]
RECORDS = [format_record({"WARC-Type": "resource"}, block) for block in BLOCKS]
PLAIN = b"".join(RECORDS)
MEMBERS = [gzip.compress(record, mtime=0) for record in RECORDS]
FILES = {
    "plain": PLAIN,
    "packed whole": gzip.compress(PLAIN),
    "packed by record": b"".join(MEMBERS),
    "packed in even parts": b"".join(
        gzip.compress(PLAIN[offset : offset + 999])
        for offset in range(0, len(PLAIN), 999)
    ),
    "padded": bytes(3).join([*MEMBERS, b""]),
}


def split_records(content):
    return list(iter_records(io.BytesIO(content)))


@pytest.mark.parametrize("kind", FILES)
def test_all_compression_layouts_yield_same_records(kind):
    assert split_records(FILES[kind]) == RECORDS


def test_corrupt_byte_does_not_affect_other_records():
    prefix = b"".join(MEMBERS[:2])
    suffix = b"".join(MEMBERS[3:])
    for offset in range(len(MEMBERS[2])):
        corrupt_member = bytearray(MEMBERS[2])
        corrupt_member[offset] ^= 0xFF
        actual = split_records(prefix + corrupt_member + suffix)
        assert actual == RECORDS or (actual[:2], actual[-3:]) == (
            RECORDS[:2],
            [None, *RECORDS[3:]],
        )


@pytest.mark.parametrize(
    "junk", [b"junk\nmore junk\n", b"WARC/1.1\r\nContent-Length: ?\r\n\r\nbody\r\n\r\n"]
)
def test_reader_recovers_after_malformed_record(junk):
    assert split_records(RECORDS[0] + junk + RECORDS[2]) == [
        RECORDS[0],
        None,
        RECORDS[2],
    ]


def test_reader_handles_empty_and_truncated_files():
    truncated_record = b"WARC/1.1\r\nContent-Length: 9999999999\r\n\r\nshort"
    assert split_records(b"") == []
    assert split_records(MEMBERS[0] + MEMBERS[3][:500]) == [RECORDS[0], None]
    assert split_records(gzip.compress(truncated_record)) == [truncated_record]
