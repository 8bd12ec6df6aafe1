"""Derive a metadata record and a plain-text conversion record from each response in a web archive.

These correspond to the WAT and WET files of public crawls. Each references its response in `WARC-Refers-To` and has an
ID derived deterministically from that response, so reruns and task retries write identical bytes.
"""

import io
import json
import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, substring
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from stocktide.llm.batches import batch_by_size, values
from stocktide.llm.dom import Element, extract_block_text, parse_html
from stocktide.llm.warc_files import iter_records
from stocktide.llm.warc_format import (
    MAX_UNPACKED_BYTES,
    digest,
    digest_matches,
    dechunk_body,
    decode_body,
    format_record,
    parse_message,
    parse_record,
)
from stocktide.sources.byte_ranges import FileSystemCache, list_files

_DERIVED_SCHEMA = pa.schema(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "warc_date": pa.string(),
        "source_payload_digest": pa.string(),
        "source_digests_match": pa.bool_(),
        "block_digest": pa.string(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)
_BLOCK_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_OPENING_TAG = re.compile(r"\s*<[!?a-zA-Z]")
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "script": "src",
    "iframe": "src",
}
_BATCH_BYTES = 1 << 22


def derive_records(
    records: DataFrame,
    keep_cols: Sequence[str] = (),
    max_decompressed_bytes: int | None = MAX_UNPACKED_BYTES,
) -> DataFrame:
    """Derive metadata and conversion records from the responses in the binary `record` column, without a shuffle.

    Each output row has `keep_cols`, the derived `record`, and its main headers as columns. Every response produces a
    `metadata` record whose JSON holds all WARC and HTTP headers, including digests, plus a page's title, meta tags and
    links. HTML and other text bodies, even empty ones, also produce a `conversion` record with all visible text. A body
    with no content type is treated as HTML if it starts with a tag. If a body has neither a content type nor a leading
    tag, cannot be decompressed, or decompresses to more than `max_decompressed_bytes` (None disables the limit), the
    metadata row reports a `problem` instead. `source_digests_match` is null if the response has no verifiable digest.

    Other record types are skipped. Null or corrupt records produce one row with only `problem` set. Duplicate records
    produce identical rows, and empty input produces no rows. A derived column replaces a kept column of the same name.
    """

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = enumerate(values(batch["record"]))
            derived = (
                (i, row)
                for i, raw in inputs
                for row in _derive_from_response(raw or b"", max_decompressed_bytes)
            )
            for chunk in batch_by_size(
                derived, lambda item: len(item[1].get("record", b"")), _BATCH_BYTES
            ):
                source_indices, rows = zip(*chunk)
                columns = (
                    batch.select(keep_cols).take(list(source_indices)).columns
                    if keep_cols
                    else []
                )
                columns += pa.RecordBatch.from_pylist(rows, _DERIVED_SCHEMA).columns
                yield pa.record_batch(
                    columns, names=[*keep_cols, *_DERIVED_SCHEMA.names]
                )

    keep_cols = [name for name in keep_cols if name not in _DERIVED_SCHEMA.names]
    schema = StructType(
        [
            *(records.schema[name] for name in keep_cols),
            *from_arrow_schema(_DERIVED_SCHEMA),
        ]
    )
    return records.select(*keep_cols, "record").mapInArrow(derive_partition, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the uncompressed or gzipped WARC files under `path` into one `path, record` row per record.

    Each file is streamed record by record within a task, so it can be any size. A corrupt region produces one null
    record, and reading resumes at the next record found.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        for file in (
            file
            for batch in batches
            for file in batch.to_pylist()
            if not file.get("start")
        ):
            with (
                io.BytesIO(file["file_bytes"])
                if "file_bytes" in file
                else fs_cache.open(file["path"])
            ) as stream:
                records = iter_records(io.BufferedReader(stream, _BATCH_BYTES))
                for chunk in batch_by_size(
                    records, lambda record: len(record or b""), _BATCH_BYTES
                ):
                    yield pa.record_batch(
                        {
                            "path": [file["path"]] * len(chunk),
                            "record": pa.array(chunk, "binary"),
                        }
                    )

    return list_files(spark, [path]).mapInArrow(
        read_partition, "path string, record binary"
    )


def write_archives(derived: DataFrame, path: str) -> None:
    """Write derived records to a new directory as WARC files partitioned by type, using file-level gzip compression."""
    # The text writer copies bytes unchanged and appends a line feed to each row, which restores the record terminator.
    unterminated = substring("record", 1, length("record") - 1).cast("string")
    records = derived.where(col("record").isNotNull()).select("warc_type", unterminated)
    records.write.partitionBy("warc_type").text(path, compression="gzip", lineSep="\n")


def _derive_from_response(data: bytes, max_bytes: int | None) -> Iterator[dict]:
    try:
        source = parse_record(data)
    except ValueError as error:
        yield {"problem": str(error)}
        return
    if source.header("WARC-Type") != "response":
        return
    is_http = source.body.startswith(b"HTTP/")
    response = parse_message(source.body) if is_http else source
    payload_digest = source.header("WARC-Payload-Digest")
    digest_checks = {
        digest_matches(source.header("WARC-Block-Digest"), source.body),
        digest_matches(payload_digest, response.body)
        or digest_matches(payload_digest, dechunk_body(response)),
    } - {None}
    source_fields = {
        "refers_to": source.header("WARC-Record-ID"),
        "target_uri": source.header("WARC-Target-URI"),
        "warc_date": source.header("WARC-Date"),
        "source_payload_digest": payload_digest or digest(dechunk_body(response)),
        "source_digests_match": all(digest_checks) if digest_checks else None,
    }
    metadata = {
        "warc_headers": source.headers,
        "http": (
            {"status_line": response.first_line, "headers": response.headers}
            if is_http
            else None
        ),
        "payload": {
            "length": len(response.body),
            "digest": source_fields["source_payload_digest"],
        },
    }
    text = problem = None
    try:
        mime = response.media_type()
        body = (
            decode_body(response, max_bytes)
            if mime in ("", *_HTML_TYPES) or mime.startswith("text/")
            else None
        )
        if mime in _HTML_TYPES or not mime and _OPENING_TAG.match(body):
            elements = parse_html(body)
            text, metadata["html"] = extract_block_text(
                elements[:1]
            ), _extract_page_metadata(elements)
        elif mime:
            text = body
        elif body:
            problem = "the body has no type and is no HTML"
    except ValueError as error:
        problem = str(error)
    metadata_row = _build_linked_record(
        "metadata", json.dumps(metadata, ensure_ascii=False), source_fields, None
    )
    yield metadata_row | {"problem": problem}
    if text is not None:
        yield _build_linked_record(
            "conversion", text, source_fields, metadata_row["record_id"]
        )


def _build_linked_record(
    warc_type: str, content: str, source: dict, metadata_record_id: str | None
) -> dict:
    block = content.encode()
    block_digest = digest(block)
    uuid_name = f"{warc_type} {source['refers_to']} {metadata_record_id} {block_digest}"
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": source["warc_date"],
        "WARC-Target-URI": source["target_uri"],
        "WARC-Refers-To": source["refers_to"],
        "WARC-Block-Digest": block_digest,
        "Source-Payload-Digest": source["source_payload_digest"],
        "Source-Metadata-Record-ID": metadata_record_id,
        "Content-Type": _BLOCK_TYPES[warc_type],
    }
    record = format_record(headers, block)
    return source | {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": block_digest,
        "record": record,
    }


def _extract_page_metadata(elements: list[Element]) -> dict:
    titles = (
        " ".join(text.split())
        for element in elements
        if element.tag == "title"
        for text in element.children
    )
    links = [
        {"tag": element.tag, "url": url, "text": extract_block_text([element])}
        for element in elements
        if element.tag in _LINK_ATTRIBUTES
        and (url := element.attributes().get(_LINK_ATTRIBUTES[element.tag]))
    ]
    meta_tags = [element.attributes() for element in elements if element.tag == "meta"]
    return {"title": next(titles, None), "metas": meta_tags, "links": links}
