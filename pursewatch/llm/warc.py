"""Write pages to WARC archives with a capture index, and read them back through that index.

An archive folder contains ``records/*.warc.gz``, with one gzip member per record, and ``index``.
Tasks read and write these files directly, so the folder must be accessible to PyArrow on every
executor: a shared mount, HDFS, S3 or GCS. The index defines which files belong to the archive; a
failed task may leave an orphan file that the index does not reference.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pursewatch.llm import capture_index
from pursewatch.llm.batches import slice_batches
from pursewatch.llm.frames import store
from pursewatch.llm.member_files import Folder, MemberWriter
from pursewatch.llm.warc_records import (
    REVISIT_PROFILE,
    Record,
    digest,
    build_http_header,
    encode_target_uri,
)
from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.shipping import register_module_by_value
from pursewatch.primitives.sizing import get_shuffle_partitions
from pursewatch.primitives.storage import exists, to_qualified_uri

register_module_by_value(__name__)

_LOCATION_SCHEMA = "file string, offset long, length long"

# Schema of an index entry. For a revisit, ``original`` is the location of its response record.
CAPTURE_SCHEMA = f"url string, {_LOCATION_SCHEMA}, original struct<{_LOCATION_SCHEMA}>"

_WRITTEN_RECORD_SCHEMA = (
    f"url string, {_LOCATION_SCHEMA}, shared_payload binary, is_revisit boolean"
)
_PAGE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "payload binary"
)
_RECORDS_PER_FILE = 100_000
_FILE_SPLIT_BYTES = 256 << 10
_BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    block_lines: int = 1000,
) -> None:
    """Write a new archive with one record per row of integer ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    becomes the response and the others become revisits of it. Null ids rank lowest, and ties are
    broken by URL. Duplicate rows produce duplicate records. Null html is written as an empty
    payload, and a missing URL as 'about:blank'. Other columns are ignored, and empty input produces
    an empty archive. ``captured_at`` defaults to the current time.
    """
    spark = pages.sparkSession
    if exists(spark, f"{folder}/index/shards"):
        raise FileExistsError(f"{folder} already holds an archive.")
    payloads = pages.selectExpr(
        "binary(coalesce(html, '')) AS payload", "bigint(page_id) AS page_id", "url"
    ).withColumn("payload_hash", F.expr("unhex(sha2(payload, 256))"))
    groups = aggregate(
        payloads.where(f"length(payload) >= {min_revisit_bytes}"),
        ["payload_hash"],
        response="max(struct(page_id, url))",
        pages="count(*)",
    )
    records = join_lookup(
        payloads, groups.where("pages > 1"), ["payload_hash"], "left"
    ).selectExpr(
        "payload",
        "page_id",
        "url",
        "IF(pages > 1, payload_hash, NULL) AS shared_payload",
        "IF(response != struct(page_id, url), response, NULL) AS response",
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records_uri = to_qualified_uri(spark, f"{folder}/records")
    write_fn = partial(
        _write_files,
        records_uri,
        date,
        file_bytes,
        _ddl_to_arrow_schema(_WRITTEN_RECORD_SCHEMA),
    )
    manifest = store(records.mapInArrow(write_fn, _WRITTEN_RECORD_SCHEMA))
    capture_index.build_index(_build_captures(manifest), f"{folder}/index", block_lines)


def read_pages(urls: DataFrame, folder: str) -> DataFrame:
    """Read the records whose URL has the same index key as a requested ``url``, once each.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` and
    ``payload``. A revisit includes the payload and page id of its response. A payload digest
    mismatch fails the job. URLs that were never captured return no rows, and a null URL matches
    pages archived without one.
    """
    return _fetch_records(
        capture_index.look_up_urls(urls, f"{folder}/index", CAPTURE_SCHEMA), folder
    )


def read_domains(domains: DataFrame, folder: str) -> DataFrame:
    """Read the records of each ``domain`` and its subdomains, in the ``read_pages`` format."""
    return _fetch_records(
        capture_index.look_up_domains(domains, f"{folder}/index", CAPTURE_SCHEMA),
        folder,
    )


def _build_captures(manifest: DataFrame) -> DataFrame:
    responses = manifest.where("shared_payload IS NOT NULL AND NOT is_revisit")
    locations = aggregate(
        responses, ["shared_payload"], original="min(struct(file, offset, length))"
    )
    return join_lookup(manifest, locations, ["shared_payload"], "left").selectExpr(
        "url", "file", "offset", "length", "IF(is_revisit, original, NULL) AS original"
    )


def _fetch_records(captures: DataFrame, folder: str) -> DataFrame:
    """Partition the captures by file split and read each split's records in offset order."""
    records_uri = to_qualified_uri(captures.sparkSession, f"{folder}/records")
    # Without an explicit count, AQE would coalesce partitions by index row size, not record size.
    return (
        captures.drop("key")
        .repartition(
            get_shuffle_partitions(captures),
            "file",
            F.expr(f"offset DIV {_FILE_SPLIT_BYTES}"),
        )
        .sortWithinPartitions("file", "offset")
        .mapInArrow(
            partial(_read_records, records_uri, _ddl_to_arrow_schema(_PAGE_SCHEMA)),
            _PAGE_SCHEMA,
        )
    )


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _write_files(
    address: str, date: str, file_bytes: int, schema: pa.Schema, batches: Batches
) -> Batches:
    pages = (
        page
        for batch in slice_batches(batches, _BATCH_BYTES)
        for page in batch.to_pylist()
    )
    for first_page in pages:
        writer, manifest_rows = MemberWriter(Folder(address)), []
        for page in chain([first_page], pages):
            offset, length = writer.append(_build_record(page, date).to_bytes())
            manifest_rows.append(
                {
                    "url": page["url"],
                    "offset": offset,
                    "length": length,
                    "shared_payload": page["shared_payload"],
                    "is_revisit": page["response"] is not None,
                }
            )
            if writer.size >= file_bytes or len(manifest_rows) == _RECORDS_PER_FILE:
                break
        file = writer.finish(".warc.gz")
        yield pa.RecordBatch.from_pylist(
            [row | {"file": file} for row in manifest_rows], schema
        )


def _build_record(page: dict, date: str) -> Record:
    payload = page["payload"]
    response = page["response"]
    payload_digest = digest(payload)

    def build_record_id(row: dict) -> str:
        name = f"{date} {row['page_id']} {row['url']!r} {payload_digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not response:
        return Record(fields, build_http_header(len(payload)) + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(response),
        "WARC-Refers-To-Target-URI": encode_target_uri(response["url"]),
        "WARC-Refers-To-Date": date,
    }
    return Record(fields, build_http_header(len(payload)))


def _read_records(address: str, schema: pa.Schema, batches: Batches) -> Batches:
    pages, buffered_bytes = [], 0
    # Responses are stored in different files from their revisits, so use a separate file handle.
    with Folder(address) as record_folder, Folder(address) as response_folder:
        cached_location, cached_response = None, None
        for capture in (capture for batch in batches for capture in batch.to_pylist()):
            record = response = _read_record(record_folder, capture)
            if capture["original"]:
                if capture["original"] != cached_location:
                    cached_location = capture["original"]
                    cached_response = _read_record(response_folder, cached_location)
                response = cached_response
            pages.append(_build_page_row(capture["url"], record, response))
            buffered_bytes += len(response.block) + capture["length"]
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pages, schema)
                pages, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(pages, schema)


def _read_record(folder: Folder, location: dict) -> Record:
    return Record.parse(
        folder.member(location["file"], location["offset"], location["length"])
    )


def _build_page_row(url: str | None, record: Record, response: Record) -> dict:
    def get_page_id(warc_record: Record) -> int | None:
        return (
            int(warc_record.fields["Page-ID"])
            if "Page-ID" in warc_record.fields
            else None
        )

    payload = response.payload
    payload_digest = digest(payload)
    if record.fields["WARC-Payload-Digest"] != f"sha1:{payload_digest}":
        raise ValueError(
            f"The payload of {record.fields['WARC-Record-ID']} is damaged."
        )
    return {
        "page_id": get_page_id(record),
        "url": url,
        "record_type": record.fields["WARC-Type"],
        "refers_to": None if response is record else get_page_id(response),
        "payload_digest": payload_digest,
        "payload": payload,
    }
