"""Executor-side parsing of raw CSV bytes, using Python's standard CSV reader.

Records end at LF or CRLF, and empty lines are skipped. A quoted field may contain commas, line
breaks and doubled quotes; a quote anywhere else is treated as a literal character.
"""

import codecs
import csv
import io
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pursewatch.primitives.shipping import register_module_by_value

register_module_by_value(__name__)

_BATCH_BYTES = 1 << 20
_FIELD_SIZE_LIMIT = 2**31 - 1

# The CSV reader would end a record at a lone CR, so it is temporarily replaced with a lone
# surrogate, which decoded text cannot contain.
_LONE_CR = re.compile("\r(?!\n)")
_CR_PLACEHOLDER = chr(0xDC0D)

_BALANCED_QUOTES_PATTERN = re.compile(rb'(?:[^"]++|(?<=[^,\n])"|"(?:[^"]++|"")*+")*+')
_RECORD_PATTERN = re.compile(
    rb'(?:\r?\n)*+(?:[^"\n]++|(?<=[^,\n])"|"(?:[^"]++|"")*+")*+\n'
)


def split_records(content: bytes, encoding: str) -> Iterator[list[str]]:
    """Parse each record into fields, stripping any BOM and replacing invalid bytes with U+FFFD."""
    text = content.removeprefix(codecs.BOM_UTF8).decode(encoding, "replace")
    text, lone_cr_count = _LONE_CR.subn(_CR_PLACEHOLDER, text)
    records = _create_csv_reader(io.StringIO(text, newline=""))
    if lone_cr_count:
        return (
            [field.replace(_CR_PLACEHOLDER, "\r") for field in record]
            for record in records
        )
    return records


def iter_record_ends(content: bytes) -> Iterator[tuple[int, int]]:
    """Yield the exclusive end offset and the field count of each record."""
    stream = io.BytesIO(re.sub(_LONE_CR.pattern.encode(), b" ", content))
    stream.seek(len(codecs.BOM_UTF8) if content.startswith(codecs.BOM_UTF8) else 0)
    for record in _create_csv_reader(line.decode("latin-1") for line in stream):
        yield stream.tell(), len(record)


def find_first_record_end(content: bytes) -> int | None:
    """Return the offset after the first record's line ending, if any, without scanning further."""
    bom_length = len(codecs.BOM_UTF8) if content.startswith(codecs.BOM_UTF8) else 0
    record_match = _RECORD_PATTERN.match(memoryview(content)[bom_length:])
    return record_match and bom_length + record_match.end()


def ends_inside_quotes(content: bytes) -> bool:
    """Return whether ``content``, starting at a record boundary, ends inside a quoted field."""
    return not _BALANCED_QUOTES_PATTERN.fullmatch(content)


def split_into_chunks(
    content: bytes, piece_bytes: int
) -> Iterator[tuple[bytes, int, int]]:
    """Split a file at record boundaries into chunks that each start with the file's header.

    Yield each chunk with the number of preceding data records and the file's maximum field count.
    """
    record_ends = iter_record_ends(content)
    header_end, _ = next(record_ends, (len(content), 0))
    starts = [header_end]
    record_offsets = [0]
    max_fields = 0
    record_start = header_end
    for record_offset, (record_end, field_count) in enumerate(record_ends):
        if record_start >= starts[-1] + piece_bytes:
            starts.append(record_start)
            record_offsets.append(record_offset)
        record_start = record_end
        max_fields = max(max_fields, field_count)
    for start, end, record_offset in zip(
        starts, [*starts[1:], len(content)], record_offsets, strict=True
    ):
        yield content[:header_end] + content[start:end], record_offset, max_fields


def expand_content(
    files_df: DataFrame, parsed_ddl: str, parse: Callable[[bytes], Iterable[tuple]]
) -> DataFrame:
    """Flat-map each file's ``content`` through ``parse``, copying the other columns to each row."""
    parsed_schema = StructType.fromDDL(parsed_ddl)
    parsed_arrow_schema = to_arrow_schema(parsed_schema)

    def build_batch(
        passthrough_batch: pa.RecordBatch, rows: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, *columns = zip(*rows, strict=True)
        batch = passthrough_batch.take(list(row_indices))
        for field, values in zip(parsed_arrow_schema, columns, strict=True):
            batch = batch.append_column(field, pa.array(values, field.type))
        return batch

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough_batch = batch.drop_columns(["content"])
            rows, buffered_bytes = [], 0
            for row_index, value in enumerate(batch["content"]):
                content = value.as_py() or b""
                for row in parse(content):
                    rows.append((row_index, *row))
                    buffered_bytes += len(content)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield build_batch(passthrough_batch, rows)
                        rows, buffered_bytes = [], 0
            if rows:
                yield build_batch(passthrough_batch, rows)

    passthrough_fields = [field for field in files_df.schema if field.name != "content"]
    return files_df.mapInArrow(
        expand_batches, StructType(passthrough_fields + parsed_schema.fields)
    )


def _create_csv_reader(lines: Iterable[str]) -> Iterator[list[str]]:
    csv.field_size_limit(_FIELD_SIZE_LIMIT)
    return filter(None, csv.reader(lines))
