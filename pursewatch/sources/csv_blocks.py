"""Parses delivered CSV files into blocks of records, preserving each file's own header.

Spark's CSV source maps columns by position and takes one schema per scan, which puts values in
the wrong columns when publishers reorder theirs. Files are therefore read as bytes and parsed on
the executors. All later steps, from column mapping to cleaning, use Spark expressions.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursewatch.sources.csv_records import (
    split_into_chunks,
    expand_content,
    find_first_record_end,
    split_records,
)

CHUNK_BYTES = 4 << 20

# A first line without quotes is a complete record, provided it is longer than a BOM plus CR.
_FIRST_LINE_SQL = r"substring_index(string(content), '\n', 1)"
_HEADER_PREFIX_SQL = f"""IF(
    octet_length({_FIRST_LINE_SQL}) > 4 AND NOT contains({_FIRST_LINE_SQL}, '"'),
    substring(content, 1, octet_length({_FIRST_LINE_SQL}) + 1),
    content)"""


def read_headers(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``header``: the first record's fields, empty for an empty file."""

    def parse_header(content: bytes) -> Iterator[tuple]:
        yield (
            next(split_records(content[: find_first_record_end(content)], "utf-8"), []),
        )

    prefixes_df = files_df.withColumn("content", F.expr(_HEADER_PREFIX_SQL))
    return expand_content(prefixes_df, "header array<string>", parse_header)


def read_blocks(
    files_df: DataFrame, encoding: str = "utf-8", piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Parse ``content`` into blocks of data records, with at least one block per file.

    Each block has the file's ``header``, its ``records`` as lists of fields, its record offset in
    the file (``records_before``), and the maximum field count across the file (``widest``).

    Content is scanned once and parsed by the task that read it, in chunks of ``piece_bytes``.
    """

    def parse_blocks(content: bytes) -> Iterator[tuple]:
        needs_split = len(content) > piece_bytes
        chunks = (
            split_into_chunks(content, piece_bytes)
            if needs_split
            else [(content, 0, 0)]
        )
        for chunk, record_offset, max_fields in chunks:
            header, *records = list(split_records(chunk, encoding)) or [[]]
            yield header, records, record_offset, max([max_fields, *map(len, records)])

    block_schema = (
        "header array<string>, records array<array<string>>, before bigint, cells int"
    )
    return expand_content(files_df, block_schema, parse_blocks).selectExpr(
        "* EXCEPT (records_before, before, widest, cells)",
        "records_before + before AS records_before",
        "greatest(widest, cells) AS widest",
    )
