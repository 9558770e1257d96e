"""An index of captures sorted by URL, stored as compressed blocks with a sparse block index.

Keys reverse the host, as in ``com,example,blog)/post``, so a site's pages sort together. Spark
range-partitions and sorts ``<key> <JSON>`` lines into shards. Each shard file contains gzip blocks
of lines, followed by an index of each block's first key and byte range. The ``shards`` table lists
the files and their key ranges.

A lookup routes each key to its shards, binary-searches the block index, and reads only the matching
blocks. Captures of a very common URL can span any number of blocks and shards.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pursewatch.llm.member_files import Folder, MemberWriter
from pursewatch.primitives.shipping import register_module_by_value
from pursewatch.primitives.storage import to_qualified_uri, read_table

register_module_by_value(__name__)

_SHARD_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)
_SHARD_FIELDS = ("first_key", "last_key", "file", "offset", "length")
_LINES_PER_BATCH = 4096

# Matches scheme, user, host, port, path and query, but not the fragment.
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?"
    r"(\[[^\]]*\]|[^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
)

Batches = Iterator[pa.RecordBatch]


def url_key(url: Column) -> Column:
    """Canonicalise a URL by lowercasing it, reversing its host and sorting its query parameters.

    Scheme, user, ``www.``, ports 80 and 443, and the fragment are dropped. Null counts as empty.
    """
    normalised_url = F.regexp_replace(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(normalised_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    labels = F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    return F.concat(
        F.array_join(F.reverse(labels), ","),
        F.regexp_replace(port, r"^:(80|443)?$", ""),
        F.lit(")"),
        F.regexp_replace(path, r"^/?", "/"),
        F.regexp_replace(
            F.array_join(F.sort_array(F.split(query, "&")), "&"), r"(?s)^(?=.)", "?"
        ),
    )


def build_index(captures: DataFrame, index_dir: str, block_lines: int = 1000) -> None:
    """Index captures by ``url`` in a new ``index_dir``; ``file`` and ``offset`` break ties."""
    entries = captures.select(
        url_key(F.col("url")).alias("key"),
        "file",
        "offset",
        F.to_json(F.struct("*")).alias("entry"),
    )
    sort_cols = ["key", "file", "offset"]
    write_shard = partial(
        _write_shard, to_qualified_uri(captures.sparkSession, index_dir), block_lines
    )
    sorted_entries = (
        entries.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("key", "entry")
    )
    sorted_entries.mapInArrow(write_shard, _SHARD_SCHEMA).write.parquet(
        f"{index_dir}/shards"
    )


def look_up_urls(urls: DataFrame, index_dir: str, schema: str) -> DataFrame:
    """Return each capture matching the key of any input ``url`` once, along with its ``key``."""
    keys = urls.select(url_key(F.col("url")).alias("low")).distinct()
    return _scan_key_ranges(keys.withColumn("high", F.col("low")), index_dir, schema)


def look_up_domains(domains: DataFrame, index_dir: str, schema: str) -> DataFrame:
    """Return each capture from any input ``domain`` or its subdomains once (default ports only)."""
    host = F.substring_index(url_key(F.col("domain")), ")", 1)
    # The host is followed by ')' or ',', and '-' is the first character that sorts after both.
    bounds = F.concat(host, F.lit(")")).alias("low"), F.concat(host, F.lit("-")).alias(
        "high"
    )
    return _scan_key_ranges(domains.select(*bounds).distinct(), index_dir, schema)


def _scan_key_ranges(ranges: DataFrame, index_dir: str, schema: str) -> DataFrame:
    """Return captures with keys between ``low`` and ``high``, inclusive."""
    spark = ranges.sparkSession
    # Safe to collect: one row per partition of the sort that built the index.
    shards = sorted(
        map(tuple, read_table(spark, f"{index_dir}/shards", _SHARD_SCHEMA).collect())
    )
    return (
        ranges.mapInArrow(
            partial(_route_to_shards, shards), "shard long, low string, high string"
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "low")
        .mapInArrow(
            partial(_read_lines, to_qualified_uri(spark, index_dir), shards),
            "line string",
        )
        .select(F.split("line", " ", 2).alias("parts"))
        .select(
            F.col("parts")[0].alias("key"),
            F.from_json(F.col("parts")[1], schema).alias("row"),
        )
        .select("key", "row.*")
    )


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _write_shard(address: str, block_lines: int, batches: Batches) -> Batches:
    rows = _iter_rows(batches)
    writer = None
    block_index = []
    while block := list(islice(rows, block_lines)):
        writer = writer or MemberWriter(Folder(address))
        content = "".join(f"{key} {entry}\n" for key, entry in block)
        block_index.append((block[0][0], *writer.append(content.encode())))
        last_key = block[-1][0]
    if writer:
        index_location = writer.append(json.dumps(block_index).encode())
        shard = (
            block_index[0][0],
            last_key,
            writer.finish(".index.gz"),
            *index_location,
        )
        yield pa.RecordBatch.from_pylist([dict(zip(_SHARD_FIELDS, shard, strict=True))])


def _route_to_shards(shards: list[tuple], batches: Batches) -> Batches:
    first_keys = [shard[0] for shard in shards]
    last_keys = [shard[1] for shard in shards]
    for batch in batches:
        row_indices, shard_ids = [], []
        for row_index, (low, high) in enumerate(_iter_rows([batch])):
            for shard_id in range(
                bisect_left(last_keys, low), bisect_right(first_keys, high)
            ):
                row_indices.append(row_index)
                shard_ids.append(shard_id)
        routed = batch.take(pa.array(row_indices, pa.int64()))
        yield routed.add_column(0, "shard", pa.array(shard_ids, pa.int64()))


def _read_lines(address: str, shards: list[tuple], batches: Batches) -> Batches:
    with Folder(address) as folder:
        for shard_id, ranges in groupby(_iter_rows(batches), key=lambda row: row[0]):
            reader = _ShardReader(folder, *shards[shard_id][2:])
            lines = (
                line
                for low, high in _drop_nested_ranges(ranges)
                for line in reader.lines(low, high)
            )
            while batch_lines := list(islice(lines, _LINES_PER_BATCH)):
                yield pa.record_batch({"line": batch_lines})


def _drop_nested_ranges(ranges: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Skip ranges nested in an earlier one (e.g. subdomains). Input must be sorted by ``low``."""
    max_high = ""
    for _, low, high in ranges:
        if high > max_high:
            max_high = high
            yield low, high


class _ShardReader:
    """Shard reader that caches the block index and last block read, enough for sorted lookups."""

    def __init__(self, folder: Folder, file: str, offset: int, length: int):
        self._read = partial(folder.member, file)
        self._directory = json.loads(self._read(offset, length))
        self._first_keys = [first_key for first_key, _, _ in self._directory]
        self._block = None
        self._lines = []
        self._keys = []

    def lines(self, low: str, high: str) -> Iterator[str]:
        # Start one block early, since the preceding block may also contain ``low``.
        first_block = max(bisect_left(self._first_keys, low) - 1, 0)
        for block in range(first_block, bisect_right(self._first_keys, high)):
            if block != self._block:
                _, offset, length = self._directory[block]
                self._lines = self._read(offset, length).decode().split("\n")[:-1]
                self._block, self._keys = block, [
                    line.partition(" ")[0] for line in self._lines
                ]
            yield from self._lines[
                bisect_left(self._keys, low) : bisect_right(self._keys, high)
            ]
