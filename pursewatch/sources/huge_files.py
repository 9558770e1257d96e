"""Reads CSV files that are too large for one task as chunks aligned to record boundaries.

Spark's text source splits a file at line breaks, but a line break may fall inside a quoted field.
For each run of consecutive lines, the final quote state is therefore computed for both possible
initial states. Chaining these flags identifies the runs that start mid-record. The head of such a
run, up to the end of that record, is appended to the previous run. A chunk is thus never larger
than one run plus one record.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.shipping import register_module_by_value
from pursewatch.primitives.sizing import get_shuffle_partitions
from pursewatch.primitives.storage import materialise
from pursewatch.sources.csv_records import (
    ends_inside_quotes,
    expand_content,
    find_first_record_end,
    iter_record_ends,
)

register_module_by_value(__name__)

_RUN_KEY = ["file", "block", "run"]
_CONTENT_STATS_SCHEMA = "content binary, opening binary, records bigint, cells int"
_RUNS_SCHEMA = f"""file string, block bigint, run int, open_if_closed boolean, open_if_open boolean,
            head_if_open int, {_CONTENT_STATS_SCHEMA}"""

# Readers load a whole row group into memory and these values are large, so keep row groups small.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

# Sentinel field count for a file with an unterminated quoted field; it exceeds any header's width.
_MAX_INT = 2**31 - 1


def read_chunks(
    reader: DataFrameReader, paths: str | list[str], threshold_bytes: int
) -> DataFrame:
    """Read files larger than ``threshold_bytes`` as one row per chunk.

    The result has the columns ``path``, ``content``, ``records_before`` and ``widest``. Each
    ``content`` is a small CSV file that starts with the header of its source file.
    """
    lines_df = reader.text(paths, lineSep="\n").where(
        f"_metadata.file_size > {threshold_bytes}"
    )
    runs_df = materialise(_read_runs(lines_df), SMALL_ROW_GROUP_OPTIONS)
    assigned_runs_df = join_lookup(runs_df, _assign_chunk_ids(runs_df), _RUN_KEY)
    # A run that starts and ends on record boundaries is already a chunk and skips the shuffle.
    fragments_df = assigned_runs_df.where("NOT alone").selectExpr(
        *_RUN_KEY,
        "endless_piece",
        "head IS NULL AS within",
        """stack(2, piece - int(head IS NOT NULL), substring(content, 1, coalesce(head, 0)),
                    piece, substring(content, coalesce(head, 0) + 1)) AS (piece, part)""",
    )
    # Chunks are concatenated in memory, so AQE must not coalesce partitions by compressed size.
    repartitioned_df = fragments_df.where("length(part) > 0").repartition(
        get_shuffle_partitions(runs_df), "file", "piece"
    )
    concatenated_df = aggregate(
        repartitioned_df.selectExpr("*", "piece <=> endless_piece AS endless"),
        ["file", "piece", "endless"],
        content="listagg(IF(endless AND within, NULL, part)) WITHIN GROUP (ORDER BY block, run)",
    )
    reassembled_df = materialise(
        expand_content(concatenated_df, _CONTENT_STATS_SCHEMA, _compute_content_stats),
        SMALL_ROW_GROUP_OPTIONS,
    )
    aligned_runs_df = assigned_runs_df.where("alone").selectExpr(
        "*", "false AS endless"
    )
    chunks_df = reassembled_df.union(aligned_runs_df.select(reassembled_df.columns))
    return join_lookup(
        chunks_df, _compute_chunk_metadata(chunks_df), ["file", "piece"]
    ).selectExpr(
        "url_decode(replace(file, '+', '%2B')) AS path",
        "IF(earlier > 0, header || content, content) AS content",
        "greatest(earlier - 1, 0) AS records_before",
        "widest",
    )


def _read_runs(lines_df: DataFrame) -> DataFrame:
    """Group lines into one run per Arrow batch and file block, with stats computed per run."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RUNS_SCHEMA))

    def build_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_id, batch in enumerate(batches):
            ordered_groups = pa.table(batch).group_by(
                ["file", "block"], use_threads=False
            )
            for group in ordered_groups.aggregate([("line", "list")]).to_pylist():
                content = b"\n".join([*group["line_list"], b""])
                quote_states = ends_inside_quotes(content), ends_inside_quotes(
                    b'"' + content
                )
                head_end = find_first_record_end(b'"' + content)
                (stats,) = _compute_content_stats(content)
                row = (
                    group["file"],
                    group["block"],
                    run_id,
                    *quote_states,
                    head_end and head_end - 1,
                    *stats,
                )
                yield pa.record_batch([[value] for value in row], schema=arrow_schema)

    return lines_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "binary(value) AS line",
    ).mapInArrow(build_runs, _RUNS_SCHEMA)


def _assign_chunk_ids(runs_df: DataFrame) -> DataFrame:
    """Assign each run the ID of the chunk it ends in (``piece``).

    ``head`` is the length of the run's prefix that completes the previous chunk. A run that lies
    entirely inside one record starts no chunk and has a null ``head``.

    A run either resets the quote state regardless of its input, preserves it, or toggles it. The
    state after a run is therefore that of the last reset, with all later toggles applied.
    """
    running_window = "OVER (PARTITION BY file ORDER BY block, run)"
    file_window = "OVER (PARTITION BY file)"
    reset_state_sql = "IF(open_if_closed = open_if_open, open_if_open != flipped, NULL)"
    ends_closed_sql = f"max_by(closes, struct(block, run)) {file_window}"
    return (
        runs_df.selectExpr(
            "*",
            f"count_if(open_if_closed AND NOT open_if_open) {running_window} % 2 = 1 AS flipped",
        )
        .selectExpr(
            "*",
            f"coalesce(last({reset_state_sql}, true) {running_window}, false) = flipped AS closes",
        )
        .selectExpr(
            "*", f"IF(lag(closes, 1, true) {running_window}, 0, head_if_open) AS head"
        )
        .selectExpr("*", f"count(head) {running_window} AS piece")
        .selectExpr(
            *_RUN_KEY,
            "piece",
            "head",
            "head <=> 0 AND closes AS alone",
            f"IF({ends_closed_sql}, NULL, max(piece) {file_window}) AS endless_piece",
        )
    )


def _compute_content_stats(content: bytes) -> Iterator[tuple]:
    """Yield the content with its first record, record count and maximum field count."""
    record_ends = list(iter_record_ends(content))
    first_record = content[: record_ends[0][0]] if record_ends else None
    yield content, first_record, len(record_ends), max(
        (field_count for _, field_count in record_ends), default=0
    )


def _compute_chunk_metadata(chunks_df: DataFrame) -> DataFrame:
    """Return the file header, file-wide maximum field count and record offset for each chunk.

    Chunks without data records are dropped, except that a file with no data keeps its last chunk.
    """
    file_window = "OVER (PARTITION BY file)"
    return chunks_df.selectExpr(
        "file",
        "piece",
        "sum(records) OVER (PARTITION BY file ORDER BY piece) - records AS earlier",
        f"min_by(opening, IF(records > 0, piece, NULL)) {file_window} AS header",
        f"max(IF(endless, {_MAX_INT}, cells)) {file_window} AS widest",
        "records AS held",
        f"sum(records) {file_window} <= 1 AND piece = max(piece) {file_window} AS stands_in",
    ).where("held > IF(earlier = 0, 1, 0) OR stands_in")
