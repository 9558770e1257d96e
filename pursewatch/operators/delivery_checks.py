"""Data quality checks for delivered files: schema drift, encoding errors and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursewatch.operators import ingest
from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.sizing import repartition_if_small
from pursewatch.primitives.storage import materialise
from pursewatch.sources.csv_blocks import CHUNK_BYTES, read_blocks


def parse_raw_records(inbox: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Parse every CSV data record into raw ``cells``, regardless of file status.

    ``names`` is the file's header with repeated occurrences of a name set to null. A file without
    data records yields one row with a null ``record_no``. ``opens_file`` flags a file's first row.
    """
    dedup_name_sql = "IF(array_position(header, name) = place + 1, name, NULL)"
    return (
        read_blocks(
            repartition_if_small(ingest.select_csv_files(inbox)),
            piece_bytes=piece_bytes,
        )
        .selectExpr(
            "*", f"transform(header, (name, place) -> {dedup_name_sql}) AS names"
        )
        .selectExpr("*", "posexplode_outer(records) AS (place, cells)")
        .selectExpr(
            "path",
            "department",
            "delivered_at",
            "records_before + place + 1 AS record_no",
            "records_before + coalesce(place, 0) = 0 AS opens_file",
            "names",
            "cells",
        )
    )


def profile_columns(
    inbox: DataFrame, layouts: DataFrame, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Profile each department's columns: mapping status, dates seen and cell statistics."""
    cells = (
        parse_raw_records(inbox, piece_bytes)
        .selectExpr(
            "department",
            "date(delivered_at) AS delivered_on",
            "record_no",
            "opens_file",
            "inline(arrays_zip(names, coalesce(cells, array()))) AS (header, cell)",
        )
        .filter("header IS NOT NULL")
    )
    profile = aggregate(
        cells,
        ["department", "header"],
        files="count_if(opens_file)",
        first_seen="min(delivered_on)",
        last_seen="max(delivered_on)",
        cells="count(record_no)",
        blank_cells="count(record_no) - count_if(cell != '')",
        damaged_cells="count_if(contains(cell, '\N{REPLACEMENT CHARACTER}'))",
        max_length="coalesce(max(length(cell)), 0)",
    )
    return ingest.with_layout(profile, layouts).selectExpr(
        "department",
        "header",
        "coalesce(array_contains(required, header), false) AS mapped",
        *profile.columns[2:],
    )


def find_misencoded_files(inbox: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return all chunks of each file that is not valid UTF-8, for known departments only."""
    departments = layouts.select("department")
    known = join_lookup(
        ingest.select_csv_files(inbox), departments, ["department"], "left_semi"
    )
    checked = known.selectExpr(
        *inbox.columns, "NOT is_valid_utf8(string(content)) AS invalid"
    )
    candidates = materialise(checked.filter("invalid OR widest > 0"))
    invalid_paths = candidates.filter("invalid").select("path").distinct()
    return join_lookup(candidates, invalid_paths, ["path"], "left_semi").drop("invalid")


def compare_loads(lines_before: DataFrame, lines_after: DataFrame) -> DataFrame:
    """Compare each file's status, valid record count and net amount across two loads."""
    metrics = ("status", "kept", "spend")
    before = ingest.audit(lines_before)
    after = ingest.audit(lines_after)
    joined = before.alias("before").join(after.alias("after"), "path")
    return joined.selectExpr(
        "path",
        *(
            f"{side}.{name} AS {name}_{side}"
            for name in metrics
            for side in ("before", "after")
        ),
    )


def repeated_deliveries(inbox: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return loadable files that duplicate an earlier file from the same department.

    Files are compared by SHA-256 to avoid shuffling their content. Duplicates load exactly like
    their original, so only the original in each duplicate group is parsed.
    """
    dedup_key = ["department", "digest"]
    files = _with_digests(inbox)
    originals = materialise(
        aggregate(
            files,
            dedup_key,
            copies="count(*)",
            earliest="min(struct(delivered_at, path))",
        )
        .filter("copies > 1")
        .selectExpr(*dedup_key, "earliest.path AS path")
    )
    original_files = join_lookup(inbox, originals.select("path"), ["path"], "left_semi")
    loaded = (
        ingest.audit(ingest.load_lines(original_files, layouts))
        .filter("status = 'loaded'")
        .join(originals.drop("department"), "path")
        .selectExpr(*dedup_key, "path AS original_path", "kept", "spend")
    )
    return (
        join_lookup(files, loaded, dedup_key)
        .filter("path != original_path")
        .selectExpr(
            "path",
            "department",
            "original_path",
            "source_file = substring_index(original_path, '/', -1) AS same_name",
            "kept AS transactions",
            "spend",
        )
    )


def find_swapped_dates(lines: DataFrame) -> DataFrame:
    """Return loaded lines whose day and month are probably swapped, with their ``likely_date``.

    These dates are still valid, so they pass validation and put the payment in the wrong month.
    A line is flagged if it falls outside its file's majority month and a swap would move it there.
    """
    payments = ingest.get_valid_payments(lines, "path", "record_no")
    majority_months = aggregate(
        aggregate(payments, ["path", "month"], lines="count(*)"),
        ["path"],
        file_month="IF(2 * max(lines) > sum(lines), max_by(month, lines), NULL)",
    )
    return (
        join_lookup(payments.filter("day(date) <= 12"), majority_months, ["path"])
        .filter("month != file_month AND date_format(date, 'yyyy-dd') = file_month")
        .select("path", "record_no", "supplier", "amount", "date")
        .selectExpr("*", "make_date(year(date), day(date), month(date)) AS likely_date")
    )


def _with_digests(inbox: DataFrame) -> DataFrame:
    """Return one row per CSV file, with a ``digest`` in place of its content.

    Identical files may be split at different chunk boundaries, so the digest of a chunked file
    uses its size and a checksum of its numbered records instead of its bytes.
    """
    first_chunks = ingest.select_csv_files(inbox).filter("records_before = 0")
    files = materialise(
        first_chunks.withColumn("digest", F.sha2("content", 256)).drop("content")
    )
    chunked = files.filter("widest > 0")
    if chunked.isEmpty():
        return files
    checksums = aggregate(
        parse_raw_records(inbox.filter("widest > 0")),
        ["path"],
        records="bit_xor(xxhash64(record_no, names, cells))",
    )
    digest = F.concat_ws(" ", "size_bytes", "records")
    chunked_digests = (
        chunked.join(checksums, "path").withColumn("digest", digest).drop("records")
    )
    return materialise(files.filter("widest = 0").unionByName(chunked_digests))
