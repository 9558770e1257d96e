"""Deduplication of lines that were published more than once."""

from pyspark.sql import DataFrame

from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.storage import materialise
from pursewatch.schemas import STANDARD_COLUMNS, STANDARD_COLUMN_TYPES

# Exclude source_file and month because the same line can be republished in another file.
DEDUP_COLUMNS = tuple(
    name for name in STANDARD_COLUMNS if name not in ("source_file", "month")
)


def find_duplicate_lines(payments: DataFrame) -> DataFrame:
    """Return all but the earliest-loaded copy of each line, with its ID as ``kept_payment_id``.

    Null strings are treated as empty. The first pass shuffles only a hash of each line; the few
    rows that share a hash are then compared column by column.
    """
    dedup_columns_sql = ", ".join(
        (
            f"coalesce({name}, '') AS {name}"
            if STANDARD_COLUMN_TYPES[name] == "string"
            else name
        )
        for name in DEDUP_COLUMNS
    )
    hashed = payments.selectExpr(
        "*", f"xxhash64(struct({dedup_columns_sql})) AS line_hash"
    )
    duplicate_hashes = (
        aggregate(hashed, ["line_hash"], uses="count(*)")
        .filter("uses > 1")
        .drop("uses")
    )
    candidates = materialise(
        join_lookup(hashed, duplicate_hashes, ["line_hash"], "left_semi")
    ).selectExpr("*", f"struct({dedup_columns_sql}) AS line")
    join_key = ["line_hash", "line"]
    first_occurrences = aggregate(
        candidates,
        join_key,
        kept_payment_id="min(struct(loaded_at, payment_id)).payment_id",
    )
    return (
        join_lookup(candidates, first_occurrences, join_key)
        .filter("payment_id != kept_payment_id")
        .drop(*join_key)
    )


def remove_duplicate_lines(payments: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove ``duplicates`` from the payments, leaving all other rows unchanged."""
    return payments.join(duplicates.select("payment_id"), "payment_id", "left_anti")


def build_dedup_audit(deduplicated: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the original copy count and the amount removed for each retained payment."""
    removed_counts = aggregate(duplicates, ["kept_payment_id"], removed="count(*)")
    return deduplicated.join(
        removed_counts.withColumnRenamed("kept_payment_id", "payment_id"),
        "payment_id",
        "left",
    ).selectExpr(
        "payment_id",
        "coalesce(removed, 0) + 1 AS copies",
        "amount * coalesce(removed, 0) AS removed_amount",
    )
