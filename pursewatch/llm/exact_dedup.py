"""Find exact duplicate texts by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to give each distinct block an integer id
(its ``name``). Adjacent ids are then paired and the pairs are assigned ids in the same way, level
by level, until each text has a single id. Two texts get the same id at the same level only if they
are byte-identical, so collisions cannot merge them. Texts are shuffled once, as blocks; each later
level shuffles half as many integers as the previous one.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursewatch.llm.frames import (
    DOCUMENT_KEY_EXPR,
    TEXT_EXPR,
    join_on_document_key,
    find_hot_keys,
    filter_by_document_keys,
    store,
    with_group_aggregates,
)
from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import join_lookup

BLOCK_BYTES = 2048

_NUM_BUCKETS = 1 << 24
_HARMLESS_COPIES = 500


def mark_copies(
    docs: DataFrame, compared: str = TEXT_EXPR, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``keep_id`` (the largest id among duplicates), ``group_size`` (in rows) and ``kept``.

    ``compared`` is a SQL expression over ``text`` that lets callers normalise before comparing.
    Null and empty texts are treated as equal. A null id ranks below any other id. Rows with the
    same id and text each count towards ``group_size`` and get the same values.
    """
    return join_on_document_key(
        docs, _find_duplicate_groups(docs, compared, block_bytes)
    )


def drop_exact_duplicates(
    docs: DataFrame, compared: str = TEXT_EXPR, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id. Columns are unchanged."""
    return filter_by_document_keys(
        docs, _find_duplicate_groups(docs, compared, block_bytes).filter("kept")
    )


def assign_content_ids(
    docs: DataFrame,
    compared: str = TEXT_EXPR,
    block_bytes: int = BLOCK_BYTES,
    shelves: int = _NUM_BUCKETS,
) -> DataFrame:
    """Return each ``document`` key with its content id (``level``, ``name``) and ``rows`` count.

    Content ids depend only on the set of texts, not on row order, partitioning or retries.
    ``shelves`` is the number of hash buckets.
    """
    blocks_df = _split_into_blocks(docs, compared, block_bytes)
    resolved_dfs = []
    for level in count():
        block_ids_df = store(_name(blocks_df, shelves))
        resolved_dfs.append(
            block_ids_df.filter("width = 1").withColumn("level", F.lit(level))
        )
        pending_df = block_ids_df.filter("width > 1")
        if pending_df.isEmpty():
            break
        blocks_df = _pair_adjacent_blocks(pending_df)
    content_ids_df = reduce(DataFrame.unionByName, resolved_dfs)
    return aggregate(content_ids_df, ["document", "level", "name"], rows="sum(rows)")


def _find_duplicate_groups(
    docs: DataFrame, compared: str, block_bytes: int
) -> DataFrame:
    content_ids_df = assign_content_ids(docs, compared, block_bytes)
    aggregations = {"keeper": ("max", "document"), "group_size": ("sum", "rows")}
    return with_group_aggregates(
        content_ids_df, ["level", "name"], **aggregations
    ).selectExpr(
        "document",
        "keeper.doc_id AS keep_id",
        "group_size",
        "document = keeper AS kept",
    )


def _split_into_blocks(docs: DataFrame, compared: str, size: int) -> DataFrame:
    """Split each text into ``width`` blocks indexed by ``place``. An empty text has one block."""
    return (
        docs.selectExpr(
            f"{DOCUMENT_KEY_EXPR} AS document",
            f"binary(coalesce({compared}, '')) AS bytes",
        )
        .selectExpr("*", f"int(greatest(ceil(length(bytes) / {size}), 1)) AS width")
        .selectExpr("*", "explode(sequence(0, width - 1)) AS place")
        .selectExpr(
            "document",
            "width",
            "place",
            "bigint(place = 0) AS rows",
            f"substring(bytes, place * {size} + 1, {size}) AS content",
        )
    )


def _pair_adjacent_blocks(block_ids_df: DataFrame) -> DataFrame:
    """Pair adjacent block ids to form the next level. A leftover last id is paired with null."""
    pair_members_df = block_ids_df.selectExpr(
        "document",
        "shiftright(width + 1, 1) AS width",
        "shiftright(place, 1) AS place",
        "rows",
        "IF(place % 2 = 0, name, NULL) AS former",
        "IF(place % 2 = 1, name, NULL) AS latter",
    )
    return aggregate(
        pair_members_df,
        ["document", "width", "place"],
        rows="sum(rows)",
        content="struct(max(former) AS former, max(latter) AS latter)",
    )


def _name(blocks_df: DataFrame, shelves: int) -> DataFrame:
    """Replace ``content`` with ``name``, an id made of its bucket and its dense rank within it.

    The hash bucket (``shelf``) only distributes the sort across tasks. Skewed buckets are
    deduplicated before sorting, and their ids are then joined back to the original rows.
    """
    rank_expr = "dense_rank() OVER (PARTITION BY shelf ORDER BY content)"
    block_id = F.expr(f"shiftleft(shelf, 32) + {rank_expr}")
    bucketed_df = blocks_df.withColumn(
        "shelf", F.expr(f"pmod(xxhash64(content), {shelves})")
    )
    hot_buckets = find_hot_keys(bucketed_df, "shelf", _HARMLESS_COPIES)
    block_ids_df = bucketed_df.filter(~F.col("shelf").isin(hot_buckets)).withColumn(
        "name", block_id
    )
    if hot_buckets:
        skewed_df = bucketed_df.filter(F.col("shelf").isin(hot_buckets))
        lookup_df = (
            skewed_df.select("shelf", "content").distinct().withColumn("name", block_id)
        )
        block_ids_df = block_ids_df.unionByName(
            join_lookup(skewed_df, lookup_df, ["shelf", "content"])
        )
    return block_ids_df.drop("shelf", "content")
