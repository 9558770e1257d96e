"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pursewatch.primitives.sizing import estimate_bytes, get_shuffle_partitions
from pursewatch.primitives.storage import materialise

BROADCAST_SETTING = "spark.pursewatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Size estimates come from compressed files, so scale them up before checking the threshold.
_COMPRESSION_FACTOR = 8
_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}
_HASHED_NUMBER_BYTES = 64
_FEWEST_HOT_KEYS, _MOST_HOT_KEYS = 200, 20_000

# These give a Bloom filter false positive rate of about 1% until it reaches its maximum size.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 4
_MOST_WORDS = 1 << 20


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a ``lookup`` with few rows per key.

    Key comparison is null-safe, as in ``groupBy``. ``how`` is 'inner', 'left', 'left_semi' or
    'left_anti'. A lookup read only from small files is broadcast directly. Any other lookup is
    materialised uncompressed to measure its size, and broadcast if it is within
    ``spark.pursewatch.broadcastBytes``. Otherwise both sides are shuffled, with hot keys salted.
    """
    lookup, can_broadcast = measure_lookup(lookup)
    if not can_broadcast:
        return _join_salted(rows, lookup, keys, how)
    return join_null_safe(rows, F.broadcast(lookup), keys, how)


def join_sparse(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe join where ``lookup`` matches few of ``rows``, without shuffling the rest.

    ``how`` is as in ``join_lookup``. If ``lookup`` is known to be small, it is broadcast. Otherwise
    a size-bounded Bloom filter of its keys is broadcast to pre-filter ``rows`` for the exact join.
    Both sides are then read more than once, so ``lookup`` should be materialised.
    """
    if is_known_broadcastable(lookup) or _is_small_numeric_table(lookup):
        return join_null_safe(rows, F.broadcast(lookup), keys, how)
    cast_keys = lookup.select(
        [F.col(key).try_cast(rows.schema[key].dataType).alias(key) for key in keys]
    )
    bloom, might_contain = build_bloom_filter(cast_keys)
    joined = join_null_safe(
        rows.join(bloom, might_contain, "left_semi"), lookup, keys, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        rows.join(bloom, might_contain, "left_anti"), allowMissingColumns=True
    )


def build_bloom_filter(keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return a Bloom filter table (``_word``, ``_bits``) and a join condition to probe it.

    A row matches at most one word. Every row in ``keys`` matches, and false positives are rare.
    """
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = f"shiftrightunsigned({key_hash}, {6 * _BITS_PER_KEY}) % {num_words}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * bit}) & 63))"
        for bit in range(_BITS_PER_KEY)
    )
    bloom = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return F.broadcast(bloom), F.expr(
        f"_word = {word_index} AND (({bitmask}) & ~_bits) = 0"
    )


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the broadcast threshold, in bytes, for the session of ``df``."""
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def is_known_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is safe to broadcast based on its size estimate alone."""
    return estimate_bytes(df) * _COMPRESSION_FACTOR <= get_broadcast_threshold(df)


def measure_lookup(lookup: DataFrame) -> tuple[DataFrame, bool]:
    """Return the lookup, materialised if needed to measure it, and whether it can be broadcast."""
    if is_known_broadcastable(lookup):
        return lookup, True
    materialised = materialise(lookup, _UNCOMPRESSED_OPTIONS)
    return materialised, estimate_bytes(materialised) <= get_broadcast_threshold(
        materialised
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Does not handle skew."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    return joined.drop(*right_aliases.values())


def with_scalars(rows: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame, such as grand totals, using a scalar subquery."""
    scalars = scalars_df.selectExpr("struct(*)").scalar().alias("_scalars")
    return rows.select("*", scalars).selectExpr("* EXCEPT (_scalars)", "_scalars.*")


def _is_small_numeric_table(df: DataFrame) -> bool:
    """Return whether ``df`` is all numeric and small enough to broadcast.

    Numeric types are fixed-width, so the size can be estimated from the row count.
    """
    if not all(isinstance(field.dataType, NumericType) for field in df.schema):
        return False
    return df.count() * len(
        df.columns
    ) * _HASHED_NUMBER_BYTES <= get_broadcast_threshold(df)


def _join_salted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys salted across partitions, replicating their lookup rows for each salt."""
    key_hash = f"xxhash64({', '.join(keys)})"
    num_salts = get_shuffle_partitions(rows)
    hot_hashes = _find_hot_key_hashes(rows, key_hash, num_salts)
    if not hot_hashes:
        return join_null_safe(rows, lookup.hint("merge"), keys, how)
    is_hot = f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
    # Use a deterministic salt so that a retried task sends each row to the same partition.
    bigint_columns = [f"`{name}`" for name, dtype in rows.dtypes if dtype == "bigint"]
    salt = f"pmod(hash({', '.join(['spark_partition_id()', *bigint_columns])}), {num_salts})"
    salted = rows.selectExpr("*", f"IF({is_hot}, {salt}, 0) AS _salt")
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0))) AS _salt"
    )
    return join_null_safe(salted, replicated.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_key_hashes(
    rows: DataFrame, key_hash: str, num_partitions: int
) -> list[int]:
    """Return hashes of keys frequent enough to fill a partition, using a bounded top-k sketch."""
    top_k = min(max(num_partitions, _FEWEST_HOT_KEYS), _MOST_HOT_KEYS)
    total_rows, hash_counts = rows.selectExpr(
        "count(*)", f"approx_top_k({key_hash}, {top_k}, {10 * top_k})"
    ).first()
    return [value for value, count in hash_counts if count * top_k > total_rows]
