"""Run NumPy code inside Spark tasks on Arrow batches of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pursewatch.primitives.shipping import register_module_by_value

register_module_by_value(__name__)

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 128 << 10


def with_batch_columns(
    df: DataFrame,
    input_exprs: Mapping[str, str],
    batch_fn: Callable[[pa.RecordBatch], Mapping[str, object]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to each slice of rows.

    Only ``input_exprs`` (named SQL expressions) are sent to Python; the first sizes the slices.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, batches), slice_bytes
        ):
            yield pa.RecordBatch.from_pydict(
                batch_fn(batch), arrow_schema
            ).to_struct_array()
        # The worker is reused by other operators, and Arrow would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()

    result_col = compute_columns(
        F.struct(*(F.expr(sql).alias(name) for name, sql in input_exprs.items()))
    )
    passthrough_cols = [
        f"`{name.replace('`', '``')}`" for name in df.drop(*output_schema.names).columns
    ]
    # The generator blocks predicate pushdown, which would evaluate the UDF a second time.
    return df.select(*passthrough_cols, F.inline(F.array(result_col)))


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so the first column exceeds ``target_bytes`` by at most one value."""
    for batch in batches:
        values = batch.column(0)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        lengths = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 8
        starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // target_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by integer ``key`` to about ``target_rows``, never splitting a key."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        remaining = pa.concat_batches([*pending, batch])
        keys = remaining[key].to_numpy()
        while len(keys) > target_rows and keys[target_rows - 1] != keys[-1]:
            end = np.searchsorted(keys, keys[target_rows - 1], "right")
            yield remaining.slice(0, end)
            remaining, keys = remaining.slice(end), keys[end:]
        pending = [remaining] if len(remaining) else []
    yield from pending


def sum_matrices(
    df: DataFrame,
    matrix_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum one matrix of ``shape`` per slice of ``df``, first within partitions, then by cell."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = sum(map(matrix_fn, slice_batches(batches)), np.zeros(shape)).ravel()
        cells = np.flatnonzero(values)
        yield pa.record_batch({"cell": cells, "value": values[cells]})

    partial_sums = df.mapInArrow(sum_partition, "cell long, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object along with its class, for executors that do not have this package."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)
