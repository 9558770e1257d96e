"""Helpers for starting the streaming jobs, all of which write through ``foreachBatch``."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pursewatch.primitives.storage import own_scratch
from pursewatch.session import ROCKSDB_STATE_SETTINGS

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a ``read`` function for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then return its output table."""
        self.query.awaitTermination()
        return self.read()


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Stream new and updated rows to ``process_batch``, resuming from the last checkpoint.

    Spark replays an incomplete micro-batch with the same ID, so ``process_batch`` must be
    idempotent. ``every`` is the trigger interval; without one, the query processes all available
    data and stops. Data materialised during a batch is cleaned up when the batch ends.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with own_scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_with_cleanup)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return writer.start(checkpointLocation=f"{output_dir}/checkpoint")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply RocksDB state store defaults while a query starts, without overriding session settings."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, ROCKSDB_STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
