"""Run streaming queries, checkpointing to the output directory so that they can be resumed."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from verdigrid.sources.store import StoredTable

# Keep streaming state on executor disks instead of the heap, use changelog checkpointing, and
# share one state store per partition between both sides of a stream-stream join.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger interval and micro-batch size for a streaming query.

    Without an ``interval`` such as ``"10 minutes"``, the query processes all available data and
    then stops. Without ``files_per_batch``, each micro-batch is limited by its size in bytes.
    """

    interval: str | None = None
    files_per_batch: int | None = None


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    location: str,
    trigger_settings: TriggerSettings,
) -> None:
    """Run the query until it terminates, with RocksDB state unless the session overrides it."""
    trigger = (
        {"processingTime": trigger_settings.interval}
        if trigger_settings.interval
        else {"availableNow": True}
    )
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{location}/progress"
    )
    with _with_default_settings(spark, _ROCKSDB_STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stream_into_table(
    stream_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
    trigger_settings: TriggerSettings,
    output_mode: str = "append",
) -> DataFrame:
    """Update ``table`` by calling ``process_batch`` on each micro-batch, then return its contents.

    Spark may replay the last batch after a restart, so ``process_batch`` must be idempotent.
    """
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    run_stream(spark, writer, table.folder.location, trigger_settings)
    if not table.exists():
        process_batch(spark.createDataFrame([], stream_df.schema), -1)
    return table.read()


def append_idempotent(
    table: StoredTable,
    build_df: Callable[[], DataFrame],
    batch_id: int,
    **metadata: Any,
) -> None:
    """Append ``build_df()`` unless ``batch_id`` is the last batch committed to the table."""
    if table.notes().get("batch_id") != batch_id:
        table.append(build_df(), batch_id=batch_id, **metadata)


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply a group of related settings, unless the session already sets any of them."""
    if any(spark.conf.get(name, None) is not None for name in settings):
        settings = {}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
