"""Helpers for reading file streams and starting Structured Streaming jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartlens.sources.batched_tables import AppendTable
from cartlens.sources.schemas import RAW_SCHEMAS
from cartlens.sources.scratch import scratch_scope, stage
from cartlens.sources.storage import join_path, list_dir

# State has one entry per order or payment ever seen, so it is kept on disk rather than on the
# heap. Changelog checkpointing is on, row count tracking is off, and each join uses one store.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

_START_LOCK = Lock()


class CheckpointMismatchError(RuntimeError):
    """Raised when a job's checkpoint is out of sync with its output tables."""


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state partitioning options for a streaming job.

    With an `interval` such as '1 minute', the job runs until stopped; without one, it processes
    the available data and stops. `state_partitions` only takes effect on a job's first run and
    defaults to the session's shuffle partitions.
    """

    interval: str | None = None
    state_partitions: int | None = None


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the raw table's schema.

    The file limit bounds micro-batch size after a backlog; remaining files go to later batches.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(str(path))


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key across its entire history, without a watermark.

    Spark's streaming deduplication does not pre-aggregate, so it would shuffle every duplicate of
    a hot key to one task. To limit skew, each Arrow batch is deduplicated locally first.
    """
    key_cols = list(key_cols)

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.filter(
                ~batch.select(key_cols).to_pandas().duplicated().to_numpy()
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_cols
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily materialize a micro-batch so that reusing it does not repeat state updates."""
    with scratch_scope(rows.sparkSession):
        yield stage(rows)


def start_job(
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    tables: Sequence[AppendTable],
    target: str,
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the named job. `write_batch` must write each micro-batch to all `tables`."""
    checkpoint = join_path(target, "_checkpoints", name)
    _validate_checkpoint(stream_df.sparkSession, checkpoint, tables)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    settings = dict(_ROCKSDB_STATE_CONFIG)
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    with _START_LOCK, _override_session_settings(stream_df.sparkSession, settings):
        return writer.start()


def _validate_checkpoint(
    spark: SparkSession, checkpoint: str, tables: Sequence[AppendTable]
) -> None:
    """Raise an error if any table's last batch ID is inconsistent with the checkpoint.

    Tables skip batch IDs they already contain. A new checkpoint restarts at batch 0, so its rows
    would be silently dropped. A new table with an existing checkpoint would miss all earlier rows.
    """

    def get_last_batch_id(log_dir: str) -> int:
        file_names = list_dir(spark, join_path(checkpoint, log_dir))
        return max((int(name) for name in file_names if name.isdigit()), default=-1)

    last_committed = get_last_batch_id("commits")
    last_started = get_last_batch_id("offsets")
    for table in tables:
        if not last_committed <= table.last_batch() <= last_started:
            raise CheckpointMismatchError(
                f"{table.folder} holds {table.last_batch() + 1} batches, but {checkpoint} records "
                f"{last_committed + 1}; restore the one that was lost, or start on a new target"
            )


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Queries copy them at startup, so restoring is safe."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
