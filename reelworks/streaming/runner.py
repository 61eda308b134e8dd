"""Write streams to the warehouse, committing each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelworks.operators.bloom import narrowed_to
from reelworks.sources.layout import TIME_PARTITIONING, HashPartitioning
from reelworks.sources.schemas import VIEW_KEY
from reelworks.sources.scratch import materialize, scratch_scope
from reelworks.sources.upkeep import compact_small_folders
from reelworks.sources.warehouse import Commit, Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a stream.

    By default a job processes the available files and stops; the next run resumes from its checkpoint. With an
    ``interval`` such as ``"1 minute"`` it keeps running. ``files_per_batch`` limits the size of a micro-batch.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def run_update_stream(
    tables: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Commit], None],
    trigger_config: TriggerConfig,
    log: str | None = None,
) -> None:
    """Run a stream in update mode, calling ``process_batch`` to stage each micro-batch in a commit.

    If ``log`` names a deduplication log table, ``process_batch`` receives each distinct row only once.
    """
    spark = tables.spark
    progress_key = f"stream/{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Even a replayed batch must be computed to update the stream's state. Read it back in the caller's
            # session, because the stream's session runs without adaptive query execution and cannot split hot keys.
            df = materialize(batch.distinct() if log else batch, spark)
            last_batch_id = tables.progress(progress_key)
            if last_batch_id is None or batch_id > last_batch_id:
                with tables.commit({progress_key: batch_id}) as commit:
                    if log in tables:
                        df = materialize(
                            df.subtract(read_log_for_keys(tables, log, df))
                        )
                    if log:
                        commit.append(log, df)
                    process_batch(df, commit)
                compact_small_folders(tables, *commit.writes)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    # A reload drops the stream's tables, so each generation uses a new checkpoint to reprocess the whole feed.
    checkpoint = (
        f"_streams/{name}-{tables.generation}"
        if tables.generation
        else f"_streams/{name}"
    )
    query = writer.option("checkpointLocation", tables.folder / checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if tables.progress(progress_key) is None:
        # No input has arrived yet. Process an empty batch so the output tables still exist.
        with tables.commit() as commit:
            process_batch(spark.createDataFrame([], stream_df.schema), commit)


def read_log_for_keys(tables: Warehouse, log: str, batch: DataFrame) -> DataFrame:
    """Read log entries for a materialized batch's keys: the log's hash partition key, or otherwise the view key."""
    if log not in tables:
        return batch.limit(0)
    if isinstance(TIME_PARTITIONING[log], HashPartitioning):
        return narrowed_to(
            tables.around(log, batch), batch, TIME_PARTITIONING[log].columns
        ).select(batch.columns)
    return narrowed_to(tables.during(log, batch), batch, VIEW_KEY).select(batch.columns)


def read_affected_groups(
    tables: Warehouse, name: str, batch: DataFrame, group_cols: Sequence[str]
) -> list[DataFrame]:
    """Read a table's rows for the groups in a batch. Returns an empty list if the table does not exist yet."""
    return (
        [narrowed_to(tables.around(name, batch), batch, group_cols)]
        if name in tables
        else []
    )
