"""Helpers to start streaming queries and commit their micro-batches to a warehouse exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hearthgrid.scratch import scratch_scope
from hearthgrid.sources.warehouse import Warehouse


def start(
    writer: DataStreamWriter, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Process all available data and stop, or run in the background given a `trigger_interval` such as '1 minute'.

    The checkpoint is stored inside the output directory because neither is valid without the other.
    """
    writer = writer.option("checkpointLocation", f"{root}/_stream")
    if trigger_interval:
        return writer.trigger(processingTime=trigger_interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def start_transactional_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Process each micro-batch in a single transaction. A warehouse supports only one stream.

    The batch id is committed atomically with the tables, so a batch that Spark replays after a crash is skipped.
    Old table versions expire after each batch according to the warehouse's retention policy. Increase its
    `kept_copies` if reads can take longer than a batch.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= warehouse.notes.get("next_batch", batch_id):
            with scratch_scope(warehouse.spark), warehouse.transaction():
                process_batch(batch_df)
                warehouse.notes["next_batch"] = batch_id + 1
            warehouse.expire()

    query = start(
        stream.writeStream.foreachBatch(process_batch_once),
        warehouse.root,
        trigger_interval,
    )
    if not trigger_interval and "next_batch" not in warehouse.notes:
        # No data has arrived yet. Process an empty batch so that the tables exist for readers.
        process_batch_once(warehouse.spark.createDataFrame([], stream.schema), -1)
    return query
