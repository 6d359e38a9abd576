"""Run a streaming query that writes to stored tables through ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fieldclock.sources.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class Pace:
    """``files_per_batch`` caps the batch size. With ``poll_seconds`` the stream runs at that interval until stopped."""

    files_per_batch: int | None = None
    poll_seconds: float | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    pace: Pace,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its batch ID, and wait for the query to terminate.

    After a failure Spark replays the last batch with the same ID. Using that ID as the version of a
    ``KeyedTable`` makes the replay idempotent.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that stateful operators run exactly once, regardless of downstream reads.
        with scratch_scope(stream.sparkSession):
            process_batch(materialize(batch, stream.sparkSession), batch_id)

    trigger = (
        {"processingTime": f"{pace.poll_seconds} seconds"}
        if pace.poll_seconds
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
