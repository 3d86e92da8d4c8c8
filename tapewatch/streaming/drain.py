"""Run a streaming query until all available data has been processed."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future
from threading import Event

from pyspark.sql import DataFrame

from tapewatch.sources.epochs import Epoch
from tapewatch.sources.scratch import scratch_scope
from tapewatch.time_limits import check_deadline

_POLL_INTERVAL_SECONDS = 1


def drain(
    stream_df: DataFrame,
    checkpoint_path: str,
    write_batch: Callable[[DataFrame, Epoch], object],
    output_mode: str = "append",
    arrivals: Iterable[object] | None = None,
) -> None:
    """Resume from `checkpoint_path`, pass all available data to `write_batch`, then stop.

    If `arrivals` is given, each iteration must add data to the source. The query keeps running, and the
    iterator advances only after the previous data is written, so each arrival gets its own epoch.

    If `write_batch` fails, the error propagates and the next call retries the same epoch.
    """
    # The query id is available only after start() returns, which may be after the first epoch begins.
    stream_id: Future[str] = Future()
    batch_written = Event()

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, Epoch(stream_id.result(), epoch_id))
        batch_written.set()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", checkpoint_path)
    query = (writer.trigger(availableNow=True) if arrivals is None else writer).start()
    try:
        stream_id.set_result(query.id)
        if arrivals is None:
            while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
                check_deadline()
            return
        query.processAllAvailable()
        batch_written.clear()
        for _ in arrivals:
            query.processAllAvailable()
            # processAllAvailable() can return early if a source poll began just before the data arrived.
            if not batch_written.is_set():
                query.processAllAvailable()
            batch_written.clear()
    finally:
        query.stop()
