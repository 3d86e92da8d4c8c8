"""Replay a stored table through a streaming job for backfills and backtests."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tapewatch.sources.inbox import Inbox
from tapewatch.sources.scratch import get_shared_folder


@dataclass(frozen=True)
class Replay:
    """A replay source. Advancing `arrivals` delivers the next batch in `batch_ids` to the initially empty `inbox`."""

    inbox: Inbox
    batch_ids: list[int]
    arrivals: Iterator[int]


@contextmanager
def replay(table: DataFrame) -> Iterator[Replay]:
    """Stage a table's batches for delivery one at a time in ascending order, and clean up on exit."""
    spark = table.sparkSession
    with get_shared_folder(spark).temporary_child("tapewatch-inbox") as temp_dir:
        inbox = Inbox(spark, temp_dir.path, dict(table.dtypes))
        with inbox.staging(table) as staging_dir:
            batch_ids = staging_dir.numbered("batch_id")

            def deliver_batches() -> Iterator[int]:
                for batch_id in batch_ids:
                    inbox.deliver(staging_dir, batch_id)
                    yield batch_id

            yield Replay(inbox, batch_ids, deliver_batches())
