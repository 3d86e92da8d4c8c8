"""Base class for streaming monitors."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from tapewatch.operators.cleaning import CLEANING_FIELDS
from tapewatch.operators.messages import decode_messages
from tapewatch.schema import TRADE
from tapewatch.sources.epochs import Epoch
from tapewatch.streaming.drain import drain
from tapewatch.streaming.replay import replay


@dataclass
class Monitor(ABC):
    """A streaming job that incrementally maintains a single result.

    The checkpoint, state and output are all stored under `folder`, so a new process using the same
    folder resumes where the previous one stopped, without losing or duplicating output.
    """

    spark: SparkSession
    folder: str

    output_mode: ClassVar[str] = "append"
    # Trade fields required by `prepare`. The others are dropped during replay.
    reads: ClassVar[tuple[str, ...]] = (*CLEANING_FIELDS, "timestamp")

    @abstractmethod
    def prepare(self, records_df: DataFrame) -> DataFrame:
        """Apply the transformations that run on the streaming DataFrame of trade records."""

    @abstractmethod
    def store(self, batch_df: DataFrame, epoch: Epoch) -> None:
        """Process one micro-batch of prepared rows. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from storage."""

    def drain(
        self, stream_df: DataFrame, arrivals: Iterable[object] | None = None
    ) -> None:
        """Process the trade records or messages added to the stream since the last drain, plus any `arrivals`."""
        records_df = (
            decode_messages(stream_df)
            if "msg_value" in stream_df.columns
            else stream_df
        )
        drain(
            self.prepare(records_df),
            f"{self.folder}/checkpoint",
            self.store,
            self.output_mode,
            arrivals,
        )

    def replay(self, df: DataFrame) -> DataFrame:
        """Replay a stored table through the monitor, one epoch per batch, and return the final result."""
        unused_fields = [field for field in TRADE if field not in self.reads]
        with replay(df.drop(*unused_fields)) as source:
            self.drain(source.inbox.stream(), source.arrivals)
        return self.result()
