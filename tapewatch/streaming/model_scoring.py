"""Score the message stream with a saved model, without relying on upstream labels."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tapewatch.models.classifiers import SuspicionModel
from tapewatch.models.features import FEATURE_INPUTS
from tapewatch.operators.cleaning import filter_valid_trades
from tapewatch.operators.scoring import BATCH_KEYS
from tapewatch.schema import MESSAGE_ID
from tapewatch.sources.epochs import Epoch, EpochTable
from tapewatch.sources.scratch import cached
from tapewatch.streaming.monitor import Monitor


@dataclass
class ModelScoring(Monitor):
    """Predicts the probability that the trade in each valid message is suspicious.

    Features are computed from the trade's own batch only, so predictions are unaffected by later
    batches, restarts or backlog size.
    """

    model_path: str

    def __post_init__(self) -> None:
        self._model = SuspicionModel.load(self.model_path)
        schema = {**MESSAGE_ID, "trade_id": "string", "probability": "double"}
        self._scores = EpochTable(self.spark, f"{self.folder}/model_scores", schema)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        record_id = xxhash64(*MESSAGE_ID).alias("record_id")
        return filter_valid_trades(records_df).select(
            *MESSAGE_ID, "trade_id", *FEATURE_INPUTS, record_id
        )

    def store(self, batch_df: DataFrame, epoch: Epoch) -> None:
        # Hot key detection also scans the trades, so cache them to parse the JSON only once.
        with cached(batch_df):
            self._scores.append(self._model.predict(batch_df, scope=BATCH_KEYS), epoch)

    def result(self) -> DataFrame:
        return self._scores.read()
