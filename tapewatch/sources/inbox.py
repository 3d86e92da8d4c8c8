"""A landing directory that receives complete batches and is read as a stream."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tapewatch.schema import TableSchema, to_ddl
from tapewatch.sources.files import Folder
from tapewatch.time_limits import check_deadline

_PARTITION_SCHEMA: TableSchema = {"batch_id": "bigint", "delivery": "int"}
_MARKER_FILE = "notice.txt"
_PARQUET_READ_OPTIONS = {"pathGlobFilter": "*.parquet"}


class Inbox:
    """A fixed-schema Parquet dataset with one ``batch_id=N/delivery=K`` partition per delivery.

    Baselines are computed per batch, so a stream must never read a partial batch. Batches are
    written in parallel to a hidden staging directory and then published with a rename. A batch
    has multiple deliveries only if records were added to it later.
    """

    def __init__(self, spark: SparkSession, path: str, schema: TableSchema):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._layout = schema
        # Spark puts partition columns last.
        self._schema = to_ddl(
            {
                name: sql_type
                for name, sql_type in schema.items()
                if name not in _PARTITION_SCHEMA
            }
            | _PARTITION_SCHEMA
        )

    def batch_ids(self) -> list[int]:
        """Return the ids of all delivered batches."""
        return self._folder.numbered("batch_id")

    @contextmanager
    def staging(self, df: DataFrame, compression: str = "snappy") -> Iterator[Folder]:
        """Stage batches in a directory hidden from streams. Undelivered batches are deleted on exit."""
        with self._folder.temporary_child("_staged") as staging_dir:
            df.write.mode("append").partitionBy("batch_id").parquet(
                staging_dir.path, compression=compression
            )
            yield staging_dir

    def deliver(self, staging_dir: Folder, batch_id: int) -> None:
        """Publish a staged batch together with its marker file."""
        check_deadline()
        source_dir = staging_dir / f"batch_id={batch_id}"
        batch_dir = self._folder / f"batch_id={batch_id}"
        source_dir.write_text(_MARKER_FILE, "delivered\n")
        batch_dir.create()
        source_dir.move_to(
            batch_dir / f"delivery={len(batch_dir.numbered('delivery'))}"
        )

    def read(self) -> DataFrame:
        """Read all delivered rows."""
        return self._scan(self._folder)

    def read_delivery(self, batch_id: int, delivery: int) -> DataFrame:
        """Read a single delivery without listing the other partitions."""
        return self._scan(self._folder / f"batch_id={batch_id}/delivery={delivery}")

    def stream(self) -> DataFrame:
        """Read all delivered rows as a stream. Each micro-batch includes every pending batch."""
        reader = self._spark.readStream.schema(self._schema).options(
            **_PARQUET_READ_OPTIONS
        )
        return reader.parquet(self._folder.path).select(*self._layout)

    def notices(self) -> DataFrame:
        """Stream the `batch_id` and `delivery` of each marker file, one per micro-batch, oldest first."""
        reader = self._spark.readStream.schema(
            to_ddl({"value": "string", **_PARTITION_SCHEMA})
        )
        return (
            reader.options(pathGlobFilter=_MARKER_FILE, maxFilesPerTrigger=1)
            .text(self._folder.path)
            .select(*_PARTITION_SCHEMA)
        )

    def _scan(self, directory: Folder) -> DataFrame:
        reader = self._spark.read.schema(self._schema).options(
            basePath=self._folder.path, **_PARQUET_READ_OPTIONS
        )
        return reader.parquet(directory.path).select(*self._layout)
