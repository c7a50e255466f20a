"""Run streaming jobs over Parquet source directories with exactly-once micro-batch commits."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiffinhouse.catalog import Table
from tiffinhouse.storage.scratch import checkpoint
from tiffinhouse.storage.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

FILES_PER_BATCH = 256


class StreamJob(ABC):
    """Base class for jobs that merge each micro-batch into warehouse tables.

    Attributes:
        name: Job name, used in the checkpoint path and the warehouse key for the last committed batch ID.
        inputs: The tables that the job reads as streams.
        outputs: The tables that the job writes.
    """

    name: str
    inputs: Sequence[Table]
    outputs: Sequence[Table]

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self._batch_mark = f"stream.{self.name}"

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Parse, validate and combine the input streams using stateless, row-level transformations."""

    @abstractmethod
    def apply(self, transaction: Transaction, batch: DataFrame) -> None:
        """Merge one micro-batch of prepared rows into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's latest committed output."""

    def commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply and commit a micro-batch idempotently.

        Spark replays a batch if the query stopped before recording it in the checkpoint. The batch ID is committed
        in the same transaction as the rows, so a replay can be detected and skipped.
        """
        last_batch_id = self.warehouse.mark(self._batch_mark)
        if last_batch_id == batch_id:
            log.info("%s skips the replay of batch %d", self.name, batch_id)
            return
        if last_batch_id is not None and last_batch_id > batch_id:
            raise RuntimeError(
                f"The checkpoint of {self.name} is at batch {batch_id}, but its tables at {last_batch_id}."
            )
        with self.warehouse.transaction() as transaction:
            self.apply(transaction, checkpoint(batch))
            transaction.set_mark(self._batch_mark, batch_id)

    def start(
        self,
        input_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start streaming from `<input_dir>/<input name>`, resuming from the job's checkpoint.

        With a trigger `interval` such as '1 minute', the query keeps polling; otherwise it processes all available
        data and stops.
        """
        checkpoint_path = f"{self.warehouse.root}/_streams/{self.name}"
        if self.warehouse.mark(
            self._batch_mark
        ) is not None and not self.warehouse.file_system.exists(checkpoint_path):
            raise RuntimeError(
                f"{self.name} has committed batches, but its checkpoint at {checkpoint_path} is gone."
            )
        reader = self.warehouse.spark.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        )
        streams = [
            reader.schema(table.schema).parquet(f"{input_dir}/{table.name}")
            for table in self.inputs
        ]
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.commit_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", checkpoint_path).start()
