"""Base class for streaming jobs, handling the input stream, checkpoint and state tables."""

import math
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barforge.runtime import new_scratch_path, tidy_scratch
from barforge.sources.inputs import INPUT_SCHEMAS, input_path, read_input
from barforge.sources.tables import Partitioning, StoredTable

REPLAY_BATCHES = 3


class StreamJob(ABC):
    """A streaming job that consumes one input table in ``data_dir``.

    The job stores its tables and checkpoint under ``<location>/<name>`` and resumes from there. If no location
    is given, it starts with empty state in a new scratch directory.
    """

    name: ClassVar[str]
    input_table: ClassVar[str]

    def __init__(self, spark: SparkSession, data_dir: str, location: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.location = location or new_scratch_path(spark, "stream")

    @abstractmethod
    def merge(self, batch_df: DataFrame) -> None:
        """Merge a micro-batch into the job's tables. Must be idempotent and safe to retry after a partial failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def watch(
        self, source_dir: str | None = None, files_per_batch: int = 1000
    ) -> DataFrame:
        """Stream Parquet files from ``source_dir`` (default: the input table) using the declared schema."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[self.input_table])
        source_dir = source_dir or input_path(self.data_dir, self.input_table)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or with ``availableNow`` if none is given."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with tidy_scratch(self.spark):
                self.merge(batch_df)

        writer = stream_df.writeStream.foreachBatch(process_batch)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.location}/{self.name}/checkpoint"
        ).start()

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all data available since the last checkpoint and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def replay(self, num_batches: int = REPLAY_BATCHES) -> DataFrame:
        """Replay the full, unmodified input table through a new job in about ``num_batches`` micro-batches.

        Micro-batches consume whole files, so a table with too few files is first copied into smaller ones.
        """
        input_df = read_input(self.spark, self.data_dir, self.input_table)
        source_dir = None
        if len(input_df.inputFiles()) < num_batches:
            source_dir = new_scratch_path(self.spark, "arrivals")
            input_df.write.option(
                "maxRecordsPerFile", math.ceil(input_df.count() / num_batches)
            ).parquet(source_dir)
            input_df = self.spark.read.schema(input_df.schema).parquet(source_dir)
        return self.drain(
            self.watch(
                source_dir, max(1, math.ceil(len(input_df.inputFiles()) / num_batches))
            )
        )

    def _table(
        self,
        table_name: str,
        schema: str,
        key: tuple[str, ...],
        partitioning: Partitioning,
    ) -> StoredTable:
        return StoredTable(
            self.spark,
            f"{self.location}/{self.name}/{table_name}",
            schema,
            key,
            partitioning,
        )
