"""Stream incoming files and apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemart.parallel import parallel_map
from casemart.sources.schemas import SourceTable
from casemart.storage.files import escape_glob_path
from casemart.storage.store import Transaction, Store, create_empty_df

FILES_PER_BATCH = 1000

_SOURCE_FILE_COLUMN = "_arrived_in"


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table: SourceTable,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(input_dir)).withColumn(
        _SOURCE_FILE_COLUMN, F.col("_metadata.file_path")
    )


@dataclass(frozen=True)
class StreamSink:
    """An idempotent sink that applies micro-batches of ``source`` rows to a stored table.

    Each batch's changes are committed together with its batch ID. Spark replays any batch it did not
    record as complete, and the ID lets the sink skip one that was already applied.
    """

    table: str
    source: SourceTable
    apply: Callable[[Transaction, DataFrame], None]

    def start(
        self, stream_df: DataFrame, store: Store, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "5 minutes".

        Without an interval, the query processes all available files and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, batch_id: self._deliver(store, batch_df, batch_id)
            )
            .option("checkpointLocation", f"{store.folder}/progress/{self.table}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame, store: Store) -> DataFrame:
        """Process all new files since the last run, and return the stored table."""
        self.start(stream_df, store).awaitTermination()
        if not store.current().has(self.table):
            with store.publishing() as txn:
                self.apply(
                    txn, create_empty_df(stream_df.sparkSession, stream_df.schema)
                )
        return store.read(self.table)

    def _deliver(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_query_id, last_batch_id = (
            store.current().notes.get("batches", {}).get(self.table, (query_id, -1))
        )
        if last_query_id != query_id:
            raise RuntimeError(
                f"the progress of {self.table} is lost; feed a new folder instead"
            )
        if batch_id > last_batch_id:
            self._check_files(batch_df)
            with store.publishing() as txn:
                self.apply(txn, batch_df)
                txn.notes.setdefault("batches", {})[self.table] = (query_id, batch_id)

    def _check_files(self, batch_df: DataFrame) -> None:
        """Validate each input file's schema, since the declared schema silently reads missing columns as null."""
        if _SOURCE_FILE_COLUMN in batch_df.columns:
            spark = batch_df.sparkSession
            files = [
                escape_glob_path(unquote(file))
                for (file,) in batch_df.select(_SOURCE_FILE_COLUMN).distinct().collect()
            ]
            parallel_map(
                spark,
                lambda file: self.source.require_columns(spark.read.parquet(file)),
                files,
            )
