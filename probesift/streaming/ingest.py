"""Streaming ingestion with restart safety.

Both jobs read a folder of Parquet files as a file stream and handle each
micro-batch in ``foreachBatch``.  Output is keyed by the batch id: a batch
that is replayed after a failure rewrites exactly its own output, and the
checkpoint makes a restarted query skip files already committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from probesift.sources import extract as X
from probesift.sources.reports import read_history, remove_version, upsert_history

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def start_extract_stream(spark: SparkSession, landing: str, schema: T.StructType, table: str,
                         quarantine: str, checkpoint: str, files_per_batch: int = 4,
                         available_now: bool = True) -> StreamingQuery:
    """Parse export-line files as they land; append typed rows and quarantined lines per batch.

    Each landing file must hold whole export files (all lines of a file_name),
    so a record and its header always arrive in the same batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        split = X.split_lines(batch)
        X.typed_records(split.records, schema).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        split.quarantine.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")

    stream = (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The rows all committed batches wrote."""
    return spark.read.parquet(table).drop("batch")


def start_report_stream(spark: SparkSession, source: str, schema: T.StructType, history: str,
                        checkpoint: str, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Upsert report rows into the history table as they land, one history version per batch.

    Versions this query wrote itself are removed once two newer versions
    exist, so readers of the latest version are never cut off.
    """
    written: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_history(spark, history, batch, batch_id)
        written.append(batch_id)
        while len(written) > 2:
            remove_version(spark, history, written.pop(0))

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_report_history(spark: SparkSession, history: str) -> DataFrame | None:
    """The latest complete version of the streamed history."""
    return read_history(spark, history)
