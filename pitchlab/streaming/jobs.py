"""Streaming plumbing: reading a message table as a stream and running a
query to a checkpointed sink until the available input is processed."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.sources.tables import EEG_MESSAGES_SCHEMA


def message_stream(spark: SparkSession, folder: str, table: str = "eeg_messages",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``table`` in ``folder`` as a stream, oldest file first, whether it
    is one Parquet file or a folder of them. All files there are make one
    micro-batch unless ``max_files_per_trigger`` says otherwise. Any streaming
    source with the same columns can replace it."""
    reader = spark.readStream.schema(EEG_MESSAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern, unlike a plain path, takes a single file as well as a folder.
    return reader.parquet(f"{folder}/{table}.parque[t]")


def run_to_parquet(stream: DataFrame, out: str, checkpoint: str, name: str | None = None) -> None:
    """Append a stream to a Parquet table until the available input is done.

    The file sink commits each batch in its log together with the checkpoint,
    so a restart with the same checkpoint adds no row twice and loses none.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


def start_sink(stream: DataFrame, checkpoint: str, sink: str = "parquet", path: str | None = None,
               processing_time: str | None = "60 seconds", output_mode: str = "append"):
    """Start a stream into ``sink`` (``parquet``, ``console`` or another
    format) with a checkpoint; every ``processing_time`` a micro-batch runs,
    or, with ``processing_time=None``, all available input is processed and
    the query stops. Returns the running ``StreamingQuery``."""
    writer = (stream.writeStream.format(sink).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if path:
        writer = writer.option("path", path)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_batches(stream: DataFrame, per_batch, out: str, checkpoint: str) -> None:
    """Apply ``per_batch`` (a batch DataFrame function) to every micro-batch
    and keep each result in its own ``batch_id`` partition of ``out``, until
    the available input is processed.

    Nothing is kept as streaming state. A batch replayed after a failure
    overwrites only its own partition, so replays are idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        per_batch(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def summed_batches(spark: SparkSession, out: str, keys: list[str], counts: list[str],
                   schema: str) -> DataFrame:
    """Per key, the sum of the per-batch counts written by :func:`run_batches`."""
    data = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(out)
    return data.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])
