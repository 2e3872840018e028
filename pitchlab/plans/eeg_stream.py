"""Streaming EEG jobs: message tokens, per-minute token counts, vectors and
live anomaly alerts from a saved isolation forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.functions.columns import literal_rows
from pitchlab.operators import isolation_forest as iforest
from pitchlab.plans import eeg
from pitchlab.session import run_dir
from pitchlab.streaming import messages as msg
from pitchlab.streaming.jobs import message_stream, run_batches, run_to_parquet, summed_batches
from pitchlab.streaming.sessions import follow_sessions, sessions

DIM = 25


def stream_tokens(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Decode every message of the stream and split it into tokens."""
    out = out or run_dir(spark, "stream_tokens")
    run_to_parquet(msg.message_tokens(message_stream(spark, folder)), f"{out}/data",
                   f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/data")


def stream_window_dedup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Count equal tokens per one-minute arrival window, as a stream.

    Each micro-batch counts its own tokens (combined before shuffling) into
    its own partition; the result sums them per window and token. No state is
    kept and no row is dropped as late, since windows follow arrival time.
    """
    out = out or run_dir(spark, "stream_window_dedup")
    tokens = msg.message_tokens(message_stream(spark, folder))
    run_batches(tokens, msg.window_token_counts, f"{out}/data", f"{out}/checkpoint")
    return summed_batches(spark, f"{out}/data", ["window_start", "token"], ["count"],
                          "window_start TIMESTAMP, token STRING, count BIGINT")


def stream_vectors(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The valid vector tokens of each window, as 25-value arrays."""
    counted = stream_window_dedup(spark, folder, out)
    return msg.token_vectors(counted, DIM).select("window_start", "token", "features")


def alerts(messages: DataFrame, model: iforest.IsolationForestModel,
           late_tolerance: str | None = None) -> DataFrame:
    """Alerts from a message stream: each vector token once per window, scored
    by ``model`` and kept when the score reaches its threshold.

    De-duplication keeps the (window, token) pairs it has seen as state. With
    ``late_tolerance`` (such as ``"1 hour"``) a watermark on the window start
    bounds that state, at the price of ignoring rows later than that. For
    large or skewed streams :func:`alert_batches` keeps no such state.
    """
    tokens = msg.message_tokens(messages).withColumn(
        "window_start", msg.minute_window(F.col("publish_ts")))
    if late_tolerance:
        tokens = tokens.withWatermark("window_start", late_tolerance)
    unique = tokens.dropDuplicates(["window_start", "token"])
    vectors = msg.token_vectors(unique.select("window_start", "token"), DIM)
    scored = model.score(vectors)
    return scored.where(F.col("outlier_score") >= F.lit(model.threshold)).select(
        "window_start", "token", "outlier_score", F.lit(1.0).alias("predicted_label"))


ALERT_COLUMNS = ["window_start", "token", "outlier_score", "predicted_label"]
ALERT_SCHEMA = ("window_start TIMESTAMP, token STRING, outlier_score DOUBLE, "
                "predicted_label DOUBLE, batch_id BIGINT")


def alert_batches(messages: DataFrame, model: iforest.IsolationForestModel, out: str,
                  checkpoint: str, processing_time: str | None = None):
    """Run the alert stream into ``out``, one ``batch_id`` partition per
    micro-batch, until the available input is processed. With
    ``processing_time`` (such as ``"60 seconds"``) it goes on watching for new
    messages at that interval. Returns the ``StreamingQuery``, which is still
    running in that case.

    Per micro-batch: tokens that are not valid vectors are dropped, the rest
    are de-duplicated per (window, token) by a grouped aggregation that
    combines copies before shuffling, pairs that already alerted in an
    earlier batch are removed with an anti-join against ``out`` (a token
    always gets the same score, so pairs that did not alert need no memory),
    and the rest are scored and kept above the threshold. A replayed batch
    overwrites only its own partition and ignores its own earlier output, so
    restarts add no row twice and lose none; the alert table itself is the
    only state.
    """
    spark = messages.sparkSession
    # An empty partition makes the table readable before the first batch.
    empty = literal_rows(spark, [], ALERT_SCHEMA).drop("batch_id")
    empty.write.mode("overwrite").parquet(f"{out}/batch_id=-1")
    tokens = msg.message_tokens(messages).withColumn(
        "window_start", msg.minute_window(F.col("publish_ts")))
    valid = tokens.where(msg.parse_vector(F.col("token"), DIM).isNotNull()).select(
        "window_start", "token")

    def write(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.distinct().persist()
        lo, hi = pairs.agg(F.min("window_start"), F.max("window_start")).first()
        # Only earlier alerts in this batch's window range can match; the
        # range filter lets Parquet statistics skip the rest of the table.
        earlier = (spark.read.schema(ALERT_SCHEMA).parquet(out)
                   .where((F.col("batch_id") < batch_id)
                          & F.col("window_start").between(F.lit(lo), F.lit(hi)))
                   .select("window_start", "token"))
        fresh = pairs.join(earlier, ["window_start", "token"], "left_anti")
        scored = model.score(msg.token_vectors(fresh, DIM))
        (scored.where(F.col("outlier_score") >= F.lit(model.threshold))
         .select("window_start", "token", "outlier_score", F.lit(1.0).alias("predicted_label"))
         .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))
        pairs.unpersist()

    writer = valid.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts written by :func:`alert_batches`."""
    return spark.read.schema(ALERT_SCHEMA).parquet(out).select(*ALERT_COLUMNS)


def eeg_stream_alerts(spark: SparkSession, folder: str, out: str | None = None,
                      model_path: str | None = None) -> DataFrame:
    """Stream alerts from the headset messages into a checkpointed Parquet
    table, scored by a saved model: the one at ``model_path``, or else one
    built from the readings and saved under ``out/model`` first."""
    out = out or run_dir(spark, "eeg_stream_alerts")
    if model_path is None:
        model_path = f"{out}/model"
        eeg.build_and_save(spark, folder, model_path)
    model = iforest.load(spark, model_path)
    alert_batches(message_stream(spark, folder), model, f"{out}/alerts", f"{out}/checkpoint")
    return read_alerts(spark, f"{out}/alerts")


MONITOR_SCHEMA = ("producer STRING, window_start TIMESTAMP, digest BINARY, outlier_score DOUBLE, "
                  "alert BOOLEAN, day DATE, batch_id BIGINT")


def monitor(messages: DataFrame, model: iforest.IsolationForestModel, out: str, checkpoint: str,
            processing_time: str = "60 seconds"):
    """Watch headset messages until the returned ``StreamingQuery`` is stopped.

    Every cycle takes the messages that arrived since the last one, drops the
    vectors that their producer already sent in the same minute, scores the
    others and adds them to ``out``. So a vector counts once and an alert comes
    out once, in the cycle (``batch_id``) that finds it, however late or often
    its message arrives. ``out`` is the only state: it is partitioned by day, and
    a cycle reads just the days that its messages belong to. A cycle that runs
    again after a failure replaces its own rows.
    """
    spark = messages.sparkSession
    tokens = msg.message_tokens(messages, keep=("producer", "publish_ts"))
    vectors = msg.token_vectors(tokens, DIM).select(
        "producer", msg.minute_window(F.col("publish_ts")).alias("window_start"),
        F.unhex(F.sha2(F.col("token"), 256)).alias("digest"), "features")

    def cycle(batch: DataFrame, batch_id: int) -> None:
        found = batch.groupBy("producer", "window_start", "digest").agg(
            F.first("features").alias("features")).withColumn("day", F.to_date("window_start")).persist()
        days = [r.day for r in found.select("day").distinct().collect()]
        for day in days:  # an empty part makes each day readable
            literal_rows(spark, [], MONITOR_SCHEMA).drop("day", "batch_id").write.mode("overwrite").parquet(
                f"{out}/day={day}/batch_id=-1")
        if days:
            earlier = spark.read.schema(MONITOR_SCHEMA).option("basePath", out).parquet(
                *[f"{out}/day={day}" for day in days]).where(F.col("batch_id") < batch_id)
            fresh = found.join(earlier, ["producer", "window_start", "digest"], "left_anti")
            score = F.col("outlier_score")
            model.score(fresh).select(
                "producer", "window_start", "digest", "outlier_score", (score >= model.threshold).alias("alert"),
                "day", F.lit(batch_id).cast("bigint").alias("batch_id")).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(out)
        found.unpersist()

    literal_rows(spark, [], MONITOR_SCHEMA).drop("day", "batch_id").write.mode("overwrite").parquet(
        f"{out}/day=1970-01-01/batch_id=-1")
    return vectors.writeStream.foreachBatch(cycle).option("checkpointLocation", checkpoint).trigger(
        processingTime=processing_time).start()


def monitor_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per headset and minute, the vectors and alerts that :func:`monitor` found so far."""
    return spark.read.schema(MONITOR_SCHEMA).parquet(out).groupBy("producer", "window_start").agg(
        F.count(F.lit(1)).alias("vectors"), F.count_if("alert").alias("alerts"),
        F.max("outlier_score").alias("top_score"))


def headset_live_monitor(spark: SparkSession, folder: str, out: str | None = None,
                         model_path: str | None = None) -> DataFrame:
    """Start the monitor, let it catch up with all messages there are, and
    report each headset's vectors and alerts per minute. Without ``model_path``
    a model is built from the readings first."""
    out = out or run_dir(spark, "headset_live_monitor")
    if model_path is None:
        model_path = f"{out}/model"
        eeg.build_and_save(spark, folder, model_path)
    query = monitor(message_stream(spark, folder), iforest.load(spark, model_path), f"{out}/vectors",
                    f"{out}/checkpoint", processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return monitor_counts(spark, f"{out}/vectors")


def headset_sessions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """When each headset was in use and how many usable vectors each session
    gave: follows the messages until it has caught up with all there are."""
    out = out or run_dir(spark, "headset_sessions")
    query = follow_sessions(message_stream(spark, folder), out, f"{out}/checkpoint", processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return sessions(spark, out)
