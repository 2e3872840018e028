"""Sessions of headset use, kept up to date while messages arrive in any order.

A session is a longest run of one producer's messages in which each comes less
than 30 minutes after the one before. Sessions add up: two parts of one that lie
less than 30 minutes apart make a longer part. So a late message only needs the
published sessions around it, never their messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlab.functions.columns import literal_rows
from pitchlab.streaming import messages as msg

GAP_SECONDS = 30 * 60
SEEN_SCHEMA = "msg_id BIGINT, day DATE, batch_id BIGINT"
LOG_SCHEMA = ("producer STRING, session_start TIMESTAMP, session_end TIMESTAMP, messages BIGINT, "
              "vectors BIGINT, batch_id BIGINT")


def _gap() -> Column:
    return F.make_dt_interval(secs=F.lit(GAP_SECONDS))


def valid_vectors(payload: Column, dim: int = 25) -> Column:
    """Number of different tokens of one message that are valid vectors."""
    tokens = F.array_distinct(F.split(msg.decode_payload(payload), " "))
    return F.size(F.filter(tokens, lambda token: msg.parse_vector(token, dim).isNotNull())).cast("bigint")


def session_parts(messages: DataFrame) -> DataFrame:
    """Messages summed up per producer and half hour of the clock.

    Messages of one half hour always share a session, so a busy headset leaves
    at most 48 rows a day, combined before the shuffle. ``messages`` has
    ``producer``, ``time`` and ``vectors``, each message once.
    """
    half_hour = F.floor(F.unix_micros("time") / (GAP_SECONDS * 1_000_000))
    return messages.groupBy("producer", half_hour.alias("half_hour")).agg(
        F.min("time").alias("session_start"), F.max("time").alias("session_end"),
        F.count(F.lit(1)).alias("messages"), F.sum("vectors").alias("vectors")).drop("half_hour")


def joined_sessions(parts: DataFrame) -> DataFrame:
    """Unite the parts of each producer that lie less than 30 minutes apart.

    ``published`` is true for parts that are sessions published before. A result
    row lists their starts in ``replaces``; ``changed`` tells whether it holds
    anything new.
    """
    in_order = Window.partitionBy("producer").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = (reached.isNull() | (F.col("session_start") >= reached + _gap())).cast("int")
    return parts.withColumn("opens", opens).withColumn("number", F.sum("opens").over(in_order)).groupBy(
        "producer", "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages"), F.sum("vectors").alias("vectors"),
        F.collect_list(F.when(F.col("published"), F.col("session_start"))).alias("replaces"),
        F.bool_or(~F.col("published")).alias("changed")).drop("number")


def _latest(log: DataFrame) -> DataFrame:
    last = F.max(F.struct("batch_id", "session_end", "messages", "vectors")).alias("last")
    return log.groupBy("producer", "session_start").agg(last).where("last.messages IS NOT NULL").select(
        "producer", "session_start", "last.session_end", "last.messages", "last.vectors")


def sessions(spark: SparkSession, out: str) -> DataFrame:
    """The sessions that :func:`follow_sessions` has published in ``out`` so far."""
    return _latest(spark.read.schema(LOG_SCHEMA).parquet(f"{out}/sessions"))


def follow_sessions(messages: DataFrame, out: str, checkpoint: str, processing_time: str = "60 seconds"):
    """Publish the sessions of a message stream until the returned
    ``StreamingQuery`` is stopped.

    A message's time is its ``event_ts``, or else its ``publish_ts``. Copies of a
    message (equal ``msg_id``) count once, whenever they come, and no message is
    too late. ``out/seen`` holds the ids, by day of the message, so that a cycle
    reads only the days it has messages of. ``out/sessions`` is a log: a later
    row of a session replaces the earlier one, and a row without ``messages``
    withdraws a session that became part of another. Both have one part per
    cycle, which a cycle that runs again after a failure overwrites.
    """
    spark = messages.sparkSession
    sized = messages.select("msg_id", "producer", F.coalesce("event_ts", "publish_ts").alias("time"),
                            valid_vectors(F.col("payload")).alias("vectors"))

    def cycle(batch: DataFrame, batch_id: int) -> None:
        found = batch.dropDuplicates(["msg_id"]).withColumn("day", F.to_date("time")).persist()
        days = [r.day for r in found.select("day").distinct().collect()]
        if days:
            for day in days:  # an empty part makes each day readable
                literal_rows(spark, [], SEEN_SCHEMA).drop("day", "batch_id").write.mode("overwrite").parquet(
                    f"{out}/seen/day={day}/batch_id=-1")
            seen = spark.read.schema(SEEN_SCHEMA).option("basePath", f"{out}/seen").parquet(
                *[f"{out}/seen/day={day}" for day in days]).where(F.col("batch_id") < batch_id)
            fresh = found.join(seen, "msg_id", "left_anti")
            fresh.select("msg_id", "day", F.lit(batch_id).cast("bigint").alias("batch_id")).write.mode(
                "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(
                f"{out}/seen")
            publish(fresh, batch_id)
        found.unpersist()

    def publish(fresh: DataFrame, batch_id: int) -> None:
        parts = session_parts(fresh).persist()
        first, last = parts.agg(F.min("session_start") - _gap(), F.max("session_end") + _gap()).first()
        # Only sessions near the new messages can change. A replaced row never
        # ends later than the row that replaces it, so the filter keeps both.
        near = spark.read.schema(LOG_SCHEMA).parquet(f"{out}/sessions").where(
            (F.col("batch_id") < batch_id) & (F.col("session_end") >= F.lit(first))
            & (F.col("session_start") <= F.lit(last)))
        changed = joined_sessions(parts.withColumn("published", F.lit(False)).unionByName(
            _latest(near).withColumn("published", F.lit(True)))).where("changed")
        withdrawn = F.transform(F.array_remove("replaces", F.col("session_start")), lambda start: F.struct(
            start.alias("session_start"), F.col("session_end").alias("session_end"),
            F.lit(None).cast("bigint").alias("messages"), F.lit(None).cast("bigint").alias("vectors")))
        now = F.array(F.struct("session_start", "session_end", "messages", "vectors"))
        changed.select("producer", F.inline(F.concat(now, withdrawn))).write.mode("overwrite").parquet(
            f"{out}/sessions/batch_id={batch_id}")
        parts.unpersist()

    literal_rows(spark, [], LOG_SCHEMA).drop("batch_id").write.mode("overwrite").parquet(
        f"{out}/sessions/batch_id=-1")
    return sized.writeStream.foreachBatch(cycle).option("checkpointLocation", checkpoint).trigger(
        processingTime=processing_time).start()
