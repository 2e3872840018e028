"""Message streams: tokens, vector parsing, stream equals batch, restarts."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import rows
from pitchlab.operators import isolation_forest as iforest
from pitchlab.plans import eeg_stream
from pitchlab.sources import tables
from pitchlab.streaming import messages as msg
from pitchlab.streaming.jobs import message_stream, run_to_parquet

T0 = dt.datetime(2021, 2, 1, 0, 0, 5)


def _messages(spark, payloads):
    data = [(i, "h", T0 + dt.timedelta(seconds=i), None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(data, tables.EEG_MESSAGES_SCHEMA)


def test_window_example(spark):
    payload = b"[1,2,3] [1,2,3] junk (3,[0,2],[1.0,4.0]) [1,2]"
    counted = msg.window_token_counts(msg.message_tokens(_messages(spark, [payload])))
    got = sorted(r.features for r in msg.token_vectors(counted, 3).collect())
    assert got == [[1.0, 0.0, 4.0], [1.0, 2.0, 3.0]]
    counts = {r.token: r["count"] for r in counted.collect()}
    assert counts["[1,2,3]"] == 2 and counts["junk"] == 1


def test_tokens_keep_newlines_and_drop_empty_pieces(spark):
    got = [r.token for r in msg.message_tokens(_messages(spark, [b"a  b\n", b"", b"\xffz"])).collect()]
    assert got == ["a", "b\n", "�z"]


@pytest.mark.parametrize("token,expected", [
    ("[1,2,3]", [1.0, 2.0, 3.0]),
    ("[1.5,-2,3e2]", [1.5, -2.0, 300.0]),
    ("(3,[2,0],[5,6])", [6.0, 0.0, 5.0]),
    ("(3,[],[])", [0.0, 0.0, 0.0]),
    ("[1,2]", None),
    ("[1,2,NaN]", None),
    ("[1,2,3]\n", None),
    ("[1,,3]", None),
    ("[1,2,3d]", None),
    ("(3,[0,0],[1,2])", None),
    ("(3,[0,3],[1,2])", None),
    ("(3,[0],[1,2])", None),
    ("(4,[0],[1])", None),
    ("(3,[-1],[1])", None),
    ("junk", None),
    ("", None),
])
def test_parse_vector(spark, token, expected):
    df = spark.createDataFrame([(token,)], "token STRING")
    assert df.select(msg.parse_vector(F.col("token"), 3).alias("v")).first().v == expected


def test_stream_equals_batch(spark, odd_dir, scratch):
    batch = msg.window_token_counts(msg.message_tokens(tables.eeg_messages(spark, odd_dir)))
    streamed = eeg_stream.stream_window_dedup(spark, odd_dir, f"{scratch}/dedup")
    assert rows(streamed.collect()) == rows(batch.collect())
    tokens = eeg_stream.stream_tokens(spark, odd_dir, f"{scratch}/tokens")
    batch_tokens = msg.message_tokens(tables.eeg_messages(spark, odd_dir))
    assert rows(tokens.collect()) == rows(batch_tokens.collect())


def _fixed_model(spark):
    # One tree splitting the first channel at 20: values below are "normal".
    nodes = spark.createDataFrame(
        [(0, 0, 0, 4, 0, 20.0, 1, 2), (0, 1, 1, 3, None, None, None, None),
         (0, 2, 1, 1, None, None, None, None)], iforest.NODE_SCHEMA)
    return iforest.IsolationForestModel(nodes, 4, iforest.ForestParams(num_trees=1, max_samples=4),
                                        threshold=0.6)


def test_alerts_survive_restart(spark, mid_dir, scratch):
    source = pq.read_table(os.path.join(mid_dir, "eeg_messages.parquet"))
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    half = source.num_rows // 2
    model = _fixed_model(spark)
    out, checkpoint = f"{scratch}/alerts", f"{scratch}/checkpoint"

    pq.write_table(source.slice(0, half), f"{inbox}/part-0.parquet")
    stream = message_stream(spark, inbox, table="part-*", max_files_per_trigger=1)
    run_to_parquet(eeg_stream.alerts(stream, model), out, checkpoint)
    first = spark.read.parquet(out).count()

    pq.write_table(source.slice(half), f"{inbox}/part-1.parquet")
    stream = message_stream(spark, inbox, table="part-*", max_files_per_trigger=1)
    run_to_parquet(eeg_stream.alerts(stream, model), out, checkpoint)
    run_to_parquet(eeg_stream.alerts(message_stream(spark, inbox, table="part-*"), model), out,
                   checkpoint)
    streamed = spark.read.parquet(out)

    batch = eeg_stream.alerts(spark.read.parquet(inbox), model)
    assert first > 0
    assert rows(streamed.collect()) == rows(batch.collect())
    assert streamed.groupBy("window_start", "token").count().where("count > 1").count() == 0


def test_sink_with_trigger(spark, odd_dir, scratch):
    from pitchlab.streaming.jobs import start_sink
    tokens = msg.message_tokens(message_stream(spark, odd_dir))
    query = start_sink(tokens, f"{scratch}/cp", "parquet", f"{scratch}/out", processing_time=None)
    query.awaitTermination(120)
    assert spark.read.parquet(f"{scratch}/out").count() == msg.message_tokens(
        tables.eeg_messages(spark, odd_dir)).count()


def test_alert_batches_exact_across_restarts(spark, mid_dir, scratch):
    source = pq.read_table(os.path.join(mid_dir, "eeg_messages.parquet"))
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    third = source.num_rows // 3
    model = _fixed_model(spark)
    out, checkpoint = f"{scratch}/alerts", f"{scratch}/checkpoint"
    # Copies of the first messages arrive again in the last file.
    parts = [source.slice(0, third), source.slice(third, third),
             pa_concat([source.slice(2 * third), source.slice(0, 50)])]
    for i, part in enumerate(parts):
        pq.write_table(part, f"{inbox}/part-{i}.parquet")
        stream = message_stream(spark, inbox, table="part-*", max_files_per_trigger=1)
        eeg_stream.alert_batches(stream, model, out, checkpoint)
    eeg_stream.alert_batches(message_stream(spark, inbox, table="part-*"), model, out, checkpoint)
    streamed = eeg_stream.read_alerts(spark, out)
    batch = eeg_stream.alerts(spark.read.parquet(inbox), model)
    assert streamed.count() > 0
    assert rows(streamed.collect()) == rows(batch.collect())
    # Replaying every batch (as after a lost checkpoint) rewrites the same rows.
    replay = message_stream(spark, inbox, table="part-*", max_files_per_trigger=1)
    eeg_stream.alert_batches(replay, model, out, f"{scratch}/checkpoint-again")
    assert rows(eeg_stream.read_alerts(spark, out).collect()) == rows(batch.collect())


def pa_concat(tables_):
    import pyarrow as pa
    return pa.concat_tables(tables_)


def test_window_counts_sum_over_batches(spark, mid_dir, scratch):
    source = pq.read_table(os.path.join(mid_dir, "eeg_messages.parquet"))
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    half = source.num_rows // 2
    # The same minute can span both files; copies arrive again in the second.
    pq.write_table(source.slice(0, half), f"{inbox}/part-0.parquet")
    pq.write_table(pa_concat([source.slice(half - 5), source.slice(0, 20)]), f"{inbox}/part-1.parquet")
    from pitchlab.streaming.jobs import run_batches, summed_batches
    out = f"{scratch}/counts"
    stream = msg.message_tokens(message_stream(spark, inbox, table="part-*", max_files_per_trigger=1))
    run_batches(stream, msg.window_token_counts, out, f"{scratch}/cp")
    got = summed_batches(spark, out, ["window_start", "token"], ["count"],
                         "window_start TIMESTAMP, token STRING, count BIGINT")
    expected = msg.window_token_counts(msg.message_tokens(spark.read.parquet(inbox)))
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 2
    assert rows(got.collect()) == rows(expected.collect())


def test_sink_with_processing_time_trigger(spark, odd_dir, scratch):
    from pitchlab.streaming.jobs import start_sink
    tokens = msg.message_tokens(message_stream(spark, odd_dir))
    query = start_sink(tokens, f"{scratch}/cp", "parquet", f"{scratch}/out", processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(f"{scratch}/out").count() == msg.message_tokens(
        tables.eeg_messages(spark, odd_dir)).count()


def test_table_stored_as_a_folder_is_read_whole(spark, odd_dir, scratch):
    table = spark.read.parquet(f"{odd_dir}/eeg_messages.parquet")
    table.repartition(5).write.parquet(f"{scratch}/in/eeg_messages.parquet")
    run_to_parquet(message_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/checkpoint")
    assert spark.read.parquet(f"{scratch}/out").count() == table.count()


def test_monitor_corrects_earlier_minutes(spark, mid_dir, scratch):
    source = pq.read_table(os.path.join(mid_dir, "eeg_messages.parquet"))
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    third = source.num_rows // 3
    model = _fixed_model(spark)
    out, checkpoint = f"{scratch}/vectors", f"{scratch}/checkpoint"

    def start():
        stream = message_stream(spark, inbox, table="part-*", max_files_per_trigger=1)
        return eeg_stream.monitor(stream, model, out, checkpoint, processing_time="1 second")

    # The newest messages come first; the oldest arrive while the monitor runs
    # for the second time, with copies of the newest.
    pq.write_table(source.slice(2 * third), f"{inbox}/part-0.parquet")
    query = start()
    query.processAllAvailable()
    query.stop()
    first = {(r.producer, r.window_start): r for r in eeg_stream.monitor_counts(spark, out).collect()}
    pq.write_table(source.slice(third, third), f"{inbox}/part-1.parquet")
    query = start()
    query.processAllAvailable()
    pq.write_table(pa_concat([source.slice(0, third), source.slice(2 * third, 60)]), f"{inbox}/part-2.parquet")
    query.processAllAvailable()
    query.stop()
    assert first

    tokens = msg.message_tokens(tables.eeg_messages(spark, mid_dir), keep=("producer", "publish_ts"))
    batch = model.score(msg.token_vectors(tokens.select(
        "producer", msg.minute_window(F.col("publish_ts")).alias("window_start"), "token").distinct(), 25))
    expected = batch.groupBy("producer", "window_start").agg(
        F.count("token"), F.count_if(F.col("outlier_score") >= model.threshold), F.max("outlier_score"))
    assert rows(eeg_stream.monitor_counts(spark, out).collect()) == rows(expected.collect())
    published = spark.read.schema(eeg_stream.MONITOR_SCHEMA).parquet(out).where("alert")
    assert published.count() == published.select("producer", "window_start", "digest").distinct().count() > 0
