"""Sessions of headset use, whatever order messages arrive in."""

import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import rows
from pitchlab.plans import eeg_stream
from pitchlab.sources import tables
from pitchlab.streaming import messages as msg
from pitchlab.streaming.jobs import message_stream
from pitchlab.streaming.sessions import follow_sessions, sessions


def _expected(spark, messages):
    """Sessions by walking through each producer's messages in order."""
    tokens = msg.token_vectors(msg.message_tokens(messages, keep=("msg_id",)).distinct()).groupBy("msg_id").count()
    vectors = {r.msg_id: r["count"] for r in tokens.collect()}
    found = []
    once = {r.msg_id: (r.producer, r.event_ts or r.publish_ts, r.msg_id) for r in messages.collect()}
    for producer, time, msg_id in sorted(once.values()):
        if not found or found[-1][0] != producer or time - found[-1][2] >= timedelta(minutes=30):
            found.append([producer, time, time, 0, 0])
        found[-1][2] = time
        found[-1][3] += 1
        found[-1][4] += vectors.get(msg_id, 0)
    return rows(found)


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_sessions_of_given_messages(spark, request, folder, scratch):
    folder = request.getfixturevalue(folder)
    got = eeg_stream.headset_sessions(spark, folder, scratch)
    assert rows(got.collect()) == _expected(spark, tables.eeg_messages(spark, folder))


def test_late_messages_join_published_sessions(spark, scratch):
    # Made-up messages of two headsets, some exactly 30 minutes apart.
    zero = datetime(2021, 3, 1, 23, 0)
    vector = "[" + ",".join(["1"] * 25) + "]"

    def message(i, producer, minutes, payload=vector):
        return {"msg_id": i, "producer": producer, "publish_ts": zero + timedelta(minutes=minutes),
                "event_ts": None, "payload": payload.encode()}

    arriving = [
        [message(1, "a", 100), message(2, "a", 200, f"{vector} {vector} x"), message(3, "b", 0), message(4, "b", 30)],
        [message(5, "a", 75), message(3, "b", 0), message(6, "a", 150, "")],  # extends a session to an earlier start
        [message(7, "a", 125), message(8, "a", 175), message(1, "a", 100)],  # joins three
        [message(9, "b", 29), message(10, "a", 700)],
        [message(2, "a", 200, f"{vector} {vector} x")],
    ]
    schema = pa.schema([("msg_id", pa.int64()), ("producer", pa.string()), ("publish_ts", pa.timestamp("us", "UTC")),
                        ("event_ts", pa.timestamp("us", "UTC")), ("payload", pa.binary())])
    inbox, out = f"{scratch}/inbox", f"{scratch}/out"
    os.makedirs(inbox)

    def start():
        return follow_sessions(message_stream(spark, inbox, table="part-*"), out, f"{scratch}/checkpoint", "1 second")

    query = None
    for i, batch in enumerate(arriving):
        pq.write_table(pa.Table.from_pylist(batch, schema), f"{inbox}/part-{i}.parquet")
        if i != 2:  # the third file arrives while the query runs, all others between two runs
            query = start()
        query.processAllAvailable()
        so_far = spark.read.schema(tables.EEG_MESSAGES_SCHEMA).parquet(inbox)
        assert rows(sessions(spark, out).collect()) == _expected(spark, so_far)
        if i != 1:
            query.stop()
    assert {(r.producer, r.messages, r.vectors) for r in sessions(spark, out).collect()} == {
        ("a", 6, 5), ("a", 1, 1), ("b", 3, 3)}
