"""Streaming jobs over small topic and bronze folders built by the tests (made-up offers)."""

from __future__ import annotations

import base64
import datetime as dt
import json
import os
from hirelake.plans import streams
from hirelake.sources.tables import BRONZE_SCHEMA, SCHEMAS, Tables, table_path
from hirelake.sources.buckets import BucketTable
from hirelake.streaming import upkeep

UTC = dt.timezone.utc
TOPIC = "message_id STRING, publish_time TIMESTAMP, delivery_attempt INT, data STRING"


def at(day, minute=0):
    return dt.datetime(2026, 1, day, 6, minute, tzinfo=UTC)


def msg(mid, when, attempt=1, fp="k", source="justjoinit", ingested="2026-01-30T06:00:00Z", title="T"):
    env = {"source": source, "payload": {"title": title}, "ingested_at": ingested}
    if fp is not ...:
        env["fingerprint"] = fp
    return (mid, when, attempt, base64.b64encode(json.dumps(env).encode()).decode())


def append(spark, folder, rows, schema=TOPIC):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_new_offer_counts_follow_late_rows(spark, scratch):
    folder, out = os.path.join(scratch, "bronze"), os.path.join(scratch, "out")
    append(spark, folder, [("a", "{}", at(5), "k1"), ("a", "{}", at(6), "k1"), ("a", "{}", at(6), "k2"),
                           ("b", "{}", at(6), "k1"), ("a", "{}", at(6), "")], BRONZE_SCHEMA)
    run(upkeep.start_new_offer_counts(spark, folder, out))
    first = {(r.source, r.day): r.new_offers for r in upkeep.read_new_offer_counts(spark, out).collect()}
    assert first == {("a", dt.date(2026, 1, 5)): 1, ("a", dt.date(2026, 1, 6)): 1, ("b", dt.date(2026, 1, 6)): 1}
    append(spark, folder, [("a", "{}", at(2), "k2")], BRONZE_SCHEMA)
    run(upkeep.start_new_offer_counts(spark, folder, out))
    second = {(r.source, r.day): r.new_offers for r in upkeep.read_new_offer_counts(spark, out).collect()}
    assert second == {("a", dt.date(2026, 1, 5)): 1, ("a", dt.date(2026, 1, 2)): 1, ("b", dt.date(2026, 1, 6)): 1}


def test_reject_counts(spark, scratch):
    topic, out = os.path.join(scratch, "topic"), os.path.join(scratch, "out")
    append(spark, topic, [msg("m1", at(30)), msg("m1", at(30, 5), 2), msg("m2", at(30, 10), source="nfj"),
                          ("m3", at(30, 20), 1, "%%%")])
    run(upkeep.start_reject_counts(spark, topic, out))
    got = {(r.outcome, r.deliveries, r.messages) for r in upkeep.read_reject_counts(spark, out).collect()}
    assert got == {("accepted", 2, 1), ("unknown_source", 1, 1), ("base64", 1, 1)}


def _delivery(message_id, attempt, minute, envelope, day=3):
    """A made-up topic delivery; ``envelope`` None gives data that cannot be decoded."""
    data = base64.b64encode(json.dumps(envelope).encode()).decode() if envelope else "%%%"
    return message_id, dt.datetime(2026, 11, day, 6, minute), attempt, data


def _envelope(key, source="justjoinit"):
    return {"source": source, "payload": {"title": "t"}, "ingested_at": "2026-11-03T06:00:00Z", "fingerprint": key}


def _topic(spark, folder, *files):
    for number, rows in enumerate(files):
        path = os.path.join(folder, f"in-{number}")
        spark.createDataFrame(rows, TOPIC).coalesce(1).write.parquet(path)
        part = next(f for f in os.listdir(path) if f.endswith(".parquet"))
        os.makedirs(os.path.join(folder, "topic"), exist_ok=True)
        target = os.path.join(folder, "topic", f"{number}.parquet")
        os.link(os.path.join(path, part), target)
        os.utime(target, (1_700_000_000 + number, 1_700_000_000 + number))
    return os.path.join(folder, "topic")


def test_repeated_batch_gives_the_same_counts(spark, scratch):
    counts = upkeep.NewOfferCounts(spark, scratch)
    day = dt.datetime(2026, 11, 3)
    batch = lambda *keys: spark.createDataFrame([("justjoinit", k, day) for k in keys], upkeep.KEY_TABLE_SCHEMA)
    counts(batch("a"), 0)
    counts(batch("b", "c"), 1)
    counts(batch("b", "c"), 1)
    assert [r.new_offers for r in upkeep.read_new_offer_counts(spark, scratch).collect()] == [3]


def test_updates_leave_other_buckets_alone(spark, scratch):
    day = dt.datetime(2026, 11, 3)
    rows = lambda keys, hour: spark.createDataFrame([("a", f"k{k}", day.replace(hour=hour)) for k in keys], upkeep.KEY_TABLE_SCHEMA)
    table = BucketTable(spark, scratch, upkeep.KEY_TABLE_SCHEMA, ("source", "fingerprint"), buckets=8)
    assert table.read().count() == 0
    table.replace(rows(range(50), 1), batch=0)
    before, changed = table.folders(), rows([7], 2)
    touched = table.touched(changed)
    for _ in range(2):  # the second time as after a stop
        old = table.read(before_batch=1, only=touched).where("fingerprint != 'k7'")
        table.replace(old.unionByName(changed), batch=1, only=touched)
        after = table.folders()
        assert len(touched) == 1 and [i for i in range(8) if before[i] != after[i]] == touched
        assert sorted((r.fingerprint, r.first_seen.hour) for r in table.read().collect()) == sorted((f"k{k}", 1 + (k == 7)) for k in range(50))
    table.replace(table.read().limit(0), batch=2, only=touched)
    assert table.folders()[touched[0]] is None and 0 < table.read().count() < 50
    again = BucketTable(spark, scratch, upkeep.KEY_TABLE_SCHEMA, ("source", "fingerprint"), buckets=99)
    assert len(again.folders()) == 8


def test_silver_upkeep_rewrites_only_changed_buckets(spark, data_root, scratch):
    t = Tables(spark, f"{data_root}/sf0.001")
    folder, out = os.path.join(scratch, "bronze"), os.path.join(scratch, "out")
    payload = json.dumps({"title": "Dev", "categoryId": 5})
    for batch in (0, 1):
        append(spark, folder, [("justjoinit", payload, at(5 + batch), "one key")], BRONZE_SCHEMA)
        before = upkeep.upkept_table(spark, out).folders()
        run(upkeep.start_silver_upkeep(spark, folder, t.silver_jobs, t.job_categories, out))
    after = upkeep.upkept_table(spark, out).folders()
    assert sum(a != b for a, b in zip(before, after)) == 1
    got = upkeep.read_upkept_silver(spark, out)
    assert got.count() == t.silver_jobs.count() + 1 and got.where("job_key = 'one key'").first().ingested_at.day == 6


def test_new_offers_of_bronze_stored_in_several_files(spark, scratch):
    for day in (5, 6):
        append(spark, table_path(scratch, "bronze_offers"), [("a", "{}", at(day), "k1"), ("a", "{}", at(day), f"k{day}")], BRONZE_SCHEMA)
    got = {(r.source, r.day, r.new_offers) for r in streams.daily_new_offers_stream_job(spark, scratch).collect()}
    assert got == {("a", dt.date(2026, 1, 5), 2), ("a", dt.date(2026, 1, 6), 1)}


def test_silver_upkeep_from_bronze_stored_in_several_files(spark, scratch):
    append(spark, table_path(scratch, "silver_jobs"), [], SCHEMAS["silver_jobs"])
    append(spark, table_path(scratch, "job_categories"), [(5, "Python")], SCHEMAS["job_categories"])
    for key in ("x", "y"):
        append(spark, table_path(scratch, "bronze_offers"),
               [("justjoinit", json.dumps({"title": key.upper(), "categoryId": 5}), at(2), key)], BRONZE_SCHEMA)
    got = {(r.job_key, r.title) for r in streams.silver_stream_upkeep_job(spark, scratch).collect()}
    assert got == {("x", "X"), ("y", "Y")}


def test_redelivery_over_a_topic_stored_in_several_files(spark, scratch):
    for row in (msg("a", at(30)), msg("b", at(30, 5)), msg("c", at(30, 20))):
        append(spark, table_path(scratch, "topic_messages"), [row])
    assert {r.message_id for r in streams.dedupe_redelivery_job(spark, scratch).collect()} == {"a", "c"}


def test_ingest_of_a_topic_stored_in_several_files(spark, scratch):
    for row in (msg("a", at(30), fp="k1"), msg("a", at(30, 5), 2, fp="k1"), msg("b", at(30, 6), fp="k2")):
        append(spark, table_path(scratch, "topic_messages"), [row])
    assert sorted(r.fingerprint for r in streams.ingest_topic_to_bronze_job(spark, scratch).collect()) == ["k1", "k2"]


def test_reject_counts_of_a_topic_stored_in_several_files(spark, scratch):
    for row in (msg("a", at(30)), msg("a", at(30, 5), 2), ("b", at(30, 6), 1, "%%%")):
        append(spark, table_path(scratch, "topic_messages"), [row])
    got = {(r.outcome, r.deliveries, r.messages) for r in streams.stream_reject_counts_job(spark, scratch).collect()}
    assert got == {("accepted", 2, 1), ("base64", 1, 1)}
