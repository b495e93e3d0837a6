"""Hand-derived cases for row selection, merges, envelopes and crawl logs (rows made up for the tests)."""

from __future__ import annotations

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hirelake.operators.bronze import latest_per_key, lookback, lookup_category
from hirelake.plans.silver import silver_rows_api, silver_rows_flat
from hirelake.sources import envelope as E
from hirelake.sources.tables import BRONZE_SCHEMA, SILVER_SCHEMA

UTC = dt.timezone.utc


def ts(day, h=6, m=0, s=0):
    return dt.datetime(2026, 1, day, h, m, s, tzinfo=UTC)


def bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def test_lookback_boundaries(spark):
    df = bronze(spark, [("a", "{}", ts(28, 23, 59, 59), "k1"), ("a", "{}", ts(29, 0), "k2"),
                        ("b", "{}", ts(31, 12), "k3"), ("a", "{}", ts(29, 0), "k2")])
    kept = [r.fingerprint for r in lookback(df, dt.date(2026, 1, 30)).collect()]
    assert sorted(kept) == ["k2", "k2", "k3"]
    assert [r.fingerprint for r in lookback(df, "2026-01-30", source="b").collect()] == ["k3"]


def test_latest_per_key_ties_and_rejects(spark):
    df = bronze(spark, [("s", '{"v": 1}', ts(1), "k"), ("s", '{"v": 2}', ts(1), "k"),
                        ("s", '{"v": 3}', ts(0 + 1, 5), "k"), ("s", "{}", ts(2), None),
                        ("s", "{}", ts(2), ""), ("s", '{"v": 9}', ts(3), "j"), ("s", '{"v": 9}', ts(3), "j")])
    got = {r.fingerprint: r.payload for r in latest_per_key(df).collect()}
    assert got == {"k": '{"v": 2}', "j": '{"v": 9}'}


def test_newer_untitled_row_hides_older_valid_one(spark):
    cats = spark.createDataFrame([(5, "Python")], "category_id BIGINT, category_name STRING")
    df = bronze(spark, [("justjoinit", '{"title": "Dev", "categoryId": 5}', ts(29), "k"),
                        ("justjoinit", '{"categoryId": 5}', ts(30), "k")])
    assert silver_rows_api(df, cats, "2026-01-30").count() == 0


def test_lookup_category_safe_ids_and_duplicate_seed(spark):
    cats = spark.createDataFrame([(5, "Python"), (5, "Python"), (19, "Data"), (19, "Big Data")],
                                 "category_id BIGINT, category_name STRING")
    df = spark.createDataFrame([(1, 5), (2, None), (3, 99), (4, 19)], "n INT, category_id BIGINT")
    got = {r.n: r.category for r in lookup_category(df, cats).collect()}
    assert got == {1: "Python", 2: None, 3: None, 4: "Big Data"}


def test_silver_api_row_shape(spark):
    cats = spark.createDataFrame([(5, "Python")], "category_id BIGINT, category_name STRING")
    payload = json.dumps({"title": "  Dev ", "companyName": "Acme Sp. z o.o.", "city": None,
                          "experienceLevel": None, "workplaceType": "Remote ", "categoryId": "5",
                          "slug": "dev-1", "requiredSkills": [" SQL", None, "sql"],
                          "employmentTypes": [{"type": "B2B", "from": 100}]})
    df = bronze(spark, [("justjoinit", payload, ts(30), "k")])
    row = silver_rows_api(df, cats, "2026-01-30", prefix="https://x/").first()
    assert (row.job_key, row.source_name, row.category, row.title, row.company, row.city, row.seniority,
            row.workplace, row.tech_stack, row.original_url) == (
        "k", "JustJoinIT", "Python", "Dev", "Acme", "Unknown", "Other", "remote ", [" SQL", "sql"], "https://x/dev-1")
    assert row.contracts[0]["type"] == "b2b"


def test_silver_flat_category_rules(spark):
    def p(cat):
        return json.dumps({"title": "T", "category": cat, "seniority": "Regular", "salary_raw": "1 - 2 EUR"})
    df = bronze(spark, [("solidjobs", p("Marketing"), ts(30), "a"), ("solidjobs", p("marketing"), ts(30), "b"),
                        ("solidjobs", p("NULL"), ts(30), "c"), ("solidjobs", p(" Marketing "), ts(30), "d"),
                        ("solidjobs", p(None), ts(30), "e"), ("solidjobs", p(" Data "), ts(30), "f")])
    got = {r.job_key: (r.category, r.seniority, r.workplace) for r in silver_rows_flat(df, "2026-01-30").collect()}
    assert got == {"b": ("marketing", "mid", "unknown"), "f": ("Data", "mid", "unknown")}


def silver_row(spark, key, when, city):
    return spark.createDataFrame([(key, when, "JustJoinIT", None, "t", "c", city, "mid", None, [], [], None,
                                   None, None, None)], SILVER_SCHEMA)


def encode(obj) -> str:
    return base64.b64encode(json.dumps(obj).encode("utf-8")).decode()


def test_decode_and_route_rejects(spark):
    good = {"source": "justjoinit", "payload": {"t": "ł"}, "ingested_at": "2026-01-30T06:00:00Z", "fingerprint": "k"}
    msgs = [("m1", ts(30), 1, encode(good)), ("m2", ts(30), 1, "not%%base64"),
            ("m3", ts(30), 1, encode({k: v for k, v in good.items() if k != "payload"})),
            ("m4", ts(30), 1, encode({**good, "source": "nfj"})),
            ("m5", ts(30), 1, base64.b64encode(b"\xff\xfe{}").decode()),
            ("m6", ts(30), 1, base64.b64encode(b'{"source": "x"').decode()),
            ("m7", ts(30), 1, encode({**good, "ingested_at": "2026-01-30 06:00:00"})),
            ("m8", ts(30), 1, encode({**good, "ingested_at": "30.01.2026"})),
            ("m9", ts(30), 1, encode({**good, "payload": None}))]
    df = spark.createDataFrame(msgs, "message_id STRING, publish_time TIMESTAMP, delivery_attempt INT, data STRING")
    decoded = E.decode_envelope(df)
    got = {r.message_id: r.reject_reason for r in decoded.collect()}
    assert got == {"m1": None, "m2": "base64", "m3": "payload", "m4": None, "m5": "utf8", "m6": "json",
                   "m7": None, "m8": "time", "m9": "payload"}
    first = decoded.where("message_id = 'm1'").first()
    assert json.loads(first.payload) == {"t": "ł"} and first.ingested_at == dt.datetime(2026, 1, 30, 6)
    routed = {r.message_id: (r.target, r.reject_reason)
              for r in E.route_by_source(decoded.where("reject_reason IS NULL")).collect()}
    assert routed["m4"] == (None, "unknown_source") and routed["m1"] == ("bronze_justjoinit_jobs", None)
    assert len(routed) == 3


def test_envelope_round_trip(spark):
    df = bronze(spark, [("solidjobs", '{"title": "Zażółć", "n": null, "x": [1, 2]}', ts(30, 6, 1, 2), None),
                        ("solidjobs", "[1, 2]", ts(30), "k")])
    values = E.encode_envelope(df)
    assert values.count() == 1
    text = values.first().value
    assert "Zażółć" in text
    env = json.loads(text)
    assert env == {"source": "solidjobs", "payload": {"title": "Zażółć", "n": None, "x": [1, 2]},
                   "ingested_at": "2026-01-30T06:01:02Z", "fingerprint": None}
    msgs = values.select(F.lit("m").alias("message_id"), F.lit(ts(30)).alias("publish_time"),
                         F.lit(1).alias("delivery_attempt"), E.to_message_data(F.col("value")).alias("data"))
    back = E.decode_envelope(msgs).first()
    assert back.reject_reason is None and json.loads(back.payload) == env["payload"]


@pytest.mark.parametrize("parts", [1, 5])
def test_results_do_not_depend_on_partitioning(spark, data_root, parts):
    from hirelake.sources.tables import Tables
    t = Tables(spark, f"{data_root}/sf0.001")
    base = latest_per_key(t.bronze_offers)
    split = latest_per_key(t.bronze_offers.repartition(parts))
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, split.collect()))
