"""Hand-derived cases for the column functions."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from hirelake.functions import json as J
from hirelake.functions.dates import format_utc_seconds, parse_utc_timestamp, utc_date
from hirelake.functions.keys import fingerprint_fields, fingerprint_id
from hirelake.functions.text import (clean_company, clean_text, dedupe_tags, detect_work_mode,
                                     first_nonempty, join_parts, normalize_seniority,
                                     normalize_tech_stack, normalize_ws, split_levels, strip_tags,
                                     trim_ws)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def sha1(text):
    return hashlib.sha1(text.encode("utf-8")).hexdigest()


def test_clean_company(spark):
    values = ["Acme Sp. z o.o.", "Acme SPÓŁKA AKCYJNA", "Acme sp. z o.o. sp. k.", "Acme sp.z o.o.",
              "Acme S.A.", "Spółka Acme", None, "Nolinra  spółka akcyjna  ", "Raort \u00a0Sp. z o.o.",
              "Acme\tsp. x\ny"]
    assert one_col(spark, values, clean_company) == [
        "Acme", "Acme", "Acme", "Acme sp.z o.o.", "Acme S.A.", "Spółka Acme", None, "Nolinra",
        "Raort \u00a0Sp. z o.o.", "Acme"]


def test_trim_and_defaults(spark):
    assert one_col(spark, [None, "  ", " Kraków\t", "x"],
                   lambda c: clean_text(c, default="Unknown")) == ["Unknown", "", "Kraków", "x"]
    assert one_col(spark, ["HyBrid ", None], lambda c: clean_text(c, trim=False, lower=True)) == ["hybrid ", None]


def test_normalize_seniority(spark):
    values = ["Regular", "Stażysta", "Expert", "Senior Dev", None, "", " mid ", "Tech Lead", "CTO", "Other"]
    assert one_col(spark, values, normalize_seniority) == [
        "mid", "junior", "other", "other", "other", "other", "mid", "lead", "c_level", "other"]


def test_json_reads(spark):
    payloads = ['{"title": ["x"]}', '{"title": "[x] Dev"}', '{"title": 5}', '{"title": true}',
                '{"title": null}', '{}', '[1]', '{"title": "a", "title": "b"}', 'not json', None,
                '{"title": {"a": 1}}']
    got = one_col(spark, payloads, lambda c: J.json_scalar(J.parse_object(c), "title"))
    assert got == [None, "[x] Dev", "5", "true", None, None, None, None, None, None, None]


def test_json_string_array(spark):
    payloads = ['{"s": [" a ", "", null, 3, true, ["x"], {"k": 1}, "a"]}', '{"s": null}', '{}', '{"s": "x"}']
    got = one_col(spark, payloads, lambda c: J.json_string_array(J.parse_object(c), "s"))
    assert got == [[" a ", "", "3", "true", "a"], [], [], []]


def test_json_integer(spark):
    payloads = ['{"c": 5}', '{"c": "5"}', '{"c": 99}', '{"c": "x"}', '{"c": 8.7}', '{"c": null}',
                '{"c": "12345678901234567890"}', '{"c": " 5"}', '{}']
    got = one_col(spark, payloads, lambda c: J.json_integer(J.field(J.parse_object(c), "c")))
    assert got == [5, 5, 99, None, None, None, None, None, None]


def test_fingerprint_id(spark):
    payloads = ['{"guid": "", "slug": "s"}', '{"guid": "g", "slug": "s"}',
                '{"guid": null, "slug": "", "title": "T", "companyName": "C"}',
                '{"title": "T"}', '{"guid": 5, "title": " T ", "companyName": null}']
    got = one_col(spark, payloads, lambda c: fingerprint_id(J.parse_object(c)))
    assert got == [sha1("s"), sha1("g"), sha1("T|C"), sha1("T|"), sha1(" T |")]


def test_fingerprint_fields(spark):
    payloads = ['{"title": "T", "company": null, "location": "L", "url": "u"}', '{"title": "Ł"}']
    got = one_col(spark, payloads, lambda c: fingerprint_fields(J.parse_object(c)))
    assert got == [sha1("T|None|L|u"), sha1("Ł|None|None|None")]


def test_normalize_ws_laws(spark):
    values = ["  a   b\t\nc  ", None, "\u001fx\u001c", "", "a  b"]
    got = one_col(spark, values, normalize_ws)
    assert got == ["a b c", "", "x", "", "a b"]
    twice = one_col(spark, values, lambda c: normalize_ws(normalize_ws(c)))
    assert twice == got
    assert all("  " not in g and g == g.strip(" ") for g in got)


def test_strip_tags(spark):
    values = ["<p>a <b>b</b>c</p>", "", "x &amp; y", "a < b", "<script>var x='</p>';</script>t"]
    assert one_col(spark, values, strip_tags) == ["a b c", "", "x &amp; y", "a < b", "var x=' '; t"]


def test_normalize_tech_stack(spark):
    df = spark.createDataFrame([("Spring Boot, SQL", None), (None, [" a ", "", "  ", "b", "a"]),
                                (None, None), ("", None), (None, [])],
                               "t string, items array<string>")
    got = [r[0] for r in df.select(normalize_tech_stack(F.col("t"), F.col("items"))).collect()]
    assert got == [["Spring", "Boot", "SQL"], ["a", "b", "a"], [], [], []]


def test_dedupe_tags(spark):
    df = spark.createDataFrame([(["SQL", "sql", "SQL", "x" * 40, " Power  BI ", ""],)], "t array<string>")
    assert df.select(dedupe_tags(F.col("t"))).first()[0] == ["SQL", "sql", "Power BI"]


def test_detect_work_mode(spark):
    df = spark.createDataFrame([("Biuro lub zdalnie", None), ("Biuro lub zdalnie", "hybrid"),
                                ("HYBRYDOWA", None), ("on-site", "unspecified"), (None, None)],
                               "t string, mode string")
    got = [r[0] for r in df.select(detect_work_mode(F.col("mode"), F.col("t"))).collect()]
    assert got == ["remote", "hybrid", "hybrid", "office", "unspecified"]


def test_split_levels(spark):
    df = spark.createDataFrame([("Mid / Senior", None), ("Mid", None), (None, [" Junior ", "MID"]),
                                (None, None), ("a//b", None)], "t string, items array<string>")
    got = [r[0] for r in df.select(split_levels(F.col("t"), F.col("items"))).collect()]
    assert got == [["mid", "senior"], ["mid"], ["junior", "mid"], None, ["a", "", "b"]]


def test_join_parts_and_first_nonempty(spark):
    df = spark.createDataFrame([("a", "b"), ("", "b"), (None, None), ("", "")], "x string, y string")
    assert [r[0] for r in df.select(join_parts("\n\n", F.col("x"), F.col("y"))).collect()] == \
        ["a\n\nb", "b", None, None]
    assert [r[0] for r in df.select(join_parts(" ", F.col("x"), F.col("y"), skip_empty=False)).collect()] == \
        ["a b", " b", None, " "]
    assert [r[0] for r in df.select(first_nonempty(F.col("x"), F.col("y"), default="Brak tytułu")).collect()] == \
        ["a", "b", "Brak tytułu", "Brak tytułu"]


def test_timestamps(spark):
    values = ["2026-09-18T02:23:01Z", "2026-09-18 02:23:01", "2026-09-18T02:23:01.5+02:00", "yesterday",
              None, "2026-13-01T00:00:00Z", "2026-09-18T02:23:01+0200"]
    got = one_col(spark, values, parse_utc_timestamp)
    utc = dt.timezone.utc
    assert got[0] == dt.datetime(2026, 9, 18, 2, 23, 1)
    assert got[1] == dt.datetime(2026, 9, 18, 2, 23, 1)
    assert got[2] == dt.datetime(2026, 9, 18, 0, 23, 1, 500000)
    assert got[3:] == [None, None, None, None]
    assert utc is not None


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_utc_helpers_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 1, 30, 23, 59, 59, tzinfo=dt.timezone.utc),)], "t timestamp")
        row = df.select(utc_date(F.col("t")).alias("d"), format_utc_seconds(F.col("t")).alias("s")).first()
        assert row["d"] == dt.date(2026, 1, 30)
        assert row["s"] == "2026-01-30T23:59:59Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_trim_ws_unicode(spark):
    assert one_col(spark, [" x　", "\tx\n"], trim_ws) == ["x", "x"]


def test_text_after_a_json_value_makes_it_invalid(spark):
    texts = ['{"a":1}', ' {"a":[1,{"b":2}]} ', '{"a":1} xyz', '{"a":1};', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', None, ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    good = [r.i for r in rows.where(J.parse_object(F.col("t")).isNotNull()).orderBy("i").collect()]
    assert good == [0, 1]
