"""Laws that hold for any input, checked on generated batches of rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirelake.functions.text import clean_company, normalize_ws, strip_tags, trim_ws
from hirelake.sources.tables import SILVER_SCHEMA

WHITE = " \t\n\r\u000b\u000c\u00a0\u2009\u3000\u001c\u001f"
texts = st.lists(st.text(alphabet=st.sampled_from(list("ab<>/ łÓ") + list(WHITE)), max_size=30), min_size=1,
                 max_size=40)


@settings(max_examples=6, deadline=None)
@given(texts)
def test_normalize_ws_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x STRING")
    rows = df.select(normalize_ws(F.col("x")).alias("once"),
                     normalize_ws(normalize_ws(F.col("x"))).alias("twice"),
                     strip_tags(F.col("x")).alias("plain")).collect()
    for r in rows:
        assert "  " not in r.once and r.once == r.once.strip(" ") and r.once == r.twice
        assert not any(c in r.once for c in WHITE if c != " ")
        assert "  " not in r.plain


@settings(max_examples=6, deadline=None)
@given(texts)
def test_trim_and_company_cleaning_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x STRING")
    rows = df.select(trim_ws(F.col("x")).alias("t"), trim_ws(trim_ws(F.col("x"))).alias("tt"),
                     clean_company(F.col("x")).alias("c"), clean_company(clean_company(F.col("x"))).alias("cc")
                     ).collect()
    for r in rows:
        assert r.t == r.tt and r.c == r.cc


keys = st.lists(st.tuples(st.sampled_from("abcdefgh"), st.integers(1, 20), st.sampled_from(["X", "Y", None])),
                max_size=12, unique_by=lambda t: t[0])


def silver(spark, rows):
    return spark.createDataFrame(
        [(k, dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc), "JustJoinIT", None, "t", None, city, "mid", None,
          [], [], None, None, None, None) for k, d, city in rows], SILVER_SCHEMA)
