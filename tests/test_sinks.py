"""Round trips through the writers, each in a fresh folder.

All rows, files and documents here are made up for the tests, including the cut-off
manifest and sitemap that stand for broken input.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from hirelake.sources.tables import  SILVER_SCHEMA

UTC = dt.timezone.utc


def silver_rows(spark, keys):
    return spark.createDataFrame(
        [(k, dt.datetime(2026, 1, d, 6, tzinfo=UTC), "JustJoinIT", None, "t", None, "c", "mid", None,
          [("b2b", None, None, None, None)] if d % 2 else [], [] if d % 2 else ["SQL"], None, None, None, None)
         for k, d in keys], SILVER_SCHEMA)


def data_files(path):
    return [f for _, _, files in os.walk(path) for f in files if f.endswith(".parquet")] if os.path.exists(path) else []


def test_category_seed_overwrites(spark, scratch):
    from hirelake.sources.categories import seed_categories, write_categories
    path = os.path.join(scratch, "categories")
    write_categories(seed_categories(spark), path)
    write_categories(seed_categories(spark), path)
    back = spark.read.schema("category_id BIGINT, category_name STRING").parquet(path)
    rows = {r.category_id: r.category_name for r in back.collect()}
    assert back.count() == 25 and len(rows) == 25
    assert rows[5] == "Python" and rows[19] == "Data"


def api_tables(spark, folder):
    """One made-up API response whose offers are of every JSON type, and an unreadable one."""
    at = dt.datetime(2026, 5, 1, 6, 0, 0, 700_000, tzinfo=UTC)
    offers = '[{"guid": "g1", "x": null}, {"guid": "g1", "x": 2}, {"slug": "s"}, "text", [1], null]'
    spark.createDataFrame([("u1", at, f'{{"data": {offers}}}'), ("u2", at, "{"),
                           ("u3", at + dt.timedelta(days=1), '{"data": [{"guid": "g1", "x": null}]}')],
                          "url STRING, fetched_at TIMESTAMP, body STRING").write.parquet(f"{folder}/api_responses.parquet")
