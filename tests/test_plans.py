"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import os
import re
from hirelake.plans import fields, pages, reports, tracking
from hirelake.plans.silver import silver_rows_api
from hirelake.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_lookback_reaches_the_scan_and_dimension_is_broadcast(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    text = formatted(silver_rows_api(t.bronze_offers, t.job_categories, "2026-12-31"))
    assert "GreaterThanOrEqual(ingested_at,2026-12-30" in text
    assert "EqualTo(source,justjoinit)" in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_field_views_stay_in_the_jvm(spark, data_root):
    base = f"{data_root}/sf0.001"
    for view in (fields.json_scalar_view, fields.contracts_from_text_view, fields.clean_company_view,
                 fields.validate_offers_view, reports.company_offer_counts_job):
        text = plan(view(spark, base))
        assert not any(node in text for node in PYTHON_NODES), view.__name__


def test_page_parsing_runs_once_per_page_in_arrow_batches(spark, data_root):
    text = plan(pages.icon_fields_job(spark, f"{data_root}/sf0.001"))
    assert text.count("MapInArrow") == 1
    assert "MapInArrow" not in plan(pages.jsonld_postings_job(spark, f"{data_root}/sf0.001"))


def test_newest_row_per_key_is_aggregated_before_the_shuffle(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    text = formatted(silver_rows_api(t.bronze_offers, t.job_categories, "2026-12-31"))
    assert text.count("SortAggregate") + text.count("HashAggregate") >= 2
    assert "Window" not in text.split("\n\n")[0]


def test_sightings_are_put_in_order_without_their_payloads(spark, data_root):
    text = formatted(tracking.offer_versions(Tables(spark, f"{data_root}/sf0.001").bronze_offers))
    by_offer = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\n"
                          r"Arguments: hashpartitioning\(source#\d+, fingerprint#\d+, \d+\)", text)
    assert ["payload#" in columns for columns in by_offer] == [False, True]
