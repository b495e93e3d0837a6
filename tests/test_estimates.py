"""Approximate reports stay within their error bounds on the stored tables."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hirelake.functions.dates import utc_date
from hirelake.operators.bronze import has_key
from hirelake.plans import fields, reports
from hirelake.sources.tables import Tables


def test_distinct_offers(spark, data_root):
    folder = f"{data_root}/sf0.01"
    keyed = Tables(spark, folder).bronze_offers.where(has_key(F.col("fingerprint")))
    exact = {(r.source, r.day): r.n for r in keyed.groupBy("source", utc_date(F.col("ingested_at")).alias("day"))
             .agg(F.count_distinct("fingerprint").alias("n")).collect()}
    found = {(r.source, r.day): r.offers_est for r in reports.approx_distinct_offers_daily_job(spark, folder).collect()}
    assert found.keys() == exact.keys()
    for group, n in exact.items():
        assert abs(found[group] - n) <= (2 if n < 40 else 0.05 * n)


def test_salary_quartiles(spark, data_root):
    folder = f"{data_root}/sf0.01"
    values = defaultdict(list)
    for offer in Tables(spark, folder).silver_jobs.select("source_name", "contracts").collect():
        for c in offer.contracts or []:
            if c.salary_min is not None:
                values[offer.source_name, c.type, c.unit].append(float(c.salary_min))
    found = {(r.source_name, r.contract_type, r.unit): r for r in reports.approx_salary_quantiles_job(spark, folder).collect()}
    assert found.keys() == values.keys()
    for group, salaries in values.items():
        row, n = found[group], len(salaries)
        assert row.n == n
        for share, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            below, equal = sum(s < value for s in salaries), salaries.count(value)
            assert equal and below - max(1, 0.01 * n) <= share * n <= below + equal + max(1, 0.01 * n)


def test_top_companies(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = Counter(r.company for r in fields.clean_company_view(spark, folder).collect() if r.company is not None)
    found = {r.company: r.sightings_est for r in reports.top_companies_job(spark, folder, k=20).collect()}
    total, least = sum(rows.values()), sorted(rows.values(), reverse=True)[:20][-1]
    assert len(found) == min(20, len(rows))
    assert {c for c, n in rows.items() if n > total / 20} <= found.keys()
    for company, estimate in found.items():
        assert abs(estimate - rows[company]) <= 0.001 * total and rows[company] >= least - 0.002 * total
