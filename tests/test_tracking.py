"""Survival, versions, vacancies and URL traces against plain loops over small tables.

All offers and pages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from hirelake.plans.tracking import offer_survival, offer_survival_job, offer_versions, trace_offer_urls
from hirelake.plans.vacancies import group_vacancies, group_vacancies_job
from hirelake.sources.tables import BRONZE_SCHEMA, Tables

UTC = dt.timezone.utc


def at(day, hour=6):
    return dt.datetime(2026, 1, day, hour, tzinfo=UTC)


def test_versions(spark):
    def seen(payload, time, key="a", source="solidjobs"):
        return source, payload, time, key
    rows = [
        seen('{"a": 1, "b": {"x": 1e2}}', at(1)), seen('{"b": {"x": 100.0}, "a": 1.0}', at(2)),
        seen('{"a": 2, "c": null}', at(5)), seen('{"a": 2, "c": null}', at(5)), seen('{"a": 1, "b": {"x": 100}}', at(7)),
        seen('{"a": 2, "c": null}', at(4)), seen("{cut", at(8)), seen("{cut", at(9)), seen('{"a": 3}', at(10)),
        seen('{"a": "3"}', at(11)), seen("[1]", at(1), "list"), seen("{}", at(1), ""), seen("{}", at(1), None),
        seen('{"a": 1}', at(1), source="justjoinit"), seen('{"a": 0}', at(1), source="justjoinit"),
    ]
    got = offer_versions(spark.createDataFrame(rows, BRONZE_SCHEMA))
    assert got.columns == ["source", "fingerprint", "version", "valid_from", "valid_to", "last_seen", "payload", "changed"]
    found = {(r.source, r.fingerprint, r.version): (r.valid_from.day, r.valid_to and r.valid_to.day, r.last_seen.day,
                                                    r.payload, r.changed) for r in got.collect()}
    assert found == {
        ("solidjobs", "a", 1): (1, 4, 2, '{"a": 1, "b": {"x": 1e2}}', []),
        ("solidjobs", "a", 2): (4, 7, 5, '{"a": 2, "c": null}', ["a", "b", "c"]),
        ("solidjobs", "a", 3): (7, 8, 7, '{"a": 1, "b": {"x": 100}}', ["a", "b", "c"]),
        ("solidjobs", "a", 4): (8, 10, 9, "{cut", None),
        ("solidjobs", "a", 5): (10, 11, 10, '{"a": 3}', None),
        ("solidjobs", "a", 6): (11, None, 11, '{"a": "3"}', ["a"]),
        ("solidjobs", "list", 1): (1, None, 1, "[1]", []),
        ("justjoinit", "a", 1): (1, None, 1, '{"a": 1}', []),
    }


def test_versions_of_rows_without_source_or_time(spark):
    rows = [(None, '{"a": 1}', None, "k"), (None, '{"a": 1}', at(2), "k"), (None, '{"a": 1.0}', at(3), "k"),
            (None, '{"a": 2}', at(4), "k"), (None, '{"a": 2}', at(4), "k"), ("solidjobs", "{}", None, "k"),
            ("solidjobs", '{"b": 1}', at(1), "k")]
    got = {(r.source, r.version): (r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day,
                                   r.last_seen and r.last_seen.day, r.payload, r.changed)
           for r in offer_versions(spark.createDataFrame(rows, BRONZE_SCHEMA)).collect()}
    assert got == {(None, 1): (2, 4, 3, '{"a": 1}', []), (None, 2): (4, None, 4, '{"a": 2}', ["a"]),
                   ("solidjobs", 1): (None, 1, None, "{}", []), ("solidjobs", 2): (1, None, 1, '{"b": 1}', None)}


def test_survival_counts_open_offers_at_risk(spark):
    rows = [("solidjobs", json.dumps({"category": " IT "}), at(d), key)
            for key, days in {"a": [1, 2], "b": [1, 1], "c": [2, 5], "d": [1, 5], "e": [3, 4], "": [6]}.items() for d in days]
    rows += [("theprotocol", "{", at(1), "p"), ("theprotocol", "{}", at(2), "q")]
    categories = spark.createDataFrame([(1, "Go")], "category_id BIGINT, category_name STRING")
    got = {(r.source, r.category, r.age): (r.at_risk, r.closed, round(r.survival, 9))
           for r in offer_survival(spark.createDataFrame(rows, BRONZE_SCHEMA), categories).collect()}
    # The keyless row of day 6 makes every offer a closed one.
    assert got == {("solidjobs", "IT", 1): (5, 1, 0.8), ("solidjobs", "IT", 2): (4, 2, 0.4),
                   ("solidjobs", "IT", 4): (2, 1, 0.2), ("solidjobs", "IT", 5): (1, 1, 0.0),
                   ("theprotocol", None, 1): (2, 1, 0.5)}


def test_survival_of_stored_offers_never_rises(spark, data_root):
    groups = defaultdict(list)
    for r in offer_survival_job(spark, f"{data_root}/sf0.001").collect():
        groups[r.source, r.category].append((r.age, r.at_risk, r.survival))
    for ages in groups.values():
        ages.sort()
        assert all(a[1] > b[1] and a[2] >= b[2] for a, b in zip(ages, ages[1:]))


def brute_force_vacancies(offers):
    def clean(text, lower=True):
        text = " ".join((text or "").split())
        return text.lower() if lower else text

    vacancy = {o.job_key: o.job_key for o in offers}

    def top(key):
        while vacancy[key] != key:
            key = vacancy[key]
        return key

    first = {}
    for o in offers:
        title, company = clean(o.title), clean(o.company)
        for kind, values in enumerate([(title, clean(o.city)), (title, clean(o.offer_description)),
                                       (clean(o.original_url, lower=False),)]):
            if company and all(values):
                a, b = top(o.job_key), top(first.setdefault((kind, company, values), o.job_key))
                vacancy[max(a, b)] = min(a, b)
    return {key: top(key) for key in vacancy}


def test_vacancies(spark, data_root):
    silver = Tables(spark, f"{data_root}/sf0.001").silver_jobs
    chain = [("k3", "T", "ACME  x", "Łódź", None, "u1"), ("k1", "t ", "acme x", "łódź", None, "u2"),
             ("k2", "other", "Acme X", None, None, "u2"), ("k4", "other", "acme x", None, None, "U2"),
             ("k5", "T", None, "Łódź", None, "u1"), ("k6", "T", " ", "Łódź", None, "u1")]
    made_up = spark.createDataFrame(chain, "job_key STRING, title STRING, company STRING, city STRING, "
                                           "offer_description STRING, original_url STRING")
    got = {r.job_key: (r.vacancy_id, r.offers) for r in group_vacancies(made_up).collect()}
    assert got == {"k1": ("k1", 3), "k2": ("k1", 3), "k3": ("k1", 3), "k4": ("k4", 1), "k5": ("k5", 1), "k6": ("k6", 1)}
    stored = group_vacancies_job(spark, f"{data_root}/sf0.001").collect()
    assert {r.job_key: r.vacancy_id for r in stored} == brute_force_vacancies(silver.collect())
    assert len(stored) == silver.count()


def test_url_trace(spark):
    entries = spark.createDataFrame(
        [("d", at(d), kind, url) for d, kind, url in [
            (1, "url", "s"), (3, "url", "s"), (1, "url", "b"), (1, "url", "p"), (1, "url", "f"), (1, "url", "l"),
            (1, "sitemap", "m")]], "doc_url STRING, fetched_at TIMESTAMP, kind STRING, loc STRING")
    pages = spark.createDataFrame([("p", ""), (" p ", "<p>"), ("f", ""), ("f", ""), ("s", ""), ("P", "x"), ("m", "x")],
                                  "url STRING, html STRING")
    bronze = spark.createDataFrame([("solidjobs", json.dumps({"url": " b\n"}), at(1), "k")] * 2, BRONZE_SCHEMA)
    silver = spark.createDataFrame([("s",), (None,)], "original_url STRING")
    got = {r.url: (r.first_listed.day, r.last_listed.day, r.fetches, r.failed, r.reached)
           for r in trace_offer_urls(entries, pages, bronze, silver).collect()}
    assert got == {"s": (1, 3, 1, 1, "silver"), "b": (1, 1, 0, 0, "bronze"), "p": (1, 1, 2, 1, "page"),
                   "f": (1, 1, 2, 2, "failed"), "l": (1, 1, 0, 0, "listed")}
