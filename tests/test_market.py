"""Market reports, offer search and markup drift, against brute force over made-up rows."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import os
import random
import re
from decimal import Decimal

import numpy as np
import pytest

from hirelake.operators.markup import page_markers
from hirelake.operators.segments import level_segments
from hirelake.plans import market, search

DAY = dt.date(2026, 3, 1)
START = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def _cheapest_split(counts, min_days, penalty):
    """The split by trying every set of boundaries, in the order of preference among equals."""
    x, n = np.array(counts, dtype=float), len(counts)
    fee = penalty * np.mean(np.diff(x) ** 2) / 2 * math.log(n) if n > 1 else 0
    best = None
    for k in range(n // min_days if n >= min_days else 1):
        for cut in itertools.combinations(range(1, n), k):
            parts = list(itertools.pairwise([0, *cut, n]))
            if k and min(b - a for a, b in parts) < min_days:
                continue
            cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + fee for a, b in parts)
            if best is None or cost < best[0] - 1e-7:
                best = cost, [a for a, _ in parts]
    return best[1]


def test_levels_match_every_possible_split():
    rng = random.Random(1)
    series = [[rng.choice([0, 0, 1, 5]) for _ in range(rng.randint(1, 13))] for _ in range(60)]
    series += [[3] * 12, [0], [0, 0, 0, 9, 9, 9, 0, 0, 0], [1, 2] * 6, [0] * 6 + [50] * 6]
    for counts in series:
        for min_days, penalty in ((2, 0.5), (3, 2), (1, 0.1)):
            found = level_segments(counts, min_days, penalty)
            assert found == _cheapest_split(counts, min_days, penalty), counts
            assert found == level_segments([1000 * c for c in counts], min_days, penalty)


def test_hiring_levels_fill_gaps_and_cover_each_day_once(spark):
    trend = [("a", DAY + dt.timedelta(days=i), (2 if i < 30 else 20) + i % 2) for i in range(60) if i != 5]
    trend += [("early", DAY + dt.timedelta(days=55), 5), ("late", DAY + dt.timedelta(days=69), 1)]
    df = spark.createDataFrame(trend, "source STRING, day DATE, new_offers BIGINT")
    found = sorted(((r.source, (r.started - DAY).days, (r.ended - DAY).days, r.level, r.previous)
                    for r in market.hiring_change_points(df, DAY + dt.timedelta(days=59)).collect()))
    assert found == [("a", 0, 29, 72 / 30, None), ("a", 30, 59, 20.5, 72 / 30), ("early", 55, 59, 1.0, None), ("late", 69, 69, 1.0, None)]
    assert market.hiring_change_points(df.limit(0), None).count() == 0


@pytest.mark.parametrize("share", [0.01, 0.07, 0.3])
def test_skill_bundles_match_counting_every_subset(spark, share):
    rng = random.Random(2)
    stacks = [rng.choices(["SQL", " sql ", "Go", "c++", "Ż x", "ż  X", None, "", "java"], k=rng.randint(0, 7)) for _ in range(100)]
    df = spark.createDataFrame([(s,) for s in stacks + [None]], "tech_stack ARRAY<STRING>")
    sets = [s for s in ({" ".join(v.lower().split()) for v in stack if v and v.strip()} for stack in stacks) if s]
    held = collections.Counter(frozenset(c) for s in sets for k in range(1, len(s) + 1) for c in itertools.combinations(s, k))
    n = len(sets)
    expected = {(tuple(sorted(b - {s})), s, count, round(count / held[b - {s}], 9), round(count / held[b - {s}] * n / held[frozenset([s])], 9))
                for b, count in held.items() if len(b) > 1 and count >= max(2, round(share * n, 9)) for s in b}
    found = [(tuple(r.having), r.skill, r.offers, round(r.confidence, 9), round(r.lift, 9)) for r in market.skill_bundles(df, share).collect()]
    assert expected and len(found) == len(set(found)) and set(found) == expected
    assert market.skill_bundles(df.limit(0)).count() == 0


OFFERS = "job_key STRING, ingested_at TIMESTAMP, category STRING, seniority STRING, source_name STRING, contracts "
OFFERS += "ARRAY<STRUCT<type:STRING,unit:STRING,salary_min:DECIMAL(38,9),salary_max:DECIMAL(38,9),is_gross:BOOLEAN>>"


def test_salary_ranges_stay_within_their_error_and_days_stay_apart(spark, scratch):
    rng = random.Random(3)
    rows = []
    for i in range(20_000):
        pay = None if i % 50 == 0 else Decimal(round(rng.lognormvariate(9, 1)))
        rows.append((str(i), START + dt.timedelta(days=rng.randrange(100)), "IT" if i % 9 else None, None, "A", [("b2b", "month", pay, None, None)]))
    rows.append(("none", START, None, None, "A", None))
    df = spark.createDataFrame(rows, OFFERS)
    market.write_salary_summaries(df, scratch)
    summaries = spark.read.schema(market.SALARY_SUMMARY).parquet(scratch)
    found = market.salary_ranges(summaries).collect()
    months = [dt.date(2026, m, 1) for m in (3, 4, 5, 6)]
    assert {(r.from_month, r.to_month) for r in found} == {(a, b) for a in months for b in months if a <= b} and len(found) == 20
    for r in found:
        pay = np.sort([float(row[5][0][2]) for row in rows if row[5] and row[5][0][2] and row[2] == r.category
                       and r.from_month <= row[1].date().replace(day=1) <= r.to_month])
        error = max(1, len(pay) / 100)
        assert r.n == len(pay)
        for share, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert (pay < value).sum() <= share * r.n + error and (pay <= value).sum() >= share * r.n - error and value in pay
    files = lambda: set(spark.read.parquet(scratch).inputFiles())
    before = files()
    market.write_salary_summaries(df.where("date(ingested_at) = '2026-03-05'").limit(3), scratch)
    changed = before ^ files()
    assert changed and all("day=2026-03-05" in f for f in changed)


def _words(text):
    return [w for w in (m.lower().rstrip(".") for m in re.findall(r"(?:[^\W_]|[+#.])+", text)) if w]


def test_search_matches_a_full_scan(spark, scratch):
    rng = random.Random(4)
    vocabulary = ["Python", "C++", "c#", ".NET", "Kraków", "dev.", "...", "and", "and", "and", "node.js"]
    rows = [(f"k{i:03}", " ".join(rng.choices(vocabulary, k=rng.randint(0, 5))), rng.choice([None, "Acme"]), rng.choice([None, "KRAKÓW"]),
             rng.choice([None, [], ["python", None, "C++,c#"]]), rng.choice([None, "dev and-dev"])) for i in range(200)]
    df = spark.createDataFrame(rows, "job_key STRING, title STRING, company STRING, city STRING, tech_stack ARRAY<STRING>, offer_description STRING")
    queries = ["python KRAKÓW python", "c++", "Node.js. and", "nothing like it", "...", "c++"]
    search.write_word_index(df, scratch)
    held = {r[0]: _words(" ".join(x for v in r[1:] for x in (v if isinstance(v, list) else [v]) if x)) for r in rows}
    mean = sum(map(len, held.values())) / len(held)
    expected = []
    for query in dict.fromkeys(queries):
        scores = collections.Counter()
        for w in set(_words(query)):
            n = sum(w in words for words in held.values())
            for key, words in held.items():
                if f := words.count(w):
                    scores[key] += math.log(1 + (200 - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(words) / mean))
        best = sorted((-round(score, 6), key) for key, score in scores.items())[:7]
        expected += [(query, i + 1, key, -score) for i, (score, key) in enumerate(best)]
    found = sorted((tuple(r) for r in search.search(spark, scratch, queries, k=7).collect()), key=lambda r: (queries.index(r[0]), r[1]))
    assert found == expected and len(found) == 21
    search.write_word_index(df.limit(0), os.path.join(scratch, "none"))
    assert search.search(spark, os.path.join(scratch, "none")).count() == 0


def test_markers_of_odd_markup():
    page = ("<!-- <i class=no> --><DIV Class='a  B\na'><h1 data-cy='x &amp; y' data-test></h1><script>'<b class=no>'</script>"
            "<style><b class=no></style><img class=c class=no /><p sectiontitle=\"S\"><b class='no")
    assert page_markers(page)["markers"] == ["div.B", "div.a", "h1[data-cy=x & y]", "h1[data-test=]", "img.c", "p[sectiontitle=S]"]
