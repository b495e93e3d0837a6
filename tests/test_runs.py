"""Collection runs and outages, against plain loops over made-up and stored rows."""

from __future__ import annotations

import datetime as dt
import json
import random
from urllib.parse import parse_qs, urlsplit

import pytest

from hirelake.operators.chains import chain_starts

START = dt.datetime(2026, 10, 5, 23, 0)


def _cursor(body):
    try:
        body = json.loads(body)
        cursor = body["meta"]["next"]["cursor"]
    except (TypeError, KeyError, ValueError):
        cursor = None
    return isinstance(body, dict), cursor if isinstance(cursor, str) and cursor else None


def _chains(rows):
    """Each response's place, by following the runs one response at a time."""
    bodies = {}
    for url, at, body in rows:
        bodies[at, url] = max(bodies.get((at, url)) or "", body or "") or None
    facts = {k: (parse_qs(urlsplit(k[1]).query).get("from", [None])[0], *_cursor(b)) for k, b in bodies.items()}
    before = {k: max((o for o in facts if asked and o[0] < k[0] and facts[o][2] == asked), default=None)
              for k, (asked, _, _) in facts.items()}
    found = set()
    for k, (asked, readable, cursor) in facts.items():
        first, steps = k, 0
        while before[first]:
            first, steps = before[first], steps + 1
        after = "unreadable" if not readable else "end" if not cursor else "followed" if k in before.values() else "lost"
        found.add((k[1], k[0], first[1], first[0], steps, bool(asked) and before[k] is None, after))
    return found


def test_long_chains_reach_their_start(spark):
    steps = [(i, i - 1 if i % 100 else None) for i in range(300)]
    found = chain_starts(spark.createDataFrame(steps, "node bigint, previous bigint")).collect()
    assert {tuple(r) for r in found} == {(i, i - i % 100, i % 100) for i in range(300)}
    assert chain_starts(spark.createDataFrame([], "node bigint, previous bigint")).count() == 0


def _outages(rows, gap):
    """Outages by sorting each host's failures."""
    rows = [(urlsplit(r[0]).hostname, r[0], r[5], r[2] is None or r[2] in (403, 429) or r[2] >= 500) for r in set(rows)]
    found = set()
    for host in {r[0] for r in rows} - {None, ""}:
        groups = []
        for at, url in sorted((r[2], r[1]) for r in rows if r[0] == host and r[3]):
            if not groups or at - groups[-1][-1][0] > gap:
                groups.append([])
            groups[-1].append((at, url))
        for group in groups:
            start, end, urls = group[0][0], group[-1][0], {url for _, url in group}
            saved = {r[1] for r in rows if r[0] == host and not r[3] and start <= r[2] <= end + gap}
            found.add((host, start, end, len(group), len(urls), len(urls - saved)))
    return found
