"""Offer keys: SHA-1 fingerprints that identify an offer across sightings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions import json as J


def fingerprint_id(v: Column) -> Column:
    """Key of an API offer from its parsed payload.

    SHA-1 hex of the first non-empty string among ``guid`` and ``slug``,
    else of ``title|companyName``.  Missing, null or non-string values count
    as ``''``; nothing is trimmed or case-folded.
    """
    guid = J.string_value(J.field(v, "guid"))
    slug = J.string_value(J.field(v, "slug"))
    title = F.coalesce(J.string_value(J.field(v, "title")), F.lit(""))
    company = F.coalesce(J.string_value(J.field(v, "companyName")), F.lit(""))
    basis = F.coalesce(F.nullif(guid, F.lit("")), F.nullif(slug, F.lit("")),
                       F.concat(title, F.lit("|"), company))
    return F.sha1(basis.cast("binary"))


def _as_python_text(x: Column) -> Column:
    """Field text as a Python f-string renders it: a missing or null value is ``None``."""
    return F.coalesce(F.when(~J.is_json_null(x), F.try_variant_get(x, "$", "string")),
                      F.lit("None"))


def fingerprint_fields(v: Column, names=("title", "company", "location", "url")) -> Column:
    """Key of a page-board offer: SHA-1 hex of its fields joined by ``|``.

    A missing or null field is written as ``None``, so keys stay equal to
    the ones the page scrapers produced.
    """
    parts = [_as_python_text(J.field(v, n)) for n in names]
    return F.sha1(F.concat_ws("|", *parts).cast("binary"))
