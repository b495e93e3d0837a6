"""Stored responses of the cursor-paged offers API.

Each stored body is ``{"data": [offers], "meta": {"next": {"cursor": c}}}``.
The body is parsed once and its offers exploded with their positions, so
a run of many pages becomes a table of offers without any driver loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions import json as J
from hirelake.functions.keys import fingerprint_id


def response_offers(responses: DataFrame, body: str = "body") -> DataFrame:
    """One row per element of ``data`` with its position and the next cursor.

    A body that is NULL, malformed, not an object, or whose ``data`` is not
    an array gives no rows.  ``offer`` is the element as a variant.
    """
    v = J.parse_object(F.col(body))
    parsed = responses.select("*", F.try_variant_get(v, "$.data", "array<variant>").alias("_data"),
                              J.string_value(F.try_variant_get(v, "$.meta.next.cursor", "variant")).alias("cursor"))
    return (parsed.select(*[c for c in responses.columns if c != body], "cursor",
                          F.posexplode("_data").alias("position", "offer"))
            .withColumn("position", F.col("position").cast("int")))


def api_offers(responses: DataFrame) -> DataFrame:
    """Offers of stored responses as JSON text, with position and cursor."""
    return response_offers(responses).select(
        "url", "fetched_at", "position", F.to_json("offer").alias("offer"), "cursor")


def rejected_response(body: str = "body"):
    """True for a response that yields no offers list."""
    v = J.parse_object(F.col(body))
    return F.try_variant_get(v, "$.data", "array<variant>").isNull()


def publishable_api_offers(responses: DataFrame, source: str = "justjoinit") -> DataFrame:
    """Offers of stored responses as bronze-ready rows keyed by their fingerprint.

    ``ingested_at`` is the response time cut to the second; the key is
    computed from the offer itself.
    """
    offers = response_offers(responses)
    seconds = F.timestamp_seconds(F.floor(F.unix_micros("fetched_at") / F.lit(1_000_000)))
    return offers.select(
        "url", "fetched_at", "position", F.lit(source).alias("source"),
        F.to_json("offer").alias("payload"), seconds.alias("ingested_at"),
        fingerprint_id(F.col("offer")).alias("fingerprint"))
