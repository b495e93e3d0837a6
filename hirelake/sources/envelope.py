"""Topic envelopes: encoding bronze rows as messages and decoding deliveries.

An envelope is UTF-8 JSON ``{source, payload, ingested_at, fingerprint}``
carried base64-encoded in a message's ``data``.  Decoding never raises:
every delivery either yields the four bronze columns or a reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions import json as J
from hirelake.functions.dates import format_utc_seconds, parse_envelope_time

# Bronze table of each known board.
DEFAULT_TABLE_MAP = {
    "justjoinit": "bronze_justjoinit_jobs",
    "solidjobs": "bronze_solidjobs_jobs",
    "theprotocol": "bronze_theprotocol_jobs",
}

# Strict base64: the standard alphabet, padded to a multiple of four.
BASE64_TEXT = r"^[A-Za-z0-9+/]*={0,2}\z"


def envelope_text(payload: Column) -> Column:
    """The JSON envelope of a bronze row around its parsed payload.

    The payload is nested as the value it is, the time written as UTC text
    to the second, and NULLs written as JSON null.
    """
    envelope = F.struct("source", payload.alias("payload"),
                        format_utc_seconds(F.col("ingested_at")).alias("ingested_at"), "fingerprint")
    return F.to_json(envelope, {"ignoreNullFields": "false"})


def encode_envelope(df: DataFrame) -> DataFrame:
    """One JSON envelope per row whose payload is a JSON object, as ``value``."""
    v = J.parse_object(F.col("payload"))
    return df.where(v.isNotNull()).select(envelope_text(v).alias("value"))


def to_message_data(value: Column) -> Column:
    """Base64 text of an envelope's UTF-8 bytes, as a message's ``data``.

    Line breaks that the encoder may insert into long output are removed,
    so the text is one strict base64 string.
    """
    return F.regexp_replace(F.base64(F.encode(value, "UTF-8")), r"[\r\n]", "")


def decode_envelope(messages: DataFrame, data: str = "data") -> DataFrame:
    """Decode deliveries into the bronze columns plus ``reject_reason``.

    Checks run in order, the first failure naming the reason: ``base64``,
    ``utf8``, ``json`` (not an object), ``payload`` (missing or null),
    ``time`` (not strict UTC text).  Rejected rows carry NULL bronze
    columns.  Sources are not checked here; see :func:`route_by_source`.
    Each stage is its own column, so bytes are decoded and the envelope
    parsed once per delivery.
    """
    text = F.col(data)
    valid64 = text.rlike(BASE64_TEXT) & ((F.length(text) % 4) == 0)
    keep = [c for c in messages.columns if c != data]
    staged = (messages
              .withColumn("_raw", F.when(valid64, F.try_to_binary(text, F.lit("base64"))))
              .withColumn("_text", F.col("_raw").cast("string"))
              .withColumn("_utf8", F.is_valid_utf8(F.col("_text")))
              .withColumn("_v", J.parse_object(F.when(F.col("_utf8"), F.col("_text"))))
              .select(*keep, "_raw", "_utf8", "_v",
                      J.field(F.col("_v"), "payload").alias("_payload"),
                      parse_envelope_time(J.string_value(J.field(F.col("_v"), "ingested_at"))).alias("_ts")))
    reason = (F.when(F.col("_raw").isNull(), F.lit("base64"))
              .when(~F.col("_utf8"), F.lit("utf8"))
              .when(F.col("_v").isNull(), F.lit("json"))
              .when(J.is_json_null(F.col("_payload")), F.lit("payload"))
              .when(F.col("_ts").isNull(), F.lit("time")))
    flagged = staged.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return flagged.select(
        *keep,
        F.when(ok, J.string_value(J.field(F.col("_v"), "source"))).alias("source"),
        F.when(ok, F.to_json(F.col("_payload"))).alias("payload"),
        F.when(ok, F.col("_ts")).alias("ingested_at"),
        F.when(ok, J.scalar_text(J.field(F.col("_v"), "fingerprint"))).alias("fingerprint"),
        "reject_reason")


def route_by_source(decoded: DataFrame, table_map: dict | None = None) -> DataFrame:
    """Pick each accepted delivery's bronze table from its source.

    The map is a literal, so routing is a lookup inside the projection,
    with no join.  An unknown or NULL source gets ``unknown_source``.
    """
    routes = table_map or DEFAULT_TABLE_MAP
    lookup = F.create_map(*[F.lit(x) for kv in routes.items() for x in kv])
    target = F.when(F.col("source").isNotNull(), F.try_element_at(lookup, F.col("source")))
    return decoded.withColumn("target", target).withColumn(
        "reject_reason", F.coalesce(F.col("reject_reason"),
                                    F.when(F.col("target").isNull(), F.lit("unknown_source"))))
