"""Streaming jobs run to completion over the stored tables.

Each job starts its stream with an ``availableNow`` trigger, so it reads
everything present, commits, and stops; a later run with the same
checkpoint would continue with newly arrived files only.  The job then
returns the published result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans.messages import publish_api_offers_job
from hirelake.plans.silver import DEFAULT_OFFER_PREFIX
from hirelake.session import fresh_dir, state_partitions
from hirelake.sources import envelope as E
from hirelake.sources.tables import Tables, stream_path
from hirelake.streaming import ingest, redelivery, upkeep


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_topic_to_bronze_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every topic delivery into bronze as a stream; return bronze as written."""
    out = out_dir or fresh_dir(spark, "topic-ingest")
    with state_partitions(spark):
        query = ingest.start_bronze_ingest(spark, stream_path(base_dir, "topic_messages"), out)
    _finish(query)
    return ingest.read_loaded_bronze(spark, out)


def load_api_history_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """All stored API responses brought into bronze: keyed, published to a topic and loaded from it.

    The offers of every run of this job become further files of the topic
    under ``out_dir``.  Their message ids repeat when the same responses
    are loaded again, so the loader adds nothing.
    """
    out = out_dir or fresh_dir(spark, "api-history")
    topic = os.path.join(out, "topic")
    publish_api_offers_job(spark, base_dir, os.path.join(topic, f"run-{uuid.uuid4().hex}"))
    with state_partitions(spark):
        query = ingest.start_bronze_ingest(spark, os.path.join(topic, "*"), out)
    _finish(query)
    return ingest.read_loaded_bronze(spark, out)


def dedupe_redelivery_job(spark: SparkSession, base_dir: str, horizon_minutes: int = 10,
                          out_dir: str | None = None) -> DataFrame:
    """Decoded deliveries without quick repeats of the same keyed message."""
    out = out_dir or fresh_dir(spark, "redelivery")
    decoded = E.decode_envelope(ingest.read_topic_stream(spark, stream_path(base_dir, "topic_messages")))
    _finish(redelivery.start_redelivery_filter(decoded, out, horizon_minutes))
    return redelivery.read_deliveries(spark, out)


def silver_stream_upkeep_job(spark: SparkSession, base_dir: str, prefix: str = DEFAULT_OFFER_PREFIX,
                             out_dir: str | None = None) -> DataFrame:
    """The shared silver table kept current from bronze read as a stream."""
    t = Tables(spark, base_dir)
    out = out_dir or fresh_dir(spark, "silver-upkeep")
    with state_partitions(spark):
        query = upkeep.start_silver_upkeep(spark, stream_path(base_dir, "bronze_offers"), t.silver_jobs,
                                           t.job_categories, out, prefix)
    _finish(query)
    return upkeep.read_upkept_silver(spark, out)


def daily_new_offers_stream_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """New offers per board and day, from bronze read as a stream."""
    out = out_dir or fresh_dir(spark, "new-offers")
    with state_partitions(spark):
        query = upkeep.start_new_offer_counts(spark, stream_path(base_dir, "bronze_offers"), out)
    _finish(query)
    return upkeep.read_new_offer_counts(spark, out)


def stream_reject_counts_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliveries and messages per hour and outcome, from the topic read as a stream."""
    out = out_dir or fresh_dir(spark, "reject-counts")
    _finish(upkeep.start_reject_counts(spark, stream_path(base_dir, "topic_messages"), out))
    return upkeep.read_reject_counts(spark, out)
