"""Streaming upkeep of silver and running counts from bronze and topic streams.

* Silver upkeep keeps the newest row per offer key in Spark's state store
  and, after every micro-batch, publishes the silver table that a merge
  over all rows seen so far would give, reshaping only the keys whose
  newest row changed and rewriting only the buckets that hold them.
* New-offer counts keep the first sighting per key in state and, after
  every batch, write by how much the counts per board and day change, so
  late rows move a key to an earlier day and the counts are corrected.
* Reject counts write each batch's per-message tallies into the batch's
  own partition; the report sums them.

Each publication belongs to its batch and starts from what stood before it,
so a batch that is re-run after a failure gives the same output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.dates import utc_date, utc_hour
from hirelake.operators.bronze import has_key
from hirelake.operators.merge import merge_touch
from hirelake.operators.sizing import broadcast_if_small
from hirelake.plans.silver import (API_BOARD, DEFAULT_OFFER_PREFIX, FLAT_BOARD, shape_api_rows,
                                   shape_flat_rows, unique_per_key, with_all_columns)
from hirelake.sources import envelope as E
from hirelake.sources import sinks
from hirelake.sources.buckets import BucketTable
from hirelake.sources.tables import BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from hirelake.streaming.ingest import read_stream, read_topic_stream


def read_bronze_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Bronze Parquet files arriving in ``folder`` as a stream."""
    return read_stream(spark, folder, BRONZE_SCHEMA, file_glob, files_per_trigger)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


# ----------------------------------------------------------------------------- silver upkeep

def _staged(batch: DataFrame, root: str, epoch: int) -> DataFrame:
    """Write a micro-batch once to its own folder and read it back.

    Later steps use the batch several times; reading the written copy keeps
    the stateful operator from running again for each of them, and a
    re-run of the batch overwrites the same folder.
    """
    path = os.path.join(root, f"batch={epoch}")
    batch.write.mode("overwrite").parquet(path)
    return batch.sparkSession.read.schema(batch.schema).parquet(path)


# A row's ``seeded_at`` is its time in the original silver table, NULL for keys that the stream added.
UPKEPT_SCHEMA = SILVER_SCHEMA + ", seeded_at TIMESTAMP"


def upkept_table(spark: SparkSession, out_dir: str, buckets: int = 64) -> BucketTable:
    return BucketTable(spark, os.path.join(out_dir, "silver"), UPKEPT_SCHEMA, ("job_key",), buckets)


class SilverPublisher:
    """Publish the shared silver table after each micro-batch of newest-row updates.

    The stream runs in update mode, so a batch holds only the keys whose
    newest row changed.  Those keys are reset to their state in the
    original silver table (its row, or absent) and merged again with their
    new newest row.  The result equals one merge over all rows seen so
    far, while only the buckets of changed keys are read and rewritten.
    """

    def __init__(self, table: BucketTable, categories: DataFrame, stage_root: str, prefix: str,
                 max_broadcast_keys: int = 1_000_000):
        self.table = table
        self.categories = categories
        self.stage_root = stage_root
        self.prefix = prefix
        self.max_broadcast_keys = max_broadcast_keys

    def __call__(self, changed: DataFrame, epoch: int) -> None:
        self._publish(_staged(changed, self.stage_root, epoch), epoch)

    def _publish(self, changed: DataFrame, epoch: int) -> None:
        newest = {board: changed.where(F.col(board).isNotNull())
                  .select(F.lit(board).alias("source"), "fingerprint", f"{board}.ingested_at", f"{board}.payload")
                  for board in (API_BOARD, FLAT_BOARD)}
        api = with_all_columns(shape_api_rows(newest[API_BOARD], self.categories, self.prefix))
        flat = shape_flat_rows(newest[FLAT_BOARD]).select(*SILVER_COLUMNS)
        keys = changed.select(F.col("fingerprint").alias("job_key")).distinct()
        touched = self.table.touched(keys, before_batch=epoch)
        keys = broadcast_if_small(keys, self.max_broadcast_keys)
        old = self.table.read(before_batch=epoch, only=touched)
        original = (old.where(F.col("seeded_at").isNotNull()).join(keys, "job_key", "left_semi")
                    .withColumn("ingested_at", F.col("seeded_at")))
        merged = merge_touch(original, unique_per_key(api.unionByName(flat)))
        rows = old.join(keys, "job_key", "left_anti").unionByName(merged)
        self.table.replace(sinks.require_not_null(rows, sinks.SILVER_REQUIRED, "silver"), epoch, touched)


def start_silver_upkeep(spark: SparkSession, bronze_folder: str, silver: DataFrame, categories: DataFrame,
                        out_dir: str, prefix: str = DEFAULT_OFFER_PREFIX, available_now: bool = True,
                        file_glob: str | None = None, files_per_trigger: int | None = None, buckets: int = 64):
    """Start the stream that keeps the shared silver table current.

    The first start copies ``silver`` into ``buckets`` buckets by key;
    later starts go on from there.
    """
    table = upkept_table(spark, out_dir, buckets)
    if sinks.current_version(spark, table.root) is None:
        table.replace(with_all_columns(silver).withColumn("seeded_at", F.col("ingested_at")), batch=-1)
    bronze = read_bronze_stream(spark, bronze_folder, file_glob, files_per_trigger)
    latest = (bronze.where(has_key(F.col("fingerprint")) & F.col("source").isin(API_BOARD, FLAT_BOARD))
              .groupBy("fingerprint")
              .agg(*[F.max(F.when(F.col("source") == board, F.struct("ingested_at", "payload"))).alias(board)
                     for board in (API_BOARD, FLAT_BOARD)]))
    publisher = SilverPublisher(table, categories, os.path.join(out_dir, "changes"), prefix)
    writer = (latest.writeStream.outputMode("update").foreachBatch(publisher)
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    return _trigger(writer, available_now).start()


def read_upkept_silver(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest published silver table."""
    return upkept_table(spark, out_dir).read().select(*SILVER_COLUMNS)


# ----------------------------------------------------------------------------- new offers per day

KEY_TABLE_SCHEMA = "source STRING, fingerprint STRING, first_seen TIMESTAMP"


class NewOfferCounts:
    """Record how each micro-batch of first-sighting updates changes the new offers per board and day.

    The stream runs in update mode, so a batch holds only keys that are new
    or whose first sighting moved earlier.  A key adds one to its new day
    and takes one from the day it counted for before, which a table of all
    keys tells.  Each batch writes its changes into its own partition and
    rewrites only the buckets of the key table that hold its keys.
    """

    def __init__(self, spark: SparkSession, out_root: str, buckets: int = 64):
        self.table = BucketTable(spark, os.path.join(out_root, "keys"), KEY_TABLE_SCHEMA, ("source", "fingerprint"), buckets)
        self.counts_root = os.path.join(out_root, "counts")
        self.stage_root = os.path.join(out_root, "changes")

    def __call__(self, changed: DataFrame, epoch: int) -> None:
        self._publish(_staged(changed, self.stage_root, epoch), epoch)

    def _publish(self, changed: DataFrame, epoch: int) -> None:
        touched = self.table.touched(changed, before_batch=epoch)
        old = self.table.read(before_batch=epoch, only=touched).withColumnRenamed("first_seen", "was")
        keys = old.join(changed.select("source", "fingerprint", "first_seen"), ["source", "fingerprint"], "full_outer")
        moves = (keys.where(F.col("first_seen").isNotNull())
                 .select("source", F.inline(F.array(F.struct(utc_date(F.col("first_seen")).alias("day"), F.lit(1).alias("change")),
                                                    F.struct(utc_date(F.col("was")).alias("day"), F.lit(-1).alias("change")))))
                 .where(F.col("day").isNotNull()))
        (moves.groupBy("source", "day").agg(F.sum("change").alias("change")).where(F.col("change") != 0)
         .coalesce(1).write.mode("overwrite").parquet(os.path.join(self.counts_root, f"load_batch={epoch}")))
        self.table.replace(keys.select("source", "fingerprint", F.coalesce("first_seen", "was").alias("first_seen")),
                           epoch, touched)


def start_new_offer_counts(spark: SparkSession, bronze_folder: str, out_dir: str, available_now: bool = True,
                           file_glob: str | None = None, files_per_trigger: int | None = None):
    """Start the stream of new offers per board and day, corrected for late rows."""
    bronze = read_bronze_stream(spark, bronze_folder, file_glob, files_per_trigger)
    first = (bronze.where(has_key(F.col("fingerprint")))
             .groupBy("source", "fingerprint").agg(F.min("ingested_at").alias("first_seen")))
    writer = (first.writeStream.outputMode("update").foreachBatch(NewOfferCounts(spark, out_dir))
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    return _trigger(writer, available_now).start()


def read_new_offer_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """New offers per board and day after the batches so far."""
    changes = spark.read.schema("source STRING, day DATE, change BIGINT, load_batch LONG").parquet(os.path.join(out_dir, "counts"))
    return changes.groupBy("source", "day").agg(F.sum("change").alias("new_offers")).where(F.col("new_offers") > 0)


# ----------------------------------------------------------------------------- reject counts

def delivery_outcome(messages: DataFrame, table_map: dict | None = None) -> DataFrame:
    """Each delivery's outcome: its decode reject reason, ``unknown_source`` or ``accepted``."""
    routed = E.route_by_source(E.decode_envelope(messages), table_map)
    return routed.select("message_id", "publish_time",
                         F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("outcome"))


def _write_tallies(batch: DataFrame, epoch: int, out_root: str) -> None:
    tallies = (delivery_outcome(batch)
               .groupBy(utc_hour(F.col("publish_time")).alias("hour"), "outcome", "message_id")
               .agg(F.count(F.lit(1)).alias("deliveries"))
               .withColumn("load_batch", F.lit(epoch).cast("long")))
    (tallies.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_batch").parquet(out_root))


def start_reject_counts(spark: SparkSession, topic_folder: str, out_dir: str, available_now: bool = True,
                        file_glob: str | None = None, files_per_trigger: int | None = None):
    """Start the stream that tallies deliveries per hour and outcome."""
    stream = read_topic_stream(spark, topic_folder, file_glob, files_per_trigger)
    out_root = os.path.join(out_dir, "tallies")
    writer = (stream.writeStream.foreachBatch(lambda df, epoch: _write_tallies(df, epoch, out_root))
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    return _trigger(writer, available_now).start()


def read_reject_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Deliveries and distinct messages per UTC hour and outcome."""
    tallies = spark.read.schema("hour TIMESTAMP, outcome STRING, message_id STRING, deliveries BIGINT, "
                                "load_batch LONG").parquet(os.path.join(out_dir, "tallies"))
    return (tallies.groupBy("hour", "outcome")
            .agg(F.sum("deliveries").alias("deliveries"), F.count_distinct("message_id").alias("messages")))
