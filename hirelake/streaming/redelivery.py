"""Suppression of quick redeliveries, with state that ends with the horizon.

Each micro-batch of decoded deliveries is compared with the keys kept
lately.  Those are a small table of their own, one version per batch, from
which keys drop out once the stream's publish time has moved past them.
A batch reads the version before its own, so one that runs again after a
stop gives the same rows and the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.bronze import has_key

DELIVERED = ("message_id STRING, delivery_attempt INT, publish_time TIMESTAMP, source STRING, "
             "payload STRING, ingested_at TIMESTAMP, fingerprint STRING")
RECENT_KEYS = "key STRUCT<source: STRING, fingerprint: STRING, ingested_at: TIMESTAMP>, last_kept LONG"
MINUTE = 60 * 1_000_000


def spaced_times(recent_and_times: DataFrame, horizon: int) -> DataFrame:
    """``(key, time)`` of the rows to keep, from each key's sorted ``times`` and its ``last_kept`` (or null).

    A time is kept when it lies more than ``horizon`` microseconds from
    the last kept one.
    """
    start = F.struct(F.col("last_kept").alias("last"), F.expr("CAST(array() AS array<bigint>)").alias("kept"))

    def judge(so_far, time):
        apart = so_far["last"].isNull() | (F.abs(time - so_far["last"]) > horizon)
        return F.when(apart, F.struct(F.greatest(so_far["last"], time).alias("last"),
                                      F.array_append(so_far["kept"], time).alias("kept"))).otherwise(so_far)

    return recent_and_times.select("key", F.explode(F.aggregate("times", start, judge, lambda end: end["kept"])).alias("time"))


class RedeliveryFilter:
    """``foreachBatch`` body: write a micro-batch without quick repeats of keyed messages."""

    def __init__(self, out_dir: str, horizon_minutes: int, late_minutes: int):
        self.rows_path = os.path.join(out_dir, "rows")
        self.recent_path = os.path.join(out_dir, "recent")
        self.horizon = horizon_minutes * MINUTE
        self.memory = (horizon_minutes + late_minutes) * MINUTE

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        rows = (batch.where(F.col("reject_reason").isNull())
                .select("message_id", "delivery_attempt", "publish_time", "source", "payload", "ingested_at", "fingerprint")
                .withColumn("time", F.unix_micros("publish_time")).persist())
        try:
            self._write(rows, epoch)
        finally:
            rows.unpersist()

    def _write(self, rows: DataFrame, epoch: int) -> None:
        recent = read_recent_keys(rows.sparkSession, self.recent_path, epoch - 1)
        has_state = F.coalesce(has_key(F.col("fingerprint")), F.lit(False)) & F.col("time").isNotNull()
        # Of rows published at the same moment the first can stay at most, so a crowded key shrinks before the shuffle.
        firsts = (rows.where(has_state).withColumn("key", F.struct("source", "fingerprint", "ingested_at"))
                  .groupBy("key", "time").agg(F.min(F.struct("message_id", "delivery_attempt", "publish_time", "payload"))
                                              .alias("first")))
        times = firsts.groupBy("key").agg(F.array_sort(F.collect_list("time")).alias("times"))
        spaced = spaced_times(times.join(recent, "key", "left"), self.horizon)
        kept = firsts.join(spaced, ["key", "time"], "left_semi").select("first.*", "key.*")
        (kept.unionByName(rows.where(~has_state).drop("time"))
         .write.mode("overwrite").parquet(os.path.join(self.rows_path, f"load_batch={epoch}")))

        newest = rows.agg(F.max("time")).first()[0]
        latest = (recent.unionByName(spaced.withColumnRenamed("time", "last_kept"))
                  .groupBy("key").agg(F.max("last_kept").alias("last_kept")))
        if newest is not None:
            latest = latest.where(F.col("last_kept") >= newest - self.memory)
        latest.write.mode("overwrite").parquet(os.path.join(self.recent_path, f"load_batch={epoch}"))


def read_recent_keys(spark: SparkSession, path: str, batch: int) -> DataFrame:
    """The keys remembered after a micro-batch, each with the time of its last kept row; none before the first."""
    if batch < 0:
        return spark.createDataFrame([], RECENT_KEYS)
    return spark.read.schema(RECENT_KEYS).parquet(os.path.join(path, f"load_batch={batch}"))


def start_redelivery_filter(decoded: DataFrame, out_dir: str, horizon_minutes: int = 10, late_minutes: int = 60):
    """Drop quick repeats of keyed messages from a decoded delivery stream; returns the running query.

    The key is ``(source, fingerprint, ingested_at)``.  A micro-batch's
    rows of a key are taken in publish-time order (ties by message id and
    attempt); a row is dropped when it lies within the horizon of the last
    kept row of its key.  Rows without a key or publish time always stay.

    A key is forgotten once the newest publish time is more than
    ``horizon_minutes + late_minutes`` past its last kept row.  A message
    that comes later than that is never lost; at worst a repeat stays.
    """
    return (decoded.writeStream.foreachBatch(RedeliveryFilter(out_dir, horizon_minutes, late_minutes))
            .option("checkpointLocation", os.path.join(out_dir, "checkpoint")).trigger(availableNow=True).start())


def read_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows that the filter kept."""
    names = [field.split()[0] for field in DELIVERED.split(", ")]
    return spark.read.schema(DELIVERED + ", load_batch LONG").parquet(os.path.join(out_dir, "rows")).select(*names)
