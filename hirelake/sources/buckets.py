"""Keyed tables that small updates rewrite only in part.

Parquet has no update in place.  A bucket table deals its rows into
buckets by a hash of their key and keeps each bucket in a folder of its
own.  An update writes new folders for the buckets that hold changed keys
and then publishes a listing of where every bucket stands now; all other
buckets keep their files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.sources import sinks


class BucketTable:
    """One row per key under ``root``, in versions that belong to numbered batches.

    ``buckets`` counts for a new table only; a table keeps its number of
    buckets for life.  Choose it so that one bucket is a few hundred
    megabytes at the size the table is expected to reach.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: tuple[str, ...], buckets: int = 64):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.keys = keys
        self.buckets = buckets

    def folders(self, before_batch: int | None = None) -> list[str | None]:
        """The folder of every bucket, None for empty ones; the version before ``before_batch``, or the latest."""
        version = sinks.current_version(self.spark, self.root, before_batch)
        if version is None:
            return [None] * self.buckets
        listing = self.spark.read.schema("bucket INT, folder STRING").json(os.path.join(version, "listing"))
        return [row.folder for row in listing.orderBy("bucket").collect()]

    def touched(self, changed: DataFrame, before_batch: int | None = None) -> list[int]:
        """Numbers of the buckets that hold, or will hold, the keys of ``changed``."""
        bucket = self._bucket(len(self.folders(before_batch)))
        return sorted(row[0] for row in changed.select(bucket).distinct().collect())

    def read(self, before_batch: int | None = None, only: list[int] | None = None) -> DataFrame:
        """The table's rows, or those of the buckets ``only``."""
        folders = self.folders(before_batch)
        wanted = [folders[i] for i in (range(len(folders)) if only is None else only) if folders[i]]
        return self.spark.read.schema(self.schema).parquet(*wanted) if wanted else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, batch: int, only: list[int] | None = None) -> None:
        """Publish ``rows`` as the new content of the buckets ``only`` (of all, by default).

        The update starts from the version before ``batch``, so a batch
        that runs again after a stop gives the same table.
        """
        folders = self.folders(before_batch=batch)
        version = sinks.new_version(self.root)
        data = os.path.join(version, "rows")
        (rows.withColumn("bucket", self._bucket(len(folders))).hint("rebalance", "bucket")
         .write.partitionBy("bucket").parquet(data))
        filled = self.spark.read.schema(f"{self.schema}, bucket INT").parquet(data).select("bucket").distinct().collect()
        for bucket in range(len(folders)) if only is None else only:
            folders[bucket] = None
        for row in filled:
            folders[row.bucket] = os.path.join(data, f"bucket={row.bucket}")
        (self.spark.createDataFrame(list(enumerate(folders)), "bucket INT, folder STRING").coalesce(1)
         .write.json(os.path.join(version, "listing")))
        sinks.switch_version(self.spark, self.root, version, batch)

    def _bucket(self, buckets: int):
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int").alias("bucket")
