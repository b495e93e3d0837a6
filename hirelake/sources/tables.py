"""Explicit schemas of the stored tables and a reader that uses them.

Every read names its schema, so nothing is inferred from the data and a
changed file layout fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hirelake.session import fresh_dir

CONTRACT_TYPE = ("array<struct<type:string,unit:string,salary_min:decimal(38,9),"
                 "salary_max:decimal(38,9),is_gross:boolean>>")

BRONZE_SCHEMA = "source STRING, payload STRING, ingested_at TIMESTAMP, fingerprint STRING"

SILVER_CORE_SCHEMA = (
    "job_key STRING, ingested_at TIMESTAMP, source_name STRING, category STRING, title STRING, "
    "company STRING, city STRING, seniority STRING, workplace STRING, "
    f"contracts {CONTRACT_TYPE}, tech_stack ARRAY<STRING>, original_url STRING")

SILVER_SCHEMA = (SILVER_CORE_SCHEMA +
                 ", must_have STRING, responsibilities STRING, offer_description STRING")

CURATED_SCHEMA = (
    "fingerprint STRING, source STRING, title STRING, company STRING, city STRING, "
    "published_at TIMESTAMP, payload STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, "
    "is_active BOOLEAN")

SCHEMAS = {
    "bronze_offers": BRONZE_SCHEMA,
    "topic_messages": "message_id STRING, publish_time TIMESTAMP, delivery_attempt INT, data STRING",
    "api_responses": "url STRING, fetched_at TIMESTAMP, body STRING",
    "offer_pages": "url STRING, site STRING, fetched_at TIMESTAMP, html STRING",
    "crawl_attempts": ("url STRING, attempt INT, status INT, body STRING, net_error STRING, "
                       "attempted_at TIMESTAMP"),
    "sitemap_docs": "url STRING, fetched_at TIMESTAMP, xml STRING",
    "listing_pages": "url STRING, level STRING, page_no INT, fetched_at TIMESTAMP, html STRING",
    "manifest_files": "path STRING, text STRING",
    "job_categories": "category_id BIGINT, category_name STRING",
    "silver_jobs": SILVER_SCHEMA,
    "curated_jobs": CURATED_SCHEMA,
    "labelled_offers": "offer_id BIGINT, title STRING, tech_stack ARRAY<STRING>, category STRING",
}

SILVER_COLUMNS = ["job_key", "ingested_at", "source_name", "category", "title", "company",
                  "city", "seniority", "workplace", "contracts", "tech_stack", "original_url",
                  "must_have", "responsibilities", "offer_description"]
SILVER_CORE_COLUMNS = SILVER_COLUMNS[:12]
CURATED_COLUMNS = ["fingerprint", "source", "title", "company", "city", "published_at",
                   "payload", "first_seen", "last_seen", "is_active"]


def table_path(base_dir: str, name: str) -> str:
    """Location of a stored table inside a folder of tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def stream_path(base_dir: str, name: str) -> str:
    """Location of a stored table for a stream, be it one file or a folder of files.

    It is a pattern that fits this name only, as a stream takes a single
    file by a pattern but not by its plain path.
    """
    return os.path.join(base_dir, f"{{{name}}}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that arrives in fewer partitions than the cluster has cores.

    A large table is read in many splits and is returned untouched; a
    small one stored as a single row group would otherwise be parsed by a
    single task.  Each split is spread over at most 64 tasks, so a tiny
    file on a very large cluster does not turn into thousands of tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits * 2 <= cores:
        return df.repartition(min(cores, 64 * max(splits, 1)))
    return df


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files instead of computing the rows again, also
    after an executor is lost, and the planner knows the table's size.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Tables:
    """The stored tables of one folder, read lazily with explicit schemas."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def spread(self, name: str) -> DataFrame:
        """A table for jobs that parse every row before their first shuffle (see :func:`spread`)."""
        return spread(read_table(self.spark, self.base_dir, name))
