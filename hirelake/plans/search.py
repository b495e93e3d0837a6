"""Free-text search of offers over a stored word index, best matches first."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.session import fresh_dir
from hirelake.sources.tables import Tables

QUERIES = ("senior python developer", "inżynier danych aws", "C++", "react node.js kraków")
POSTINGS = "word STRING, job_key STRING, times BIGINT, words BIGINT"


def words(text: Column) -> Column:
    """Lower-case runs of letters, digits, ``+``, ``#`` and ``.``, without dots at the end."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"([\p{L}\p{Nd}+#.]+)"), 1)
    return F.filter(F.transform(runs, lambda w: F.regexp_replace(F.lower(w), r"\.+$", "")), lambda w: w != "")


def write_word_index(offers: DataFrame, path: str) -> None:
    """Write the index that :func:`search` reads: one row per word and offer, and the totals of all offers.

    The rows are ordered by word and key over all files, so a search reads
    only the row groups of its words, and a common word fills several files.
    """
    text = F.concat_ws(" ", "title", "company", "city", "tech_stack", "offer_description")
    listed = offers.select("job_key", words(text).alias("all_words"))
    postings = (listed.select("job_key", F.size("all_words").cast("long").alias("words"), F.explode("all_words").alias("word"))
                .groupBy("word", "job_key").agg(F.count(F.lit(1)).alias("times"), F.first("words").alias("words")))
    (postings.select("word", "job_key", "times", "words").repartitionByRange("word", "job_key")
     .sortWithinPartitions("word", "job_key").write.parquet(os.path.join(path, "postings")))
    (listed.agg(F.count(F.lit(1)).alias("offers"), F.avg(F.size("all_words")).alias("mean_words"))
     .write.parquet(os.path.join(path, "totals")))


def search(spark: SparkSession, path: str, queries=QUERIES, k: int = 10) -> DataFrame:
    """The ``k`` most relevant offers for each query, by the BM25 weight of its words.

    Case, order and repeats of a query's words do not matter.  Equal scores
    are ordered by ``job_key``; a query without words finds nothing.
    """
    asked = (spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query STRING")
             .select("query", F.explode(F.array_distinct(words(F.col("query")))).alias("word")))
    wanted = [row.word for row in asked.select("word").distinct().collect()]
    totals = spark.read.schema("offers BIGINT, mean_words DOUBLE").parquet(os.path.join(path, "totals")).first()
    hits = spark.read.schema(POSTINGS).parquet(os.path.join(path, "postings")).where(F.col("word").isin(wanted))
    held = hits.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.log(1 + (totals.offers - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    length = 0.25 + 0.75 * F.col("words") / F.lit(totals.mean_words)
    weight = rarity * 2.2 * F.col("times") / (F.col("times") + 1.2 * length)
    found = (hits.join(F.broadcast(asked.join(held, "word")), "word")  # a row per word of the queries
             .groupBy("query", "job_key").agg(F.round(F.sum(weight), 6).alias("score")))
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "job_key")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query", "rank", "job_key", "score"))


def search_offers_job(spark: SparkSession, base_dir: str, queries=QUERIES, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The best matches of each query among all silver offers."""
    path = out_dir or fresh_dir(spark, "word-index")
    write_word_index(Tables(spark, base_dir).silver_jobs, path)
    return search(spark, path, queries, k)
