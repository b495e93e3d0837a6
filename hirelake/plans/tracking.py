"""Offers followed over time and through the stages of their collection."""

from __future__ import annotations

import hashlib
import json
from decimal import Context, Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from hirelake.functions import json as J
from hirelake.functions.dates import utc_date
from hirelake.functions.text import trim_py, trim_ws
from hirelake.operators.bronze import has_key, lookup_category
from hirelake.plans.messages import collect_sitemap_urls_job
from hirelake.plans.silver import API_BOARD, FLAT_BOARD
from hirelake.session import ship_package
from hirelake.sources.tables import Tables

# ----------------------------------------------------------------------------- survival


def offer_survival(bronze: DataFrame, categories: DataFrame) -> DataFrame:
    """Share of offers still open after each age in days, per board and category (Kaplan-Meier).

    An offer seen on its board's latest day is still open: it counts among
    the offers at risk up to its age, but never as closed.
    """
    day = utc_date(F.col("ingested_at"))
    latest = bronze.groupBy("source").agg(F.max(day).alias("latest_day"))
    offers = (bronze.where(has_key(F.col("fingerprint")))
              .groupBy("source", "fingerprint")
              .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"),
                   F.max(F.struct("ingested_at", "payload"))["payload"].alias("payload"))
              .withColumn("v", J.parse_object(F.col("payload"))))
    offers = lookup_category(offers.select(
        "source", "first_day", "last_day",
        F.when(F.col("source") == API_BOARD, J.json_integer(J.field(F.col("v"), "categoryId"))).alias("category_id"),
        F.when(F.col("source") == FLAT_BOARD, trim_ws(J.json_scalar(F.col("v"), "category"))).alias("own_category")),
        categories)
    ages = (offers.join(latest, "source")
            .groupBy("source", F.coalesce("category", "own_category").alias("category"),
                     (F.date_diff("last_day", "first_day") + 1).cast("bigint").alias("age"))
            .agg(F.count(F.lit(1)).alias("offers"), F.count_if(F.col("last_day") < F.col("latest_day")).alias("closed")))
    # From here on there is one row per group and age, at most one for each day of history.
    group = Window.partitionBy("source", "category").orderBy("age")
    at_risk = F.sum("offers").over(group.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (ages.withColumn("at_risk", at_risk)
            .withColumn("survival", F.product(1 - F.col("closed") / F.col("at_risk"))
                        .over(group.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .where(F.col("closed") > 0)
            .select("source", "category", "age", "at_risk", "closed", "survival"))


def offer_survival_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long offers stay open per board and category, offers still open included without bias."""
    t = Tables(spark, base_dir)
    return offer_survival(t.bronze_offers, t.job_categories)


# ----------------------------------------------------------------------------- versions

CONTENT = "struct<whole:binary,fields:map<string,binary>>"


def _number(text: str) -> dict:
    """A JSON number by its value, in a form that no stored text has."""
    value = Decimal(text)
    return {"\0number": str(value.normalize(Context(prec=len(text) + 1)) if value else 0)}


def _unknown_constant(text: str):
    raise ValueError(f"{text} is no JSON value")


def _digest(value) -> bytes:
    return hashlib.sha1(json.dumps(value, sort_keys=True).encode()).digest()


def _content(payload: str) -> dict:
    """Digests of a payload and of its top-level fields that depend on their values alone."""
    try:
        value = json.loads(payload, parse_int=_number, parse_float=_number, parse_constant=_unknown_constant)
    except (ValueError, ArithmeticError, RecursionError):
        return {"whole": b"text " + hashlib.sha1(payload.encode("utf-8", "replace")).digest(), "fields": None}
    is_object = isinstance(value, dict) and "\0number" not in value
    return {"whole": _digest(value), "fields": {k: _digest(v) for k, v in value.items()} if is_object else None}


def _contents(payloads: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_content(p) for p in payloads], columns=["whole", "fields"])


def offer_versions(bronze: DataFrame) -> DataFrame:
    """Every version of every offer's payload, when it held, and which top-level fields changed.

    A version is an unbroken run of sightings with equal payloads, compared
    as parsed JSON.  Rows of one collection time are one sighting, and are
    reduced inside each task, so an offer repeated many times per run
    leaves one row per run to put in order.

    Most sightings repeat the text of the one before.  Only times and text
    digests are put in order to find them; payloads are fetched and parsed
    where the text changes.
    """
    ship_package(bronze.sparkSession)
    offer = ["source", "fingerprint"]
    # One struct as key, so that the join also finds sightings without a source or time.
    sighting = F.struct(*offer, "ingested_at")
    sightings = (bronze.where(has_key(F.col("fingerprint"))).groupBy(sighting.alias("sighting"))
                 .agg(F.max("payload").alias("payload")))
    in_time = Window.partitionBy(*offer).orderBy("ingested_at")
    same_text = F.col("text") == F.lag("text").over(in_time)
    texts = (sightings.select("sighting.*", F.unhex(F.sha1("payload")).alias("text"))
             .withColumn("text_number", F.count_if(~F.coalesce(same_text, F.lit(False))).over(in_time))
             .groupBy(*offer, "text_number")
             .agg(F.min(sighting).alias("sighting"), F.min("ingested_at").alias("valid_from"),
                  F.max("ingested_at").alias("last_seen"))
             .drop(*offer, "text_number")
             .join(sightings, "sighting")
             .select("sighting.*", "valid_from", "last_seen", "payload",
                     pandas_udf(_contents, CONTENT)("payload").alias("content")))
    changed = ~F.col("content.whole").eqNullSafe(F.lag("content.whole").over(in_time))
    versions = (texts.withColumn("starts", changed)
                .withColumn("version", F.sum(F.col("starts").cast("bigint")).over(in_time))
                .groupBy(*offer, "version")
                .agg(F.min("valid_from").alias("valid_from"), F.max("last_seen").alias("last_seen"),
                     F.max(F.when(F.col("starts"), F.col("payload"))).alias("payload"),
                     F.min_by("content.fields", "valid_from").alias("fields")))
    by_version = Window.partitionBy(*offer).orderBy("version")
    now, before = F.col("fields"), F.col("fields_before")
    differing = F.filter(F.array_union(F.map_keys(now), F.map_keys(before)),
                         lambda name: ~F.element_at(now, name).eqNullSafe(F.element_at(before, name)))
    return (versions.withColumn("fields_before", F.lag("fields").over(by_version))
            .select(*offer, "version", "valid_from", F.lead("valid_from").over(by_version).alias("valid_to"),
                    "last_seen", "payload",
                    F.when(F.col("version") == 1, J.empty_strings()).otherwise(F.array_sort(differing)).alias("changed")))


def offer_versions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full change history of every offer in bronze."""
    return offer_versions(Tables(spark, base_dir).spread("bronze_offers"))


# ----------------------------------------------------------------------------- collection stages


def trace_offer_urls(entries: DataFrame, pages: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """How far every URL listed in a sitemap came: listed, failed, page, bronze or silver.

    Each table adds what it knows of a URL as rows of one shape, which a
    single grouping brings together, however often a URL repeats.
    """
    def known(rows: DataFrame, url: F.Column, stage: str, listed=F.lit(None), failed=F.lit(None)) -> DataFrame:
        return rows.select(trim_py(url).alias("url"), F.lit(stage).alias("stage"),
                           listed.cast("timestamp").alias("listed"), failed.cast("boolean").alias("failed"))

    rows = (known(entries.where("kind = 'url'"), F.col("loc"), "listed", listed=F.col("fetched_at"))
            .unionByName(known(pages, F.col("url"), "page", failed=F.col("html") == ""))
            .unionByName(known(bronze, J.json_scalar(J.parse_object(F.col("payload")), "url"), "bronze"))
            .unionByName(known(silver, F.col("original_url"), "silver")))
    fetches = F.count("failed")
    failed = F.count_if("failed")
    reached = (F.when(F.bool_or(F.col("stage") == "silver"), "silver")
               .when(F.bool_or(F.col("stage") == "bronze"), "bronze")
               .when(fetches > failed, "page").when(fetches > 0, "failed").otherwise("listed"))
    return (rows.where(F.col("url").isNotNull()).groupBy("url")
            .agg(F.min("listed").alias("first_listed"), F.max("listed").alias("last_listed"),
                 fetches.alias("fetches"), failed.alias("failed"), reached.alias("reached"),
                 F.bool_or(F.col("stage") == "listed").alias("in_sitemap"))
            .where("in_sitemap").drop("in_sitemap"))


def trace_offer_urls_job(spark: SparkSession, base_dir: str, contains: str | None = None) -> DataFrame:
    """Every offer URL followed from sitemap through fetching and bronze to silver."""
    t = Tables(spark, base_dir)
    return trace_offer_urls(collect_sitemap_urls_job(spark, base_dir, contains), t.offer_pages,
                            t.spread("bronze_offers"), t.silver_jobs)
