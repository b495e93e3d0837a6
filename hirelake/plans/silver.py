"""Bronze to silver: daily source rows, merges into silver, and the union view.

A daily build reads only the lookback days of bronze, keeps the newest
row per offer key, parses its payload once, and shapes it into the silver
columns; the merge then refreshes last-seen times of known offers and
inserts new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions import json as J
from hirelake.functions.contracts import contracts_from_json, contracts_from_text
from hirelake.functions.text import (clean_company, normalize_seniority, normalize_ws, split_levels,
                                     trim_ws)
from hirelake.operators.bronze import (keeps_category, latest_per_key, lookback,
                                       lookup_category)
from hirelake.operators.merge import merge_touch
from hirelake.sources.tables import SILVER_COLUMNS, SILVER_CORE_COLUMNS, SILVER_SCHEMA

# Board names as they appear in bronze and in silver.
API_BOARD, API_NAME = "justjoinit", "JustJoinIT"
FLAT_BOARD, FLAT_NAME = "solidjobs", "Solid.jobs"
NESTED_BOARD, NESTED_NAME = "theprotocol", "theprotocol"

# Public offer URL prefix of the API board, followed by the offer's slug.
DEFAULT_OFFER_PREFIX = "https://board-a.example/job-offer/"


def _titled(winners: DataFrame) -> DataFrame:
    """Parse the payload and keep rows whose title is a JSON string (blank kept)."""
    parsed = winners.withColumn("v", J.parse_object(F.col("payload")))
    title = J.field(F.col("v"), "title")
    return (parsed.where(J.is_string(title))
            .withColumn("title", trim_ws(J.string_value(title))))


def shape_api_rows(winners: DataFrame, categories: DataFrame,
                   prefix: str = DEFAULT_OFFER_PREFIX, keep=()) -> DataFrame:
    """Twelve silver columns of API-board offers from their newest rows."""
    v = F.col("v")
    rows = _titled(winners).select(
        F.col("fingerprint").alias("job_key"), "ingested_at",
        F.lit(API_NAME).alias("source_name"),
        J.json_integer(J.field(v, "categoryId")).alias("category_id"),
        "title",
        clean_company(J.json_scalar(v, "companyName")).alias("company"),
        F.coalesce(trim_ws(J.json_scalar(v, "city")), F.lit("Unknown")).alias("city"),
        F.coalesce(trim_ws(J.json_scalar(v, "experienceLevel")), F.lit("Other")).alias("seniority"),
        F.lower(J.json_scalar(v, "workplaceType")).alias("workplace"),
        contracts_from_json(v).alias("contracts"),
        J.json_string_array(v, "requiredSkills").alias("tech_stack"),
        F.concat(F.lit(prefix), J.json_scalar(v, "slug")).alias("original_url"),
        *keep)
    return lookup_category(rows, categories).select(*SILVER_CORE_COLUMNS, *keep)


def shape_flat_rows(winners: DataFrame, keep=()) -> DataFrame:
    """Fifteen silver columns of first-page-board offers; non-IT categories dropped."""
    v = F.col("v")
    rows = _titled(winners).select(
        F.col("fingerprint").alias("job_key"), "ingested_at",
        F.lit(FLAT_NAME).alias("source_name"),
        trim_ws(J.json_scalar(v, "category")).alias("category"),
        "title",
        clean_company(J.json_scalar(v, "company")).alias("company"),
        F.coalesce(trim_ws(J.json_scalar(v, "location")), F.lit("Unknown")).alias("city"),
        normalize_seniority(J.json_scalar(v, "seniority")).alias("seniority"),
        F.lit("unknown").alias("workplace"),
        contracts_from_text(J.json_scalar(v, "salary_raw")).alias("contracts"),
        J.json_string_array(v, "tech_stack").alias("tech_stack"),
        trim_ws(J.json_scalar(v, "url")).alias("original_url"),
        trim_ws(J.json_scalar(v, "must_have")).alias("must_have"),
        trim_ws(J.json_scalar(v, "responsibilities")).alias("responsibilities"),
        trim_ws(J.json_scalar(v, "offer_description")).alias("offer_description"),
        *keep)
    return rows.where(keeps_category(F.col("category")))


def _lines(v, *paths: str):
    items = [J.scalar_items(J.json_array(v, p)) for p in paths]
    joined = items[0] if len(items) == 1 else F.concat(*[F.coalesce(i, F.array().cast("array<string>"))
                                                          for i in items])
    return F.when(F.size(joined) > 0, F.array_join(joined, "\n"))


def levels_of(v) -> F.Column:
    """The second board's level, a string or a list, as a lower-case list."""
    raw = J.field(v, "level")
    return split_levels(J.string_value(raw), J.string_items(J.json_array(v, "level")))


def shape_nested_rows(winners: DataFrame, keep=()) -> DataFrame:
    """Fifteen silver columns of second-page-board offers (no category filter)."""
    v = F.col("v")
    return _titled(winners).select(
        F.col("fingerprint").alias("job_key"), "ingested_at",
        F.lit(NESTED_NAME).alias("source_name"),
        F.lit(None).cast("string").alias("category"),
        "title",
        clean_company(J.json_scalar(v, "company")).alias("company"),
        F.coalesce(trim_ws(J.json_scalar(v, "location")), F.lit("Unknown")).alias("city"),
        normalize_seniority(F.get(levels_of(v), 0)).alias("seniority"),
        F.lit("unknown").alias("workplace"),
        contracts_from_text(normalize_ws(J.json_scalar(v, "salary"))).alias("contracts"),
        J.json_string_array(v, "tech_required").alias("tech_stack"),
        trim_ws(J.json_scalar(v, "url")).alias("original_url"),
        _lines(v, "requirements.expected").alias("must_have"),
        _lines(v, "responsibilities").alias("responsibilities"),
        _lines(v, "offered.offered", "offered.benefits").alias("offer_description"),
        *keep)


def silver_rows_api(bronze: DataFrame, categories: DataFrame, as_of,
                    prefix: str = DEFAULT_OFFER_PREFIX, days: int = 1) -> DataFrame:
    """Daily source rows of the API board's silver table."""
    recent = lookback(bronze, as_of, days, source=API_BOARD)
    return shape_api_rows(latest_per_key(recent), categories, prefix)


def silver_rows_flat(bronze: DataFrame, as_of, days: int = 1) -> DataFrame:
    """Daily source rows of the first page board's silver table."""
    recent = lookback(bronze, as_of, days, source=FLAT_BOARD)
    return shape_flat_rows(latest_per_key(recent))


def silver_rows_nested(bronze: DataFrame, as_of, days: int = 1) -> DataFrame:
    """Daily source rows of the second page board's silver table."""
    recent = lookback(bronze, as_of, days, source=NESTED_BOARD)
    return shape_nested_rows(latest_per_key(recent))


def with_all_columns(df: DataFrame) -> DataFrame:
    """Pad a twelve-column silver frame with NULL text columns to fifteen."""
    extra = [F.lit(None).cast("string").alias(c) for c in SILVER_COLUMNS if c not in df.columns]
    return df.select(*[c for c in SILVER_COLUMNS if c in df.columns], *extra).select(*SILVER_COLUMNS)


def empty_silver(spark, columns=SILVER_COLUMNS) -> DataFrame:
    """An empty silver table with the declared schema."""
    return spark.createDataFrame([], SILVER_SCHEMA).select(*columns)


def shared_source_rows(bronze: DataFrame, categories: DataFrame, as_of,
                       prefix: str = DEFAULT_OFFER_PREFIX) -> DataFrame:
    """Both boards' daily rows in the fifteen shared silver columns.

    A key seen on both boards keeps its newest row, so the merge source
    stays unique per key.
    """
    both = with_all_columns(silver_rows_api(bronze, categories, as_of, prefix)).unionByName(
        silver_rows_flat(bronze, as_of))
    return unique_per_key(both)


def unique_per_key(rows: DataFrame) -> DataFrame:
    """One row per ``job_key``: the newest, then the greatest board name.

    Each board's rows are already unique per key, so a key has at most one
    row per board here and the window never meets a hot key.
    """
    order = Window.partitionBy("job_key").orderBy(F.col("ingested_at").desc(), F.col("source_name").desc())
    return rows.withColumn("_n", F.row_number().over(order)).where(F.col("_n") == 1).drop("_n")


def all_offers(silver: DataFrame) -> DataFrame:
    """Every silver row with seniority harmonised across boards."""
    padded = with_all_columns(silver)
    return padded.withColumn("seniority", normalize_seniority(F.col("seniority"))).select(*SILVER_COLUMNS)


def merge_shared(silver: DataFrame, bronze: DataFrame, categories: DataFrame, as_of,
                 prefix: str = DEFAULT_OFFER_PREFIX) -> DataFrame:
    """The shared silver table after one daily merge of both boards."""
    return merge_touch(with_all_columns(silver), shared_source_rows(bronze, categories, as_of, prefix))
