"""Field-level views over bronze: each applies one cleaning rule to every stored offer.

These are the building blocks of the silver tables, exposed on their own
so a data team can inspect how each rule treats the whole history.  Every
function takes a session and a folder of tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import json as J
from hirelake.functions.contracts import contracts_from_json, contracts_from_text
from hirelake.functions.dates import parse_utc_timestamp
from hirelake.functions.keys import fingerprint_fields, fingerprint_id
from hirelake.functions.text import (clean_company, dedupe_tags, detect_work_mode, join_parts,
                                     normalize_seniority, normalize_tech_stack, normalize_ws,
                                     trim_ws)
from hirelake.operators.bronze import (NON_IT_CATEGORIES, keeps_category, lookup_category,
                                       publishable, validation_error)
from hirelake.plans.silver import (API_BOARD, DEFAULT_OFFER_PREFIX, FLAT_BOARD, NESTED_BOARD,
                                   levels_of)
from hirelake.sources.tables import Tables


# Default array field per board for the skills list.
SKILL_FIELDS = {API_BOARD: "requiredSkills", FLAT_BOARD: "tech_stack", NESTED_BOARD: "tech_required"}


def parsed_bronze(spark: SparkSession, base_dir: str, sources=None) -> DataFrame:
    """Bronze rows (optionally of some boards) whose payload is a JSON object, with ``v``."""
    bronze = Tables(spark, base_dir).spread("bronze_offers")
    if sources:
        bronze = bronze.where(F.col("source").isin(list(sources)))
    return bronze.withColumn("v", J.parse_object(F.col("payload"))).where(F.col("v").isNotNull())


def json_scalar_view(spark, base_dir, path: str = "title") -> DataFrame:
    """One scalar field of every stored payload as text; duplicates kept."""
    bronze = Tables(spark, base_dir).spread("bronze_offers")
    v = J.parse_object(F.col("payload"))
    return bronze.select("source", "ingested_at", "fingerprint", J.json_scalar(v, path).alias("value"))


def json_string_array_view(spark, base_dir, path: str | None = None) -> DataFrame:
    """A JSON array field of every stored object payload as an array of strings."""
    df = parsed_bronze(spark, base_dir)
    if path is None:
        items = F.coalesce(*[F.when(F.col("source") == s, J.json_string_array(F.col("v"), f))
                             for s, f in SKILL_FIELDS.items()], F.array().cast("array<string>"))
    else:
        items = J.json_string_array(F.col("v"), path)
    return df.select("source", "ingested_at", "fingerprint", items.alias("items"))


def safe_cast_view(spark, base_dir) -> DataFrame:
    """Publish time and category id of API offers, NULL where they do not parse."""
    df = parsed_bronze(spark, base_dir, [API_BOARD])
    return df.select("ingested_at", "fingerprint",
                     parse_utc_timestamp(J.json_scalar(F.col("v"), "publishedAt")).alias("published_at"),
                     J.json_integer(J.field(F.col("v"), "categoryId")).alias("category_id"))


def clean_company_view(spark, base_dir) -> DataFrame:
    """Company names of every offer with the Polish legal form cut off."""
    df = parsed_bronze(spark, base_dir)
    raw = F.when(F.col("source") == API_BOARD, J.json_scalar(F.col("v"), "companyName")).otherwise(
        J.json_scalar(F.col("v"), "company"))
    return df.select("source", "ingested_at", "fingerprint", raw.alias("raw"),
                     clean_company(raw).alias("company"))


def clean_text_view(spark, base_dir) -> DataFrame:
    """API offer text fields after the silver trim, lower-case and default rules."""
    df = parsed_bronze(spark, base_dir, [API_BOARD])
    return df.select(
        "ingested_at", "fingerprint",
        F.coalesce(trim_ws(J.json_scalar(F.col("v"), "city")), F.lit("Unknown")).alias("city"),
        F.coalesce(trim_ws(J.json_scalar(F.col("v"), "experienceLevel")), F.lit("Other")).alias("seniority"),
        F.lower(J.json_scalar(F.col("v"), "workplaceType")).alias("workplace"),
        trim_ws(J.json_scalar(F.col("v"), "title")).alias("title"))


def normalize_seniority_view(spark, base_dir) -> DataFrame:
    """First-page-board seniority labels mapped to six levels."""
    df = parsed_bronze(spark, base_dir, [FLAT_BOARD])
    raw = J.json_scalar(F.col("v"), "seniority")
    return df.select("ingested_at", "fingerprint", raw.alias("raw"), normalize_seniority(raw).alias("level"))


def contracts_from_json_view(spark, base_dir) -> DataFrame:
    """Typed contracts of every API offer."""
    df = parsed_bronze(spark, base_dir, [API_BOARD])
    return df.select("ingested_at", "fingerprint", contracts_from_json(F.col("v")).alias("contracts"))


def contracts_from_text_view(spark, base_dir) -> DataFrame:
    """One contract parsed from the salary text of every first-page-board offer."""
    df = parsed_bronze(spark, base_dir, [FLAT_BOARD])
    raw = J.json_scalar(F.col("v"), "salary_raw")
    return df.select("ingested_at", "fingerprint", raw.alias("salary_raw"),
                     contracts_from_text(raw).alias("contracts"))


def offer_url_view(spark, base_dir, prefix: str = DEFAULT_OFFER_PREFIX) -> DataFrame:
    """Public offer URL of every API offer: prefix plus slug."""
    df = parsed_bronze(spark, base_dir, [API_BOARD])
    return df.select("ingested_at", "fingerprint",
                     F.concat(F.lit(prefix), J.json_scalar(F.col("v"), "slug")).alias("original_url"))


def normalize_ws_view(spark, base_dir) -> DataFrame:
    """Title and description of first-page-board offers with white space collapsed."""
    df = parsed_bronze(spark, base_dir, [FLAT_BOARD])
    return df.select("ingested_at", "fingerprint",
                     normalize_ws(J.json_scalar(F.col("v"), "title")).alias("title"),
                     normalize_ws(J.json_scalar(F.col("v"), "offer_description")).alias("offer_description"))


def fingerprint_id_view(spark, base_dir) -> DataFrame:
    """Recomputed API offer keys compared with the stored ones."""
    df = parsed_bronze(spark, base_dir, [API_BOARD])
    computed = fingerprint_id(F.col("v"))
    return df.select("ingested_at", F.col("fingerprint").alias("stored"), computed.alias("computed"),
                     F.coalesce(F.col("fingerprint") == computed, F.lit(False)).alias("matches"))


def fingerprint_fields_view(spark, base_dir) -> DataFrame:
    """Recomputed page-board offer keys compared with the stored ones."""
    df = parsed_bronze(spark, base_dir, [FLAT_BOARD, NESTED_BOARD])
    computed = fingerprint_fields(F.col("v"))
    return df.select("source", "ingested_at", F.col("fingerprint").alias("stored"),
                     computed.alias("computed"),
                     F.coalesce(F.col("fingerprint") == computed, F.lit(False)).alias("matches"))


def normalize_tech_stack_view(spark, base_dir) -> DataFrame:
    """First-page-board tech stacks as lists of trimmed, non-blank items."""
    df = parsed_bronze(spark, base_dir, [FLAT_BOARD])
    raw = J.field(F.col("v"), "tech_stack")
    return df.select("ingested_at", "fingerprint",
                     normalize_tech_stack(J.string_value(raw),
                                          J.string_items(J.json_array(F.col("v"), "tech_stack"))).alias("tech_stack"))


def dedupe_tags_view(spark, base_dir) -> DataFrame:
    """First-page-board skill tags cleaned and deduplicated, first occurrence wins."""
    df = parsed_bronze(spark, base_dir, [FLAT_BOARD])
    items = F.coalesce(J.string_items(J.json_array(F.col("v"), "tech_stack")), F.array().cast("array<string>"))
    return df.select("ingested_at", "fingerprint", dedupe_tags(items).alias("tags"))


def detect_work_mode_view(spark, base_dir) -> DataFrame:
    """Work mode of first-page-board offers from keywords in description, duties and location."""
    df = parsed_bronze(spark, base_dir, [FLAT_BOARD])
    mode = detect_work_mode(None, J.json_scalar(F.col("v"), "offer_description"),
                            J.json_scalar(F.col("v"), "responsibilities"), J.json_scalar(F.col("v"), "location"))
    return df.select("ingested_at", "fingerprint", mode.alias("work_mode"))


def split_levels_view(spark, base_dir) -> DataFrame:
    """Second-page-board levels as lists of lower-case names."""
    df = parsed_bronze(spark, base_dir, [NESTED_BOARD])
    return df.select("ingested_at", "fingerprint", levels_of(F.col("v")).alias("levels"))


def join_parts_view(spark, base_dir, separator: str = "\n\n", skip_empty: bool = True) -> DataFrame:
    """One description per first-page-board offer from its requirement and duty parts."""
    df = parsed_bronze(spark, base_dir, [FLAT_BOARD])
    desc = join_parts(separator, J.json_scalar(F.col("v"), "must_have"), J.json_scalar(F.col("v"), "responsibilities"),
                      skip_empty=skip_empty)
    return df.select("ingested_at", "fingerprint", desc.alias("description"))


def publishable_view(spark, base_dir) -> DataFrame:
    """Page-board offers fit to publish: a non-empty title and no error."""
    df = parsed_bronze(spark, base_dir, [FLAT_BOARD, NESTED_BOARD])
    return publishable(df).select("source", "payload", "ingested_at", "fingerprint")


def validate_offers_view(spark, base_dir) -> DataFrame:
    """First-page-board offers checked against the offer model, failures as error rows."""
    df = parsed_bronze(spark, base_dir, [FLAT_BOARD])
    url, title = J.field(F.col("v"), "url"), J.field(F.col("v"), "title")
    stack = normalize_tech_stack(J.string_value(J.field(F.col("v"), "tech_stack")),
                                 J.string_items(J.json_array(F.col("v"), "tech_stack")))
    return df.select("ingested_at", "fingerprint", J.scalar_text(url).alias("url"),
                     J.scalar_text(title).alias("title"), stack.alias("tech_stack"),
                     validation_error(url, title, J.field(F.col("v"), "work_mode")).alias("error"))


def require_title_view(spark, base_dir) -> DataFrame:
    """Offers with a title present (blank titles kept as '')."""
    df = parsed_bronze(spark, base_dir)
    title = trim_ws(J.json_scalar(F.col("v"), "title"))
    return df.select("source", "ingested_at", "fingerprint", title.alias("title")).where(
        F.col("title").isNotNull())


def exclude_categories_view(spark, base_dir, names=NON_IT_CATEGORIES) -> DataFrame:
    """First-page-board offers whose trimmed category is an IT category."""
    df = parsed_bronze(spark, base_dir, [FLAT_BOARD])
    cat = trim_ws(J.json_scalar(F.col("v"), "category"))
    return df.select("ingested_at", "fingerprint", cat.alias("category")).where(
        keeps_category(F.col("category"), names))


def lookup_category_view(spark, base_dir) -> DataFrame:
    """Category name of every API offer by its safely parsed id."""
    t = Tables(spark, base_dir)
    df = parsed_bronze(spark, base_dir, [API_BOARD]).select(
        "ingested_at", "fingerprint", J.json_integer(J.field(F.col("v"), "categoryId")).alias("category_id"))
    return lookup_category(df, t.job_categories).select("ingested_at", "fingerprint", "category_id", "category")
