"""Reports over silver, lifecycle and bronze tables.

Every report is a grouped aggregation whose partial (map-side) step runs
before the shuffle, so a key holding a large share of the rows, such as
a promoted offer or a very common skill, is reduced inside each task
first.  Medians are exact (``percentile`` over the group's values); the
approximate reports use Spark's sketches with an explicit error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.functions import json as J
from hirelake.functions.dates import utc_date
from hirelake.functions.text import clean_company, normalize_ws, trim_ws
from hirelake.operators.bronze import has_key
from hirelake.plans.daily import _as_of
from hirelake.plans.history import bronze_day_range
from hirelake.operators.similarity import near_duplicates
from hirelake.plans.silver import (API_BOARD, API_NAME, DEFAULT_OFFER_PREFIX, FLAT_NAME, all_offers,
                                   silver_rows_api)
from hirelake.sources.tables import Tables


# ----------------------------------------------------------------------------- skills

def skill_demand(offers: DataFrame, top: int = 5) -> DataFrame:
    """Top skills per category by number of offers asking for them.

    A skill repeated in one offer counts once.  Ties are broken by skill
    in code-point order.  The window only ranks the already aggregated
    (category, skill) counts, and the ``rank <= top`` filter lets Spark
    keep only the top rows per category before its shuffle.
    """
    counts = (offers.where(F.col("category").isNotNull())
              .select("category", F.explode(F.array_distinct("tech_stack")).alias("skill"))
              .groupBy("category", "skill").agg(F.count(F.lit(1)).alias("offers")))
    order = Window.partitionBy("category").orderBy(F.col("offers").desc(), F.col("skill").asc())
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("category", F.col("rank").cast("int").alias("rank"), "skill", "offers"))


def skill_demand_job(spark: SparkSession, base_dir: str, as_of=None,
                     prefix: str = DEFAULT_OFFER_PREFIX, top: int = 5) -> DataFrame:
    """Most demanded skills per category in the API board's daily silver rows."""
    t = Tables(spark, base_dir)
    rows = silver_rows_api(t.bronze_offers, t.job_categories, _as_of(t, as_of), prefix)
    return skill_demand(rows, top)


def skill_cooccurrence(silver: DataFrame, min_offers: int = 1) -> DataFrame:
    """How many offers ask for both skills of each unordered pair.

    Pairs are formed inside each offer from its sorted distinct skills, so
    the work per offer is bounded by its own list, never by a group.
    """
    skills = F.array_sort(F.array_distinct("tech_stack"))
    pairs = F.flatten(F.transform(
        skills, lambda a, i: F.transform(F.slice(skills, i + 2, F.greatest(F.size(skills) - i - 1, F.lit(0))),
                                         lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")))))
    return (silver.select(F.explode(pairs).alias("p"))
            .groupBy("p.skill_a", "p.skill_b").agg(F.count(F.lit(1)).alias("offers"))
            .where(F.col("offers") >= min_offers))


def salary_by_skill(silver: DataFrame) -> DataFrame:
    """Median minimum salary per skill, board, contract type and unit."""
    rows = (silver.select("job_key", "source_name",
                          F.explode(F.array_distinct("tech_stack")).alias("skill"), "contracts")
            .select("job_key", "source_name", "skill", F.explode("contracts").alias("c")))
    return (rows.groupBy("skill", "source_name", F.col("c.type").alias("contract_type"),
                         F.col("c.unit").alias("unit"))
            .agg(F.count_distinct("job_key").alias("offers"),
                 F.median(F.col("c.salary_min").cast("double")).alias("median_min")))


# ----------------------------------------------------------------------------- salaries

def salary_summary(silver: DataFrame) -> DataFrame:
    """Count and median salary per category, seniority, board, contract type and unit.

    Units and boards are group keys, so salaries in different units are
    never pooled.
    """
    rows = all_offers(silver).select("category", "seniority", "source_name",
                                     F.explode("contracts").alias("c"))
    return (rows.groupBy("category", "seniority", "source_name",
                         F.col("c.type").alias("contract_type"), F.col("c.unit").alias("unit"))
            .agg(F.count(F.lit(1)).alias("contracts"),
                 F.count("c.salary_min").alias("with_min"),
                 F.median(F.col("c.salary_min").cast("double")).alias("median_min"),
                 F.median(F.col("c.salary_max").cast("double")).alias("median_max")))


def approx_salary_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of minimum salary per board, contract type and unit.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error
    is at most ``1/accuracy`` of the group size.
    """
    rows = silver.select("source_name", F.explode("contracts").alias("c")).where(
        F.col("c.salary_min").isNotNull())
    q = F.percentile_approx(F.col("c.salary_min").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("source_name", F.col("c.type").alias("contract_type"), F.col("c.unit").alias("unit"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("source_name", "contract_type", "unit", "n",
                    F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")))


# ----------------------------------------------------------------------------- offers

def remote_share_by_city(silver: DataFrame) -> DataFrame:
    """Remote, hybrid and office counts and the remote share per city of API offers."""
    mode = trim_ws(F.col("workplace"))
    counts = (silver.where(F.col("source_name") == API_NAME)
              .groupBy("city")
              .agg(F.count(F.lit(1)).alias("offers"),
                   F.count_if(mode == "remote").alias("remote"),
                   F.count_if(mode == "hybrid").alias("hybrid"),
                   F.count_if(mode == "office").alias("office")))
    return counts.withColumn("share_remote", F.col("remote").cast("double") / F.col("offers"))


def seniority_mix_by_category(silver: DataFrame) -> DataFrame:
    """Share of each harmonised seniority level within each category."""
    counts = all_offers(silver).groupBy("category", "seniority").agg(F.count(F.lit(1)).alias("offers"))
    total = F.sum("offers").over(Window.partitionBy("category"))
    return counts.withColumn("share", F.col("offers").cast("double") / total)


def _match_key(c):
    return F.lower(normalize_ws(c, null_as_empty=False))


def cross_source_duplicates(silver: DataFrame) -> DataFrame:
    """Offers listed on more than one board, matched by normalised title, company, city.

    Keys on a single board are dropped by a first aggregation that carries
    only counts; job keys are gathered only for the keys that remain.
    """
    keyed = (silver.select(_match_key(F.col("title")).alias("title_key"),
                           _match_key(F.col("company")).alias("company_key"),
                           _match_key(F.col("city")).alias("city_key"), "source_name", "job_key")
             .where(F.col("title_key").isNotNull() & (F.col("title_key") != "")
                    & F.col("company_key").isNotNull() & (F.col("company_key") != "")
                    & F.col("city_key").isNotNull() & (F.col("city_key") != "")))
    keys = ["title_key", "company_key", "city_key"]
    multi = (keyed.groupBy(*keys).agg(F.count_distinct("source_name").alias("n_sources"))
             .where(F.col("n_sources") >= 2).select(*keys))
    return (keyed.join(multi, keys, "left_semi")
            .groupBy(*keys)
            .agg(F.array_sort(F.collect_set("source_name")).alias("sources"),
                 F.count(F.lit(1)).alias("offers"),
                 F.array_sort(F.collect_set("job_key")).alias("job_keys")))


# ----------------------------------------------------------------------------- bronze history

def offer_lifetimes(bronze: DataFrame) -> DataFrame:
    """First and last sighting, distinct days and sightings per (board, key)."""
    return (bronze.where(has_key(F.col("fingerprint")))
            .groupBy("source", "fingerprint")
            .agg(F.min("ingested_at").alias("first_seen"), F.max("ingested_at").alias("last_seen"),
                 F.count_distinct(utc_date(F.col("ingested_at"))).alias("days_seen"),
                 F.count(F.lit(1)).alias("sightings")))


def hiring_trend(bronze: DataFrame, curated: DataFrame) -> DataFrame:
    """New offers per board and day, by the day each key was first seen.

    A key's first sighting is the earlier of its lifecycle ``first_seen``
    and its earliest bronze row; its board is the lifecycle's, else that of
    its earliest bronze row.  Late bronze rows move a key's day earlier.
    """
    earliest = (bronze.where(has_key(F.col("fingerprint")))
                .groupBy("fingerprint")
                .agg(F.min(F.struct("ingested_at", "source")).alias("e"))
                .select("fingerprint", F.col("e.ingested_at").alias("b_first"), F.col("e.source").alias("b_source")))
    known = curated.select("fingerprint", F.col("first_seen").alias("c_first"), F.col("source").alias("c_source"))
    keys = known.join(earliest, "fingerprint", "full_outer")
    first = F.least(F.col("c_first"), F.col("b_first"))
    return (keys.select(F.coalesce("c_source", "b_source").alias("source"), utc_date(first).alias("day"))
            .groupBy("source", "day").agg(F.count(F.lit(1)).alias("new_offers")))


def company_offer_counts(bronze: DataFrame) -> DataFrame:
    """Distinct offers and sightings per cleaned company name and board."""
    v = J.parse_object(F.col("payload"))
    raw = F.when(F.col("source") == API_BOARD, J.json_scalar(v, "companyName")).otherwise(J.json_scalar(v, "company"))
    rows = (bronze.where(has_key(F.col("fingerprint")))
            .select("source", "fingerprint", v.alias("v"), raw.alias("raw"))
            .where(F.col("v").isNotNull())
            .select("source", "fingerprint", clean_company(F.col("raw")).alias("company")))
    return rows.groupBy("source", "company").agg(F.count_distinct("fingerprint").alias("offers"),
                                                 F.count(F.lit(1)).alias("sightings"))


def bronze_quality_report(bronze: DataFrame) -> DataFrame:
    """Daily quality counts of bronze per board.

    Exact duplicates are found by grouping on source, time, key and a
    SHA-256 of the payload, with the payload checks computed before the
    shuffle, so about a hundred bytes per row cross the network instead of
    the whole payload; repeated rows collapse in each task first.
    """
    v = J.parse_object(F.col("payload"))
    flagged = bronze.select(
        "source", "ingested_at", "fingerprint", F.sha2(F.col("payload"), 256).alias("digest"),
        v.isNull().alias("bad"), (v.isNull() | ~J.is_string(J.field(v, "title"))).alias("no_title"))
    distinct_rows = (flagged.groupBy("source", "ingested_at", "fingerprint", "digest", "bad", "no_title")
                     .agg(F.count(F.lit(1)).alias("n"))
                     .withColumn("day", utc_date(F.col("ingested_at"))))
    keyed = has_key(F.col("fingerprint"))
    return (distinct_rows.groupBy("source", "day")
            .agg(F.sum("n").alias("rows"),
                 (F.sum("n") - F.count(F.lit(1))).alias("duplicate_rows"),
                 F.sum(F.when(~keyed | F.col("fingerprint").isNull(), F.col("n")).otherwise(0)).alias("missing_key"),
                 F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("bad_payload"),
                 F.sum(F.when(F.coalesce(F.col("no_title"), F.lit(True)), F.col("n")).otherwise(0)).alias("no_title"),
                 F.count_distinct(F.when(keyed, F.col("fingerprint"))).alias("offers"))
            .select("source", "day", *[F.col(c).cast("bigint").alias(c) for c in
                                       ("rows", "duplicate_rows", "missing_key", "bad_payload", "no_title", "offers")]))


def approx_distinct_offers_daily(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct offers per board and day (HyperLogLog++, ``rsd`` relative error)."""
    key = F.when(has_key(F.col("fingerprint")), F.col("fingerprint"))
    return (bronze.groupBy("source", utc_date(F.col("ingested_at")).alias("day"))
            .agg(F.approx_count_distinct(key, rsd).cast("double").alias("offers_est"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count(key).alias("_keyed"))
            .where(F.col("_keyed") > 0).drop("_keyed"))


def top_companies(bronze: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` companies with the most bronze sightings.

    Counts are exact: a grouped count is one pass with map-side combining,
    and its output has one row per company, so only the final top-``k``
    selection is gathered.  Ties are broken by company name.
    """
    v = J.parse_object(F.col("payload"))
    raw = F.when(F.col("source") == API_BOARD, J.json_scalar(v, "companyName")).otherwise(J.json_scalar(v, "company"))
    counts = (bronze.select(v.alias("v"), clean_company(raw).alias("company"))
              .where(F.col("v").isNotNull() & F.col("company").isNotNull())
              .groupBy("company").agg(F.count(F.lit(1)).cast("double").alias("sightings_est")))
    return counts.orderBy(F.col("sightings_est").desc(), F.col("company").asc()).limit(k)


# ----------------------------------------------------------------------------- jobs over a folder

def skill_cooccurrence_job(spark: SparkSession, base_dir: str, min_offers: int = 1) -> DataFrame:
    """Skill pairs asked for together in silver offers."""
    return skill_cooccurrence(Tables(spark, base_dir).silver_jobs, min_offers)


def salary_by_skill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median salary per skill, board, contract type and unit."""
    return salary_by_skill(Tables(spark, base_dir).silver_jobs)


def salary_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salary counts and medians per category, seniority, board, contract type and unit."""
    return salary_summary(Tables(spark, base_dir).silver_jobs)


def approx_salary_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of minimum salary per board, contract type and unit."""
    return approx_salary_quantiles(Tables(spark, base_dir).silver_jobs)


def remote_share_by_city_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Work-mode mix of API-board silver offers per city."""
    return remote_share_by_city(Tables(spark, base_dir).silver_jobs)


def seniority_mix_by_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seniority mix within each category of silver offers."""
    return seniority_mix_by_category(Tables(spark, base_dir).silver_jobs)


def cross_source_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers listed on more than one board."""
    return cross_source_duplicates(Tables(spark, base_dir).silver_jobs)


def offer_lifetimes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last sightings per offer key across bronze history."""
    return offer_lifetimes(Tables(spark, base_dir).bronze_offers)


def hiring_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """New offers per board and day from lifecycle and bronze history."""
    t = Tables(spark, base_dir)
    return hiring_trend(t.bronze_offers, t.curated_jobs)


def company_offer_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct offers per cleaned company name and board."""
    return company_offer_counts(Tables(spark, base_dir).spread("bronze_offers"))


def bronze_quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily data-quality counts of bronze per board."""
    return bronze_quality_report(Tables(spark, base_dir).spread("bronze_offers"))


def approx_distinct_offers_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct offers per board and day."""
    return approx_distinct_offers_daily(Tables(spark, base_dir).bronze_offers)


def top_companies_job(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Companies with the most bronze sightings."""
    return top_companies(Tables(spark, base_dir).spread("bronze_offers"), k)


def near_duplicate_offers(silver: DataFrame, threshold: float = 0.9) -> DataFrame:
    """First-page-board offers whose descriptions are near copies (shingle Jaccard >= threshold)."""
    docs = silver.where((F.col("source_name") == FLAT_NAME) & F.col("offer_description").isNotNull()
                        & (F.col("offer_description") != ""))
    return near_duplicates(docs, "job_key", "offer_description", threshold)


def near_duplicate_offers_job(spark: SparkSession, base_dir: str, threshold: float = 0.9) -> DataFrame:
    """Near-copy description pairs among first-page-board silver offers."""
    return near_duplicate_offers(Tables(spark, base_dir).silver_jobs, threshold)


def week_start(day):
    """Monday of the week of a date."""
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def skill_trend(bronze: DataFrame) -> DataFrame:
    """New API-board offers per skill and week of their first sighting.

    Each key's first sighting is its earliest bronze row; its skills are
    those of its newest row, counted once per offer.  Both come from one
    aggregation per key, so a much-repeated offer is reduced in each task
    before the shuffle.
    """
    keyed = bronze.where((F.col("source") == API_BOARD) & has_key(F.col("fingerprint")))
    per_key = keyed.groupBy("fingerprint").agg(
        F.min("ingested_at").alias("first_seen"),
        F.max(F.struct("ingested_at", "payload")).alias("latest"))
    v = J.parse_object(F.col("latest.payload"))
    rows = per_key.select(week_start(utc_date(F.col("first_seen"))).alias("week"),
                          F.explode(F.array_distinct(J.json_string_array(v, "requiredSkills"))).alias("skill"))
    return rows.groupBy("week", "skill").agg(F.count(F.lit(1)).alias("new_offers"))


def skill_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly new API-board offers per skill."""
    return skill_trend(Tables(spark, base_dir).bronze_offers)


def closed_offers(bronze: DataFrame) -> DataFrame:
    """Offers per board and UTC day of their last sighting, for offers no longer seen.

    An offer counts as closed on the day of its last bronze row when that
    day is before the latest day in bronze; offers seen on the latest day
    are still open.  One aggregation per key, then one per day.
    """
    days = bronze_day_range(bronze)
    if days is None:
        return bronze.sparkSession.createDataFrame([], "source STRING, day DATE, closed_offers BIGINT")
    last = (bronze.where(has_key(F.col("fingerprint")))
            .groupBy("source", "fingerprint").agg(F.max(utc_date(F.col("ingested_at"))).alias("day")))
    return (last.where(F.col("day") < F.lit(days[1]))
            .groupBy("source", "day").agg(F.count(F.lit(1)).alias("closed_offers")))


def closed_offers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers per board and day of their last sighting, among offers no longer listed."""
    return closed_offers(Tables(spark, base_dir).bronze_offers)
