"""Jobs over fetched pages: field extraction, offer building and listing links.

Pages are parsed once per job inside Spark tasks; everything after the
parse (defaults, cleaning, keys, envelopes, grouping) is JVM-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.dates import format_utc_seconds, utc_date
from hirelake.functions.text import (dedupe_tags, detect_work_mode, first_nonempty, join_parts,
                                     normalize_ws, strip_tags)
from hirelake.operators import pages as X
from hirelake.operators.sizing import broadcast_if_small
from hirelake.session import fresh_dir
from hirelake.sources import links as L
from hirelake.sources.tables import Tables

FLAT_SITE, NESTED_SITE, LISTING_SITE = "solidjobs", "theprotocol", "nfj"
PLACEHOLDER_TITLE = "Brak tytułu"
# The listing board's base URL, against which card links are resolved.
LISTING_BASE_URL = "https://board-d.example/"


def _pages(spark: SparkSession, base_dir: str, *sites: str) -> DataFrame:
    pages = Tables(spark, base_dir).spread("offer_pages")
    return pages.where(F.col("site").isin(list(sites))) if sites else pages


def _empty_as_null(c):
    return F.when(F.size(c) > 0, c)


# ----------------------------------------------------------------------------- field views

def jsonld_postings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first JSON-LD JobPosting of each first-board and listing-board page."""
    pages = _pages(spark, base_dir, FLAT_SITE, LISTING_SITE)
    is_flat = F.col("site") == FLAT_SITE
    p = X.jsonld_posting(F.col("html"), is_flat)
    f = X.posting_fields(F.col("_p"), is_flat)
    return pages.withColumn("_p", p).select("url", "site", "fetched_at", *[v.alias(k) for k, v in f.items()])


def icon_fields_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company, location and category of first-board pages from the span after each icon."""
    rows = X.extract_fields(_pages(spark, base_dir, FLAT_SITE), X.flat_page_fields, X.FLAT_SCHEMA)
    return rows.select("url", "fetched_at", "company", "location", "category")


def section_lists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-empty list items of each labelled section on second-board pages."""
    rows = X.extract_fields(_pages(spark, base_dir, NESTED_SITE), X.nested_page_fields, X.NESTED_SCHEMA)
    return rows.select("url", "fetched_at", "expected", "optional",
                       _empty_as_null(F.col("responsibilities")).alias("responsibilities"),
                       _empty_as_null(F.col("offered")).alias("offered"),
                       _empty_as_null(F.col("benefits")).alias("benefits"))


def tech_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Technology chips of second-board pages split into required and nice-to-have."""
    rows = X.extract_fields(_pages(spark, base_dir, NESTED_SITE), X.nested_page_fields, X.NESTED_SCHEMA)
    return rows.select("url", "fetched_at", "tech_required", "tech_nice_to_have")


def salary_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw salary text of both page boards, by each board's markup rules."""
    nested = X.extract_fields(_pages(spark, base_dir, NESTED_SITE), X.nested_page_fields, X.NESTED_SCHEMA)
    flat = X.extract_fields(_pages(spark, base_dir, FLAT_SITE), X.flat_page_fields, X.FLAT_SCHEMA)
    return (nested.select("url", "site", "fetched_at", "salary")
            .unionByName(flat.select("url", "site", "fetched_at", "salary")))


def seniority_badge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seniority badge from the requirements block of first-board pages."""
    rows = X.extract_fields(_pages(spark, base_dir, FLAT_SITE), X.flat_page_fields, X.FLAT_SCHEMA)
    return rows.select("url", "fetched_at", "seniority")


def _with_ld(pages: DataFrame, allow_lists: bool, with_salary: bool) -> DataFrame:
    """Add JSON-LD posting fields (``ld_*``) computed JVM-side from the html."""
    f = X.posting_fields(X.jsonld_posting(F.col("html"), allow_lists), with_salary)
    return pages.select("*", *[v.alias(f"ld_{k}") for k, v in f.items()])


def first_nonempty_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title of first-board pages: structured data, else the first h1, else a placeholder."""
    pages = _with_ld(_pages(spark, base_dir, FLAT_SITE), True, True)
    rows = X.extract_fields(pages, X.flat_page_fields, X.FLAT_SCHEMA,
                            keep=("url", "site", "fetched_at", "ld_title"))
    return rows.select("url", "fetched_at",
                       first_nonempty(F.col("ld_title"), F.col("h1"), default=PLACEHOLDER_TITLE).alias("title"))


def strip_tags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain text of every fetched page: tags become spaces, white space collapsed."""
    return _pages(spark, base_dir).select("url", "site", "fetched_at", strip_tags(F.col("html")).alias("text"))


# ----------------------------------------------------------------------------- offers

def _no_html_error(extra=None):
    """``no_html`` for a failed fetch, else ``extra`` (an error column) when given."""
    err = F.when(F.col("_empty"), F.lit("no_html"))
    return err if extra is None else err.otherwise(extra)


def _marked(pages: DataFrame) -> DataFrame:
    return pages.withColumn("_empty", F.coalesce(F.col("html") == "", F.lit(True)))


def page_key(title, company, location, url):
    """Page-board offer key: SHA-1 of the four fields joined by ``|``, NULL written as ``None``."""
    parts = [F.coalesce(c, F.lit("None")) for c in (title, company, location, url)]
    return F.sha1(F.concat_ws("|", *parts).cast("binary"))


def _envelope(source: str, offer, fetched_at, fingerprint):
    return F.to_json(F.struct(F.lit(source).alias("source"), offer.alias("payload"),
                              format_utc_seconds(fetched_at).alias("ingested_at"),
                              fingerprint.alias("fingerprint")), {"ignoreNullFields": "false"})


def nested_offers(pages: DataFrame, keep=()) -> DataFrame:
    """Second-board pages as nested offers, with an ``error`` for failed fetches."""
    rows = X.extract_fields(_marked(pages), X.nested_page_fields, X.NESTED_SCHEMA,
                            keep=("url", "site", "fetched_at", "_empty", *keep))
    level = F.when(F.col("level").isNotNull(), F.transform(F.split(F.lower("level"), "/"), lambda name: F.trim(name)))
    err = _no_html_error()
    offer = F.struct(
        F.when(err.isNull(), F.col("title")).otherwise(F.lit("")).alias("title"),
        "company", "location", level.alias("level"), "salary", "tech_required", "tech_nice_to_have",
        F.struct("expected", "optional").alias("requirements"),
        _empty_as_null(F.col("responsibilities")).alias("responsibilities"),
        F.struct(_empty_as_null(F.col("offered")).alias("offered"),
                 _empty_as_null(F.col("benefits")).alias("benefits")).alias("offered"),
        F.col("url").alias("url"), err.alias("error"))
    return rows.select("url", "fetched_at", *keep, offer.alias("offer"))


def flat_offers(pages: DataFrame) -> DataFrame:
    """First-board pages as flat offers: structured data first, markup as fallback."""
    rows = X.extract_fields(_with_ld(_marked(pages), True, True), X.flat_page_fields, X.FLAT_SCHEMA,
                            keep=("url", "site", "fetched_at", "_empty", "ld_title", "ld_org",
                                  "ld_locality", "ld_salary"))
    ld = {k: normalize_ws(F.col(f"ld_{k}"), null_as_empty=False) for k in ("title", "org", "locality", "salary")}
    err = _no_html_error()
    title = first_nonempty(ld["title"], F.col("h1_link"), F.col("h1"), default=PLACEHOLDER_TITLE)
    offer = F.struct(
        F.col("url").alias("url"),
        F.when(err.isNull(), title).otherwise(F.lit("")).alias("title"),
        first_nonempty(ld["org"], F.col("company")).alias("company"),
        first_nonempty(ld["locality"], F.col("location")).alias("location"),
        first_nonempty(ld["salary"], F.col("salary")).alias("salary_raw"),
        dedupe_tags(F.col("skills")).alias("tech_stack"),
        "seniority", "category", "must_have", "responsibilities",
        join_parts("\n\n", F.col("must_have"), F.col("responsibilities")).alias("offer_description"),
        err.alias("error"))
    return rows.select("url", "fetched_at", offer.alias("offer"))


SALARIES_TYPE = ("array<struct<raw:string,min:double,max:double,currency:string,period:string,"
                 "contract_type:string>>")


def listing_offers(pages: DataFrame) -> DataFrame:
    """Listing-board pages as validated offers; failures become error rows."""
    rows = X.extract_fields(_with_ld(_marked(pages), False, False), X.listing_page_fields, X.LISTING_SCHEMA,
                            keep=("url", "site", "fetched_at", "_empty", "ld_title", "ld_org",
                                  "ld_locality", "ld_description"))
    ld = {k: normalize_ws(F.col(f"ld_{k}"), null_as_empty=False) for k in ("title", "org", "locality")}
    ld_desc = F.nullif(strip_tags(F.col("ld_description")), F.lit(""))
    location = first_nonempty(ld["locality"], F.col("location"))
    salary_raw = F.nullif(F.col("salary"), F.lit(""))
    salary_item = F.struct(salary_raw.alias("raw"), *[F.lit(None).cast(t).alias(n) for n, t in
                                                      (("min", "double"), ("max", "double"),
                                                       ("currency", "string"), ("period", "string"),
                                                       ("contract_type", "string"))])
    err = _no_html_error(url_error(F.col("url")))
    ok = err.isNull()
    title = first_nonempty(ld["title"], F.col("title"), default=PLACEHOLDER_TITLE)
    return rows.select(
        "fetched_at",
        F.col("url").alias("url"),
        F.when(ok, title).otherwise(F.lit("")).alias("title"),
        F.when(ok, first_nonempty(ld["org"], F.col("company"))).alias("company"),
        F.when(ok, location).alias("location"),
        F.when(ok, detect_work_mode(None, location)).otherwise(F.lit("unspecified")).alias("work_mode"),
        F.when(ok, F.filter(F.transform("skills", lambda s: F.trim(s)), lambda s: s != "")).otherwise(
            F.array().cast("array<string>")).alias("tech_stack"),
        F.when(ok & salary_raw.isNotNull(), F.array(salary_item)).otherwise(
            F.array().cast(SALARIES_TYPE)).alias("salaries"),
        F.when(ok, F.col("must_have")).alias("must_have"),
        F.when(ok, F.col("nice_to_have")).alias("nice_to_have"),
        F.when(ok, F.col("responsibilities")).alias("responsibilities"),
        F.when(ok, first_nonempty(ld_desc, F.col("offer_description"))).alias("offer_description"),
        err.alias("error"))


# An http(s) URL with a non-empty host and no white space anywhere.
HTTP_URL = r"(?i)^https?://[^/?#\s]+[^\s]*\z"


def url_error(url) -> F.Column:
    """``url`` unless the text is an http(s) URL with a host and no white space."""
    return F.when(~F.coalesce(url.rlike(HTTP_URL) & ~url.rlike(r"(?U)\s"), F.lit(False)), F.lit("url"))


def _publishable(offers: DataFrame) -> DataFrame:
    title = F.col("offer.title")
    return offers.where(title.isNotNull() & (title != "") & F.col("offer.error").isNull())


def _to_bronze(offers: DataFrame, source: str, key, stamp: str = "fetched_at") -> DataFrame:
    payload = F.col("offer").dropFields("error")
    return offers.select(
        "url", "fetched_at", F.lit(source).alias("source"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("payload"),
        F.col(stamp).alias("ingested_at"), key.alias("fingerprint"),
        _envelope(source, payload, F.col(stamp), key).alias("value"))


def with_run_time(pages: DataFrame, max_days: int = 100_000) -> DataFrame:
    """Add ``run_at``: the start of the collection run (earliest fetch of the UTC day) of each page.

    Runs are daily, so the start times form one small row per day, joined
    back after their count is checked.
    """
    day = utc_date(F.col("fetched_at"))
    starts = pages.groupBy(day.alias("_day")).agg(F.min("fetched_at").alias("run_at"))
    return (pages.withColumn("_day", day)
            .join(broadcast_if_small(starts, max_days), "_day", "left").drop("_day"))


def extract_nested_offers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second-board pages to keyed, publishable offers with their topic envelopes.

    Offers of one collection run share one time, the run's start, as that
    board's scraper stamps them.
    """
    pages = with_run_time(_pages(spark, base_dir, NESTED_SITE))
    offers = _publishable(nested_offers(pages, keep=("run_at",)))
    key = page_key(F.col("offer.title"), F.col("offer.company"), F.col("offer.location"), F.col("offer.url"))
    return _to_bronze(offers, NESTED_SITE, key, stamp="run_at")


def extract_flat_offers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-board pages to keyed, publishable offers with their topic envelopes."""
    offers = _publishable(flat_offers(_pages(spark, base_dir, FLAT_SITE)))
    key = page_key(F.col("offer.title"), F.col("offer.company"), F.col("offer.location"), F.col("offer.url"))
    return _to_bronze(offers, FLAT_SITE, key)


def extract_listing_offers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing-board pages to validated offers, error rows kept."""
    return listing_offers(_pages(spark, base_dir, LISTING_SITE)).drop("fetched_at")


def select_fields_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title, company, location and salary text of every page by its board's rules."""
    flat = flat_offers(_pages(spark, base_dir, FLAT_SITE)).select(
        "url", "fetched_at", F.lit(FLAT_SITE).alias("site"), "offer.title", "offer.company", "offer.location",
        F.col("offer.salary_raw").alias("salary"))
    nested = nested_offers(_pages(spark, base_dir, NESTED_SITE)).select(
        "url", "fetched_at", F.lit(NESTED_SITE).alias("site"), "offer.title", "offer.company",
        "offer.location", "offer.salary")
    listing = X.extract_fields(_with_ld(_pages(spark, base_dir, LISTING_SITE), False, False),
                               X.listing_page_fields, X.LISTING_SCHEMA,
                               keep=("url", "site", "fetched_at", "ld_title", "ld_org", "ld_locality"))
    listing = listing.select(
        "url", "fetched_at", "site",
        first_nonempty(normalize_ws(F.col("ld_title"), False), F.col("title"), default=PLACEHOLDER_TITLE).alias("title"),
        first_nonempty(normalize_ws(F.col("ld_org"), False), F.col("company")).alias("company"),
        first_nonempty(normalize_ws(F.col("ld_locality"), False), F.col("location")).alias("location"),
        F.nullif(F.col("salary"), F.lit("")).alias("salary"))
    return flat.unionByName(nested).unionByName(listing)


def page_sections_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled text sections of first-board (by section title) and listing-board (by heading) pages."""
    flat = X.extract_fields(_pages(spark, base_dir, FLAT_SITE), X.flat_page_fields, X.FLAT_SCHEMA).select(
        "url", "site", "fetched_at", "must_have", F.lit(None).cast("string").alias("nice_to_have"),
        "responsibilities",
        join_parts("\n\n", F.col("must_have"), F.col("responsibilities")).alias("offer_description"))
    listing = X.extract_fields(_pages(spark, base_dir, LISTING_SITE), X.listing_page_fields,
                               X.LISTING_SCHEMA).select(
        "url", "site", "fetched_at", "must_have", "nice_to_have", "responsibilities", "offer_description")
    return flat.unionByName(listing)


def run_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetched, failed and total pages per board and UTC fetch day."""
    pages = Tables(spark, base_dir).offer_pages
    return (pages.groupBy("site", utc_date(F.col("fetched_at")).alias("fetch_date"))
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("html") == "").alias("failed"))
            .select("site", "fetch_date", "total", (F.col("total") - F.col("failed")).alias("ok"), "failed"))


# ----------------------------------------------------------------------------- caller-supplied parsers

def page_title(html: str, url: str) -> dict:
    """A minimal parser: the first h1 (or the document title) of a page."""
    page = X.Page(html)
    h = page.first(lambda n: n.tag == "h1") or page.first(lambda n: n.tag == "title")
    return {"title": X.collapse(h.text()) if h is not None else ""}


def extract_with_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored page through a caller's parser (here :func:`page_title`)."""
    return X.extract_with(_pages(spark, base_dir), page_title, "title STRING")


# ----------------------------------------------------------------------------- listing links

def listing_links_job(spark: SparkSession, base_dir: str, base_url: str = LISTING_BASE_URL) -> DataFrame:
    """The offer link of every card on stored listing pages."""
    return X.extract_cards(Tables(spark, base_dir).spread("listing_pages"), base_url)


def distinct_links_job(spark: SparkSession, base_dir: str, base_url: str = LISTING_BASE_URL) -> DataFrame:
    """Sorted distinct links per level and UTC fetch day."""
    links = listing_links_job(spark, base_dir, base_url)
    return (links.select("level", utc_date(F.col("fetched_at")).alias("fetch_date"), "link").distinct()
            .orderBy("level", "fetch_date", "link"))


def collect_listing_links_job(spark: SparkSession, base_dir: str, base_url: str = LISTING_BASE_URL,
                              out_dir: str | None = None) -> DataFrame:
    """Write one link manifest per level and day; return them as read back."""
    manifests = L.link_manifests(listing_links_job(spark, base_dir, base_url))
    path = out_dir or fresh_dir(spark, "link-manifests")
    L.write_link_manifests(manifests, path)
    return L.read_link_manifests_written(spark, path)


# ----------------------------------------------------------------------------- offer snapshots

SNAPSHOT_OFFER = ["url", "title", "company", "location", "work_mode", "tech_stack", "salaries", "must_have",
                  "nice_to_have", "responsibilities", "offer_description", "error"]
SNAPSHOT_SCHEMA = ("level STRING, snapshot_date DATE, collected_at STRING, scraped_at TIMESTAMP, url STRING, "
                   "title STRING, company STRING, location STRING, work_mode STRING, tech_stack ARRAY<STRING>, "
                   f"salaries {SALARIES_TYPE}, must_have STRING, nice_to_have STRING, responsibilities STRING, "
                   "offer_description STRING, error STRING")


def offer_snapshots(pages: DataFrame, manifests: DataFrame) -> DataFrame:
    """The listing board's offers found through each day's manifests, by level and UTC scrape day.

    A page belongs to the manifests that were the newest of their level on
    the day of its scrape, so manifests that come later never change an
    earlier day.  Offers are matched to manifest links by exact URL; an
    offer listed under several levels appears in each level's snapshot.
    """
    periods = L.manifest_periods(manifests)
    links = (L.http_links(periods).join(periods.select("path", "collected_at", "newer_date"), "path")
             .groupBy("level", "file_date", "newer_date", F.col("link").alias("url"))
             .agg(F.max("collected_at").alias("collected_at")))
    offers = (listing_offers(pages.where(F.col("site") == LISTING_SITE))
              .withColumn("snapshot_date", utc_date(F.col("fetched_at"))))
    day = F.col("snapshot_date")
    return (offers.join(links, "url").where((F.col("file_date") <= day) & F.coalesce(F.col("newer_date") > day, F.lit(True)))
            .select("level", "snapshot_date", "collected_at", F.col("fetched_at").alias("scraped_at"), *SNAPSHOT_OFFER))


def write_offer_snapshots(snapshots: DataFrame, path: str) -> None:
    """Write snapshots as a JSON line per offer under ``level=/snapshot_date=``; a rerun replaces those days only."""
    (snapshots.hint("rebalance", "level", "snapshot_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", "false").partitionBy("level", "snapshot_date").json(path))


def write_offer_snapshot_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily listing-board snapshots written per level and day, returned as read back."""
    t = Tables(spark, base_dir)
    snapshots = offer_snapshots(t.spread("offer_pages"), L.parse_manifests(t.manifest_files))
    path = out_dir or fresh_dir(spark, "offer-snapshots")
    write_offer_snapshots(snapshots, path)
    return spark.read.schema(SNAPSHOT_SCHEMA).json(path).select("level", "snapshot_date", "collected_at", "scraped_at",
                                                                *SNAPSHOT_OFFER)
