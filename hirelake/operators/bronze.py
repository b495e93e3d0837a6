"""Row selection over bronze sightings: lookback, newest per key, filters, lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions import json as J
from hirelake.functions.dates import as_date, utc_midnight
from hirelake.functions.text import trim_ws
from hirelake.operators.sizing import broadcast_if_small


def has_key(fingerprint: Column) -> Column:
    """A usable offer key: neither NULL nor ``''``."""
    return fingerprint.isNotNull() & (fingerprint != F.lit(""))


def lookback(bronze: DataFrame, as_of, days: int = 1, source: str | None = None,
             cutoff_days: int | None = None) -> DataFrame:
    """Rows whose UTC ingestion date is on or after ``as_of - days``.

    There is no upper bound, so rows after ``as_of`` stay, unless
    ``cutoff_days`` is given: then only rows before ``as_of + cutoff_days``
    are kept (used when replaying history day by day).  The bound is a
    timestamp range on ``ingested_at`` so it reaches the Parquet scan; a
    table partitioned by ``ingest_date`` is pruned to the needed days too.
    """
    day = as_date(as_of)
    start = day - dt.timedelta(days=days)
    cond = F.col("ingested_at") >= F.lit(utc_midnight(start))
    if "ingest_date" in bronze.columns:
        cond = cond & (F.col("ingest_date") >= F.lit(start))
    if cutoff_days is not None:
        end = day + dt.timedelta(days=cutoff_days)
        cond = cond & (F.col("ingested_at") < F.lit(utc_midnight(end)))
        if "ingest_date" in bronze.columns:
            cond = cond & (F.col("ingest_date") < F.lit(end))
    if source is not None:
        cond = cond & (F.col("source") == F.lit(source))
    return bronze.where(cond)


def latest_per_key(bronze: DataFrame, key: str = "fingerprint") -> DataFrame:
    """The newest row per key; ties go to the greatest payload text.

    Rows without a key are left out.  The choice is an aggregate of
    ``max(struct(ingested_at, payload, source))``, so every task first
    reduces its own rows per key before the shuffle: a key holding a large
    share of all rows (a promoted offer) costs one row per task, not one
    oversized partition.
    """
    best = F.max(F.struct("ingested_at", "payload", "source")).alias("best")
    return (bronze.where(has_key(F.col(key)))
            .groupBy(key).agg(best)
            .select(F.col(key), F.col("best.source").alias("source"),
                    F.col("best.payload").alias("payload"),
                    F.col("best.ingested_at").alias("ingested_at")))


def with_payload(df: DataFrame, column: str = "payload", into: str = "v") -> DataFrame:
    """Add the parsed payload as a variant column ``into`` (NULL if malformed)."""
    return df.withColumn(into, J.parse_object(F.col(column)))


def require_title(df: DataFrame, v: str = "v") -> DataFrame:
    """Keep rows whose title, read as a scalar and trimmed, is not NULL.

    A blank title passes (as ``''``); a missing, null, array or object title
    drops the row.
    """
    return (df.withColumn("title", trim_ws(J.json_scalar(F.col(v), "title")))
            .where(F.col("title").isNotNull()))


# Non-IT categories of the first page board that never reach silver
# (matched case-sensitively after trimming).
NON_IT_CATEGORIES = [
    "Rekruter",
    "Sprzedaż B2B",
    "Transport i Spedycja",
    "Pozostali specjaliści sprzedaży",
    "Marketing",
    "Księgowość",
    "Zarządzanie",
    "Prawo i Administracja",
    "Analityka i Controlling",
    "Konstrukcja i projektowanie",
    "Utrzymywanie ruchu",
    "Pozostali specjaliści logistyki",
    "Inżynieria technologiczna",
    "Pozostali specjaliści HR",
    "Zakupy i Zaopatrzenie",
    "Inżynieria jakości",
    "Grafika i animacja",
    "Mechatronika",
    "SEO/SEM",
    "Specjalista HR",
    "Doradztwo",
    "Copywriter",
    "Rozwój i szkolenia",
    "Backoffice",
    "Ubezpieczenia",
    "Łańcuch Dostaw",
    "Pozostali specjaliści marketingu",
    "Pozostali specjaliści finansów",
    "Planowanie produkcji",
    "Audyt i Compliance",
]


def keeps_category(category: Column, names=NON_IT_CATEGORIES) -> Column:
    """False for NULL, the text ``null`` in any case, or an excluded name."""
    return (category.isNotNull() & (F.lower(category) != F.lit("null"))
            & ~category.isin(list(names)))


def exclude_categories(df: DataFrame, column: str = "category", names=NON_IT_CATEGORIES) -> DataFrame:
    """Drop rows whose (already trimmed) category is missing, ``null`` or non-IT."""
    return df.where(keeps_category(F.col(column), names))


def category_dimension(categories: DataFrame) -> DataFrame:
    """One name per category id: the smallest when an id was seeded twice."""
    return categories.groupBy("category_id").agg(F.min("category_name").alias("category"))


def lookup_category(df: DataFrame, categories: DataFrame, id_column: str = "category_id",
                    max_broadcast_rows: int = 100_000) -> DataFrame:
    """Left-join the category name on a safely parsed id; unknown ids keep the row.

    The dimension is deduplicated first so no offer is multiplied, and it
    is broadcast only after its row count is checked.
    """
    dim = broadcast_if_small(category_dimension(categories), max_broadcast_rows)
    return df.join(dim, df[id_column] == dim["category_id"], "left").drop(dim["category_id"])


def publishable(df: DataFrame, v: str = "v") -> DataFrame:
    """Offers fit to publish: a title that is neither NULL nor ``''`` and no error."""
    title = J.json_scalar(F.col(v), "title")
    error = J.field(F.col(v), "error")
    return df.where(title.isNotNull() & (title != F.lit("")) & J.is_json_null(error))


WORK_MODES = ["remote", "hybrid", "office", "unspecified"]

# An http(s) URL with a non-empty host and no white space anywhere.
HTTP_URL = r"(?i)^https?://[^/?#\s]+[^\s]*\z"


def validation_error(url: Column, title_raw: Column, work_mode_raw: Column) -> Column:
    """Name of the first failed offer check, or NULL when the offer is valid.

    ``url``: a string starting with http:// or https:// with a host and no
    white space; ``title``: a string; ``work_mode``: absent, null or one of
    the known modes.
    """
    url_text = J.string_value(url)
    url_ok = url_text.isNotNull() & url_text.rlike(HTTP_URL) & ~url_text.rlike(r"(?U)\s")
    title_ok = J.is_string(title_raw)
    mode_text = J.scalar_text(work_mode_raw)
    mode_ok = J.is_json_null(work_mode_raw) | (J.is_string(work_mode_raw) & mode_text.isin(WORK_MODES))
    return (F.when(~url_ok, F.lit("url"))
            .when(~title_ok, F.lit("title"))
            .when(~mode_ok, F.lit("work_mode")))
