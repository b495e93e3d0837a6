"""Offers that advertise the same vacancy under different keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.text import normalize_ws
from hirelake.operators.components import connected_components
from hirelake.sources.tables import Tables

# Besides the company, offers of one vacancy share all columns of one of these groups.
SHARED_COLUMNS = [("title", "city"), ("title", "offer_description"), ("original_url",)]


def _comparable(column: str) -> F.Column:
    """A value as it is compared: white space collapsed, lower-cased unless a URL, NULL when blank."""
    value = F.nullif(normalize_ws(F.col(column)), F.lit(""))
    return value if column == "original_url" else F.lower(value)


def group_vacancies(silver: DataFrame) -> DataFrame:
    """Every offer with its vacancy, named by the smallest ``job_key`` in it, and the vacancy's number of offers.

    Offers that share a value are not paired with each other: each links to
    the smallest key among them, so a value that very many offers share
    costs one link per offer.
    """
    values = [F.when(F.forall(F.array(*parts), lambda part: part.isNotNull()), F.sha2(F.to_json(F.array(*parts)), 256))
              for parts in ([F.lit(str(kind)), _comparable("company"), *map(_comparable, columns)]
                            for kind, columns in enumerate(SHARED_COLUMNS))]
    shared = (silver.select("job_key", F.explode(F.array(*values)).alias("value"))
              .where(F.col("value").isNotNull()))
    smallest = shared.groupBy("value").agg(F.min("job_key").alias("b"))
    components = connected_components(shared.join(smallest, "value").select(F.col("job_key").alias("a"), "b"))
    offers = (silver.select("job_key").join(components, F.col("job_key") == F.col("node"), "left")
              .select("job_key", F.coalesce("component", "job_key").alias("vacancy_id")))
    sizes = offers.groupBy("vacancy_id").agg(F.count(F.lit(1)).alias("offers"))
    return offers.join(sizes, "vacancy_id").select("job_key", "vacancy_id", "offers")


def group_vacancies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vacancy of every silver offer, so that market figures can count each vacancy once."""
    return group_vacancies(Tables(spark, base_dir).silver_jobs)
