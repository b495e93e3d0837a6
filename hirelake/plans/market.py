"""The job market over time: hiring levels, skill bundles, and salary ranges of any period."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.dates import utc_date
from hirelake.functions.text import normalize_ws
from hirelake.operators.segments import level_segments
from hirelake.plans.reports import hiring_trend
from hirelake.plans.silver import all_offers
from hirelake.session import fresh_dir, ship_package
from hirelake.sources.tables import Tables, stored


# ----------------------------------------------------------------------------- hiring levels

def hiring_change_points(trend: DataFrame, last_day: dt.date | None, min_days: int = 7, penalty: float = 2.0) -> DataFrame:
    """Periods of steady hiring per board, each with its mean of new offers a day and the level before it.

    ``trend`` holds ``(source, day, new_offers)``; days without a row count
    as zero, up to ``last_day`` or the board's own last day if that is
    later.  A board's series is one small row a day, so one task splits it
    (see :func:`~hirelake.operators.segments.level_segments`).
    """
    ship_package(trend.sparkSession)

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows["day"].min()
        until = max(rows["day"].max(), last_day or first)
        counts = np.zeros((until - first).days + 1)
        for day, new in zip(rows["day"], rows["new_offers"]):
            counts[(day - first).days] += new
        starts = level_segments(counts, min_days, penalty)
        ends = starts[1:] + [len(counts)]
        levels = [float(counts[a:b].mean()) for a, b in zip(starts, ends)]
        return pd.DataFrame({"source": rows["source"].iloc[0], "started": [first + dt.timedelta(days=a) for a in starts],
                             "ended": [first + dt.timedelta(days=b - 1) for b in ends],
                             "level": levels, "previous": [None] + levels[:-1]})

    return (trend.groupBy("source")
            .applyInPandas(split, "source STRING, started DATE, ended DATE, level DOUBLE, previous DOUBLE"))


def hiring_change_points_job(spark: SparkSession, base_dir: str, min_days: int = 7, penalty: float = 2.0) -> DataFrame:
    """Lasting rises and falls in new offers per board."""
    t = Tables(spark, base_dir)
    last_day = t.bronze_offers.agg(utc_date(F.max("ingested_at"))).first()[0]
    return hiring_change_points(hiring_trend(t.bronze_offers, t.curated_jobs), last_day, min_days, penalty)


# ----------------------------------------------------------------------------- skill bundles

def skill_bundles(offers: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sets of two or more skills that many offers ask for together, one row per set and skill in it.

    A set counts when at least ``min_share`` of the offers with a skill,
    and no fewer than two, hold all of it.  ``confidence`` is the share of
    offers with the other skills (``having``) that also ask for ``skill``,
    ``lift`` that share against the skill's share of all offers.  Every
    subset of a frequent set is itself frequent, so the result doubles
    with each skill that a common template adds.
    """
    names = F.transform(F.coalesce("tech_stack", F.array()), lambda s: F.lower(normalize_ws(s)))
    skills = stored(offers.select(F.array_distinct(F.filter(names, lambda s: s != "")).alias("items"))
                    .where(F.size("items") > 0), "skills")
    n = skills.count()
    needed = max(2, math.ceil(Fraction(str(min_share)) * n))
    # Half an offer less than needed, so that rounding cannot move the limit.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (needed - 0.5) / max(n, 1)), minConfidence=1.0).fit(skills)
    sets = stored(model.freqItemsets.where(F.col("freq") >= needed)
                  .select(F.array_sort("items").alias("items"), F.col("freq").alias("offers")), "skill-sets")
    rules = (sets.where(F.size("items") > 1).select("items", "offers", F.explode("items").alias("skill"))
             .select(F.expr("filter(items, i -> i != skill)").alias("having"), "skill", "offers"))
    held = sets.select(F.col("items").alias("having"), F.col("offers").alias("held"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("skill"), F.col("offers").alias("asked"))
    confidence = F.col("offers") / F.col("held")
    return (rules.join(held, "having").join(single, "skill")
            .select("having", "skill", "offers", confidence.alias("confidence"),
                    (confidence / (F.col("asked") / F.lit(n))).alias("lift")))


def skill_bundles_job(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Skills that silver offers ask for together, with what each bundle suggests."""
    return skill_bundles(Tables(spark, base_dir).silver_jobs, min_share)


# ----------------------------------------------------------------------------- salary ranges

SALARY_GROUP = ["category", "seniority", "source_name", "contract_type", "unit"]
SALARY_SUMMARY = "category STRING, seniority STRING, source_name STRING, contract_type STRING, unit STRING, sketch BINARY, day DATE"
# Size of a quantile sketch: its error in rank stays near a quarter of a percent, however many are merged.
SKETCH_SIZE = 2000


def write_salary_summaries(offers: DataFrame, path: str) -> None:
    """Store one mergeable summary of minimum salaries per day and group of ``offers``.

    Each day has its own partition: the days in ``offers`` replace theirs
    and all others stay as they are.
    """
    values = (offers.select(utc_date(F.col("ingested_at")).alias("day"), "category", "seniority", "source_name", F.inline("contracts"))
              .where(F.col("salary_min").isNotNull()).withColumnRenamed("type", "contract_type"))
    (values.groupBy("day", *SALARY_GROUP)
     .agg(F.kll_sketch_agg_double(F.col("salary_min").cast("double"), SKETCH_SIZE).alias("sketch"))
     .select(*SALARY_GROUP, "sketch", "day").hint("rebalance", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def salary_ranges(summaries: DataFrame) -> DataFrame:
    """Number of salaries and their tenth, middle and ninetieth percentile for every span of months and group."""
    month = F.trunc("day", "month").cast("date")
    merged = F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    months = stored(summaries.groupBy(month.alias("month"), *SALARY_GROUP).agg(merged), "salary-months")
    first, last = months.agg(F.min("month"), F.max("month")).first()
    each = F.expr("interval 1 month")
    spans = (months.withColumn("from_month", F.explode(F.sequence(F.lit(first).cast("date"), "month", each)))
             .withColumn("to_month", F.explode(F.sequence("month", F.lit(last).cast("date"), each))))
    quantile = lambda share: F.kll_sketch_get_quantile_double("sketch", F.lit(share))
    return (spans.groupBy("from_month", "to_month", *SALARY_GROUP).agg(merged)
            .select("from_month", "to_month", *SALARY_GROUP, F.kll_sketch_get_n_double("sketch").alias("n"),
                    quantile(0.1).alias("p10"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90")))


def salary_ranges_by_period_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Salary ranges of every span of months, from stored daily summaries of all boards' offers."""
    path = out_dir or fresh_dir(spark, "salary-summaries")
    write_salary_summaries(all_offers(Tables(spark, base_dir).silver_jobs), path)
    return salary_ranges(spark.read.schema(SALARY_SUMMARY).parquet(path))
