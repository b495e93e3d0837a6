"""The API board's category dimension: seeding and writing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Category ids and names of the API board, in the board's own numbering.
CATEGORY_SEED = [
    (1, "JavaScript"),
    (2, "HTML"),
    (3, "PHP"),
    (4, "Ruby"),
    (5, "Python"),
    (6, "Java"),
    (7, ".NET"),
    (8, "SCALA"),
    (9, "C"),
    (10, "Mobile"),
    (11, "Testing"),
    (12, "DevOps"),
    (13, "Admin"),
    (14, "UX/UI"),
    (15, "PM"),
    (16, "Game"),
    (17, "Analytics"),
    (18, "Security"),
    (19, "Data"),
    (20, "Go"),
    (21, "Support"),
    (22, "ERP"),
    (23, "Architecture"),
    (24, "Other"),
    (25, "AI/ML"),
]


def seed_categories(spark: SparkSession, rows=CATEGORY_SEED) -> DataFrame:
    """The category dimension as a DataFrame."""
    return spark.createDataFrame(list(rows), "category_id BIGINT, category_name STRING")


def write_categories(categories: DataFrame, path: str) -> None:
    """Replace the stored dimension, so seeding again never duplicates ids."""
    categories.coalesce(1).write.mode("overwrite").parquet(path)
