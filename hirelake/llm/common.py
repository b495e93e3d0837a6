"""Steps that the corpus jobs share: reading tables and texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.sources.tables import spread, table_path

# ASCII white space: every text is cut into words at runs of these characters.
SPACE = r"[\x20\x09-\x0D]+"
NO_SPACE = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table of the corpus."""
    return spark.read.parquet(table_path(folder, name))


def read_spread(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table for jobs that work through whole texts in Python: a small file is dealt over all cores."""
    return spread(read(spark, folder, name))


def sample_by_key(df: DataFrame, key: str, rows: int) -> DataFrame:
    """The rows with the ``rows`` smallest hashes of their keys, null keys left out.

    The keys are picked first, on their own, so that no task sends whole
    rows to the driver that the sample then does not use.
    """
    keys = df.where(F.col(key).isNotNull()).select(key).orderBy(F.xxhash64(key), key).limit(rows).collect()
    return df.where(F.col(key).isin([row[0] for row in keys]))


def text_or_empty(column: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words of a text, as a long (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(NO_SPACE)), F.lit(0)).cast("long")


def row_id(df: DataFrame) -> Column:
    """A hash over all columns: equal for repeats of a whole row only, also where keys are null or repeated."""
    return F.xxhash64(*[F.col(f"`{name}`") for name, kind in df.dtypes if "map<" not in kind and "variant" not in kind])
