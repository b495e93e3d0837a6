"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each group of near copies stays,
documents that contain benchmark items go, the sources are mixed to their
target weights, and the mix is dealt into shards.  Each stage is written
to the shared folder as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.common import read, word_count
from hirelake.llm.contamination import without_items
from hirelake.llm.mixing import mixed_documents
from hirelake.llm.near_copies import keep_one_per_group
from hirelake.llm.shards import assign_shards
from hirelake.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity
from hirelake.sources.tables import stored

SHARDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity below one half, by a model of the folder's labels."""
    model = fit_toxicity(labelled_sample(docs, read(spark, sf_dir, "labels")))
    return score_toxicity(model, docs, column="toxicity score").where("`toxicity score` < 0.5").drop("toxicity score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in two bits or fewer."""
    return keep_one_per_group(docs, width=3, distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the folder's benchmark."""
    return without_items(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them, weighed by words."""
    return mixed_documents(docs, word_count(F.col("text")))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their ``shard``, balanced by bytes; equal texts share one."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark contamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
