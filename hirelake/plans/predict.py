"""Category prediction for silver offers that lack one.

A multinomial naive Bayes model over hashed title words and skills is
trained on the offers that carry a category and applied to the rest.
Training is one distributed aggregation pass per label; the model is a
``features x labels`` table, kept small by hashing into a fixed number
of features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.sources.tables import Tables

WORD_BREAK = r"(?U)[^\w+#.]+"


def offer_terms(df: DataFrame) -> DataFrame:
    """Lower-cased title words plus lower-cased skills, as one term list."""
    words = F.filter(F.split(F.lower(F.coalesce("title", F.lit(""))), WORD_BREAK), lambda w: w != F.lit(""))
    skills = F.transform(F.array_compact(F.coalesce("tech_stack", F.array().cast("array<string>"))),
                         lambda s: F.concat(F.lit("skill:"), F.lower(F.trim(s))))
    return df.withColumn("terms", F.concat(words, skills))


def train_category_model(labelled: DataFrame, features: int = 1 << 14,
                         smoothing: float = 1.0) -> tuple[PipelineModel, list[str]]:
    """Fit term hashing and naive Bayes on offers with a category; also return the label names."""
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(labelled)
    data = indexer.transform(offer_terms(labelled))
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=features)
    bayes = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[hashing, bayes]).fit(data), list(indexer.labels)


def predict_categories(model: PipelineModel, labels: list[str], offers: DataFrame) -> DataFrame:
    """Predicted category and its probability for each offer."""
    scored = model.transform(offer_terms(offers))
    named = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels).transform(scored)
    return named.withColumn("confidence", F.array_max(vector_to_array(F.col("probability"))))


def predict_missing_category(offers: DataFrame, *keep: str) -> DataFrame:
    """Offers without a category, with the category learned from those that have one.

    ``keep`` names the columns that identify an offer in the result.
    """
    labelled = offers.where(F.col("category").isNotNull() & (F.trim("category") != ""))
    missing = offers.where(F.col("category").isNull() | (F.trim("category") == ""))
    model, labels = train_category_model(labelled)
    return predict_categories(model, labels, missing.drop("category")).select(
        *keep, "title", "predicted_category", "confidence")


def held_out_accuracy(silver: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> tuple[float, float]:
    """Accuracy on held-out labelled offers, and that of always guessing the most common category."""
    labelled = silver.where(F.col("category").isNotNull() & (F.trim("category") != ""))
    train, test = labelled.randomSplit([1 - test_fraction, test_fraction], seed)
    model, labels = train_category_model(train)
    scored = predict_categories(model, labels, test.withColumnRenamed("category", "truth"))
    acc = scored.select(F.avg((F.col("predicted_category") == F.col("truth")).cast("double"))).first()[0]
    top = train.groupBy("category").count().orderBy(F.desc("count"), "category").first()["category"]
    base = test.select(F.avg((F.col("category") == F.lit(top)).cast("double"))).first()[0]
    return float(acc or 0.0), float(base or 0.0)


def predict_missing_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted categories for silver offers that lack one."""
    return predict_missing_category(Tables(spark, base_dir).silver_jobs, "job_key", "source_name")


def complete_labelled_offers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted categories for the offers that editors have not labelled yet."""
    return predict_missing_category(Tables(spark, base_dir).labelled_offers, "offer_id")
