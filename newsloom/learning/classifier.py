"""Topic classifier trained on labelled summaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col, when

from newsloom.functions.expressions import constant
from newsloom.functions.text import is_empty, lower_words
from newsloom.workspace import run_concurrently

N_FEATURES = 2**16
MAX_CATEGORIES = 500


def _with_features(texts_df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="_words", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    return hashing_tf.transform(
        texts_df.withColumn("_words", lower_words("coalesce(summary, '')"))
    ).drop("_words")


@dataclass(frozen=True)
class TopicClassifier:
    """Complement naive Bayes over hashed words. Trains in one pass and needs only a few hundred examples."""

    categories: list[str]
    model: NaiveBayesModel

    @classmethod
    def train(cls, examples_df: DataFrame) -> TopicClassifier:
        """Train on the rows that have a ``category`` and a non-empty ``summary``. The input is scanned twice."""
        valid_df = examples_df.filter("category IS NOT NULL AND summary != ''").select(
            "summary", "category"
        )
        categories = sorted(
            row.category
            for row in valid_df.select("category").distinct().take(MAX_CATEGORIES + 1)
        )
        if not categories:
            raise ValueError("There are no labelled summaries to learn topics from.")
        if len(categories) > MAX_CATEGORIES:
            raise ValueError(
                f"A topic classifier can have at most {MAX_CATEGORIES} categories."
            )
        label = (
            array_position(constant(categories, "array<string>"), col("category")) - 1
        )
        training_df = _with_features(valid_df).withColumn("label", label)
        return cls(categories, NaiveBayes(modelType="complement").fit(training_df))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model and its categories to a new folder."""
        categories_df = spark.range(1, numPartitions=1).select(
            constant(self.categories, "array<string>").alias("categories")
        )
        run_concurrently(
            spark,
            lambda: categories_df.write.parquet(f"{folder}/categories"),
            lambda: self.model.save(f"{folder}/model"),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TopicClassifier:
        """Load a saved model."""
        (categories,) = (
            spark.read.schema("categories array<string>")
            .parquet(f"{folder}/categories")
            .first()
        )
        return cls(categories, NaiveBayesModel.load(f"{folder}/model"))

    def classify(self, texts_df: DataFrame) -> DataFrame:
        """Add the predicted ``category`` and its ``confidence``; '' and null for a null or empty ``summary``."""
        predictions_df = self.model.transform(_with_features(texts_df))
        category = constant(self.categories, "array<string>")[
            col("prediction").cast("int")
        ]
        return predictions_df.select(
            *texts_df.columns,
            when(is_empty("summary"), "").otherwise(category).alias("category"),
            when(~is_empty("summary"), array_max(vector_to_array("probability"))).alias(
                "confidence"
            ),
        )

    def accuracy(self, examples_df: DataFrame) -> DataFrame:
        """Return one row with the ``accuracy`` on labelled, non-empty examples, which is null if there are none."""
        labelled_df = examples_df.filter(~is_empty("summary")).select(
            "summary", col("category").alias("expected")
        )
        return self.classify(labelled_df).selectExpr(
            "avg(int(category = expected)) AS accuracy"
        )
