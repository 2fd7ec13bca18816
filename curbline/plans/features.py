"""Queries on the input features of the duration models."""

from pyspark.sql import DataFrame, SparkSession

from curbline.models.encoding import index_categories
from curbline.models.features import WIDE_FEATURES, summarize_holdout_split
from curbline.plans.inputs import InputTables


def trip_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features for each eligible trip and assign it to the training or test set.

    A trip is eligible if it is clean and has a passenger count and a complete weather reading.
    """
    return InputTables(spark, data_dir).features().drop("pickup_datetime")


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label indexes used to encode each categorical feature."""
    return index_categories(InputTables(spark, data_dir).features())


def model_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vectors used by both models.

    Passenger count, four coordinates and three weather measures come first, then indicators for
    weekday, part of day, weekend and rush hour. Vectors have 19 elements when every label occurs.
    """
    return InputTables(spark, data_dir).model_data().vectors()


def wide_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extended feature vectors that include day of month and log distance."""
    return InputTables(spark, data_dir).model_data().vectors(WIDE_FEATURES)


def holdout_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare summary statistics of the training and test sets to detect drift."""
    return summarize_holdout_split(InputTables(spark, data_dir).features())
