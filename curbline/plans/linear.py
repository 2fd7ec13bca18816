"""Queries on the linear duration model and its baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from curbline.functions.calendar import CalendarMode
from curbline.jobs.modeling import export_predictions, publish_linear
from curbline.models import evaluation
from curbline.models.linear import fit_linear
from curbline.models.metrics import bias_columns
from curbline.operators.flows import ZONE_PAIR_COLUMNS, with_zones
from curbline.plans.inputs import REGION_LAYOUT, InputTables
from curbline.sinks.outputs import OutputFolder


def distance_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts 400 seconds plus 100 seconds per kilometer."""
    return evaluation.distance_rule_errors(InputTables(spark, data_dir).clean_trips())


def linear_duration_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the linear model and publish its predictions for the held-out days and its metrics.

    The model predicts duration in seconds without a distance feature, and predictions are not
    clipped. The error metrics are null if the training or test set is empty.
    """
    model, data = fit_linear(InputTables(spark, data_dir).features())
    return publish_linear(model, data, OutputFolder(spark, output_dir))


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's coefficients, in seconds per unit of each feature.

    The weekend indicator is collinear with the day-of-week indicators, so their coefficients are
    only meaningful when summed.
    """
    model, _ = fit_linear(InputTables(spark, data_dir).features())
    return model.to_frame(spark).select("slot", "term", "coefficient")


def linear_test_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the linear model's prediction for each trip in the test set."""
    model, data = fit_linear(InputTables(spark, data_dir).features())
    return export_predictions(
        "linear", model, data.test, OutputFolder(spark, output_dir)
    )


def legacy_calendar_linear_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's test metrics using the day-number calendar."""
    model, data = fit_linear(
        InputTables(spark, data_dir).features(CalendarMode.DAY_NUMBER)
    )
    return evaluation.holdout_errors(data, model.score(data.test))


def log_distance_linear_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a linear model of log duration with log distance as an additional feature."""
    return evaluation.log_linear_errors(InputTables(spark, data_dir).features())


def linear_error_by_segment(
    spark: SparkSession, data_dir: str, layout: str = REGION_LAYOUT
) -> DataFrame:
    """Aggregate the linear model's test error by zone pair and rush hour."""
    inputs = InputTables(spark, data_dir)
    model, data = fit_linear(inputs.features())
    predictions = model.score(with_zones(data.test, inputs.zones(layout)))
    segments = predictions.groupBy(*ZONE_PAIR_COLUMNS, "weekday_rush_hour")
    return segments.agg(count("*").alias("test_trips"), *bias_columns())


def linear_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model with weekly retraining to check whether its error is stable."""
    return evaluation.rolling_backtest(InputTables(spark, data_dir).features())
