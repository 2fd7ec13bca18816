"""Streaming inference on trips with a saved linear model."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from curbline.functions.calendar import hour_start
from curbline.functions.measures import trip_count
from curbline.models.linear import COEFFICIENTS, LinearModel
from curbline.models.metrics import bias_columns
from curbline.sinks.batch_tables import BatchTable
from curbline.sinks.outputs import OutputFolder
from curbline.streaming.runner import StreamJob, StreamRunner


def load_or_fit_model(
    output: OutputFolder, fit_model: Callable[[], LinearModel]
) -> LinearModel:
    """Load ``linear_model`` with its feature encoding, fitting and saving it on the first run."""
    model_table = BatchTable(output.spark, output.claim("linear_model"), COEFFICIENTS)
    if not model_table.numbers():
        model_table.write(fit_model().to_frame(output.spark).coalesce(1), 0)
    return LinearModel.from_frame(model_table.read())


def score_trip_stream(
    features: DataFrame, model: LinearModel, runner: StreamRunner
) -> StreamJob:
    """Append scored trips to ``predictions`` and return a job that reads hourly error metrics."""
    scored = model.score(features).select(
        "id", "pickup_datetime", "trip_duration", "prediction"
    )
    job = runner.append("predictions", scored)
    return replace(job, read=lambda: hourly_errors(job.read()))


def hourly_errors(predictions: DataFrame) -> DataFrame:
    """Aggregate the trip count and prediction error metrics by pickup hour."""
    hourly = predictions.withColumn("hour_start", hour_start("pickup_datetime"))
    return hourly.groupBy("hour_start").agg(trip_count(), *bias_columns())
