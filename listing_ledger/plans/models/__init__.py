"""Model training and inference jobs. Supervised jobs store and log their holdout metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from listing_ledger.models import forecasts, labels
from listing_ledger.models.holdout import ModelResult
from listing_ledger.sources.crawl import read_table
from listing_ledger.sources.folders import resolve_output_folder
from listing_ledger.sources.tables import Table

_log = logging.getLogger(__name__)


def classify_change_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a change type for each app's changelog descriptions, training on site-labelled entries."""
    return _report_metrics(
        "classify_change_type",
        labels.classify_change_type(_read_entries(spark, data_dir)),
        output_dir,
    )


def predict_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each app's category from its name."""
    return _report_metrics(
        "predict_category",
        labels.predict_category(_read_entries(spark, data_dir)),
        output_dir,
    )


def forecast_next_milestone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the number of days an app takes to go from each install level to the next."""
    return _report_metrics(
        "forecast_next_milestone",
        forecasts.forecast_next_milestone(_read_entries(spark, data_dir)),
        output_dir,
    )


def predict_abandonment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2023, 1, 1),
) -> DataFrame:
    """Predict each app's risk of having no new version in the year after ``cutoff``."""
    return _report_metrics(
        "predict_abandonment",
        forecasts.predict_abandonment(_read_entries(spark, data_dir), cutoff),
        output_dir,
    )


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "changelog_entries")


def _report_metrics(
    model_name: str, result: ModelResult, output_dir: str | None
) -> DataFrame:
    table = Table(
        resolve_output_folder(result.quality.sparkSession, output_dir, "models")
        / "model_quality"
    )
    metrics = table.append(result.quality.select(lit(model_name).alias("model"), "*"))
    if _log.isEnabledFor(logging.INFO):
        _log.info("quality on held-out apps: %s", metrics.first().asDict())
    return result.predictions
