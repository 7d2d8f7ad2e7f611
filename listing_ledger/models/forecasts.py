"""Forecasts of an app's next milestone and its abandonment risk.

To prevent data leakage, every feature is computed only from entries dated up to the time of the forecast.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    expm1,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    median,
    try_divide,
    when,
    zeroifnull,
)

from listing_ledger.analytics.apps import (
    extract_versions,
    get_first_reached_levels,
    version_day,
)
from listing_ledger.models.holdout import ModelResult, with_holdout
from listing_ledger.operators.frames import checkpoint_with_metrics

# Light regularisation keeps the fit well-defined when features are collinear or classes are separable.
_REGULARISATION = 1e-3
_CENTURY_DAYS = 36_525.0


def forecast_next_milestone(entries: DataFrame) -> ModelResult:
    """For each level an app reached, return the ``actual_days`` and ``predicted_days`` until the next higher level.

    The model is a linear regression on the log-transformed level and the app's pace so far.
    """
    app_window = Window.partitionBy("app_name")
    history_window = app_window.orderBy("reached_on", "level")
    releases = (
        extract_versions(entries)
        .groupBy("app_name")
        .agg(F.min("day").alias("released_on"))
    )
    days_to_next = datediff(
        lead("reached_on").over(app_window.orderBy("level")), "reached_on"
    )
    milestones = (
        get_first_reached_levels(entries)
        .join(releases, "app_name", "left")
        .withColumns(
            {
                "actual_days": when(days_to_next >= 0, days_to_next),
                "last_span": log1p(
                    datediff("reached_on", lag("reached_on").over(history_window))
                ),
                "age": log1p(
                    datediff(
                        "reached_on",
                        least("released_on", F.min("reached_on").over(history_window)),
                    )
                ),
            }
        )
    )
    log_size = log("level")
    is_first = isnull("last_span").cast("double")
    features = {
        "size": log_size,
        "size_squared": log_size * log_size,
        "starts_with_five": col("level").cast("string").startswith("5"),
        "is_first": is_first,
        "age": col("age"),
        "age_at_first": is_first * col("age"),
        "last_span": zeroifnull("last_span"),
        "usual_span": zeroifnull(avg("last_span").over(history_window)),
        "steps_so_far": count("last_span").over(history_window),
    }
    is_train = ~col("held_out") & isnotnull("actual_days")
    examples = with_holdout(
        milestones.select("app_name", "level", "actual_days", _feature_array(features))
    )
    examples = examples.withColumn("label", log1p("actual_days"))
    examples, train_stats = checkpoint_with_metrics(examples, rows=count_if(is_train))

    if train_stats["rows"]:
        model = LinearRegression(solver="normal", regParam=_REGULARISATION).fit(
            _to_ml_vectors(examples.filter(is_train))
        )
        predicted_days = greatest(
            least(expm1(_linear_score(model)), lit(_CENTURY_DAYS)), lit(0.0)
        )
        scored = examples.withColumn("predicted_days", predicted_days)
    else:
        scored = examples.withColumn("predicted_days", lit(0.0))

    train_median = examples.filter(is_train).select(median("actual_days")).scalar()
    metrics = scored.filter(col("held_out") & isnotnull("actual_days")).agg(
        count("*").alias("held_out_rows"),
        avg(F.abs(log1p("predicted_days") - col("label"))).alias("log_error"),
        avg(F.abs(log1p(train_median) - col("label"))).alias("baseline_log_error"),
    )
    return ModelResult(
        scored.select("app_name", "level", "actual_days", "held_out", "predicted_days"),
        metrics,
    )


def predict_abandonment(
    entries: DataFrame, cutoff: date, horizon_days: int = 365
) -> ModelResult:
    """Predict the ``risk``, as of ``cutoff``, that each app releases no version within the horizon.

    Only includes apps that had a release before the cutoff and were still crawled at the end of the horizon, so the
    ``abandoned`` label is known. The model is a logistic regression on the app's release history.
    """
    offset = col("offset")
    apps = (
        entries.groupBy(
            "app_name", datediff(version_day(), lit(cutoff)).alias("offset")
        )
        .agg(F.max("fetched_at").alias("seen_at"))
        .groupBy("app_name")
        .agg(
            count_if(offset < 0).alias("versions"),
            (-F.min(offset)).alias("age"),
            (-F.max(when(offset < 0, offset))).alias("idle"),
            (count_if(offset.between(0, horizon_days - 1)) == 0).alias("abandoned"),
            datediff(F.max("seen_at").cast("date"), lit(cutoff)).alias("watched"),
        )
        .filter((col("versions") > 0) & (col("watched") >= horizon_days))
    )
    idle_days = col("idle")
    age_days = col("age")
    num_versions = col("versions")
    features = {
        "idle": log(idle_days),
        "idle_squared": F.pow(log(idle_days), 2),
        "age": log(age_days),
        "versions": log(num_versions),
        "usual_gap": log1p(
            zeroifnull(try_divide(age_days - idle_days, num_versions - 1))
        ),
        "shipped_once": num_versions == 1,
    }
    is_train = ~col("held_out")
    examples = with_holdout(
        apps.select("app_name", "abandoned", _feature_array(features))
    )
    examples = examples.withColumn("label", col("abandoned").cast("double"))
    examples, train_stats = checkpoint_with_metrics(
        examples, rate=avg(when(is_train, col("label")))
    )

    if train_stats["rate"] in (None, 0, 1):
        scored = examples.withColumn(
            "risk", lit(0.5 if train_stats["rate"] is None else train_stats["rate"])
        )
    else:
        model = LogisticRegression(regParam=_REGULARISATION, tol=1e-4).fit(
            _to_ml_vectors(examples.filter(is_train))
        )
        scored = examples.withColumn("risk", 1 / (1 + exp(-_linear_score(model))))
    predictions = scored.select("app_name", "abandoned", "held_out", "risk")
    return ModelResult(predictions, _compute_auc(scored.filter("held_out")))


def _feature_array(features: Mapping[str, Column]) -> Column:
    return array(*(value.cast("double") for value in features.values())).alias(
        "features"
    )


def _to_ml_vectors(examples: DataFrame) -> DataFrame:
    return examples.select("label", array_to_vector(col("features")).alias("features"))


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Build the linear predictor as a column expression, to avoid serialising the model to the executors."""
    terms = (
        float(weight) * col("features")[index]
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))


def _compute_auc(holdout: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve, which is null unless both classes are present."""
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(holdout)
    has_both_classes = F.min("label") < F.max("label")
    return holdout.agg(
        count("*").alias("held_out_rows"),
        when(has_both_classes, auc).alias("area_under_roc"),
    )
