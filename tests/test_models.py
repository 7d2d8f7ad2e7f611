"""Test that models outperform their baselines on held-out apps and are free of data leakage."""

import math
import zlib
from collections import Counter
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when
from listing_ledger.functions.dates import parse_day
from listing_ledger.models import forecasts, labels
from listing_ledger.models.holdout import with_holdout
from listing_ledger.plans import models
from listing_ledger.plans.sql import SqlLibrary
from listing_ledger.sources.crawl import read_table
from listing_ledger.sources.tables import Table
from tests.support.tables import assert_same_rows, query

SQL = SqlLibrary()
CUTOFF_DATE = date(2023, 1, 1)


def is_held_out(app_name):
    return zlib.crc32(app_name.encode()) % 5 == 0


def read_model_quality(folder):
    return Table(folder / "model_quality").read().first()


def compute_error_rates(label_pairs):
    majority_count = max(Counter(actual for actual, _ in label_pairs).values())
    return sum(actual != predicted for actual, predicted in label_pairs) / len(
        label_pairs
    ), 1 - majority_count / len(label_pairs)


def test_change_type_classifier_outperforms_baseline(spark, large_sample_dir, folder):
    rows = models.classify_change_type(spark, large_sample_dir, folder.path).collect()
    predictions = {row.description: row.predicted_type for row in rows}
    assert all(predictions[row.description] == row.predicted_type for row in rows)
    examples = query(
        large_sample_dir,
        "SELECT DISTINCT app_name, description, change_type FROM changelog_entries",
    )
    label_pairs = [
        (label, predictions[text])
        for app, text, label in examples
        if is_held_out(app) and None not in (text, label)
    ]
    error_rate, baseline = compute_error_rates(label_pairs)
    assert error_rate <= baseline / 5
    assert read_model_quality(folder)[1:] == pytest.approx(
        (len(label_pairs), error_rate, baseline)
    )


def test_category_classifier_outperforms_baseline(spark, large_sample_dir):
    rows = models.predict_category(spark, large_sample_dir).collect()
    error_rate, baseline = compute_error_rates(
        [
            (row.category, row.predicted_category)
            for row in rows
            if row.held_out and row.category
        ]
    )
    assert error_rate <= 0.45 * baseline


def test_milestone_forecast_outperforms_baseline(spark, large_sample_dir, folder):
    spans_pdf = (
        models.forecast_next_milestone(spark, large_sample_dir, folder.path)
        .toPandas()
        .dropna(subset="actual_days")
    )
    holdout_pdf = spans_pdf[spans_pdf.held_out]
    train_median = spans_pdf[~spans_pdf.held_out].actual_days.median()
    log_mae, baseline = (
        np.abs(np.log1p(predicted) - np.log1p(holdout_pdf.actual_days)).mean()
        for predicted in (holdout_pdf.predicted_days, train_median)
    )
    assert log_mae <= 0.6 * baseline
    assert read_model_quality(folder)[1:] == pytest.approx(
        (len(holdout_pdf), log_mae, baseline)
    )


def test_abandonment_model_meets_auc_threshold(spark, large_sample_dir, folder):
    holdout_pdf = (
        models.predict_abandonment(spark, large_sample_dir, folder.path)
        .where("held_out")
        .toPandas()
    )
    margins = np.subtract.outer(
        holdout_pdf[holdout_pdf.abandoned].risk.values,
        holdout_pdf[~holdout_pdf.abandoned].risk.values,
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert auc >= 0.85
    assert read_model_quality(folder).area_under_roc == pytest.approx(auc, abs=1e-3)


INPUT_SQL_BY_MODEL = {
    models.classify_change_type: SQL.statement("app_descriptions"),
    models.predict_category: SQL.statement("known_categories"),
    models.forecast_next_milestone: SQL.statement("milestone_spans"),
    models.predict_abandonment: SQL.statement("abandonment_outcomes"),
}


@pytest.mark.parametrize("job", INPUT_SQL_BY_MODEL, ids=lambda job: job.__name__)
def test_every_row_gets_prediction_on_edge_case_data(spark, awkward_dir, job):
    rows = job(spark, awkward_dir).collect()
    expected = query(awkward_dir, INPUT_SQL_BY_MODEL[job])
    assert_same_rows((row[: len(expected[0])] for row in rows), expected)
    assert all(isinstance(row[-1], str) or 0 <= row[-1] < float("inf") for row in rows)
    assert all(
        row.held_out == is_held_out(row.app_name) for row in rows if "held_out" in row
    )


def test_held_out_labels_do_not_leak_into_classifier(spark, sample_dir):
    entries_df = with_holdout(read_table(spark, sample_dir, "changelog_entries"))
    relabelled_df = entries_df.withColumn(
        "change_type", expr("if(held_out, 'Leaked', change_type)")
    )
    expected = labels.classify_change_type(entries_df).predictions.collect()
    assert_same_rows(labels.classify_change_type(relabelled_df).predictions, expected)


def test_forecasts_have_no_lookahead_bias(spark, sample_dir):
    entries_df = with_holdout(read_table(spark, sample_dir, "changelog_entries"))
    is_masked = col("held_out") & (parse_day(col("date_text")) >= lit(CUTOFF_DATE))
    masked_df = entries_df.withColumn(
        "description", when(is_masked, "hidden").otherwise(col("description"))
    )

    def predict_days(df):
        return {
            row[:2]: row.predicted_days
            for row in forecasts.forecast_next_milestone(df).predictions.collect()
        }

    def predict_risks(df):
        return {
            row.app_name: row.risk
            for row in forecasts.predict_abandonment(
                df, CUTOFF_DATE
            ).predictions.collect()
        }

    masked_predictions = predict_days(masked_df)
    full_predictions = predict_days(entries_df)
    assert len(masked_predictions) < len(full_predictions)
    assert masked_predictions == pytest.approx(
        {key: full_predictions[key] for key in masked_predictions}
    )
    assert predict_risks(masked_df) == pytest.approx(predict_risks(entries_df))


@pytest.mark.parametrize("narrow_labels", [0, 3, 1_000])
def test_predictions_match_reference_naive_bayes_with_700_labels(spark, narrow_labels):
    rng = Random(5)

    def make_example(label: int, held_out: bool) -> tuple:
        label_token = f"own{label}" if rng.random() < 0.8 else "unseen" * held_out + "x"
        return (
            ["com", label_token, f"kin{label // 5}", f"any{rng.randrange(40)}"],
            f"label{label}",
            held_out,
        )

    train_rows = [
        make_example(label, False)
        for label in range(700)
        for _ in range(rng.choice([1, 2, 5]))
    ]
    rows = (
        train_rows
        + [make_example(label, True) for label in range(0, 700, 7)]
        + [([], None, False), (["com"], None, True)]
    )
    label_counts = Counter(row[1] for row in train_rows)
    token_counts = Counter((token, row[1]) for row in train_rows for token in row[0])

    def compute_log_score(tokens: list[str], label: str) -> float:
        prior = label_counts[label] / len(train_rows)
        return math.log(prior) + sum(
            math.log((token_counts[token, label] + 3 * prior) / prior)
            for token in tokens
        )

    input_df = spark.createDataFrame(
        rows, "words array<string>, category string, held_out boolean"
    )
    predictions = labels.predict_label(
        input_df, col("words"), "category", narrow_labels
    ).collect()
    assert len(predictions) == len(rows)
    for row in (row for row in predictions if row.held_out or not row.category):
        assert compute_log_score(row.words, row.predicted) == pytest.approx(
            max(compute_log_score(row.words, label) for label in label_counts)
        )
