"""Text classifiers that impute the change types and categories missing from the site."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    inline,
    isnotnull,
    lit,
    log,
    log1p,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from listing_ledger.analytics.apps import app_profiles
from listing_ledger.functions.changelog import wording
from listing_ledger.models.holdout import ModelResult, with_holdout
from listing_ledger.operators.frames import (
    checkpoint_frame,
    stored,
    materialise_with_metrics,
)
from listing_ledger.operators.joins import SaltedJoin, skew_join
from listing_ledger.operators.ranking import top_per_group

# Smoothing pseudocount added to each token, distributed across labels in proportion to the class priors.
_PRIOR_PSEUDOCOUNT = 3
# A token added to every text. Its score is the label's log prior.
_BIAS_TOKEN = ""


def classify_change_type(entries: DataFrame) -> ModelResult:
    """Train on the site's labelled descriptions and predict a change type for each of an app's descriptions."""
    descriptions = entries.filter(isnotnull("description")).select(
        "app_name", "description", "change_type"
    )
    examples = checkpoint_frame(with_holdout(descriptions.distinct()))
    tokens = regexp_extract_all(
        wording(col("description")), lit(r"\p{L}+|[^\s\p{L}]+"), 0
    )
    scored = predict_label(examples, tokens, "change_type")
    predictions = scored.select(
        "app_name", "description", "held_out", col("predicted").alias("predicted_type")
    )
    return ModelResult(
        predictions.distinct(), _compute_error_rates(scored, "change_type")
    )


def predict_category(entries: DataFrame) -> ModelResult:
    """Train on the words in app names and predict a category for every app."""
    apps = checkpoint_frame(
        with_holdout(app_profiles(entries).select("app_name", "category"))
    )
    scored = predict_label(
        apps, regexp_extract_all("app_name", lit(r"\p{L}+"), 0), "category"
    )
    return ModelResult(
        scored.withColumnRenamed("predicted", "predicted_category"),
        _compute_error_rates(scored, "category"),
    )


def predict_label(
    df: DataFrame, tokens: Column, label_col: str, narrow_labels: int = 16
) -> DataFrame:
    """Add a ``predicted`` column using naive Bayes trained on the tokens of labelled rows that are not ``held_out``.

    Token counts are smoothed towards the class priors. A token then contributes only to the labels it occurred
    with, so the model is a sparse table that scales to any number of tokens and labels. The prediction is null only
    if there is no training data, and ties are broken alphabetically by label.

    Each distinct token set is scored once. *Broad* tokens, which occur with more than ``narrow_labels`` labels, are
    scored once per distinct combination. A text's candidate labels are then limited to those its other tokens
    contribute to, plus the top label for its broad tokens, which no remaining label can outscore.
    """
    tokenised = df.withColumn(
        "tokens", sort_array(array_union(tokens, array(lit(_BIAS_TOKEN))))
    )
    token_scores = _compute_token_scores(
        tokenised.filter(~col("held_out"))
        .select("tokens", col(label_col).alias("label"))
        .dropna()
    )
    is_broad = (count("*").over(Window.partitionBy("token")) > narrow_labels) | (
        col("token") == _BIAS_TOKEN
    )
    model = token_scores.withColumn("is_broad", is_broad).groupBy("token", "is_broad")
    model = model.agg(
        collect_list(when(~col("is_broad"), struct("label", "score"))).alias("votes")
    )

    exploded = checkpoint_frame(
        tokenised.select("tokens").distinct().withColumn("token", explode("tokens"))
    )
    broad_tokens = sort_array(collect_list(when(col("is_broad"), col("token")))).alias(
        "broad"
    )
    contributions = flatten(collect_list("votes")).alias("votes")
    token_sets = stored(
        SaltedJoin(exploded, ["token"])
        .join(exploded, model)
        .groupBy("tokens")
        .agg(broad_tokens, contributions)
    )

    combinations = (
        token_sets.select("broad").distinct().withColumn("token", explode("broad"))
    )
    base_scores = stored(
        combinations.join(token_scores, "token")
        .groupBy("broad", "label")
        .agg(F.sum("score").alias("base"))
    )
    narrow_scores = (
        token_sets.select("tokens", "broad", inline("votes"))
        .groupBy("tokens", "broad", "label")
        .sum("score")
    )
    candidates = skew_join(narrow_scores, base_scores, ["broad", "label"]).unionByName(
        skew_join(
            token_sets.drop("votes"),
            _select_top_label(base_scores, "broad", col("base")),
            ["broad"],
        ),
        allowMissingColumns=True,
    )
    top_labels = _select_top_label(
        candidates, "tokens", col("base") + zeroifnull("sum(score)")
    )
    predictions = top_labels.select("tokens", col("label").alias("predicted"))
    return checkpoint_frame(
        skew_join(tokenised, predictions, ["tokens"]).select(*df.columns, "predicted")
    )


def _compute_token_scores(examples: DataFrame) -> DataFrame:
    """Compute the log ``score`` of each ``token`` and ``label`` pair, as a fixed-point integer so sums are exact."""
    token_counts = (
        examples.select(explode("tokens").alias("token"), "label")
        .groupBy("token", "label")
        .count()
    )
    is_prior = col("token") == _BIAS_TOKEN
    token_counts, totals = materialise_with_metrics(
        token_counts, examples=F.sum(when(is_prior, col("count")))
    )
    priors = token_counts.filter(is_prior).select(
        "label", (col("count") / (totals["examples"] or 1)).alias("share")
    )
    score = when(is_prior, log("share")).otherwise(
        log1p(col("count") / (_PRIOR_PSEUDOCOUNT * col("share")))
    )
    return skew_join(token_counts, priors, ["label"]).select(
        "token", "label", (score * 1e9).cast("bigint").alias("score")
    )


def _select_top_label(df: DataFrame, key: str, score: Column) -> DataFrame:
    return top_per_group(df, [key], [score.desc(), "label"], 1).drop("place")


def _compute_error_rates(scored: DataFrame, label_col: str) -> DataFrame:
    """Compute the holdout error rates of the model and of a majority-class baseline."""
    holdout_by_label = scored.filter(col("held_out") & isnotnull(label_col)).groupBy(
        label_col
    )
    label_counts = holdout_by_label.agg(
        count("*").alias("rows"),
        count_if(col("predicted") == col(label_col)).alias("right"),
    )
    return label_counts.agg(
        zeroifnull(F.sum("rows")).alias("held_out_rows"),
        (1 - F.sum("right") / F.sum("rows")).alias("error_rate"),
        (1 - F.max("rows") / F.sum("rows")).alias("baseline_error_rate"),
    )
