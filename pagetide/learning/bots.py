"""A classifier that detects bot-created pages without using the creator's identity."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    log1p,
    when,
)

from pagetide.functions.times import TimestampLike, time_literal
from pagetide.operators.latest import current_pages
from pagetide.session import checkpoint

# Article, talk, user, user talk, file, template and category pages.
NAMESPACES = (0, 1, 2, 3, 6, 10, 14)
# Typical order of magnitude of each numeric feature. Centring on it speeds up convergence.
NUMERIC_FEATURE_SCALES = {
    "rev_len": 500,
    "comment_length": 25,
    "title_length": 25,
    "user_edit_count": 1000,
}


def split_train_test(
    creations_df: DataFrame, cutoff: TimestampLike
) -> tuple[DataFrame, DataFrame]:
    """Split pages into a training set (labelled, before ``cutoff``) and a test set (the rest)."""
    is_before_cutoff = col("rev_timestamp") < time_literal(cutoff)
    pages_df = checkpoint(
        current_pages(
            creations_df,
            coalesce(is_before_cutoff & isnotnull("user_is_bot"), lit(False)).alias(
                "teaches"
            ),
            "user_is_bot",
            "rev_len",
            length("comment").alias("comment_length"),
            length("page_title").alias("title_length"),
            "performer.user_edit_count",
            "rev_minor_edit",
            "page_is_redirect",
            "page_namespace",
        )
    )
    return pages_df.filter("teaches"), pages_df.filter("NOT teaches")


def train(pages_df: DataFrame, model_location: str) -> None:
    """Fit a logistic regression on labelled pages and save it to a new directory.

    One all-zero example per class acts as a prior, so training succeeds even when a class is
    missing or the training set is empty.
    """
    features = _build_features()
    examples_df = pages_df.select(array(*features), col("user_is_bot").cast("double"))
    zero_features = array_repeat(lit(0.0), len(features))
    prior_df = pages_df.sparkSession.range(0, 2, 1, 1).select(
        zero_features, col("id").cast("double")
    )
    train_df = examples_df.union(prior_df).toDF("traits", "label")
    estimator = LogisticRegression(family="binomial", regParam=1e-4, maxIter=40)
    estimator.fit(train_df.withColumn("features", array_to_vector("traits"))).save(
        model_location
    )


def score(pages_df: DataFrame, model_location: str) -> DataFrame:
    """Score pages with a saved model. ``bot_score`` is the probability a page is bot-created."""
    model = LogisticRegressionModel.load(model_location)
    predictions_df = model.transform(
        pages_df.withColumn("features", array_to_vector(array(*_build_features())))
    )
    bot_score = vector_to_array("probability")[1].alias("bot_score")
    return predictions_df.select("domain", "page_id", "user_is_bot", bot_score)


def _build_features() -> list[Column]:
    """Build the feature columns, which exclude the creator's ID, name, bot flag and groups.

    Bots tend to create mid-sized pages from templates, so each numeric feature also gets a
    quadratic term.
    """
    log_features = [
        log1p(greatest(name, lit(0))) - math.log(scale)
        for name, scale in NUMERIC_FEATURE_SCALES.items()
    ]
    flags = [
        col("rev_minor_edit"),
        col("page_is_redirect"),
        *map(isnull, NUMERIC_FEATURE_SCALES),
        *(col("page_namespace") == namespace for namespace in NAMESPACES),
    ]
    indicators = [when(flag, 1.0).otherwise(0.0) for flag in flags]
    return [
        *log_features,
        *(feature * feature for feature in log_features),
        *indicators,
    ]
