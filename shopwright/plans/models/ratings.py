"""Estimating a listing's rating from its review text and seller."""

from __future__ import annotations

from functools import partial

from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    nullif,
    pmod,
    xxhash64,
)

from shopwright.operators.joins import lookup_join, union_all
from shopwright.operators.sizing import repartition_if_small
from shopwright.plans.listings.steps import TEXT_FILL_VALUES
from shopwright.session import run_concurrently
from shopwright.shop import LISTINGS
from shopwright.sources.scratch import materialize
from shopwright.sources.tables import Source, read_table

MIN_RATING = 1.0
MAX_RATING = 5.0

# Small enough for the normal equation solver, which needs only one pass over the listings.
NUM_TEXT_FEATURES = 512

# The ridge penalty and the shrinkage of seller effects towards zero, each as a number of listings.
TEXT_REGULARIZATION = 2.0
SELLER_REGULARIZATION = 5.0


def estimate_ratings(
    spark: SparkSession, source: Source, *, folds: int = 3
) -> DataFrame:
    """Return each listing's known rating, if any, and an out-of-fold estimate.

    The estimate is a ridge regression on review term frequencies, plus a seller effect based on
    the residuals of the seller's other listings. Listings are hashed into folds by ID and each
    fold's model is fitted on the other folds, so it is never trained on a listing it estimates.
    A listing with several reviews or sellers yields one example per distinct combination. Their
    sample weights sum to one, and their estimates are averaged.
    """
    listings = read_table(spark, source, LISTINGS).where("listing_id IS NOT NULL")
    features = materialize(_build_listing_features(listings))
    weights = features.groupBy("listing_id").agg((1 / count("*")).alias("weight"))
    labels = materialize(
        weights.join(_average_valid_ratings(listings), "listing_id", "left")
    )
    fold = pmod(xxhash64("listing_id"), lit(folds))
    examples = materialize(
        lookup_join(features, labels, "listing_id").withColumn("fold", fold)
    )
    fold_jobs = [
        partial(_predict_from_reviews, examples, fold_id) for fold_id in range(folds)
    ]
    predictions = materialize(union_all(run_concurrently(spark, fold_jobs)))

    residual_sum = expr("sum(weight * (known_rating - prediction))")
    seller_effects = (
        predictions.where("NOT held_out AND known_rating IS NOT NULL")
        .groupBy("model_and_seller")
        .agg((residual_sum / (F.sum("weight") + SELLER_REGULARIZATION)).alias("effect"))
    )
    estimate_sql = f"greatest(avg(prediction + coalesce(effect, 0)), {MIN_RATING})"
    return (
        lookup_join(predictions.where("held_out"), seller_effects, "model_and_seller")
        .groupBy("listing_id", "known_rating")
        .agg(expr(f"least({estimate_sql}, {MAX_RATING}) AS estimated_rating"))
    )


def _average_valid_ratings(listings: DataFrame) -> DataFrame:
    """Average each listing's distinct valid ratings."""
    valid = listings.where(col("rating").between(MIN_RATING, MAX_RATING))
    return valid.groupBy("listing_id").agg(expr("avg(DISTINCT rating) AS known_rating"))


def _build_listing_features(listings: DataFrame) -> DataFrame:
    """Return one row per distinct listing, review and seller, with the review encoded as `features`."""

    def blank_if_missing(name: str) -> Column:
        return coalesce(nullif(name, lit(TEXT_FILL_VALUES[name])), lit(""))

    review = blank_if_missing("what_customers_said")
    seller = blank_if_missing("seller_name")
    reviews = listings.select(
        "listing_id", review.alias("review"), seller.alias("seller_name")
    )
    reviews = repartition_if_small(reviews.distinct())
    for transformer in (
        RegexTokenizer(inputCol="review", outputCol="words", pattern=r"[\s.,;!?]+"),
        HashingTF(
            inputCol="words", outputCol="word_counts", numFeatures=NUM_TEXT_FEATURES
        ),
        Normalizer(inputCol="word_counts", outputCol="features"),
    ):
        reviews = transformer.transform(reviews)
    return reviews.select("listing_id", "seller_name", "features")


def _predict_from_reviews(examples: DataFrame, fold: int) -> DataFrame:
    """Predict ratings for all listings using a model trained with `fold` held out."""
    training = examples.where(f"fold != {fold} AND known_rating IS NOT NULL")
    training_count = training.count()
    if training_count:
        ridge = LinearRegression(
            labelCol="known_rating",
            weightCol="weight",
            solver="normal",
            regParam=TEXT_REGULARIZATION / training_count,
            standardization=False,
        )
        predictions = ridge.fit(training).transform(examples)
    else:
        predictions = examples.withColumn(
            "prediction", lit((MIN_RATING + MAX_RATING) / 2)
        )
    return predictions.selectExpr(
        "listing_id",
        "known_rating",
        "weight",
        "prediction",
        f"fold = {fold} AS held_out",
        f"concat('{fold}:', seller_name) AS model_and_seller",
    )
