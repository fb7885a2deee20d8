"""Cancellation risk model for new orders."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    expr,
    isnull,
    lit,
    log,
    log1p,
)

from shopwright.operators.joins import lookup_join
from shopwright.shop import CANCELLED, CUSTOMERS, ORDERS
from shopwright.sources.scratch import materialize
from shopwright.sources.tables import Source, read_tables

# Prior weight, in orders, for smoothing a customer's cancellation rate towards the global rate.
PRIOR_ORDERS = 20

NEW_CUSTOMER_DAYS = 30


def cancellation_risk(
    spark: SparkSession, source: Source, *, score_from: date = date(2025, 1, 1)
) -> DataFrame:
    """Score orders from `score_from` onwards with a logistic regression trained on earlier orders.

    The features are the order amount and the customer's premium status, tenure and historical
    cancellation rate. A scored order's actual status is returned but never used by the model.
    """
    orders, customers = read_tables(spark, source, ORDERS, CUSTOMERS)
    labelled = orders.withColumns(
        {
            "cancelled": col("status") == CANCELLED,
            "past": col("order_date") < score_from,
        }
    ).withColumn("label", col("cancelled").cast("double"))
    global_rate = labelled.where("past").agg(avg("label")).first()[0] or 0.0
    if not 0 < global_rate < 1:
        return _score_orders(labelled.where("NOT past"), lit(global_rate))

    examples = materialize(_with_features(labelled, customers, global_rate))
    training = examples.where("past").withColumn(
        "features", array_to_vector(col("inputs"))
    )
    model = LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-4).fit(training)
    return _score_orders(examples.where("NOT past"), _predict_probability(model))


def _with_features(
    labelled: DataFrame, customers: DataFrame, global_rate: float
) -> DataFrame:
    customer_history = (
        labelled.where("past")
        .groupBy("customer_id")
        .agg(count("*").alias("placed"), F.sum("label").alias("withdrawn"))
    )
    accounts = customers.select("customer_id", "join_date", "is_premium")
    enriched = lookup_join(labelled, accounts, "customer_id", spread_by="order_id")
    enriched = lookup_join(
        enriched, customer_history, "customer_id", spread_by="order_id", origin=labelled
    )

    # Exclude each training order from its own customer's history to avoid target leakage.
    other_orders = expr("coalesce(placed, 0) - if(past, 1, 0)")
    other_cancellations = expr("coalesce(withdrawn, 0) - if(past, label, 0)")
    tenure_days = datediff("order_date", "join_date")
    features = [
        log1p("total_amount"),
        log(
            (other_cancellations + PRIOR_ORDERS * global_rate)
            / (other_orders + PRIOR_ORDERS)
        ),
        col("is_premium"),
        isnull("is_premium"),
        isnull("join_date"),
        tenure_days < NEW_CUSTOMER_DAYS,
        log1p(tenure_days),
    ]
    feature_array = array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    )
    return enriched.select(
        "order_id", "cancelled", "past", "label", feature_array.alias("inputs")
    )


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Apply the model, rounding coefficients as their last digits vary with task completion order."""
    weights = model.coefficients.toArray().round(6).tolist()
    terms = (col("inputs")[index] * weight for index, weight in enumerate(weights))
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, 6)))))


def _score_orders(orders: DataFrame, probability: Column) -> DataFrame:
    return orders.select(
        "order_id", "cancelled", probability.alias("cancel_probability")
    )
