"""Holdout evaluation metrics for the models and the baselines they must outperform."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from shopwright.plans.analytics.equivalent_sql import SOLD_LINES
from tests.comparing import connect_duckdb

PURCHASES_CTE = f"""
{SOLD_LINES},
purchases AS (
    SELECT DISTINCT customer_id, product_id, order_date < DATE '2025-01-01' AS past
    FROM sold SEMI JOIN shop_customers USING (customer_id)),
owned AS (FROM purchases WHERE past),
eligible AS (
    SELECT customer_id, product_id, buyers
    FROM (SELECT DISTINCT customer_id FROM owned)
    CROSS JOIN (SELECT product_id, count(*) AS buyers FROM owned GROUP BY product_id)
    ANTI JOIN owned USING (customer_id, product_id))
"""


def cancellation_scores(
    predictions_df: DataFrame, folder: str
) -> tuple[float, float, float]:
    """Return the ROC AUC, the Brier score, and the Brier score of a constant-rate baseline."""
    predictions_pdf = predictions_df.toPandas()
    y_true = predictions_pdf.cancelled
    y_prob = predictions_pdf.cancel_probability
    positives = y_true.sum()
    negatives = (~y_true).sum()
    auc = (y_prob.rank()[y_true].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
    [(base_rate,)] = (
        connect_duckdb(folder)
        .sql(
            "SELECT avg((status = 'Cancelled')::INT) FROM shop_orders WHERE year(order_date) < 2025"
        )
        .fetchall()
    )
    return auc, ((y_prob - y_true) ** 2).mean(), ((base_rate - y_true) ** 2).mean()


def rating_normalized_rmse(predictions_df: DataFrame) -> float:
    """Return the RMSE divided by the standard deviation of the known ratings."""
    labeled_pdf = predictions_df.toPandas().dropna()
    rmse = np.sqrt(
        ((labeled_pdf.estimated_rating - labeled_pdf.known_rating) ** 2).mean()
    )
    return rmse / labeled_pdf.known_rating.std(ddof=0)


def segment_scores(segments_df: DataFrame) -> tuple[float, float]:
    """Return the nearest-centroid assignment rate and the within-cluster share of variance."""
    buyers_pdf = segments_df.toPandas()
    features = np.log1p(buyers_pdf[["recency_days", "order_count", "total_spent"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers_pdf.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    sq_errors = sq_distances[np.arange(len(buyers_pdf)), buyers_pdf.segment]
    return (sq_errors == sq_distances.min(axis=1)).mean(), sq_errors.sum() / (
        features.to_numpy() ** 2
    ).sum()


def hit_rates(recommendations_df: DataFrame, folder: str) -> tuple[float, float]:
    """Return hit rates among returning buyers for the model and a top-10 popularity baseline."""
    connection = connect_duckdb(folder).register(
        "recommended", recommendations_df.toArrow()
    )
    return connection.sql(f"""
        WITH {PURCHASES_CTE},
        later AS (FROM purchases SEMI JOIN owned USING (customer_id) WHERE NOT past),
        popular AS (
            FROM eligible SEMI JOIN later USING (customer_id) QUALIFY row_number() OVER (
                PARTITION BY customer_id ORDER BY buyers DESC, product_id) <= 10)
        SELECT count(DISTINCT customer_id) FILTER (position > 0) / count(DISTINCT customer_id),
            count(DISTINCT customer_id) FILTER (buyers > 0) / count(DISTINCT customer_id)
        FROM later LEFT JOIN recommended USING (customer_id, product_id)
        LEFT JOIN popular USING (customer_id, product_id)
    """).fetchall()[0]


def forecast_errors(forecasts_df: DataFrame, folder: str) -> tuple[float, float]:
    """Return the total absolute error of the forecast and of a weekly seasonal naive baseline."""
    connection = connect_duckdb(folder).register("forecasts", forecasts_df.toArrow())
    return connection.sql(f"""
        WITH {SOLD_LINES},
        daily AS (SELECT category, order_date AS known_day, sum(quantity) AS units FROM sold
            GROUP BY ALL),
        matched AS (
            SELECT *, min(order_date) OVER () AS first_day,
                first_day - 7 + ((order_date - first_day) % 7)::INT AS known_day
            FROM forecasts)
        SELECT sum(abs(forecast_units - actual_units)), sum(abs(coalesce(units, 0) - actual_units))
        FROM matched LEFT JOIN daily USING (category, known_day)
    """).fetchall()[0]
