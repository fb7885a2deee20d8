"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, datediff, lit, log1p

from shopwright.plans.analytics.sold import filter_active_orders
from shopwright.shop import CUSTOMERS, ORDERS
from shopwright.sources.scratch import materialize
from shopwright.sources.tables import Source, read_tables

_MEASURES = ("recency_days", "order_count", "total_spent")


def customer_segments(
    spark: SparkSession, source: Source, *, count: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with at least one active order into segments using k-means.

    The three RFM measures are long-tailed, so they are log-transformed and standardised.
    """
    orders, customers = read_tables(spark, source, ORDERS, CUSTOMERS)
    order_stats = (
        filter_active_orders(orders)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("order_count"),
            F.sum("total_amount").cast("double").alias("total_spent"),
        )
    )
    max_order_date = orders.agg(F.max("order_date")).scalar()
    rfm = materialize(
        order_stats.join(customers, "customer_id", "left_semi")
        .withColumn("recency_days", datediff(max_order_date, "last_order"))
        .select("customer_id", *_MEASURES)
    )
    if rfm.select(*_MEASURES).distinct().limit(2).count() < 2:
        return rfm.withColumn("segment", lit(0))

    log_rfm = rfm.withColumn("logs", array_to_vector(array(*map(log1p, _MEASURES))))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled_rfm = scaler.fit(log_rfm).transform(log_rfm)
    k_means = KMeans(k=count, seed=seed, maxIter=50, tol=0.01, predictionCol="segment")
    return k_means.fit(scaled_rfm).transform(scaled_rfm).select(*rfm.columns, "segment")
