"""Cluster customers by recency, frequency and spend (RFM), as an alternative to fixed tiers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.functions.amounts import to_amount
from tillhouse.plans.mart import Mart
from tillhouse.scratch import materialize
from tillhouse.sources.summaries import create_small_dataframe
from tillhouse.sources.warehouse import Snapshot, Transaction, Warehouse

CENTERS_TABLE = "customer_segment_centers"
_CENTERS_SCHEMA = (
    "cluster_id int, center array<double>, mean array<double>, spread array<double>"
)
_RFM_COLUMNS = ("recency_days", "order_count", "payment_total")


def segment_customers(
    mart: Mart, warehouse: Warehouse, n_segments: int = 5
) -> DataFrame:
    """Fit and publish the cluster centers, then assign a segment to each customer with an order."""
    customers = materialize(compute_rfm_features(mart))
    with warehouse.transaction() as txn:
        fit_segments(txn, customers, n_segments)
    return assign_segments(warehouse.snapshot(), customers)


def compute_rfm_features(mart: Mart) -> DataFrame:
    """Compute days since last order, order count and total payments per customer as of today."""
    orders = mart.orders().filter(col("order_date") <= mart.today)
    return orders.groupBy("customer_id").agg(
        datediff(lit(mart.today), F.max("order_date")).alias("recency_days"),
        count("*").alias("order_count"),
        to_amount(F.sum("payment_amount")).alias("payment_total"),
    )


def fit_segments(txn: Transaction, customers: DataFrame, n_segments: int) -> None:
    """Fit k-means on log-transformed, standardized RFM features and store the cluster centers.

    Segments are numbered by ascending spend. Fewer than ``n_segments`` are produced if there are
    too few distinct feature vectors.
    """
    log_features = [log1p(name) for name in _RFM_COLUMNS]
    stats = customers.agg(
        count("*").alias("customers"),
        array(*map(avg, log_features)).alias("mean"),
        array(*map(stddev_pop, log_features)).alias("spread"),
    ).first()
    centers = []
    if stats.customers:
        features = customers.select(
            array_to_vector(array(*_standardize_features(stats))).alias("features")
        )
        model = KMeans(k=n_segments, seed=1, maxIter=100, tol=0.01).fit(features)
        centers = sorted(model.clusterCenters(), key=lambda center: center[-1])
    records = [
        {"cluster_id": cluster_id, "center": center.tolist(), **stats.asDict()}
        for cluster_id, center in enumerate(centers)
    ]
    txn.replace(
        CENTERS_TABLE, create_small_dataframe(txn.spark, records, _CENTERS_SCHEMA)
    )


def assign_segments(snapshot: Snapshot, customers: DataFrame) -> DataFrame:
    """Add the ``cluster_id`` of the nearest stored center."""
    distances = [
        struct(
            _squared_distance(row).alias("distance"), lit(row.cluster_id).alias("id")
        )
        for row in snapshot.read(CENTERS_TABLE).collect()
    ]
    nearest = array_min(array(*distances))["id"] if distances else lit(None).cast("int")
    return customers.withColumn("cluster_id", nearest)


def _standardize_features(stats: Row) -> list[Column]:
    return [
        (log1p(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(
            _RFM_COLUMNS, stats.mean, stats.spread, strict=True
        )
    ]


def _squared_distance(cluster: Row) -> Column:
    return sum(
        (x - c) ** 2
        for x, c in zip(_standardize_features(cluster), cluster.center, strict=True)
    )
