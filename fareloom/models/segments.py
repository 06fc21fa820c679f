"""Cluster buyers by purchase frequency, order value, and ticket and add-on counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, greatest, lit, log1p, size

from fareloom.operators.orders import with_ticket_attributes
from fareloom.operators.purchases import (
    explode_purchases,
    deduplicate_purchases,
    get_product_positions,
)
from fareloom.sources.datasets import scan_table
from fareloom.workspace import checkpoint

BUYER_FEATURES = ("purchase_count", "mean_revenue", "mean_tickets", "mean_extras")


def buyer_traits(visits: DataFrame) -> DataFrame:
    """Compute each buyer's purchase count and mean revenue, tickets and add-ons per purchase."""
    purchases = deduplicate_purchases(
        with_ticket_attributes(
            explode_purchases(visits).withColumn("items", get_product_positions())
        ),
        "client_id",
        greatest("revenue", lit(0.0)).alias("revenue"),
        size("tickets").alias("tickets"),
        (size("items") - size("tickets")).alias("extras"),
    )
    buyers = purchases.groupBy("client_id").agg(
        count("*"), avg("revenue"), avg("tickets"), avg("extras")
    )
    return buyers.toDF("client_id", *BUYER_FEATURES)


def segment_buyers(
    visits: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Return each buyer's features and `segment`, assigned by k-means on the standardized log features.

    K-means can converge to a poor local optimum, so it is fit with `num_runs` seeds and the lowest-cost model is used.
    """
    buyers = checkpoint(buyer_traits(visits))
    if buyers.isEmpty():
        return buyers.withColumn("segment", lit(0))
    log_features = buyers.withColumn(
        "logs", array_to_vector(array(*[log1p(name) for name in BUYER_FEATURES]))
    )
    scaled = (
        StandardScaler(inputCol="logs", outputCol="features", withMean=True)
        .fit(log_features)
        .transform(log_features)
    )
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", maxIter=50, tol=0.01, solver="row"
    )
    models = [kmeans.setSeed(seed).fit(scaled) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*buyers.columns, "segment")


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments for tailoring email content."""
    return segment_buyers(scan_table(spark, data_dir, "visits"))
