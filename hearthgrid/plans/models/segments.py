"""Market segmentation with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, lit, ln, stddev_pop

from hearthgrid.feeds import SALE
from hearthgrid.functions.prices import MIN_SALE_PRICE
from hearthgrid.plans.feeds.listings import Listings
from hearthgrid.scratch import stage


def segment_sales(sales: DataFrame, segments: int, seed: int) -> DataFrame:
    """Assign a k-means `segment` to each sale that has a valid price, floor area and room counts.

    Price and area are log-transformed, and all features are standardised so that none dominates.
    """
    features = [ln("price"), ln("sq_feet_in"), col("bedrooms"), col("bathrooms")]
    valid_sales = sales.filter(
        (col("price") >= MIN_SALE_PRICE) & (col("sq_feet_in") > 0)
    )
    homes = stage(
        valid_sales.select(
            "mls_id", "price", "sq_feet_in", "bedrooms", "bathrooms"
        ).dropna(),
        means=array(*map(avg, features)),
        deviations=array(*map(stddev_pop, features)),
    )
    feature_stats = zip(features, homes.metrics["means"], homes.metrics["deviations"])
    scaled_features = [
        (feature - mean) / stddev for feature, mean, stddev in feature_stats if stddev
    ]
    if not scaled_features:
        return homes.rows.withColumn("segment", lit(0))

    dataset = homes.rows.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=segments, seed=seed, maxIter=30, tol=0.01, predictionCol="segment"
    ).fit(dataset)
    return model.transform(dataset).drop("features")


def market_segments(
    spark: SparkSession, data_dir: str, segments: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster current sales into segments by price, floor area and room counts."""
    return segment_sales(Listings(spark, data_dir, SALE).latest(), segments, seed)
