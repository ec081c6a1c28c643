"""Batter similarity and clustering by scoring profile: shares of dot balls, fours and sixes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, lit, stddev_pop

from wicketflow.operators.cleaning import all_not_null
from wicketflow.operators.neighbours import nearest_neighbours
from wicketflow.runtime import materialize
from wicketflow.schemas import BATTING
from wicketflow.storage import Location, read_table

# Below this sample size, the shares are mostly noise.
MIN_BALLS = 30

_RUNS_BY_SHARE_COLUMN = {"dot_share": 0, "four_share": 4, "six_share": 6}


def scoring_profiles(events: DataFrame) -> DataFrame:
    """Compute the dot, four and six shares of each batter with at least ``MIN_BALLS`` balls."""
    shares = [
        avg((col("runs") == runs).cast("int")).alias(column)
        for column, runs in _RUNS_BY_SHARE_COLUMN.items()
    ]
    return (
        events.where(all_not_null("player_name", "runs"))
        .groupBy("player_name")
        .agg(F.count("*").alias("balls"), *shares)
        .where(col("balls") >= MIN_BALLS)
        .drop("balls")
    )


def similar_batters(spark: SparkSession, source: Location, count: int = 5) -> DataFrame:
    """Find each batter's ``count`` exact nearest neighbours by scoring profile."""
    profiles = scoring_profiles(read_table(spark, source, BATTING.events))
    neighbours = nearest_neighbours(
        profiles, "player_name", list(_RUNS_BY_SHARE_COLUMN), count
    )
    return neighbours.withColumnRenamed("neighbour", "similar_player")


def batter_style_clusters(
    spark: SparkSession, source: Location, styles: int = 4
) -> DataFrame:
    """Cluster batters into scoring styles using k-means on their standardised profiles.

    Styles are numbered from the most defensive to the most attacking.
    """
    profiles = materialize(scoring_profiles(read_table(spark, source, BATTING.events)))
    moments = profiles.agg(
        *[array(avg(c), stddev_pop(c)) for c in _RUNS_BY_SHARE_COLUMN]
    ).first()
    if not any(stddev for _, stddev in moments):
        return profiles.withColumn("style", lit(0))

    standardised = [
        (col(column) - mean) / stddev if stddev else lit(0.0)
        for column, (mean, stddev) in zip(_RUNS_BY_SHARE_COLUMN, moments)
    ]
    with_features = profiles.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    model = KMeans(k=styles, seed=0, maxIter=100, tol=0.005).fit(with_features)

    attack_scores = [
        fours + sixes - dots for dots, fours, sixes in model.clusterCenters()
    ]
    cluster_order = sorted(range(len(attack_scores)), key=attack_scores.__getitem__)
    style = array_position(lit(cluster_order), col("prediction")) - 1
    return model.transform(with_features).select(
        *profiles.columns, style.cast("int").alias("style")
    )
