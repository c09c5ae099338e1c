"""Cluster stations into climate types by their temperature statistics."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    sqrt,
    stddev_pop,
)

from skyledger.operators.hourly import hourly_series
from skyledger.schema import STATION
from skyledger.sources.scratch import checkpoint

FEATURES = ["mean_temperature", "stddev_temperature", "mean_daily_range"]

_STATIONS_PER_TASK = 500_000

# Round standardised features so results do not depend on floating-point summation order.
_DECIMALS = 6


def climate_features(observations: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute each station's temperature mean, standard deviation and mean daily range.

    Stations with fewer than ``min_days`` days of data are excluded.
    """
    daily_stats = (
        hourly_series(observations)
        .groupBy(*STATION, "obs_date")
        .agg(
            count("*").alias("hours"),
            F.sum("temperature").alias("total"),
            F.sum(col("temperature") ** 2).alias("squares"),
            (F.max("temperature").cast("long") - F.min("temperature")).alias("range"),
        )
    )
    hours, total = F.sum("hours"), F.sum("total")
    variance = greatest(hours * F.sum("squares") - total**2, lit(0.0)) / hours**2
    return (
        daily_stats.groupBy(*STATION)
        .agg(
            (total / hours).alias("mean_temperature"),
            sqrt(variance).alias("stddev_temperature"),
            avg("range").alias("mean_daily_range"),
            count("*").alias("days"),
        )
        .filter(col("days") >= min_days)
        .drop("days")
    )


def climate_clusters(
    observations: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each station's features and ``cluster``, numbered from coldest to warmest.

    Runs k-means on standardised features with several seeds and keeps the lowest-cost model.
    Training order depends only on the station keys, so the clustering is deterministic.
    """
    features = checkpoint(climate_features(observations))
    station_count, *feature_stats = features.agg(
        count("*"), *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    if station_count == 0:
        return features.withColumn("cluster", lit(0))
    scaled = [
        _standardise(name, *stats)
        for name, stats in zip(FEATURES, feature_stats, strict=True)
    ]
    training = checkpoint(
        features.repartition(math.ceil(station_count / _STATIONS_PER_TASK), *STATION)
        .sortWithinPartitions(*STATION)
        .select(array_to_vector(array(*scaled)).alias("features"))
    )
    models = [
        KMeans(k=num_clusters, seed=seed, maxIter=200).fit(training)
        for seed in range(num_runs)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centres = sorted(centre.tolist() for centre in best_model.clusterCenters())
    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(scaled, centre, strict=True))
            for centre in centres
        )
    )
    nearest_cluster = (
        array_position("distances", array_min("distances")).cast("int") - 1
    )
    with_distances = features.withColumn("distances", distances)
    return with_distances.withColumn("cluster", nearest_cluster).drop("distances")


def _standardise(name: str, mean: float, stddev: float) -> Column:
    if round(stddev, 2 * _DECIMALS) == 0:
        return lit(0.0)
    return F.round((col(name) - mean) / stddev, _DECIMALS)
