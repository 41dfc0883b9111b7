"""Similarity search and clustering of municipalities by their hirings per economic activity."""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, expr, lit, posexplode

from mirante.functions.codes import pad_code
from mirante.operators.lookups import lookup
from mirante.operators.neighbours import find_cosine_neighbours
from mirante.operators.tasks import run_concurrently
from mirante.plans.employment.ledger import read_ledger
from mirante.plans.employment.measures import filter_reported_hirings
from mirante.sources.tables import read_table
from mirante.workspace import materialize

MIN_PROFILE_HIRINGS = 10
KMEANS_NUM_STARTS = 3


def _read_town_hirings(spark: SparkSession, data_dir: str) -> DataFrame:
    hirings = filter_reported_hirings(read_ledger(spark, data_dir)).dropna(
        subset=["municipio", "subclasse"]
    )
    return hirings.select("municipio", pad_code("subclasse").alias("subclasse"))


def similar_municipalities(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Find each municipality's nearest neighbours for benchmarking, by cosine similarity of hirings per activity."""
    profiles = (
        _read_town_hirings(spark, data_dir).groupBy("municipio", "subclasse").count()
    )
    return find_cosine_neighbours(
        profiles.toDF("item", "feature", "weight"), top
    ).withColumnRenamed("item", "municipio")


def _build_sector_profiles(hirings: DataFrame, activities: DataFrame) -> DataFrame:
    """Return the hiring count and array of sector shares of each municipality with at least ``MIN_PROFILE_HIRINGS``."""
    sectors = activities.dropna(subset="setor").select("subclasse", "setor")
    sector_names = sorted(
        row["setor"] for row in sectors.select("setor").distinct().collect()
    )
    shares = array(
        *(avg((col("setor") == name).cast("double")) for name in sector_names)
    ).cast("array<double>")
    return (
        lookup(hirings, sectors, "subclasse", "inner")
        .groupBy("municipio")
        .agg(count("*").alias("hirings"), shares.alias("shares"))
        .where(col("hirings") >= MIN_PROFILE_HIRINGS)
    )


def _fit_segments(profiles: DataFrame, segments: int) -> KMeansModel:
    """Fit k-means with several seeds to avoid poor local optima; pick by most non-empty clusters, then lowest cost."""
    estimators = (
        KMeans(
            k=segments,
            seed=seed,
            initSteps=segments,
            maxIter=200,
            tol=1e-3,
            predictionCol="segment",
        )
        for seed in range(KMEANS_NUM_STARTS)
    )
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, profiles) for estimator in estimators)
    )
    return min(
        models,
        key=lambda model: (
            -np.count_nonzero(model.summary.clusterSizes),
            model.summary.trainingCost,
        ),
    )


def municipality_segments(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster municipalities by sector shares and return each one's segment and distance to its centroid."""
    profiles = _build_sector_profiles(
        _read_town_hirings(spark, data_dir),
        read_table(spark, data_dir, "activity_subclasses"),
    )
    profiles = materialize(
        profiles.sortWithinPartitions("municipio"), "sector-profiles"
    )
    segments = min(segments, profiles.select("shares").distinct().count())
    if segments > 1:
        vectors = profiles.withColumn("features", array_to_vector("shares"))
        clustered = _fit_segments(vectors, segments).transform(vectors)
    else:
        clustered = profiles.withColumn("segment", lit(0))

    shares = clustered.select(
        "municipio", "hirings", "segment", posexplode("shares").alias("sector", "share")
    )
    centroids = shares.groupBy("segment", "sector").agg(avg("share").alias("centre"))
    return (
        lookup(shares, centroids, ["segment", "sector"])
        .groupBy("municipio", "hirings", "segment")
        .agg(expr("sqrt(sum(pow(share - centre, 2))) AS distance"))
    )
