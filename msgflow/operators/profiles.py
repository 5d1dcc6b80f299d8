"""K-means clustering of senders by payload features: invalid ids, extra fields and size."""

import logging
import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    avg,
    col,
    count,
    isnotnull,
    lit,
    log10,
    max_by,
    size,
    struct,
)
from pyspark.sql.types import DoubleType, IntegerType

from msgflow.functions.text import key_text, payload_bytes
from msgflow.operators.parsing import field_names, with_message_id
from msgflow.operators.records import deduplicate_records
from msgflow.sinks.tables import stored
from msgflow.sources.schemas import build_schema
from msgflow.sources.tables import from_rows

log = logging.getLogger(__name__)

FEATURES = ("bad_share", "extra_share", "log_size")

CENTROID_SCHEMA = build_schema(
    profile_no=IntegerType(), **dict.fromkeys(FEATURES, DoubleType())
)

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-9

Point = Sequence[float]


def profile_senders(records: DataFrame, output_dir: str) -> DataFrame:
    """Return each sender's features and profile; save features and centroids to ``output_dir``."""
    features = stored(compute_sender_features(records), f"{output_dir}/habits")
    return assign_profiles(
        features, stored(fit_centroids(features), f"{output_dir}/centres")
    )


def compute_sender_features(records: DataFrame) -> DataFrame:
    """Compute the missing-id rate, extra-field rate and log mean payload size for each key."""
    has_extra = size(array_remove(field_names(), "message_id")) > 0
    record_features = deduplicate_records(
        with_message_id(records.where(isnotnull("msg_key"))),
        key_text(),
        payload_bytes(),
        isnotnull("message_id").alias("has_id"),
        (col("is_object") & has_extra).alias("has_extra"),
    )
    return record_features.groupBy("key_text").agg(
        avg((~col("has_id")).cast("int")).alias("bad_share"),
        avg(col("has_extra").cast("int")).alias("extra_share"),
        log10(avg("value_bytes") + 1).alias("log_size"),
    )


def fit_centroids(
    features: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Fit ``num_clusters`` centroids, one per row, capped at the number of distinct points."""
    points = features.groupBy(*FEATURES).agg(count("*").alias("senders")).persist()
    try:
        if points.count() <= num_clusters:
            centroids = [tuple(row) for row in points.select(*FEATURES).collect()]
        else:
            vectors = points.withColumn("features", array_to_vector(array(*FEATURES)))
            kmeans = KMeans(
                k=num_clusters,
                weightCol="senders",
                seed=seed,
                maxIter=_MAX_ITERATIONS,
                tol=_TOLERANCE,
            )
            initial_centroids = [
                tuple(centroid.tolist())
                for centroid in kmeans.fit(vectors).clusterCenters()
            ]
            centroids = _refine_centroids(points, initial_centroids, num_clusters)
    finally:
        points.unpersist()
    centroid_rows = [
        (cluster_id, *centroid) for cluster_id, centroid in enumerate(sorted(centroids))
    ]
    return from_rows(features.sparkSession, centroid_rows, CENTROID_SCHEMA)


def assign_profiles(features: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Add the nearest centroid's ``profile_no``; also works for senders not seen in training."""
    centroids = [
        tuple(row)
        for row in centroids_df.orderBy("profile_no").select(*FEATURES).collect()
    ]
    return features.withColumn(
        "profile_no", _nearest_centroid(centroids or [(0.0, 0.0, 0.0)]).number
    )


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    def squared_distance(centroid: Point) -> Column:
        return sum(
            (col(name) - coord) ** 2
            for name, coord in zip(FEATURES, centroid, strict=True)
        )

    candidates = (
        struct(
            squared_distance(centroid).alias("distance"),
            lit(cluster_id).alias("number"),
        )
        for cluster_id, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))


def _refine_centroids(
    points: DataFrame, centroids: list[Point], num_clusters: int
) -> list[Point]:
    """Iterate until no cluster is empty and each centroid is at its cluster's weighted mean.

    This usually converges in one iteration, but Spark's k-means can leave a cluster empty. Its
    centroid is then reinitialized at the point farthest from its nearest centroid.
    """
    for _ in range(_MAX_ITERATIONS):
        clusters = points.groupBy(
            _nearest_centroid(centroids).number.alias("number")
        ).agg(
            *(F.sum(col(name) * col("senders")) / F.sum("senders") for name in FEATURES)
        )
        means = [row[1:] for row in sorted(clusters.collect())]
        if len(means) < num_clusters:
            farthest_point = max_by(array(*FEATURES), _nearest_centroid(means).distance)
            means.append(points.agg(farthest_point).first()[0])
        elif max(map(math.dist, means, centroids)) <= _TOLERANCE:
            return means
        centroids = [tuple(mean) for mean in means]
    log.warning(
        "the profiles have not converged in %d steps; using the last ones",
        _MAX_ITERATIONS,
    )
    return centroids
