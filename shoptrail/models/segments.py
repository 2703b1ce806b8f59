"""Segment users by the categories they click, using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shoptrail.functions.actions import is_category_click
from shoptrail.operators.joins import lookup
from shoptrail.operators.ranking import number_rows
from shoptrail.storage import materialize

MAX_ITERATIONS = 1000
MAX_STARTS = 20


def interest_segments(
    visits: DataFrame, num_segments: int = 8, min_clicks: int = 5
) -> DataFrame:
    """Return the ``segment`` and ``distance`` of each user with at least ``min_clicks`` clicks.

    A user's profile is the share of their clicks in each category. ``distance`` is the squared
    Euclidean distance from that profile to the segment's centroid.
    """
    clicks = materialize(
        visits.filter(F.col("user_id").isNotNull() & is_category_click())
        .groupBy("user_id", F.col("click_category_id").alias("category"))
        .agg(F.count("*").alias("clicks")),
        "category-clicks",
    )
    category_index = materialize(_index_categories(clicks), "categories")
    users = materialize(_build_profiles(clicks, category_index, min_clicks), "profiles")
    return _with_distance(
        materialize(
            _cluster_profiles(users, category_index.count(), num_segments), "segments"
        )
    )


def _index_categories(clicks: DataFrame) -> DataFrame:
    """Assign each category a zero-based feature index (``axis``)."""
    categories = clicks.groupBy("category").count().withColumn("scope", F.lit("all"))
    ranked = number_rows(
        materialize(categories, "categories"), "scope", "count", "category"
    )
    return ranked.select("category", (F.col("place") - 1).cast("int").alias("axis"))


def _build_profiles(
    clicks: DataFrame, category_index: DataFrame, min_clicks: int
) -> DataFrame:
    """Build each user's ``profile``: an array with one (axis, share) entry per clicked category."""

    def normalize(entry: Column) -> Column:
        share = entry["clicks"] / F.col("click_count")
        return F.struct(entry["axis"].alias("axis"), share.alias("share"))

    return (
        clicks.join(category_index, "category")
        .groupBy("user_id")
        .agg(
            F.sum("clicks").alias("click_count"),
            F.sort_array(F.collect_list(F.struct("axis", "clicks"))).alias("profile"),
        )
        .filter(F.col("click_count") >= min_clicks)
        .withColumn("profile", F.transform("profile", normalize))
    )


def _cluster_profiles(
    users: DataFrame, num_features: int, num_segments: int
) -> DataFrame:
    """Cluster the distinct profiles, weighted by user count, retrying until no segment is empty."""
    features = _sparse_vector(
        num_features, F.col("profile.axis"), F.col("profile.share")
    )
    profiles = (
        users.groupBy("profile").count().select(features.alias("features"), "count")
    )
    profiles = materialize(profiles, "profiles")
    k = min(num_segments, profiles.count())
    if k < 2:
        return users.withColumn("segment", F.lit(0))
    kmeans = KMeans(
        k=k, weightCol="count", predictionCol="segment", maxIter=MAX_ITERATIONS
    )
    for seed in range(MAX_STARTS):
        model = (
            kmeans.setSeed(seed)
            .setInitMode("random" if seed else "k-means||")
            .fit(profiles)
        )
        if all(model.summary.clusterSizes) and model.summary.numIter < MAX_ITERATIONS:
            return model.transform(users.withColumn("features", features)).drop(
                "features"
            )
    raise RuntimeError(
        f"None of {MAX_STARTS} starts converged to {k} segments with users."
    )


def _with_distance(users: DataFrame) -> DataFrame:
    """Compute each user's squared distance to their segment's centroid.

    Uses |x - c|^2 = |c|^2 + sum(x * (x - 2c)), which needs only the categories the user clicked.
    """
    shares = users.select("user_id", "click_count", "segment", F.inline("profile"))
    segment_sizes = users.groupBy("segment").agg(F.count("*").alias("users"))
    centroids = (
        shares.groupBy("segment", "axis")
        .agg(F.sum("share").alias("total"))
        .join(F.broadcast(segment_sizes), "segment")
        .select("segment", "axis", (F.col("total") / F.col("users")).alias("centre"))
        .withColumn(
            "length", F.sum(F.col("centre") ** 2).over(Window.partitionBy("segment"))
        )
    )
    share = F.col("share")
    distance = F.max("length") + F.sum(share * (share - 2 * F.col("centre")))
    return (
        lookup(shares, centroids, ["segment", "axis"])
        .groupBy("user_id", "click_count", "segment")
        .agg(F.greatest(distance, F.lit(0.0)).alias("distance"))
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector via JSON, since Spark has no column function to create one."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(vector)), schema)["vector"]
