"""Segment accounts by their mix of merchant categories, using k-means."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    first,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from cardwright.functions.rules import is_active, is_type
from cardwright.model.codes import PURCHASE
from cardwright.plans.basics import join_skewed, materialize, run_concurrently
from cardwright.plans.numbering import assign_ids

DEFAULT_NUM_SEGMENTS = 5
MIN_PURCHASES = 10

# k-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
NUM_INITIALIZATIONS = 4


class Segmentation(NamedTuple):
    """Each account's segment and distance to its centroid, and each segment's size and mean profile."""

    members: DataFrame
    centres: DataFrame


def segment_accounts(
    ledger: DataFrame, n_segments: int = DEFAULT_NUM_SEGMENTS
) -> Segmentation:
    """Segment the accounts with enough categorized purchases. All accounts are weighted equally."""
    shares = materialize(_category_shares(ledger))
    assignments = materialize(_cluster_accounts(shares, n_segments))
    segmented_shares = shares.join(assignments, "account_id")
    sizes = assignments.groupBy("segment").agg(count("*").alias("account_count"))
    centroids = materialize(
        segmented_shares.groupBy("segment", "merchant_category")
        .agg(F.sum("share").alias("total"))
        .join(sizes, "segment")
        .select(
            *sizes.columns,
            "merchant_category",
            (col("total") / col("account_count")).alias("mean_share"),
        )
    )

    # The squared distance is the centroid's squared norm, adjusted for the account's non-zero categories.
    share, mean = col("share"), col("mean_share")
    squared_norms = centroids.groupBy("segment").agg(F.sum(mean * mean).alias("length"))
    squared_distance = first("length") + F.sum(share * (share - 2 * mean))
    members = (
        join_skewed(
            segmented_shares,
            centroids.join(squared_norms, "segment"),
            ["segment", "merchant_category"],
        )
        .groupBy("account_id", "purchase_count", "segment")
        .agg(sqrt(greatest(squared_distance, lit(0.0))).alias("centre_distance"))
    )
    return Segmentation(members, centroids)


def _category_shares(ledger: DataFrame) -> DataFrame:
    purchases = ledger.where(
        is_active() & is_type(PURCHASE) & col("merchant_category").isNotNull()
    )
    counts = purchases.groupBy("account_id", "merchant_category").count()
    totals = counts.groupBy("account_id").agg(F.sum("count").alias("purchase_count"))
    share = col("count") / col("purchase_count")
    return counts.join(
        totals.where(col("purchase_count") >= MIN_PURCHASES), "account_id"
    ).select("account_id", "purchase_count", "merchant_category", share.alias("share"))


def _cluster_accounts(shares: DataFrame, n_segments: int) -> DataFrame:
    """Run k-means with one dimension per category and return ``(account_id, segment)``."""
    distinct_categories = shares.select("merchant_category").distinct()
    categories, last_dimension = assign_ids(
        distinct_categories, "dimension", -1, ["merchant_category"]
    )
    if last_dimension < 0:
        return shares.select("account_id", lit(0).alias("segment"))

    entries = sort_array(collect_list(struct("dimension", "share")))
    profiles = materialize(
        join_skewed(shares, categories, "merchant_category")
        .groupBy("account_id")
        .agg(
            _sparse_vector(
                last_dimension + 1, entries["dimension"], entries["share"]
            ).alias("features")
        )
    )

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct profiles than segments.
        return KMeans(
            k=n_segments, seed=seed, solver="row", predictionCol="segment"
        ).fit(profiles)

    models = run_concurrently(shares.sparkSession, fit, range(NUM_INITIALIZATIONS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).select("account_id", "segment")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via JSON. Spark has no built-in function for this, and JSON parsing stays in the JVM."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_json = to_json(
        struct(
            struct(*(value.alias(name) for name, value in fields.items())).alias(
                "vector"
            )
        )
    )
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
