"""Cluster suppliers by payment pattern for peer comparison."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursewatch.primitives.grouping import (
    aggregate,
    filter_purchases,
    with_month_number,
)
from pursewatch.primitives.joins import with_scalars
from pursewatch.primitives.storage import materialise

FEATURE_COLUMNS = ("transactions", "mean_amount", "active_months", "departments")


def build_supplier_profiles(payments: DataFrame) -> DataFrame:
    """Compute each supplier's payment count, mean amount, active months and department count."""
    return aggregate(
        with_month_number(filter_purchases(payments)),
        ["supplier"],
        transactions="count(*)",
        mean_amount="double(sum(amount) / count(*))",
        active_months="bigint(size(collect_set(month_no)))",
        departments="bigint(size(collect_set(department)))",
    )


def segment_suppliers(
    payments: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return supplier profiles with a ``segment`` from k-means on standardised log features.

    Segments are numbered in ascending order of payment frequency.
    """
    profiles = materialise(build_supplier_profiles(payments))
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features_df = materialise(_with_features(profiles))
    # The default block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.02, solver="row").fit(
        features_df
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *profiles.columns, F.get(segment_ids, "prediction").alias("segment")
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    """Add a ``features`` vector of z-scored log values, using 0 for constant features."""
    stat_exprs = {}
    for name in FEATURE_COLUMNS:
        stat_exprs[f"centre_{name}"] = f"avg(ln({name}))"
        stat_exprs[f"spread_{name}"] = (
            f"IF(min({name}) < max({name}), stddev_pop(ln({name})), 0)"
        )
    z_scores = ", ".join(
        f"coalesce(try_divide(ln({name}) - centre_{name}, spread_{name}), 0)"
        for name in FEATURE_COLUMNS
    )
    return with_scalars(profiles, aggregate(profiles, [], **stat_exprs)).select(
        *profiles.columns,
        array_to_vector(F.expr(f"array({z_scores})")).alias("features"),
    )
