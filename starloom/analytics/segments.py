"""Customer segmentation using k-means on demographics and purchase behaviour."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from starloom.functions.measures import TOTALS, build_rollup_aggregates, safe_divide
from starloom.functions.sql import exprs, extend
from starloom.reports.customers import customer_totals
from starloom.sources.scratch import checkpoint


class _Feature(NamedTuple):
    value: str
    when_low: str
    when_high: str


# Counts and amounts are long-tailed, so they are log-transformed.
_SPENDING_FEATURE = _Feature(
    "signum(sales) * log1p(abs(sales))", "low spend", "high spend"
)
_FEATURES = (
    _SPENDING_FEATURE,
    _Feature("ln(sale_count)", "occasional", "frequent"),
    _Feature("unix_date(last_sale_dt)", "lapsed", "recent"),
    _Feature("unix_date(birth_date)", "older", "younger"),
    _Feature("ln(nullif(yearly_income, 0))", "lower income", "higher income"),
    _Feature("total_children", "few children", "many children"),
)
_DEMOGRAPHICS = ("birth_date", "yearly_income", "total_children")

# Clip z-scores so that an outlier such as a catch-all guest account does not get its own segment.
_MAX_Z_SCORE = 3

# A feature appears in a segment's name if its absolute z-score at the centroid is at least this.
_LABEL_Z_THRESHOLD = 0.5

_BUYERS_PER_TASK = 250_000
_MIN_TASKS = 8


def segment_customers(
    sales: DataFrame, customers: DataFrame, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return the segment, demographics and totals of each customer with a purchase.

    Segments are numbered by descending spend and named after their distinguishing features.
    """
    buyers = checkpoint(customer_totals(sales, customers, *_DEMOGRAPHICS))
    if buyer_count := buyers.count():
        segmented_df = _assign_segments(
            _with_features(buyers), buyer_count, segments, seed
        )
    else:
        segmented_df = extend(buyers, segment="1", segment_name="'average'")
    return segmented_df.select(
        "customer_label",
        "segment",
        "segment_name",
        *_DEMOGRAPHICS,
        "last_sale_dt",
        *TOTALS,
    )


def summarize_segments(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size, average demographics, sales and profit.

    Expects the output of ``segment_customers``.
    """
    measures = exprs(
        customers="count(*)",
        mean_birth_year="avg(year(birth_date))",
        mean_income="CAST(avg(nullif(yearly_income, 0)) AS DOUBLE)",
        mean_children="avg(total_children)",
        **build_rollup_aggregates(),
    )
    totals = segmented_df.groupBy("segment", "segment_name").agg(*measures)
    return extend(totals, margin=safe_divide("profit", "sales"))


def _with_features(buyers: DataFrame) -> DataFrame:
    """Add a ``features`` vector of clipped z-scores, imputing missing values with the mean."""
    values = [f"CAST({feature.value} AS DOUBLE)" for feature in _FEATURES]
    stats = buyers.agg(
        *exprs(*(f"struct(avg({v}), stddev_pop({v}))" for v in values))
    ).first()
    z_scores = [
        f"coalesce(({value} - {mean}D) / {stddev}D, 0)" if stddev else "0D"
        for value, (mean, stddev) in zip(values, stats, strict=True)
    ]
    clipped = ", ".join(
        f"greatest(least({score}, {_MAX_Z_SCORE}), -{_MAX_Z_SCORE})"
        for score in z_scores
    )
    return buyers.withColumn("features", array_to_vector(expr(f"array({clipped})")))


def _assign_segments(
    buyers: DataFrame, buyer_count: int, segments: int, seed: int
) -> DataFrame:
    # Initial centroids are sampled by position, so partitioning and order must be deterministic.
    num_partitions = max(_MIN_TASKS, buyer_count // _BUYERS_PER_TASK)
    training_df = buyers.repartition(
        num_partitions, "customer_label"
    ).sortWithinPartitions("customer_label")
    # The block solver fails if there are fewer distinct feature vectors than segments.
    model = KMeans(k=segments, seed=seed, tol=0.01, solver="row").fit(training_df)
    centroids = model.clusterCenters()
    spend_index = _FEATURES.index(_SPENDING_FEATURE)
    by_spending = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster][spend_index]
    )
    segment_ids = lit(
        [by_spending.index(cluster) + 1 for cluster in range(len(centroids))]
    )
    segment_names = lit([_build_segment_name(centroid) for centroid in centroids])
    cluster = col(model.getPredictionCol())
    return model.transform(buyers).withColumns(
        {"segment": segment_ids[cluster], "segment_name": segment_names[cluster]}
    )


def _build_segment_name(centroid: Sequence[float]) -> str:
    ranked_features = sorted(
        zip(centroid, _FEATURES, strict=True), key=lambda pair: -abs(pair[0])
    )
    labels = [
        feature.when_high if score > 0 else feature.when_low
        for score, feature in ranked_features
        if abs(score) >= _LABEL_Z_THRESHOLD
    ]
    return ", ".join(labels) or "average"
