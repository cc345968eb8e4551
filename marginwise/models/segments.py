"""Vendor segmentation by sales, margin and turnover."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    log,
    stddev_pop,
    when,
)

from marginwise.functions.arithmetic import (
    clamp,
    coalesce_zero,
    percent,
    ratio,
    sum_columns,
)
from marginwise.functions.statistics import has_multiple_values
from marginwise.session import run_concurrently, materialize

FEATURES = ["log_sales", "margin", "turnover"]


def vendor_features(summary: DataFrame) -> DataFrame:
    """Compute log sales, margin and turnover per vendor number with sales and purchased units.

    Margin and turnover are clamped, since a tiny denominator can produce extreme values.
    """
    return (
        summary.groupBy("vendor_number")
        .agg(
            *sum_columns("total_sales_dollars", "gross_profit"),
            *sum_columns("total_sales_quantity", "total_purchase_quantity"),
        )
        .filter((col("total_sales_dollars") > 0) & (col("total_purchase_quantity") > 0))
        .select(
            "vendor_number",
            log("total_sales_dollars").alias("log_sales"),
            clamp(percent("gross_profit", "total_sales_dollars"), -100, 100).alias(
                "margin"
            ),
            clamp(ratio("total_sales_quantity", "total_purchase_quantity"), 0, 2).alias(
                "turnover"
            ),
        )
    )


def vendor_segments(
    summary: DataFrame, num_segments: int = 4, seed: int = 42, num_runs: int = 3
) -> DataFrame:
    """Return ``vendor_features`` with a k-means ``segment``, numbered by descending mean log sales.

    The features are standardised first. K-means can converge to a poor local optimum, so the
    lowest-cost model from ``num_runs`` initialisations is used.
    """
    spark = summary.sparkSession
    vendors = _with_standardised_features(materialize(vendor_features(summary)))
    k = vendors.select(FEATURES).distinct().limit(num_segments).count()
    if k < 2:
        return vendors.select(
            "vendor_number", *FEATURES, lit(1).cast("long").alias("segment")
        )

    def fit(run: int) -> KMeansModel:
        return KMeans(
            featuresCol="point",
            k=k,
            initSteps=k,
            seed=seed + run,
            maxIter=300,
            tol=1e-3,
        ).fit(vendors)

    models = run_concurrently(spark, [partial(fit, run) for run in range(num_runs)])
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        vendors
    )

    cluster_means = (
        clustered.groupBy("prediction").agg(avg("log_sales").alias("scale")).collect()
    )
    cluster_order = [
        row.prediction for row in sorted(cluster_means, key=lambda row: -row.scale)
    ]
    segment = array_position(lit(cluster_order), col("prediction"))
    return clustered.select("vendor_number", *FEATURES, segment.alias("segment"))


def _with_standardised_features(vendors: DataFrame) -> DataFrame:
    moments = vendors.agg(
        *[
            array(avg(name), when(has_multiple_values(name), stddev_pop(name)))
            for name in FEATURES
        ]
    ).first()
    z_scores = [
        coalesce_zero((col(name) - lit(mean)) / lit(stddev))
        for name, (mean, stddev) in zip(FEATURES, moments, strict=True)
    ]
    return vendors.withColumn("point", array_to_vector(array(z_scores)))
