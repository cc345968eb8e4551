"""Compare profit margins between the highest- and lowest-selling vendor tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    var_samp,
    when,
)

from marginwise.functions.arithmetic import (
    explode_grid_points,
    grid_value,
    coalesce_zero,
)
from marginwise.functions.statistics import (
    normal_density,
    t_critical_value,
    has_multiple_values,
)
from marginwise.operators.joins import lookup_join, union_all
from marginwise.operators.percentiles import (
    compute_percentiles,
    compute_percentiles_by_column,
)
from marginwise.schemas import INTEGER, REAL, TEXT, VENDOR_KEY, make_schema
from marginwise.session import run_concurrently, materialize, create_small_dataframe

TOP_TIER = "Top-performing vendors"
LOW_TIER = "Low-performing vendors"
TIERS = (TOP_TIER, LOW_TIER)

_NEGLIGIBLE_DENSITY = 1e-12
# Distance from the centre, in bandwidths, at which a Gaussian kernel underflows to 0 as a double.
_KERNEL_RADIUS = 39
_TIER_STATS_SCHEMA = make_schema(
    tier=TEXT,
    n=INTEGER,
    lowest=REAL,
    highest=REAL,
    bandwidth=REAL,
    q1=REAL,
    median=REAL,
    q3=REAL,
)


def vendor_sales_totals(summary: DataFrame) -> DataFrame:
    """Sum sales by vendor number and name, keeping only positive totals."""
    sales = summary.groupBy(VENDOR_KEY).agg(
        F.sum("total_sales_dollars").alias("total_sales")
    )
    return sales.filter(col("total_sales") > 0)


def vendor_tiers(
    summary: DataFrame, low_quantile: float = 0.25, top_quantile: float = 0.75
) -> DataFrame:
    """Assign tiers to vendors with sales at or above ``top_quantile`` or at or below ``low_quantile``.

    If the two cutoffs are equal, a vendor can belong to both tiers.
    """
    vendors = materialize(vendor_sales_totals(summary))
    low_cutoff, top_cutoff = compute_percentiles(
        vendors, "total_sales", [low_quantile, top_quantile]
    )
    return union_all(
        vendors.filter(in_tier).select(
            lit(tier).alias("tier"), "*", cutoff.column.alias("cutoff")
        )
        for tier, cutoff, in_tier in (
            (TOP_TIER, top_cutoff, top_cutoff.reached_by("total_sales")),
            (LOW_TIER, low_cutoff, low_cutoff.covers("total_sales")),
        )
    )


def tier_margins(
    summary: DataFrame, tiers: DataFrame, tier: str | None = None
) -> DataFrame:
    """Return the margin of each summary row for tiered vendors, optionally filtered to ``tier``.

    The join key is vendor number alone: a number with two names counts once per tier, and a
    number in both tiers contributes its rows to both.
    """
    if tier is not None:
        if tier not in TIERS:
            raise ValueError(f"tier must be one of {TIERS}, not {tier!r}")
        tiers = tiers.filter(col("tier") == tier)
    members = tiers.select("tier", "vendor_number").distinct()
    return lookup_join(summary, members, ["vendor_number"], "inner").select(
        "tier", "vendor_number", "brand", "profit_margin"
    )


def margin_intervals(
    tiers: DataFrame, margins: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute each tier's mean margin and Student's t confidence interval.

    Both tiers are returned even if empty. With a single observation, both bounds equal the mean.
    """
    n = count("profit_margin")
    mean = avg("profit_margin")
    standard_error = stddev_samp("profit_margin") / sqrt(n)
    ci_half_width = coalesce_zero(t_critical_value(confidence, n - 1) * standard_error)
    labels = create_small_dataframe(
        tiers.sparkSession, zip(TIERS), make_schema(tier=TEXT)
    )
    return (
        union_all([labels, tiers, margins])
        .groupBy("tier")
        .agg(
            count("total_sales").alias("vendors"),
            n.alias("observations"),
            mean.alias("mean_margin"),
            (mean - ci_half_width).alias("ci_low"),
            (mean + ci_half_width).alias("ci_high"),
        )
    )


def margin_gap(margins: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Return one row with the mean margin difference (top minus low) and its Welch interval.

    The difference is significant if this confidence interval excludes 0, even when the per-tier
    intervals overlap. Degrees of freedom are rounded down, which makes the interval conservative.
    The bounds are null unless each tier has at least two observations and at least one tier has
    nonzero variance.
    """
    top_margin, low_margin = (
        when(col("tier") == tier, col("profit_margin")) for tier in TIERS
    )
    squared_std_errors = [
        coalesce_zero(
            when(has_multiple_values(margin), var_samp(margin) / count(margin))
        )
        for margin in (top_margin, low_margin)
    ]
    tier_dofs = [
        when(count(margin) > 1, count(margin) - 1)
        for margin in (top_margin, low_margin)
    ]
    welch_dof = try_divide(
        sum(squared_std_errors) ** 2,
        sum(
            squared_se**2 / dof
            for squared_se, dof in zip(squared_std_errors, tier_dofs, strict=True)
        ),
    )
    mean_diff = col("margin_gap")
    ci_half_width = t_critical_value(confidence, col("degrees_of_freedom")) * col(
        "standard_error"
    )
    return margins.agg(
        avg(top_margin).alias("top_margin"),
        avg(low_margin).alias("low_margin"),
        (avg(top_margin) - avg(low_margin)).alias("margin_gap"),
        when(welch_dof.isNotNull(), sqrt(sum(squared_std_errors))).alias(
            "standard_error"
        ),
        floor(F.round(welch_dof, 9)).alias("degrees_of_freedom"),
    ).withColumns(
        {
            "ci_low": mean_diff - ci_half_width,
            "ci_high": mean_diff + ci_half_width,
            "differs": F.abs(mean_diff) > ci_half_width,
        }
    )


def margin_distribution(margins: DataFrame, num_points: int = 100) -> DataFrame:
    """Compute quartiles and a density curve from ``tier_margins`` for a violin plot.

    Uses Gaussian kernel density estimation with Scott's bandwidth, on a grid extending two
    bandwidths beyond the data. A tier with constant margins has one point and a null density.
    Each margin is expanded only to the grid points within its kernel radius, which shrinks as
    the sample grows.
    """
    margins = materialize(margins.select("tier", "profit_margin"))
    tier_stats = _compute_tier_stats(margins)

    value = col("profit_margin")
    bandwidth = col("bandwidth")
    point = col("point")
    grid_min = col("lowest") - 2 * bandwidth
    grid_max = col("highest") + 2 * bandwidth
    grid_margin = grid_value(grid_min, grid_max, point, num_points)
    grid = (
        tier_stats.withColumn("point", explode_grid_points(num_points))
        .filter(bandwidth.isNotNull() | (point == 0))
        .withColumns(
            {"margin": grid_margin, "density": when(bandwidth.isNotNull(), 0.0)}
        )
    )

    step = (grid_max - grid_min) / (num_points - 1)
    radius = _KERNEL_RADIUS * bandwidth
    first_point = greatest(ceil((value - radius - grid_min) / step), lit(0))
    last_point = least(floor((value + radius - grid_min) / step), lit(num_points - 1))
    contributions = (
        margins.join(broadcast(tier_stats), "tier")
        .filter(bandwidth.isNotNull() & (first_point <= last_point))
        .withColumn("point", explode(sequence(first_point, last_point)))
        .withColumn("density", normal_density(grid_margin, value, bandwidth) / col("n"))
        .select("tier", "point", "density")
    )
    density = F.sum("density")
    return (
        union_all([grid, contributions])
        .groupBy("tier", "point")
        .agg(
            F.max("margin").alias("margin"),
            when(density < _NEGLIGIBLE_DENSITY, 0.0)
            .otherwise(density)
            .alias("density"),
            *[F.max(quartile).alias(quartile) for quartile in ("q1", "median", "q3")],
        )
    )


def _compute_tier_stats(margins: DataFrame) -> DataFrame:
    """Return one ``_TIER_STATS_SCHEMA`` row per non-empty tier, sharing scans across tiers."""
    margin = col("profit_margin")
    tier = col("tier")
    bandwidth = stddev_samp(margin) * F.pow(count(margin), -1 / 5)
    tier_agg = margins.groupBy(tier).agg(
        count(margin),
        F.min(margin),
        F.max(margin),
        when(has_multiple_values(F.round(margin, 9)), bandwidth),
    )
    wide_margins = margins.select(
        [when(tier == name, margin).alias(name) for name in TIERS]
    )
    agg_rows, quartiles = run_concurrently(
        margins.sparkSession,
        [
            tier_agg.collect,
            lambda: compute_percentiles_by_column(
                wide_margins, dict.fromkeys(TIERS, (0.25, 0.5, 0.75))
            ),
        ],
    )
    tier_stats = [
        (name, n, *stats, *[float(quartile.exact) for quartile in quartiles[name]])
        for name, n, *stats in agg_rows
        if n
    ]
    return create_small_dataframe(margins.sparkSession, tier_stats, _TIER_STATS_SCHEMA)
