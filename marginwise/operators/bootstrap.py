"""Bootstrap confidence intervals for mean margins; t intervals understate the long loss tail."""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, floor, percentile

from marginwise.functions.arithmetic import clamp
from marginwise.operators.ordering import rank_all
from marginwise.schemas import PAIR_KEY
from marginwise.session import create_small_dataframe


def bootstrap_intervals(
    margins: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 2000,
    seed: int = 42,
    block_size: int = 8192,
) -> DataFrame:
    """Compute a percentile bootstrap interval for the mean of each tier in ``tier_margins``.

    Each tier's sorted margins are split into blocks. A resample's n draws are allocated across the
    blocks, which sample independently and return one partial sum per resample. This is equivalent
    to the standard bootstrap, but no task holds more than one block. The result depends on the
    seed and the margins, not on row order or partitioning.
    """
    ranked = rank_all(margins, ["tier", "profit_margin", *PAIR_KEY]).rows
    tier_stats = ranked.groupBy("tier").agg(
        F.count("*").alias("observations"),
        avg("profit_margin").alias("mean_margin"),
        F.min("profit_margin").alias("lowest"),
        F.max("profit_margin").alias("highest"),
        F.min("rank").alias("first_rank"),
    )
    tiers = broadcast(
        create_small_dataframe(
            margins.sparkSession, tier_stats.collect(), tier_stats.schema
        )
    )

    block_id = floor((col("rank") - col("first_rank")) / block_size)
    means = (
        ranked.join(tiers, "tier")
        .select("tier", "observations", block_id.alias("block"), "profit_margin")
        .groupBy("tier", "observations", "block")
        .applyInArrow(
            _make_block_resampler(num_resamples, seed, block_size),
            "tier string, resample long, part double",
        )
        .groupBy("tier", "resample")
        # Sum as decimals so the result does not depend on summation order.
        .agg(F.sum(col("part").cast("decimal(38,14)")).cast("double").alias("mean"))
    )
    tail = (1 - confidence) / 2
    bounds = means.groupBy("tier").agg(
        percentile("mean", [tail, 1 - tail]).alias("bounds")
    )
    low, high = (clamp(col("bounds")[i], col("lowest"), col("highest")) for i in (0, 1))
    return bounds.join(tiers, "tier").select(
        "tier",
        "observations",
        "mean_margin",
        low.alias("ci_low"),
        high.alias("ci_high"),
    )


def _make_block_resampler(
    num_resamples: int, seed: int, block_size: int
) -> Callable[..., pa.Table]:
    """Build a self-contained Arrow UDF, so executors do not need this package installed."""

    def resample(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tier, n, block_id = (scalar.as_py() for scalar in key)

        def make_rng(start: int, end: int) -> np.random.Generator:
            return np.random.default_rng([seed, zlib.crc32(tier.encode()), start, end])

        # Bisect the block range until only this block remains. All blocks in a range use the same
        # seed for its split, so their draw counts sum to n without coordination between tasks.
        draw_counts = np.full(num_resamples, n)
        start, end = 0, -(-n // block_size)
        while end - start > 1:
            mid = (start + end) // 2
            left_prob = (
                (mid - start)
                * block_size
                / (min(end * block_size, n) - start * block_size)
            )
            left_counts = make_rng(start, end).binomial(draw_counts, left_prob)
            if block_id < mid:
                draw_counts, end = left_counts, mid
            else:
                draw_counts, start = draw_counts - left_counts, mid

        values = np.sort(table["profit_margin"].to_numpy())
        rng = make_rng(start, end)
        partial_sums = [
            values[rng.integers(len(values), size=count)].sum() / n
            for count in draw_counts
        ]
        return pa.table(
            {
                "tier": [tier] * num_resamples,
                "resample": range(num_resamples),
                "part": partial_sums,
            }
        )

    return resample
