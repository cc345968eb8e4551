"""Vendor spend concentration and Pareto analysis."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct, when

from marginwise.functions.arithmetic import coalesce_zero, percent, sum_columns
from marginwise.operators.ordering import rank_all
from marginwise.schemas import VENDOR_KEY

_SPEND = "total_purchase_dollars"


def vendor_spend(summary: DataFrame) -> DataFrame:
    """Sum purchase spend per vendor number and name, keeping only positive totals."""
    return summary.groupBy(VENDOR_KEY).agg(*sum_columns(_SPEND)).filter(col(_SPEND) > 0)


def spend_pareto(summary: DataFrame) -> DataFrame:
    """Rank vendors by spend, with exact ``running_spend`` and individual and cumulative shares."""
    ranking = rank_all(
        vendor_spend(summary), [desc(_SPEND), *VENDOR_KEY], {"running_spend": _SPEND}
    )
    total = lit(ranking.totals[_SPEND])
    return ranking.rows.withColumns(
        {
            "purchase_share_pct": percent(_SPEND, total),
            "cumulative_pct": percent("running_spend", total),
        }
    )


def spend_concentration(
    pareto: DataFrame, tops: Sequence[int] = (1, 3, 5, 10), target_pct: int = 80
) -> DataFrame:
    """Summarise ``spend_pareto`` in one row: top-k shares and vendors needed to exceed the target.

    The cumulative share must strictly exceed ``target_pct``; an exact match needs one more vendor.
    """
    total = pareto.agg(F.sum(_SPEND)).scalar()
    exceeds_target = col("running_spend") * 100 > total * Decimal(target_pct)
    rank = col("rank")
    share = col("cumulative_pct")
    first_above_target = F.min(when(col("passed"), struct(rank, share)))
    return pareto.withColumn("passed", exceeds_target).agg(
        count("*").alias("vendor_count"),
        coalesce_zero(F.sum(_SPEND)).alias("total_spend"),
        *[
            coalesce_zero(F.max(when(rank <= k, share))).alias(f"top{k}_share_pct")
            for k in tops
        ],
        coalesce(first_above_target["rank"], count("*")).alias(
            f"vendors_for_{target_pct}"
        ),
        coalesce_zero(
            coalesce(first_above_target["cumulative_pct"], F.max(share))
        ).alias(f"share_at_{target_pct}_pct"),
    )
