SELECT count(*) AS vendor_count, coalesce(sum(total_purchase_dollars), 0) AS total_spend,
       coalesce(sum(purchase_share_pct) FILTER (rank <= 1), 0) AS top1_share_pct,
       coalesce(sum(purchase_share_pct) FILTER (rank <= 3), 0) AS top3_share_pct,
       coalesce(sum(purchase_share_pct) FILTER (rank <= 5), 0) AS top5_share_pct,
       coalesce(sum(purchase_share_pct) FILTER (rank <= 10), 0) AS top10_share_pct,
       least(count(*) FILTER (cumulative_pct <= 80) + 1, count(*)) AS vendors_for_80,
       coalesce(min(cumulative_pct) FILTER (cumulative_pct > 80), 0) AS share_at_80_pct
FROM spend_pareto
